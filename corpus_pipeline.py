"""Preparing a training corpus: the stages that documents go through, in order.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
``run`` writes every stage's result to the shared checkpoint folder and reads it back for
the next one, so a lost executor never repeats more than one stage.
Ids may be missing or repeated, so documents are told apart by a row number, which the
first stage adds and the last stage that needs it takes off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arachne.llm.contamination import contaminated
from arachne.llm.jobs import POLICY
from arachne.llm.mixing import mix
from arachne.llm.near_duplicates import near_duplicates
from arachne.llm.personal_data import masked
from arachne.llm.quality_rules import passes, rule_ledger
from arachne.session import run_folder
from arachne.tables import load

#: The column with each row's own number.
ROW = "_corpus_pipeline_row"


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers; new ones are written first, since Spark may number rows differently each time."""
    if ROW in docs.columns:
        return docs
    out = run_folder(spark, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(out)
    return spark.read.parquet(out)


def pass_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with row numbers that hold once the result is written."""
    return rule_ledger(docs).where(passes(POLICY)).select(*docs.columns, F.monotonically_increasing_id().alias(ROW))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; one without an id only if none has one."""
    docs = numbered(spark, docs)
    groups = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias(ROW))
    return docs.join(kept, ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    docs = numbered(spark, docs)
    found = contaminated(docs.select(F.col(ROW).alias("doc_id"), "text"), load(spark, folder, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(*docs.columns).drop(ROW)


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if they have it, made to fit their texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    return _counted(masked(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their target weights, one row for each use of a document."""
    return _counted(mix(docs))


STAGES = [
    ("quality rules", pass_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a table folder after all stages."""
    docs, out = load(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
