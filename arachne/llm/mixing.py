"""Mixing sources to target weights, cut at each source's exact word budget.

Every document gets a hash-random key.  Within a source, documents count in key
order: whole epochs first, then documents until the rest of the budget is used
up.  The order is found without sorting the corpus.  Word counts are summed per
source and key range, prefix sums over the ranges show in which range a source's
budget ends, and only that one range is sorted.  What remains is one cut per
source, a table as small as the list of sources, which is applied to the
documents where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arachne.session import checkpoint_root, run_folder

#: Equal key ranges per source: 2 to this power.
RANGE_BITS = 12

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)`` rows: how many words each source should give.

    Sources in code-point order (null last) take the weights in turn, repeating,
    and share ``share`` times all words.  A target stops at ``most`` times its
    source's size; the excess goes to the others by weight until none is above.
    That fixed point is one level per unit of weight, found by ordering the
    sources by how soon they fill up.  One row per source is all that meets here.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    cap = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("_cap", cap).withColumn("_fills", F.col("_cap") / F.col("_w"))
    filling = Window.orderBy("_fills", F.col("source").isNull(), "source")
    before = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("_w").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (F.sum("source_size").over(every) * share - before) / after)
    level = F.max(F.when(F.col("_fills") >= F.col("_level"), F.col("_level"))).over(every)
    rows = rows.withColumn("_found", level)
    return rows.select("source", "source_size", F.least("_cap", F.coalesce(F.col("_found") * F.col("_w"), F.col("_cap"))).alias("target"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``_size`` (words) and ``_key`` (hash-random, equal only for equal rows)."""
    return docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")).withColumn(
        "_key", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    )


def source_cuts(sized: DataFrame, **how) -> DataFrame:
    """One row per source of ``sized``: ``source, source_size, target, epochs, cut_key, cut_words``.

    A source gives all its documents ``epochs`` times, once more those with a key
    below ``cut_key``, and ``cut_words`` words of the document at ``cut_key``.
    """
    rows = sized.withColumn("_range", F.shiftright("_key", 64 - RANGE_BITS))
    ranges = rows.groupBy("source", "_range").agg(F.sum("_size").alias("_words"))
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    budget = F.round("target").cast("long")
    plan = source_targets(sizes, **how).withColumn("epochs", F.coalesce(F.expr("try_divide(round(target), source_size)").cast("long"), F.lit(0)))
    plan = plan.withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ranges.withColumn("_upto", F.sum("_words").over(in_order)).withColumnRenamed("source", "_s")
    last = plan.join(ends, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_rest") < F.col("_upto")) & (F.col("_rest") >= F.col("_upto") - F.col("_words")))
    last = last.select(F.col("_s").alias("_ls"), F.col("_range").alias("_lr"), (F.col("_rest") - F.col("_upto") + F.col("_words")).alias("_left"))
    inside = rows.join(last, F.col("source").eqNullSafe(F.col("_ls")) & (F.col("_range") == F.col("_lr")))
    by_key = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_past", F.sum("_size").over(by_key)).where(F.col("_past") > F.col("_left"))
    cut = inside.groupBy(F.col("source").alias("_cs")).agg(
        F.min("_key").alias("cut_key"), F.min_by(F.col("_left") - F.col("_past") + F.col("_size"), F.col("_past")).alias("cut_words")
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("_cs")), "left").select("source", "source_size", "target", "epochs", "cut_key", "cut_words")


def _stored(cuts: DataFrame) -> DataFrame:
    """The cuts written and read back: Spark then knows how few they are, and sends them to the documents."""
    out = run_folder(cuts.sparkSession, "source-cuts")
    cuts.write.parquet(out)
    return cuts.sparkSession.read.schema(cuts.schema).parquet(out)


def _taken(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """``sized`` with its source's figures and ``taken``, the words that the mix takes of each row."""
    rows = sized.join(cuts.withColumnRenamed("source", "_cs"), F.col("source").eqNullSafe(F.col("_cs")), "left")
    extra = F.when(F.col("_key") < F.col("cut_key"), F.col("_size")).when(F.col("_key") == F.col("cut_key"), F.least("_size", "cut_words")).otherwise(0)
    return rows.withColumn("taken", F.col("epochs") * F.col("_size") + extra)


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """Sizes and keys of all documents, written once, so that the texts are read once to plan a mix."""
    checkpoint_root(docs.sparkSession)
    return _sized(docs, seed).select("doc_id", "source", "_size", "_key").checkpoint()


def mixed_sizes(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words that the mix takes of each row of ``docs``.

    ``taken`` counts repeats; per source it sums to the rounded target.  A null
    text has no words and gives none.  A null source is a source of its own.
    Rows that are equal in ``doc_id`` and ``text`` share a key: if a budget ends
    there, each gives the same words.  Other columns are ignored.  The same rows
    give the same mix on every run.
    """
    sized = _measured(docs, seed)
    return _taken(sized, _stored(source_cuts(sized, **how))).select("doc_id", F.col("_size").alias("size"), "source_size", "target", "taken")


def _first_words(text: Column, n: Column) -> Column:
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lit(1), n), " ")


def mix(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``epoch``, one row for each time a document is used.

    Documents come whole.  Only the one at which a source's budget ends is
    shortened, to its first words joined by a space.  Documents without words
    are not used.
    """
    kept = [c for c in docs.columns if c.lower() != "epoch"]
    # Other columns travel in a struct, where their names meet no others.
    others = [c for c in kept if c.lower() not in ("doc_id", "source", "text")]
    packed = docs.select("doc_id", "source", "text", *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others")] if others else []))
    rows = _taken(_sized(packed, seed), _stored(source_cuts(_measured(docs, seed), **how)))
    used = rows.where(F.col("taken") > 0).withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("_size")).cast("int"))))
    words = F.least(F.col("_size"), F.col("taken") - (F.col("_epoch") - 1) * F.col("_size")).cast("int")
    text = F.when(words < F.col("_size"), _first_words(F.col("text"), words)).otherwise(F.col("text"))
    columns = [F.col("_others")[c].alias(c) if c in others else F.col(c) for c in kept]
    return used.withColumn("text", text).select(*columns, F.col("_epoch").alias("epoch"))
