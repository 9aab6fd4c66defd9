"""License notices in documents, found by diagonal voting.

Every run of three consecutive words of a text is hashed, and Spark joins all
of them to the positions at which the same three words stand in a license
template.  Matches of one template whose offset (place in the text minus place
in the template) is equal lie on one diagonal; a copied notice votes for a
single diagonal, or for a few neighbouring ones if words were added or left
out.  Around each diagonal with the most votes its neighbours are merged, and the
merged span is verified: enough of the template's words must stand in it, each
once and in the template's order.  The template table is a constant of this module, so broadcasting
it is bounded; the documents are never shuffled, only their few matches are.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arachne.llm.words import hashed, lists, map_slices, texts, window_hashes

#: Phrases that count wherever their words stand consecutively, with their label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Longer notices that may be edited, with their label.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
)

#: Words in a hashed run; no phrase is shorter.
RUN = 3
#: Diagonals at most this far from the strongest one belong to its copy of a notice.
NEAR = 4
#: Share of a notice's words that must stand in a span, in the notice's order.
ENOUGH = 0.6

#: Every byte that separates words becomes a space, capitals become small letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def license_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(_FOLD).split()


def _runs(text: bytes) -> np.ndarray:
    return window_hashes(hashed(license_words(text)), RUN).view(np.int64)


def template_positions(spark) -> DataFrame:
    """``(run, template, at, n_runs, label, phrase)``: where each run of words stands in a template."""
    rows = []
    for i, (text, label) in enumerate((*PHRASES, *NOTICES)):
        runs = _runs(text.encode())
        rows += [(int(h), i, at, len(runs), label, i < len(PHRASES)) for at, h in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, at int, n_runs int, label string, phrase boolean")


def _hashes():
    def runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        each = [_runs(t) for t in texts(batch)]
        found = lists(np.concatenate([np.empty(0, np.int64), *each]), [len(x) for x in each])
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "copy")), found], ["doc", "copy", "runs"])

    return runs


def in_order(matches: list[tuple[int, int]]) -> int:
    """How many template words a span holds in the template's order, from ``(at, place)`` of the runs both have."""
    words = {(at + k, place + k) for at, place in matches for k in range(RUN)}
    ends: list[int] = []
    for _, place in sorted(words, key=lambda w: (w[0], -w[1])):
        i = bisect_left(ends, place)
        ends[i : i + 1] = [place]
    return len(ends)


@F.pandas_udf(LongType())
def _in_order(spans: pd.Series) -> pd.Series:
    return pd.Series([in_order([(m["at"], m["place"]) for m in span]) for span in spans], dtype="int64")


def license_spans(docs: DataFrame) -> DataFrame:
    """``(doc, copy, label, phrase, first_word, last_word, share)``: each place of a phrase, each span of a notice.

    ``doc`` is the row's ``doc_id`` and ``copy`` a hash of its text.
    ``first_word`` and ``last_word`` are the span's ends in the text, counted from 0.
    A phrase needs all its runs on one diagonal.  A notice needs ``ENOUGH`` of its words;
    ``share`` says how many stand there.  However often a text repeats a few of them, each counts once.
    """
    keyed = docs.select(F.col("doc_id").cast("string").alias("doc"), F.xxhash64("text").alias("copy"), "text").where(F.length("text") > 0)
    runs = map_slices(keyed, _hashes, "doc string, copy long, runs array<long>")
    places = runs.select("doc", "copy", F.posexplode("runs").alias("place", "run"))
    votes = places.join(F.broadcast(template_positions(docs.sparkSession)), "run")
    key = ["doc", "copy", "template", "label", "phrase", "n_runs"]
    # A diagonal holds each template position at most once, so its list is never longer than the template.
    diagonals = votes.groupBy(*key, (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set(F.struct("at", "place")).alias("matches"))
    diagonals = diagonals.withColumn("votes", F.size("matches"))
    exact = diagonals.where(F.col("phrase") & (F.col("votes") == F.col("n_runs")))
    last = (F.col("diagonal") + F.col("n_runs") + RUN - 2).alias("last_word")
    exact = exact.select("doc", "copy", "label", "phrase", F.col("diagonal").alias("first_word"), last, F.lit(1.0).alias("share"))
    along = Window.partitionBy("doc", "copy", "template").orderBy("diagonal")
    near = along.rangeBetween(-NEAR, NEAR)
    merged = (
        diagonals.where(~F.col("phrase"))
        .select("*", F.max("votes").over(near).alias("most"), F.max("votes").over(along.rangeBetween(-NEAR, -1)).alias("before"), F.collect_list("matches").over(near).alias("span"))
        .where((F.col("votes") == F.col("most")) & (F.coalesce("before", F.lit(0)) < F.col("most")))
        .withColumn("span", F.flatten("span"))
    )
    # A run shows at most RUN words: spans with too few runs need no closer look.
    likely = merged.where(F.size(F.array_distinct("span.at")) * RUN >= ENOUGH * (F.col("n_runs") + RUN - 1))
    ends = F.array_min("span.place").alias("first_word"), (F.array_max("span.place") + RUN - 1).alias("last_word")
    verified = likely.select("doc", "copy", "label", "phrase", *ends, (_in_order("span") / (F.col("n_runs") + RUN - 1)).alias("share"))
    return exact.unionByName(verified.where(F.col("share") >= ENOUGH))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document with its license labels.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score)``: ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the smallest and largest start among them,
    ``labels`` adds what edited notices show, and ``score`` is the best match's
    share of its template (0 without one).  A null or empty text has no words
    and no labels.  Repeated rows each get the same values.  Other columns are
    ignored.
    """
    spans = license_spans(docs).distinct()
    start = F.when(F.col("phrase"), F.col("first_word")).cast("long")
    found = spans.groupBy("doc", "copy").agg(
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", n_words.alias("n_words"), F.xxhash64("text").alias("_copy"))
    same = F.col("doc_id").cast("string").eqNullSafe(F.col("doc")) & (F.col("_copy") == F.col("copy"))
    return rows.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
