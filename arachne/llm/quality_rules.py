"""Quality rules as a ledger of failure bits, and versioned policies over it.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bits name the failed rules, so a new policy, or the
question what a rule alone removes, needs no second look at the texts.  All of
it is built-in column functions: repeated phrases are found by sorting each
document's window hashes beside each other, in time that grows as n log n with
the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rule names; a rule's place is its bit in ``failed``.
RULES = (
    "few_words",
    "repeated_phrases",
    "symbols",
    "word_length",
    "repeated_lines",
    "capitals",
    "shouting",
    "few_distinct_words",
)

#: Rules that count in each policy version.
POLICIES = {
    1: ("few_words", "repeated_phrases"),
    2: RULES,
}

_SPACE = r"[\x20\x09-\x0D]"
_SPACES = " \t\n\x0b\f\r"


def rule_mask(version: int) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << RULES.index(name) for name in POLICIES[version])


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for columns of one's own, with underscores put before those that ``df`` has."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out


def _covered(starts: Column, width: int) -> Column:
    """Positions covered by runs of ``width`` from sorted distinct ``starts``."""
    following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(2**31 - 1)))
    return F.aggregate(
        F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(width))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of each text and ``failed``, the bits of the rules it fails.

    Words are runs without ASCII white space.  Measurements: ``n_words``;
    ``word_chars`` (code points in words); ``n_symbols`` (``#*$%&|<>``);
    ``n_lines`` (lines with a word); ``n_dup_lines`` (those equal to an earlier
    one); ``n_repeat_words`` (words inside three-word windows that occur twice
    or more); ``n_distinct_words``; ``n_capitals``; ``n_shouts`` (``!!``).  A
    null or empty text has zeros and fails ``few_words``.  Columns of ``docs``
    with one of these names are replaced; repeated rows are judged alike.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_shouts", "failed")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made]
    words, split_lines, windows_of, places = free_names(docs, "_words", "_lines", "_windows", "_at")
    text = F.coalesce(F.col("text"), F.lit(""))
    inner = F.btrim(text, F.lit(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    measured = docs.select(
        *kept,
        F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _SPACE + "+")).alias(words),
        lines.alias(split_lines),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count(text, F.lit("!!")).cast("long").alias("n_shouts"),
    )
    word = F.col(words)
    windows = F.transform(
        F.sequence(F.lit(0), F.size(word) - 3),
        lambda i: F.struct(F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)).alias("h"), i.alias("at")),
    )
    measured = measured.select(
        *kept,
        "n_symbols",
        "n_capitals",
        "n_shouts",
        F.size(word).cast("long").alias("n_words"),
        F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct(word)).cast("long").alias("n_distinct_words"),
        F.size(split_lines).cast("long").alias("n_lines"),
        (F.size(split_lines) - F.size(F.array_distinct(split_lines))).cast("long").alias("n_dup_lines"),
        # Through a generator, so that no filter on the results is moved below it and sorts once per element.
        F.explode(F.array(F.when(F.size(word) > 2, F.sort_array(windows)))).alias(windows_of),
    )
    window = F.col(windows_of)
    repeated = F.filter(window, lambda x, i: (x["h"] == F.get(window, i - 1)["h"]) | (x["h"] == F.get(window, i + 1)["h"]))
    measured = measured.withColumn(places, F.sort_array(F.transform(repeated, lambda x: x["at"]))).drop(windows_of)
    covered = F.when(F.size(places) > 0, _covered(F.col(places), 3)).otherwise(F.lit(0).cast("long"))
    measured = measured.withColumn("n_repeat_words", covered).drop(places)
    n = F.col("n_words")
    fails = (
        n < 50,
        100 * F.col("n_repeat_words") > 50 * n,
        100 * F.col("n_symbols") > 10 * n,
        (F.col("word_chars") > 12 * n) | (F.col("word_chars") < 2 * n),
        100 * F.col("n_dup_lines") > 40 * F.col("n_lines"),
        100 * F.col("n_capitals") > 35 * F.col("word_chars"),
        100 * F.col("n_shouts") > 10 * n,
        # A vocabulary grows about as the square root of a text: from 2,000 words on, a fifth of them would be too much to ask.
        (100 * F.col("n_distinct_words") < 20 * n) & (F.col("n_distinct_words") * F.col("n_distinct_words") < 80 * n),
    )
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return measured.withColumn("failed", bits.cast("int"))


def passes(version: int) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failed").bitwiseAND(rule_mask(version)) == 0


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """``(rule, n_failed, n_only)``: documents each rule of a policy rejects, and those it alone rejects.

    The ledger is first counted per combination of bits, of which there are
    at most ``2 ** len(RULES)``; an empty ledger gives zeros.
    """
    spark, mask = ledger.sparkSession, rule_mask(version)
    counted = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).count()
    rules = spark.createDataFrame([(name, 1 << RULES.index(name)) for name in POLICIES[version]], "rule string, bit int")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        rules.join(counted, hit, "left")
        .groupBy("rule")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"), F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("n_only"))
    )
