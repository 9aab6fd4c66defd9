"""Quality rules on texts of any length."""

from __future__ import annotations

import random

from arachne.llm.quality_rules import RULES, rule_ledger


def test_few_distinct_words_fail_at_any_length(spark):
    draw = random.Random(3)
    keywords = [f"keyword{i}" for i in range(100)]
    shuffled = {n: " ".join(draw.choices(keywords, k=n)) for n in (600, 1900, 3000, 20000)}
    # As rich as a long text that is written, not listed: 20 times the square root of its length.
    written = " ".join(f"word{draw.randrange(2000)}" for _ in range(12000))
    rows = [*shuffled.items(), (0, written)]
    bit = 1 << RULES.index("few_distinct_words")
    failed = {r.doc_id for r in rule_ledger(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.failed & bit}
    assert failed == set(shuffled)
