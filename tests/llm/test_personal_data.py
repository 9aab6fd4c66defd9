"""What the tagger for personal data is taught. All numbers and addresses are made up for the tests."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from arachne.llm.personal_data import all_spans, lessons, rewritten, taught_tagger
from arachne.llm.span_tagger import CLASSES, classes


@pytest.mark.parametrize("number", ["30 123456", "555-012-345", "(555) 555-0123", "555 0123 4567"])
def test_numbers_without_country_code_are_taught_at_any_length(number):
    text = f"ring +49 {number} or a@b.example"
    bare = text.replace("+49 ", "")
    tags = np.zeros(len(bare), int)
    tags[bare.index(number) : bare.index(number) + len(number)] = 4
    tags[bare.index("a@") :] = 1
    taught = {(tuple(x[x < CLASSES - 1]), tuple(y[x < CLASSES - 1])) for x, y in lessons(text)}
    assert (tuple(classes(bare)), tuple(tags)) in taught


def made_up_texts(n: int, seed: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Invented texts around invented personal data and plain numbers, with the data's spans."""
    draw = Random(seed)
    out = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(4):
            text += " ".join("".join(draw.choices("aeionrst", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 12))) + " "
            kind = draw.randrange(6)
            data = (
                f"{''.join(draw.choices('aelmno', k=5))}.{draw.randint(1, 99)}@mail{draw.randint(1, 9)}.example.com",
                ".".join(str(draw.randint(1, 255)) for _ in range(4)),
                draw.choice(["4111 1111 1111 1111", "5500 0000 0000 0004", "4012888888881881"]),
                f"+{draw.randint(1, 99)} ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}",
                f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
                str(draw.randint(10, 10**9)),
            )[kind]
            if kind < 4:
                spans.append((len(text), kind, len(text) + len(data)))
            text += data + " "
        out.append((text + "and so on", spans))
    return out


def test_the_tagger_finds_forms_that_the_patterns_miss(spark):
    learned = [(i, text) for i, (text, _) in enumerate(made_up_texts(400, 1))]
    tagger = taught_tagger(spark.createDataFrame(learned, "doc_id long, text string"))
    draw, found, hidden, wrong, plain = Random(2), 0, 0, 0, 0
    for text, spans in made_up_texts(150, 3):
        base, every = all_spans([text], tagger)
        assert base == [spans]
        wrong += len(every[0]) - len(spans)
        plain += 4 - len(spans)
        for start, kind, end in spans:
            form = rewritten(kind, text[start:end], draw)
            span, other = (start, kind, start + len(form)), text[:start] + form + text[end:]
            base, every = all_spans([other], tagger)
            if not any(a < span[2] and start < b for a, _, b in base[0]):
                hidden += 1
                found += span in every[0]
    assert hidden > 200 and found >= 0.8 * hidden
    assert wrong <= 0.05 * plain
