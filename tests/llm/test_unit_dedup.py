"""Repeated lines against a plain loop over texts made up for the test."""

import random

import pytest

from rowsentry.llm import unit_dedup as U


@pytest.mark.parametrize("least", [1, 5])
def test_same_as_a_loop(spark, least):
    r = random.Random(3)
    lines = [" ".join(r.choice("abcdefgh") for _ in range(r.randint(0, 9))) for _ in range(40)]
    docs = {d: None if d % 9 == 0 else "\n".join(r.choice([str.upper, str])(r.choice(lines)) + " " * r.randint(0, 2)
                                                 for _ in range(r.randint(0, 8))) for d in r.sample(range(500), 60)}
    seen, want = set(), {}
    for d in sorted(docs):
        text = docs[d]
        if text is not None:
            kept = []
            for line in text.splitlines(keepends=True):
                key = " ".join(line.lower().split())
                if len(key.split()) < least or key not in seen:
                    kept.append(line)
                seen.add(key)
            text = "".join(kept)
        want[d] = text
    rows = U.keep_first_units(spark, spark.createDataFrame([(d, t, 0) for d, t in docs.items()], "doc_id long, text string, begin int"), {"line": least}).collect()
    assert {x.doc_id: x.text for x in rows} == want
    for x in rows:
        gone = "".join(docs[x.doc_id][s.begin:s.end] for s in x.removed or [])
        assert len(gone) + len(x.text or "") == len(docs[x.doc_id] or "")


def test_paragraphs_and_empty_table(spark):
    twice = "One paragraph of five words\nand a second line"
    docs = spark.createDataFrame([(1, twice + "\n\nown words stay here too"), (2, "first own words, then more\n\n" + twice)], "doc_id long, text string")
    got = {x.doc_id: x.text for x in U.keep_first_units(spark, docs, {"paragraph": 1}).collect()}
    assert got == {1: twice + "\n\nown words stay here too", 2: "first own words, then more\n\n"}
    assert U.keep_first_units(spark, docs.limit(0)).collect() == []


def test_short_lines_and_lines_without_blanks(spark):
    docs = spark.createDataFrame([(1, "all rights reserved.\n\n今天天气很好我们去公园散步\nown"), (2, "new\n\nAll rights  reserved.\n今天天气很好我们去公园散步\n")],
                                 "doc_id long, text string")
    got = {x.doc_id: x.text for x in U.keep_first_units(spark, docs).collect()}
    assert got == {1: "all rights reserved.\n\n今天天气很好我们去公园散步\nown", 2: "new\n\n"}


def test_passage_with_other_line_breaks(spark):
    """Lines and sentences against sets of characters, marked unit by unit."""
    first = "Intro.\nA passage of six words here. It goes on for some words more! The end."
    other = "Own start\nof five words here.  A passage\nof six words here. It goes on\nfor some words more! The end.\nIntro."
    texts = {1: first, 2: other, 3: None, 4: "", 5: first.upper()}
    got = {x.doc_id: x for x in U.keep_first_units(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    seen, want = set(), {}
    for d, text in texts.items():
        gone = set()
        for unit, least in U.UNITS.items():
            for a, b in U.unit_spans(text or "", unit):
                key = " ".join(text[a:b].lower().split())
                if len(key.split()) >= least:
                    if any(k == key and place != (d, a) for k, place in seen):
                        gone |= set(range(a, b))
                    seen.add((key, (d, a)))
        want[d] = None if text is None else "".join(c for i, c in enumerate(text) if i not in gone)
        assert {i for s in got[d].removed or [] for i in range(s.begin, s.end)} == gone
    assert {d: x.text for d, x in got.items()} == want
    assert want[2] == "Own start\nof five words here.  The end.\n" and want[5] == ""
