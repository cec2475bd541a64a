"""Texts cut between lines, rearranged and rebuilt."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from martforge.llm.fill_in_middle import LineSkipList, fill_in_middle, rearrange, restore, restore_texts

NO_MARKER = st.text(alphabet="<>PSM\né€😀 ", max_size=60).filter(lambda t: not any(m in t for m in ("<P>", "<S>", "<M>")))


@given(NO_MARKER, st.sampled_from(["psm", "spm", "plain"]), st.integers(0, 60), st.integers(0, 60))
def test_any_cut_can_be_undone(text, form, a, b):
    assert restore(rearrange(text, form, min(a, b), max(a, b)), form) == text


def test_skip_list_finds_every_line():
    rng = random.Random(6)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        lines = ["é" * rng.randrange(5) + "\n" for _ in range(n)]
        found = LineSkipList("".join(lines) + "end")
        assert found.lines == n + 1
        widths = [0]
        for line in [*lines, "end"]:
            widths.append(widths[-1] + len(line))
        assert [found.offset(rank) for rank in range(n + 2)] == widths


def test_rows(spark):
    texts = [None, "", "\n", "one line", "has <S> inside\nsecond", "a\n\nb\r\nc", *["é1\n2\n3\n4\n5"] * 40, "long line " * 50_000]
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = {r.doc_id or 0: r for r in restore_texts(fill_in_middle(df)).collect()}
    assert [got[i].restored for i in range(len(texts))] == [text or "" for text in texts]
    assert [got[i].n_lines for i in range(6)] == [0, 0, 1, 1, 2, 4]
    assert [i for i in got if got[i].form == "plain"] == [0, 1, 4]
    many = [got[i] for i in range(6, 46)]
    assert {r.form for r in many} == {"psm", "spm"} and len({(r.prefix_chars, r.middle_chars) for r in many}) > 5
    for r in many:
        assert {0, 3, 5, 7, 9, 10} >= {r.prefix_chars, r.prefix_chars + r.middle_chars}
    assert fill_in_middle(df, rate=0).where("form != 'plain'").count() == 0


def test_empty_table(spark):
    assert restore_texts(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
