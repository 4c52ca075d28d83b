"""Repeated lines against a comparison of all pairs of lines."""

import random

import pytest
from pyspark.sql import functions as F

from wardlake.llm import line_dedup
from wardlake.llm.line_dedup import repeated_lines, within_edits, without_repeated


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line, edits):
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "é", line[at] + "q", " "]) + line[at + 1:]
    return line


@pytest.mark.parametrize("edits", [1, 2])
def test_same_classes_as_all_pairs(spark, edits):
    rng = random.Random(edits)  # invented lines, copied with zero to three edits
    bases = ["".join(rng.choice("abcdeé ") for _ in range(rng.randrange(4, 40))) for _ in range(12)]
    docs = [(k, "\n".join(edited(rng, rng.choice(bases), rng.randrange(4)) for _ in range(rng.randrange(1, 6)))) for k in range(40)]
    docs += [(100, None), (101, ""), (102, docs[3][1])]
    lines = [(k, at, line) for k, text in docs if text is not None for at, line in enumerate(text.split("\n")) if line.strip()]
    group = {(k, at): (k, at) for k, at, _ in lines}
    while True:
        before = dict(group)
        for a in lines:
            for b in lines:
                if a < b and (a[2] == b[2] or min(len(a[2]), len(b[2])) >= 8 and abs(len(a[2]) - len(b[2])) <= edits and distance(a[2], b[2]) <= edits):
                    group[a[:2]] = group[b[:2]] = min(group[a[:2]], group[b[:2]])
        if group == before:
            break
    frame = spark.createDataFrame([(k, t, 0, "x") for k, t in docs], "doc_id long, text string, row long, line string")
    rows = repeated_lines(frame, edits, 8).collect()
    found = {(r.doc_id, x.at): x.doc_id for r in rows for x in r.repeated}
    assert found == {place: first[0] for place, first in group.items() if place != first}
    assert {r.doc_id: r.n_lines for r in rows} == {k: 0 if t is None else t.count("\n") + 1 for k, t in docs}


def test_edit_distance_of_short_and_long_texts(spark):
    rng = random.Random(3)
    pairs = [(a, edited(rng, a, rng.randrange(5)) if a else b) for a, b in
             [("", ""), ("", "a"), ("", "abc"), *[("".join(rng.choice("ab") for _ in range(rng.randrange(1, 90))), "") for _ in range(80)]]]
    frame = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 2, 3):
        found = frame.select(within_edits(F.col("a"), F.col("b"), edits)).collect()
        assert [r[0] for r in found] == [distance(a, b) <= edits for a, b in pairs]


def test_lines_are_removed(spark):
    docs = spark.createDataFrame([(1, "a line that is long enough\nb"), (2, "b\n\na line that is long enough\n\nc")], "doc_id long, text string")
    kept = docs.join(repeated_lines(docs), "doc_id").select("doc_id", without_repeated(F.col("text"), F.col("repeated"))).collect()
    assert sorted(map(tuple, kept)) == [(1, "a line that is long enough\nb"), (2, "\n\nc")]
    assert repeated_lines(docs.limit(0)).count() == 0


def test_a_changed_word_is_a_near_copy(spark):
    """Made-up lines: the longer the line, the more characters may differ."""
    base = "the quick brown fox jumps over the lazy dog near the old river bank"
    lines = [base, base.replace("brown", "white"), base.replace("lazy dog", "busy cats"), "all lines of this length may differ", "all limes of that length may differ"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: [x.doc_id for x in r.repeated] for r in repeated_lines(docs).collect()} == {0: [], 1: [0], 2: [], 3: [], 4: [3]}


def test_lines_of_one_template_do_not_meet_in_pairs(spark, monkeypatch):
    """Made-up orders: twice as many lines of one template give about twice as many comparisons, not four times."""
    compared = []
    verified = line_dedup._verified

    def counted(pairs, *others):
        compared[-1] += pairs.count()
        return verified(pairs, *others)

    monkeypatch.setattr(line_dedup, "_verified", counted)
    for n in (300, 600):
        compared.append(0)
        text = "\n".join(f"Order number {k} has been shipped to the address that you gave" for k in range(1000, 1000 + n))
        rows = repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
        assert len(rows[0].repeated) == n - 1
    assert compared[1] < 3 * compared[0] and compared[1] < 600 * 20
