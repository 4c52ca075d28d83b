"""N-gram groups against a comparison of all pairs."""

import random

import pytest

from wardlake.llm import ngram_join
from wardlake.llm.ngram_join import ngram_groups


def expected(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + size]) for k in range(len(words) - size + 1)]
        sets[key] = set(runs or ([b" ".join(words)] if words else []))
    links = {a: {b for b in sets if a != b and sets[a] and sets[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])} for a in sets}
    found = {}
    for key in sets:
        seen, todo = {key}, [key]
        while todo:
            for other in links[todo.pop()] - seen:
                seen.add(other)
                todo.append(other)
        found[key] = (len(sets[key]), min(seen), len(links[key]))
    return found


def made_up_rows():
    """Invented texts: groups of edited copies of many lengths, equal texts and odd ones."""
    rng = random.Random(5)
    rows = []
    for length in (4, 9, 12, 20, 40, 90, 200, 600):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, length // 25))):
                copy[rng.randrange(length)] = f"x{rng.randrange(3000)}"
            rows.append(" ".join(copy[rng.randrange(2):]))
    rows += [None, "", " \n\t", "one", "ONE", "two words", "Two\nWords", rows[3], rows[3], rows[60]]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_same_groups_as_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCS", 8)
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, id long, word long")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_groups(docs, size, percent).collect()}
    assert found == expected(rows, size, percent)


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_groups(docs).collect()), key=str) == [(3, 1, 3, 0), (None, 1, None, 0), (None, 1, None, 0)]
    assert ngram_groups(docs.limit(0)).count() == 0


def test_repeated_ids_with_different_texts(spark):
    """Made-up rows: the second text of id 1 alone links with id 5."""
    words = [f"w{k}" for k in range(60)]
    rows = [(1, "some other text of a few words"), (1, " ".join(words)), (5, " ".join(words[:-2])), (7, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, ngram_groups(docs).collect()))
    assert found == [(1, 3, 1, 0), (1, 56, 1, 1), (5, 54, 1, 1), (7, 1, 7, 0)]


def test_only_sets_that_may_link_are_dealt_out_whole(spark, monkeypatch):
    """Invented texts that share a passage of two thirds, of which only two link."""
    monkeypatch.setattr(ngram_join, "BLOCK_SKETCHES", 8)
    tables = {}

    def stored(df, name, path=None):
        tables[name] = kept(df, name, path)
        return tables[name]

    kept = ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", stored)
    passage = " ".join(f"p{k}" for k in range(400))
    rows = [(n, f"{passage} " + " ".join(f"w{n}x{k}" for k in range(200))) for n in range(40)]
    rows.append((40, rows[7][1] + " end"))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
             for r in ngram_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected(rows, 5, 80)
    assert {r.id for r in tables["members"].collect()} == {7, 40}
