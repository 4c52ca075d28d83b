"""Spelling variants against a comparison of all pairs of made-up words."""

import collections
import itertools
import random
import re

from wardlake.llm.spelling import count_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts, ratio=2):
    close = collections.defaultdict(set)
    for a, b in itertools.combinations(counts, 2):
        if near(a, b):
            close[a].add(b)
            close[b].add(a)
    forms = {}
    for word, n in counts.items():
        best = min(close[word], key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(close[word]), counts[forms[word]] if forms[word] else None)
    return found


def test_same_variants_as_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(500)}
    counts = {w: rng.choice([1, 2, 2, 5, 9, 30, 90]) for w in sorted(words) + ["ÿ$中", "\U0001f600x", "x", "aaaaaaaaaaaa", "aaaaaaaaaaa"]}
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 5, 1), ("", 5, 1), ("unused", 0, 1)]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long, best int")).collect()}
    assert found == plain_variants(counts)


def test_long_chains_and_empty_tables(spark):
    counts = {"a" * k: 2 ** k for k in range(1, 40)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {r.root for r in spelling_variants(df).collect()} == {"a" * 39}
    assert spelling_variants(df.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "  ", "The cat, the CAT; l'été ÉTÉ Été", "œuvre 中文 naïve×÷ß x¿y ŠkodA", "a1b2 a", "long " * 5000, "ж\u0083é"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").coalesce(1)
    expected = collections.Counter()
    for text in texts:
        expected.update(re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode()))
    assert {r.word: r.n for r in count_words(df).collect()} == expected
    assert count_words(df.limit(0)).count() == 0
