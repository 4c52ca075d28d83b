"""Vector searches against a comparison of all pairs, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlake.llm import hard_negatives as search
from wardlake.llm import vector_dedup
from wardlake.llm.hard_negatives import hard_negatives
from wardlake.llm.vector_dedup import Tiles, near_vectors


def cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def usable(vector):
    return vector is not None and None not in vector and np.isfinite(vector).all() and any(vector)


def made_up_vectors():
    """Groups of near copies of several widths, chains, equal and scaled vectors, and odd ones."""
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=12).tolist() for _ in range(60)]
    for width in (0.02, 0.1, 0.2):
        centre = rng.normal(size=12)
        rows += [(centre + width * rng.normal(size=12)).tolist() for _ in range(40)]
    angles = np.linspace(0, 3, 25)  # each reaches the next ones, and so all others
    rows += [[10 * math.cos(x), 10 * math.sin(x)] + [0.0] * 10 for x in angles]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]], rows[2][:11], [0.0] * 12, [], None, [1.0, None], [math.nan] * 12, [math.inf, 1.0], [1e-300] * 12, [1e300] * 12]
    order = rng.permutation(len(rows))
    return [(int(k), rows[i]) for k, i in enumerate(order)]


@pytest.mark.parametrize("tile_rows", [8192, 16])
def test_same_components_as_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(vector_dedup, "MOST_LEAVES", 8)
    rows = made_up_vectors()
    full = {k: np.array(list(v) + [0.0] * (12 - len(v))) / max(map(abs, v)) for k, v in rows if usable(v)}
    links = {a: {b for b in full if a != b and cosine(full[a], full[b]) >= 0.9} for a in full}
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, node string")
    found = {r.vec_id: r for r in near_vectors(df).collect()}
    assert len(found) == len(rows)
    for key, _ in rows:
        seen, todo = {key}, [key]
        while todo:
            for other in links.get(todo.pop(), set()) - seen:
                seen.add(other)
                todo.append(other)
        assert tuple(found[key]) == (key, len(links.get(key, ())), min(seen), key == min(seen))


def test_vectors_without_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (None, [1.0, 2.1]), (4, [1.0, 2.0]), (4, [-1.0, 0.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, near_vectors(df).collect()), key=str)
    assert found == [(2, 1, 2, True), (4, 1, 2, False), (4, 2, 4, True), (None, 2, 4, False), (None, 2, 4, False)]
    assert near_vectors(df.limit(0)).count() == 0


def test_close_vectors_share_a_leaf_within_reach():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 6))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tiles = Tiles.fit(rows, 16)
    turned = rows @ tiles.axes
    leaf = tiles.leaf(turned)
    assert len(set(leaf)) == 16 and np.bincount(leaf).max() < 60
    for k in range(0, 500, 7):
        assert set(leaf[rows @ rows[k] >= 0.9]) <= set(tiles.near(turned[k], math.sqrt(0.2)))


def plain_negatives(rows, anchor, positives, negatives, low, high):
    vectors = {k: [math.floor(256 * x) for x in v] for k, v, g in rows if g is not None and v is not None and None not in v and np.isfinite(v).all()}
    labels = {k: g for k, _, g in rows}
    score = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b], strict=False))
    found = []
    for a in filter(anchor, vectors):
        near = sorted((-score(a, b), b) for b in vectors if b != a and labels[b] == labels[a])[:positives]
        others = sorted((-score(a, b), b) for b in vectors if labels[b] != labels[a])
        for p, b in near:
            good = [(s, c) for s, c in others if low * -p <= 100 * -s <= high * -p]
            found += [(a, b, k + 1, c, -p, -s) for k, (s, c) in enumerate(good[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("block", [8192, 50])
def test_same_negatives_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_ROWS", block)
    monkeypatch.setattr(search, "BLOCK_QUERIES", max(block // 10, 1))
    monkeypatch.setattr(search, "SAMPLE_STEP", 3)
    rng = np.random.default_rng(8)
    rows = [(k, (rng.normal(size=9) * np.linspace(0.2, 0.01, 9) + (k % 3 == 0) * 0.1).tolist(), None if k == 40 else k % 4) for k in range(400)]
    rows += [(401, [0.5] * 4, 1), (402, [0.5] * 4, 1), (410, None, 2), (420, [None, 1.0], 2), (430, [math.nan], 3), (440, [], 3), (450, [0.0] * 9, 9)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, query int")
    found = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert found == plain_negatives(rows, lambda k: k % 10 == 0, 5, 10, 30, 90) and len(found) > 1000
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_rows_that_repeat_an_id_count_once(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (1, [9.0], 2), (2, [0.5], 2), (None, [0.5], 2)]
    found = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 32768)]
