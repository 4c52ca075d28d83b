"""Hard negatives: rows of other labels that score close to an anchor's positives.

Every search is a threshold join of queries with all rows, block against block.
A block's rows lie in columns, those with the largest numbers first. For a
threshold, only so many columns are read that the omitted rest of a row can
give half of it at most; a row's partial score and the lengths of the two rests
then bound its score, and only rows within reach are scored in full. Thresholds
come from the best scores in a sixteenth of the block and are lowered, query by
query, until enough rows are found, so that no row is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.vectors import packed_vectors, unpacked

#: Rows and queries that one task compares, about, and queries that it scores at once.
BLOCK_ROWS, BLOCK_QUERIES, STRIP = 8192, 8192, 256
SAMPLE_STEP = 16
PAIRS = 1 << 18


def _scores(queries: np.ndarray, rows: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs (query, row, score) with a score from ``least`` to ``most``, by partial scores and the lengths of the rests."""
    rests = [np.sqrt(np.cumsum((x ** 2).mean(axis=0)[::-1]))[::-1] for x in (queries, rows)]
    typical = np.median(least)
    read = int((rests[0] * rests[1] > typical / 2).sum()) if typical > 0 else rows.shape[1]
    partial = queries[:, :read] @ rows[:, :read].T
    slack = np.outer(np.linalg.norm(queries[:, read:], axis=1), np.linalg.norm(rows[:, read:], axis=1)) * (1 + 1e-9)
    a, b = np.nonzero((partial + slack >= least[:, None]) & (partial - slack <= most[:, None]))
    score = partial[a, b]
    for begin in range(0, len(a) if read < rows.shape[1] else 0, PAIRS):
        part = slice(begin, begin + PAIRS)
        score[part] += np.einsum("ij,ij->i", queries[a[part], read:], rows[b[part], read:])
    good = (score >= least[a]) & (score <= most[a])
    return a[good], b[good], score[good]


def _best(want: int, same_label: bool):
    def best(rows: pa.Table, queries: pa.Table) -> pa.Table:
        """The ``want`` best rows of the block for each query, ties by smaller id."""
        vectors, asked = unpacked(rows.column("vector")), unpacked(queries.column("vector"))
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(asked):
            order = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
            vectors, asked = vectors[:, order], asked[:, order]
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        own, group, floor, ceiling = (queries.column(c).to_numpy() for c in ("id", "label", "floor", "ceiling"))

        def fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return ((group[a] == labels[b]) == same_label) & (own[a] != ids[b])

        for begin in range(0, len(asked) if len(vectors) else 0, STRIP):
            todo = np.arange(begin, min(begin + STRIP, len(asked)))
            some = np.arange(0, len(vectors), SAMPLE_STEP)
            tops = asked[todo] @ vectors[some].T
            tops[~(fits(todo[:, None], some) & (tops >= floor[todo, None]) & (tops <= ceiling[todo, None]))] = -np.inf
            tops = -np.sort(-tops, axis=1)[:, :want]
            for step in (0, want // 2, want - 1):
                least = np.maximum(tops[todo - begin, step] if step < tops.shape[1] else -np.inf, floor[todo])
                a, b, score = _scores(asked[todo], vectors, least, ceiling[todo])
                right = fits(todo[a], b)
                a, b, score = a[right], b[right], score[right]
                full = (np.bincount(a, minlength=len(todo)) >= want) | (least <= floor[todo])
                done = full[a]
                a, b, score = a[done], b[done], score[done]
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                first = np.arange(len(a)) - np.searchsorted(a, a) < want
                found.append((todo[a[first]], b[first], score[first]))
                todo = todo[~full]
                if not len(todo):
                    break
        which, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query": queries.column("query").take(pa.array(which)), "found": ids[row], "score": score})

    return best


def _search(rows: DataFrame, queries: DataFrame, want: int, same_label: bool) -> DataFrame:
    """For each query (``query``, ``id``, ``label``, ``vector``, ``floor``, ``ceiling``) the ``want`` best rows, ranked from 1."""
    row_blocks, query_blocks = -(-rows.count() // BLOCK_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    queries = queries.withColumn("query_block", F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int")).withColumn("row_block", every(row_blocks))
    keys = ["row_block", "query_block"]
    found = rows.groupBy(keys).cogroup(queries.groupBy(keys)).applyInArrow(
        _best(want, same_label), "query bigint, found bigint, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found")))
    return ranked.where(F.col("rank") <= want)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Find hard negatives for each anchor and each of its positives.

    Numbers are rounded down to whole multiples of ``1 / scale``, so scores, the
    inner products of these multiples, are whole and rank alike everywhere; they
    are exact up to 2**53. ``anchors`` is a condition on the input's columns. An
    anchor's positives are its ``positives`` best other rows of the same label.
    Its hard negatives for a positive are the ``negatives`` best rows of other
    labels that score from ``percent[0]`` to ``percent[1]`` percent of the
    positive. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id, a label or a
    vector, or with a null or non-finite component, take no part. Of rows that
    repeat an id, one with the smallest label takes part. A shorter vector
    counts as ending in zeros. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"),
                          F.coalesce(anchors, F.lit(False)).alias("anchor"), F.col(vector_column).alias("vector"))
    rows = packed_vectors(rows.where("id is not null and label is not null"), "vector", lambda x: np.floor(x * scale))
    rows = rows.where("vector is not null").groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = stored(rows.select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.anchor"), "labelled-vectors")

    asked = rows.where("anchor").select(F.col("id").alias("query"), "id", "label", "vector", F.lit(-math.inf).alias("floor"), F.lit(math.inf).alias("ceiling"))
    close = stored(_search(rows.drop("anchor"), asked, positives, True), "positives").select(
        F.monotonically_increasing_id().alias("pair"), F.col("query").alias("anchor_id"), F.col("found").alias("positive_id"),
        F.col("score").alias("positive_score"))
    windows = close.join(rows.where("anchor"), F.col("anchor_id") == F.col("id")).select(
        F.col("pair").alias("query"), "id", "label", "vector", F.ceil(percent[0] * F.col("positive_score") / 100).cast("double").alias("floor"),
        F.floor(percent[1] * F.col("positive_score") / 100).cast("double").alias("ceiling")).where("floor <= ceiling")
    far = _search(rows.drop("anchor"), stored(windows, "windows"), negatives, False)
    return far.join(close, F.col("query") == F.col("pair")).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"),
        F.col("positive_score").cast("bigint").alias("positive_score"), F.col("score").cast("bigint").alias("negative_score"))
