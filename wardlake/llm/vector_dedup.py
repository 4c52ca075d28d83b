"""Vectors whose cosine reaches a threshold, found by comparing tiles along the principal axes.

Vectors are scaled to length one and turned so that their leading components
hold most of what tells them apart. A tree of cuts along these axes deals them
into tiles, and a vector visits only tiles that come close enough to it. Two
tiles are compared on the leading components first: with the lengths of what is
left, they bound every cosine from above, and only pairs that can still reach
the threshold are multiplied out. No link is lost, and what leaves a task is a
count and a tie per vector, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import components, stored
from wardlake.llm.vectors import packed_vectors, unpacked

#: Vectors of a tile, about; tiles that the tree tells apart at most; numbers sampled to place its cuts.
TILE_ROWS, MOST_LEAVES, SAMPLE_NUMBERS = 8192, 4096, 2_000_000
#: Share of the squared length that the leading components hold.
LEADING_SHARE = 0.5
STRIP = 256


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Tiles:
    """Principal axes and a tree of cuts along them, level by level, with the box of every leaf."""

    axes: np.ndarray
    leading: int
    cuts: list[tuple[np.ndarray, np.ndarray]]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int) -> Tiles:
        """Cut the sample ``log2(leaves)`` times in half, each part along the axis on which it is widest."""
        energy, axes = np.linalg.eigh(sample.T @ sample / max(len(sample), 1))
        energy, axes = energy[::-1], axes[:, ::-1]
        leading = int(np.searchsorted(np.cumsum(energy), LEADING_SHARE * energy.sum())) + 1
        parts, cuts = [sample @ axes], []
        low, high = np.full((1, len(axes)), -1.0), np.full((1, len(axes)), 1.0)
        while len(parts) < leaves:
            along = np.array([part.var(axis=0).argmax() if len(part) else 0 for part in parts])
            at = np.array([np.median(part[:, k]) if len(part) else 0.0 for part, k in zip(parts, along, strict=True)])
            cuts.append((along, at))
            parts = [half for part, k, x in zip(parts, along, at, strict=True) for half in (part[part[:, k] <= x], part[part[:, k] > x])]
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            high[np.arange(len(at)) * 2, along] = at
            low[np.arange(len(at)) * 2 + 1, along] = at
        return cls(axes, leading, cuts, low, high)

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), dtype=np.int64)
        for along, cut in self.cuts:
            at = 2 * at + (rows[np.arange(len(rows)), along[at]] > cut[at])
        return at

    def near(self, row: np.ndarray, reach: float) -> np.ndarray:
        """Leaves whose box lies within ``reach`` of the row."""
        used = np.unique(np.concatenate([along for along, _ in self.cuts])) if self.cuts else np.zeros(0, dtype=np.int64)
        outside = np.maximum(np.maximum(self.low[:, used] - row[used], row[used] - self.high[:, used]), 0)
        return np.flatnonzero((outside ** 2).sum(axis=1) <= reach ** 2 + 1e-9)


def _dealt(tiles: Tiles, blocks: int, cosine: float):
    """Copies of every vector, one for each pair of tiles in which it can have a link."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpacked(batch.column("unit")) @ tiles.axes
            nodes = batch.column("node").to_numpy()
            own = tiles.leaf(rows) * blocks + nodes % blocks
            for begin in range(0, len(rows), 64):
                part = range(begin, min(begin + 64, len(rows)))
                visits = [(tiles.near(rows[k], reach)[:, None] * blocks + np.arange(blocks)).ravel() for k in part]
                which, other = np.repeat(part, [len(v) for v in visits]), np.concatenate(visits)
                mine = own[which]
                cells = np.array([rows[k].tobytes() for k in part], dtype=object)[which - begin]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(mine, other)), pa.array(np.maximum(mine, other)), pa.array(mine),
                     batch.column("node").take(pa.array(which)), batch.column("copies").take(pa.array(which)), pa.array(cells, pa.binary())],
                    ["low", "high", "tile", "node", "copies", "turned"])

    return dealt


def _linked(leading: int, cosine: float):
    def linked(table: pa.Table) -> pa.Table:
        """Rows (node, its root in the forest of links found here, rows it links to here) for nodes with links."""
        rows = unpacked(table.column("turned"))
        nodes, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
        one_tile = table.column("low")[0] == table.column("high")[0]
        left, right = (np.flatnonzero(tile == table.column(side)[0].as_py()) for side in ("low", "high"))
        bounds = np.column_stack([rows[:, :leading], np.linalg.norm(rows[:, leading:], axis=1)]).astype(np.float32)
        others = bounds[right].T.copy()
        root, links = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
        for begin in range(0, len(left), STRIP):
            strip = left[begin:begin + STRIP]
            near = bounds[strip] @ others >= cosine - 1e-5
            a, b = strip[near.any(axis=1)], right[near.any(axis=0)]
            found = rows[a] @ rows[b].T >= cosine
            if one_tile:
                found &= b > a[:, None]
            links[a] += found @ copies[b]
            links[b] += copies[a] @ found
            for k in np.flatnonzero(found.any(axis=1)):
                tied = np.unique(np.append(root[b[found[k]]], root[a[k]]))
                if len(tied) > 1:
                    root[np.isin(root, tied)] = tied[0]
        some = links > 0
        return pa.table({"node": nodes[some], "root": nodes[root[some]], "links": links[some]})

    return linked


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group the vectors that link, directly or through others, by a cosine of at least ``cosine``.

    Returns a row per input row: ``vec_id``, ``n_links`` (rows it links to),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (whether that is its own). Vectors that are null, zero or hold a
    null or non-finite component link with nothing. A shorter vector counts as
    ending in zeros. Equal vectors are compared once and link with each other,
    also where rows repeat an id. Rows without an id are linked like others; a
    component of such rows alone has no id. Other columns are ignored.
    """
    units = packed_vectors(vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("unit")), "unit", _unit)
    units = stored(units.withColumns({"one": F.xxhash64("unit"), "two": F.xxhash64(F.lit(7), "unit")}), "units")
    distinct = stored(units.where("unit is not null").groupBy("one", "two").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("unit").alias("unit"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    count, size = distinct.agg(F.count("*"), F.max(F.octet_length("unit"))).first()
    sample = distinct.orderBy(F.xxhash64("node")).limit(max(1, SAMPLE_NUMBERS * 8 // (size or 8))).select("unit").toArrow().column("unit")
    leaves = min(MOST_LEAVES, 1 << max(0, (count - 1) // TILE_ROWS).bit_length())
    tiles = Tiles.fit(unpacked(sample) if count else np.eye(1), leaves)
    dealt = distinct.select("node", "copies", "unit").mapInArrow(
        _dealt(tiles, -(-count // (leaves * TILE_ROWS)), cosine),
        "low bigint, high bigint, tile bigint, node bigint, copies bigint, turned binary")
    found = stored(dealt.groupBy("low", "high").applyInArrow(
        _linked(tiles.leading, cosine), "node bigint, root bigint, links bigint"), "vector-links")

    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).select(
        F.col("node"), F.col("component"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = stored(distinct.drop("unit").join(counts, "node", "left").join(groups, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "vector-classes")
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    known = classes.join(least, "component").select(
        "one", "two", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    usable = F.col("unit").isNotNull()
    return (units.select("vec_id", F.when(usable, F.col("one")).alias("one"), F.when(usable, F.col("two")).alias("two"))
            .join(known, ["one", "two"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
