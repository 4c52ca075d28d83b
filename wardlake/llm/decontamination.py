"""Benchmark passages in a corpus, found with a distributed positional index.

The corpus is cut into segments of bounded size. Each segment stores, for every
word in it, the ascending list of places where it stands. A passage is looked up
from its rarest word on: the places of each word, moved back by its offset in
the passage, are intersected until none are left or all words have agreed.
Benchmarks are sent to the segments in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.words import PUNCTUATION, cut_words, slices

INDEX = ("segment bigint, ids array<bigint>, counts array<bigint>, terms binary, ends binary, places binary")
HITS = "segment bigint, pos int, begin bigint, end bigint, item string, near boolean"
BLOCK_BYTES = 4 << 20


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text"):
        words = cut_words(batch.column("text"), PUNCTUATION)
        order = np.argsort(words.hashes, kind="stable").astype(np.int32)
        terms, first = np.unique(words.hashes[order], return_index=True)
        ends = np.append(first[1:], len(order)).astype(np.int32) if len(terms) else np.zeros(0, np.int32)
        ids, counts = (pa.ListArray.from_arrays([0, len(x)], x) for x in (batch.column("id"), pa.array(words.counts)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment]), ids, counts,
             pa.array([terms.tobytes()]), pa.array([ends.tobytes()]), pa.array([order.tobytes()])],
            ["segment", "ids", "counts", "terms", "ends", "places"])
        segment += 1


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the positional index of all texts to the shared work folder, one row per segment of the corpus."""
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return stored(texts.mapInArrow(_segments, INDEX), "positions")


class Segment:
    """Places of words in one segment of the index."""

    def __init__(self, row: dict):
        self.counts = np.asarray(row["counts"], dtype=np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.counts)])
        self.terms = np.frombuffer(row["terms"], dtype=np.uint64)
        self.ends = np.frombuffer(row["ends"], dtype=np.int32)
        self.all = np.frombuffer(row["places"], dtype=np.int32)

    def sizes(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin of each term's places, and how many there are."""
        if not len(self.terms):
            return np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        begins = np.where(at > 0, self.ends[at - 1], 0).astype(np.int64)
        return begins, np.where(self.terms[at] == terms, self.ends[at] - begins, 0)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, "right") - 1


def _phrase(segment: Segment, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places where the words stand one behind another in one text."""
    order = np.argsort(sizes, kind="stable")
    starts = segment.all[begins[order[0]]:begins[order[0]] + sizes[order[0]]].astype(np.int64) - order[0]
    for k in order[1:]:
        if not len(starts):
            return starts
        own = segment.all[begins[k]:begins[k] + sizes[k]]
        at = np.minimum(np.searchsorted(own, starts + k), len(own) - 1)
        starts = starts[own[at] == starts + k]
    starts = starts[starts >= 0]
    return starts[segment.text_of(starts) == segment.text_of(starts + len(sizes) - 1)]


def _nearby(segment: Segment, begins: np.ndarray, sizes: np.ndarray, span: int) -> np.ndarray:
    """Places of the rarest word that have all other words within ``span`` words in the same text."""
    order = np.argsort(sizes, kind="stable")
    anchors = segment.all[begins[order[0]]:begins[order[0]] + sizes[order[0]]].astype(np.int64)
    text = segment.text_of(anchors)
    low, high = np.maximum(anchors - span, segment.bounds[text]), np.minimum(anchors + span, segment.bounds[text + 1] - 1)
    for k in order[1:]:
        if not len(low):
            break
        own = segment.all[begins[k]:begins[k] + sizes[k]]
        at = np.searchsorted(own, low)
        there = (at < len(own)) & (own[np.minimum(at, len(own) - 1)] <= high)
        low, high, anchors = low[there], high[there], anchors[there]
    return anchors


def _lookup(items: list[tuple[str | None, np.ndarray]], size: int, slack: int):
    vocabulary = np.unique(np.concatenate([words for _, words in items])) if items else np.zeros(0, np.uint64)
    coded = [(item, np.searchsorted(vocabulary, words)) for item, words in items]

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment, found = Segment(row), []
                begins, sizes = segment.sizes(vocabulary)
                hit = np.zeros(len(segment.all) + 1, dtype=bool)
                done: dict[bytes, np.ndarray] = {}
                for item, words in coded:
                    texts = set()
                    for k in range(max(1, len(words) - size + 1)):
                        window = words[k:k + size]
                        if not sizes[window].all():
                            continue
                        if (key := window.tobytes()) not in done:
                            done[key] = _phrase(segment, begins[window], sizes[window])
                            for start in done[key]:
                                hit[start:start + len(window)] = True
                        texts.update(segment.text_of(done[key]).tolist())
                    found += [(pos, 0, 0, item, False) for pos in texts]
                    distinct = np.unique(words)
                    if sizes[distinct].all():
                        near = _nearby(segment, begins[distinct], sizes[distinct], len(words) + slack)
                        found += [(pos, 0, 0, item, True) for pos in set(segment.text_of(near).tolist())]
                begin, gaps = hit.copy(), np.flatnonzero(~hit)
                begin[1:] &= ~hit[:-1]
                begin[segment.bounds] |= hit[segment.bounds]
                starts = np.flatnonzero(begin)
                ends = np.minimum(gaps[np.searchsorted(gaps, starts)], np.append(starts[1:], len(hit)))
                pos = segment.text_of(starts)
                found += [(int(p), int(a - segment.bounds[p]), int(b - segment.bounds[p]), None, False)
                          for p, a, b in zip(pos, starts, ends, strict=True)]
                if found:
                    columns = list(zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * len(found), pa.int64()), pa.array(columns[0], pa.int32()),
                         pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                         pa.array(columns[3], pa.string()), pa.array(columns[4], pa.bool_())],
                        ["segment", "pos", "begin", "end", "item", "near"])

    return lookup


def contamination(index: DataFrame, benchmark: DataFrame, size: int = 13, slack: int = 5, percent: int = 5) -> DataFrame:
    """Look up every run of ``size`` words of the benchmark (``item_id``, ``text``) in the index.

    An item of fewer words is one run; one without words is not looked up.
    Returns per indexed row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    run), ``n_items``, ``items_sha256`` (of the items with runs in it, sorted as
    text and joined by commas), ``contaminated`` (at least ``percent`` of its
    words are hit) and ``near_items``: items all of whose words stand close
    together, in any order, with up to ``slack`` words more. Words are letters,
    digits and all non-ASCII characters, with A-Z lower-cased. Items without an
    id count as hits but are not listed. Null texts have no words.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    length = items.agg(F.coalesce(F.sum(F.octet_length("text") + 64), F.lit(0))).first()[0]
    blocks, hits = int(length) // BLOCK_BYTES + 1, None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().toPandas()
        words = cut_words(pa.array(part["text"], pa.string()), PUNCTUATION)
        runs = [(item, words.hashes[a:b]) for item, a, b in zip(part["item"], words.bounds[:-1], words.bounds[1:], strict=True) if b > a]
        found = index.drop("ids").mapInArrow(_lookup(runs, size, slack), HITS)
        hits = found if hits is None else hits.unionByName(found)
    hits = stored(hits, "hits")
    earlier = Window.partitionBy("segment", "pos").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = hits.where("end > begin").withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy(
        "segment", "pos").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "done"))).alias("n_hit"))
    named = hits.where("item is not null").groupBy("segment", "pos").agg(
        F.sort_array(F.collect_set(F.when(~F.col("near"), F.col("item")))).alias("items"),
        F.sort_array(F.collect_set(F.when(F.col("near"), F.col("item")))).alias("near_items"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "counts")).alias("pos", "row"))
    items, n_hit = F.coalesce("items", F.array().cast("array<string>")), F.coalesce("n_hit", F.lit(0))
    return rows.join(covered, ["segment", "pos"], "left").join(named, ["segment", "pos"], "left").select(
        F.col("row.ids").alias("doc_id"), F.col("row.counts").alias("n_words"), n_hit.cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("row.counts"))).alias("contaminated"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"))
