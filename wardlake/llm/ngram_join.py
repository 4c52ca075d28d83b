"""Documents that share nearly all of their word n-grams, found with parity sketches.

A document is the set of its distinct word n-grams. Two documents link when
``100 * |A and B| >= percent * |A or B|``; linked documents form groups.

The set is XOR-hashed into a sketch of parity words: every n-gram flips one
word of the sketch, so the number of words in which two sketches differ is at
most the size of the symmetric difference. For a band of set sizes the rule
above allows a difference of at most ``d``, hence linked sets agree in at least
one of ``d + 1`` words (pigeonhole principle). Sets of one band and the next that
share a word of it fall into one cluster. Clusters keep to their band, so that
passages shared by texts of all lengths do not chain them together. Inside
clusters a finer sketch of single bits rules out most pairs. The remaining ones
form much smaller clusters, in which the n-grams themselves decide, so only sets
that very likely link are dealt out whole. No link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.tables import components, stored
from wardlake.llm.words import cut_words, mix, shingle_sets, slices
from wardlake.session import fresh_dir
from wardlake.sources.files import remove_folder

#: Parity words beyond those that differing n-grams can change and those that chance leaves empty.
SPARE = 2
#: Parts in which the words of all sketches are compared, so that only one part at a time is exchanged on disk.
WORD_PARTS = 3
#: N-grams and documents that one comparison task holds of a cluster, at about this number for each side.
BLOCK_NGRAMS, BLOCK_DOCS = 2_000_000, 4_000
#: The same for tasks that compare sketches of bits, in bytes and documents.
BLOCK_BYTES, BLOCK_SKETCHES = 16_000_000, 8_000

SKETCH = ("id bigint, hash bigint, n_shingles bigint, sign_a bigint, sign_b bigint, n_below int, words array<bigint>, "
          "flips binary")
CLUSTERS = "array<struct<cluster: bigint, above: boolean, blocks: int>>"


class Bands:
    """Bands of set sizes: sets that can link lie in one band or in two adjacent ones."""

    def __init__(self, percent: int):
        self.percent, self.edges = percent, [1]

    def band(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(self.edges[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def most_different(self, band: int) -> int:
        """Largest symmetric difference of a linked pair whose smaller set is in the band."""
        self.band(self.edges[-1] if len(self.edges) < band + 2 else 1)
        return (self.edges[band + 1] - 1) * (100 - self.percent) // self.percent

    def spare(self, band: int) -> int:
        """How many words of a sketch may be empty: about twice as many as chance leaves so in the band's sets."""
        words = self.most_different(band) + 1 + SPARE
        return SPARE + math.ceil(2 * words * math.exp(-self.edges[band] / words))


def parity_words(ngrams: np.ndarray, bands: Bands) -> tuple[np.ndarray, int]:
    """Keys of the sketch words of a sorted set, first those in the band below its own, and the number of these."""
    keys, below = [np.zeros(0, dtype=np.uint64)], 0
    own = bands.band(len(ngrams)) if len(ngrams) else -1
    for band in range(max(0, own - 1), own + 1):
        allowed = bands.most_different(band)
        if not allowed:
            continue  # only equal sets link here, and those are one row already
        spare = bands.spare(band)
        parts = allowed + 1 + spare
        part = ((ngrams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        words = np.bitwise_xor.reduceat(ngrams, first)
        where = part[first]
        if parts - len(first) > spare:  # so many empty words that they may be all that two sets share
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), where)
            words, where = np.concatenate([words, 0 * empty]), np.concatenate([where, empty])
        keys.append(mix(mix(words) + where * np.uint64(1 << 20) + np.uint64(band)))
        below += len(words) if band < own else 0
    return np.concatenate(keys), below


def bit_flips(ngrams: np.ndarray) -> bytes:
    """Parity of the n-grams that fall on each bit of a sketch with more than four bits an n-gram, up to 65,536."""
    bits = 1 << min(max((4 * len(ngrams)).bit_length(), 10), 16)
    odd = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(flips: bytes, length: int) -> np.ndarray:
    """The sketch of ``length`` bytes of the same set."""
    return np.bitwise_xor.reduce(np.frombuffer(flips, dtype=np.uint64).reshape(-1, length // 8), axis=0)


class Forest:
    """Groups of the numbers below ``size``, each named by its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def top(self, k: int) -> int:
        while self.root[k] != k:
            self.root[k] = self.root[self.root[k]]
            k = self.root[k]
        return k

    def join(self, k: int, others: np.ndarray) -> None:
        for j in others:
            x, y = self.top(k), self.top(j)
            self.root[max(x, y)] = min(x, y)

    def tops(self) -> list[int]:
        return [self.top(k) for k in range(len(self.root))]


def _sketches(size: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in slices(batches, "text"):
            counts, signs, keys, below, flips = [], [], [], [], []
            for ngrams in shingle_sets(cut_words(batch.column("text")), size):
                counts.append(len(ngrams))
                signs.append((np.bitwise_xor.reduce(ngrams), np.add.reduce(mix(ngrams), dtype=np.uint64)))
                words, n_below = parity_words(ngrams, bands)
                keys.append(words.view(np.int64))
                below.append(n_below)
                flips.append(bit_flips(ngrams))
            a, b = np.array(signs, dtype=np.uint64).view(np.int64).T
            words = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hash"), pa.array(counts, pa.int64()), pa.array(a), pa.array(b),
                 pa.array(below, pa.int32()), words, pa.array(flips, pa.binary())],
                ["id", "hash", "n_shingles", "sign_a", "sign_b", "n_below", "words", "flips"])

    return sketch


def _ngram_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(cut_words(batch.column("text")), size)]
            yield batch.drop_columns(["text"]).append_column("ngrams", pa.array(found, pa.binary()))

    return sets


def _likely(percent: int):
    def likely(table: pa.Table) -> pa.Table:
        """Edges (node, its root) between the sets of two blocks that may link by their sketches of bits."""
        table = table.sort_by("n_shingles")
        sizes, nodes, block = (table.column(c).to_numpy() for c in ("n_shingles", "node", "block"))
        flips = [x.as_py() for x in table.column("flips")]
        length = min(map(len, flips))
        flips = np.stack([folded(x, length) for x in flips])
        across = table.column("low")[0] != table.column("high")[0]
        forest = Forest(len(sizes))
        for k in np.flatnonzero(nodes % 2 == 0):  # larger ones meet each other in their own band
            end = int(np.searchsorted(sizes, sizes[k] * 100 // percent, "right"))
            apart = np.bitwise_count(flips[k + 1:end] ^ flips[k]).sum(axis=1, dtype=np.int64)
            near = apart * (100 + percent) <= (sizes[k + 1:end] + sizes[k]) * (100 - percent)
            if across:
                near &= block[k + 1:end] != block[k]
            forest.join(k, k + 1 + np.flatnonzero(near))
        return pa.table({"a": nodes, "b": nodes[forest.tops()]}).filter(pa.array(np.array(forest.tops()) != np.arange(len(nodes))))

    return likely


def _linked(percent: int):
    def linked(table: pa.Table) -> pa.Table:
        """Rows (set, its root in the forest of links found here, number of documents it links to here)."""
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("ngrams")]
        order = np.argsort([len(s) for s in sets], kind="stable")
        sets = [sets[i] for i in order]
        ids, copies, block = (table.column(c).to_numpy()[order] for c in ("set", "copies", "block"))
        smaller = len(sets) - np.count_nonzero(table.column("above").to_numpy())  # larger ones meet each other in their own band
        across = table.column("low")[0] != table.column("high")[0]
        sizes = np.array([len(s) for s in sets])
        flips = [bit_flips(s) for s in sets]
        flips = np.stack([folded(x, len(flips[0])) for x in flips])
        forest, links = Forest(len(sets)), np.zeros(len(sets), dtype=np.int64)
        for k in range(smaller):
            end = int(np.searchsorted(sizes, sizes[k] * 100 // percent, "right"))
            near = np.arange(k + 1, end)
            if across:
                near = near[block[near] != block[k]]
            if not len(near):
                continue
            apart = np.bitwise_count(flips[near] ^ flips[k]).sum(axis=1, dtype=np.int64)
            near = near[apart * (100 + percent) <= (sizes[near] + sizes[k]) * (100 - percent)]
            for part in np.array_split(near, len(near) * int(sizes[k]) // BLOCK_NGRAMS + 1) if len(near) else []:
                other = np.concatenate([sets[j] for j in part])
                at = np.searchsorted(sets[k], other)
                at[at == sizes[k]] = 0
                starts = np.concatenate([[0], np.cumsum(sizes[part])[:-1]])
                shared = np.add.reduceat((sets[k][at] == other).astype(np.int64), starts)
                good = part[100 * shared >= percent * (sizes[part] + sizes[k] - shared)]
                links[k] += copies[good].sum()
                links[good] += copies[k]
                forest.join(k, good)
        return pa.table({"set": ids, "root": ids[forest.tops()], "links": links})

    return linked


def _sharing(sketches: DataFrame, sets: DataFrame, part: int) -> DataFrame:
    """Edges between sets that share a word of their sketches, among one part of all words.

    A set takes part in its own band as node ``2 * set`` and in the band below as the node after that.
    """
    mine = lambda word: F.pmod(word, F.lit(WORD_PARTS)) == part
    words = sketches.where("size(words) > 0").select(
        "id", "hash", F.filter("words", mine).alias("words"),
        F.size(F.filter(F.slice("words", F.lit(1), F.col("n_below")), mine)).alias("n_below"))
    shared = (words.join(sets.select("set", "id", "hash"), ["id", "hash"])
              .select("set", "n_below", F.posexplode("words").alias("at", "word"))
              .select("word", (2 * F.col("set") + (F.col("at") < F.col("n_below")).cast("int")).alias("node"))
              .withColumn("lead", F.min("node").over(Window.partitionBy("word"))))
    return stored(shared.where("lead < node").select(F.col("node").alias("a"), F.col("lead").alias("b")), "shared-words")


def _dealt(sets: DataFrame, key: str) -> DataFrame:
    """Deal each set to every pair of its cluster's ``blocks`` that its own block is in."""
    return (sets.withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))


def _likely_edges(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges that join the nodes of each cluster which may link by their sketches of bits."""
    nodes = clusters.withColumn("set", F.shiftright("node", 1)).join(sets.select("set", "n_shingles", "flips"), "set")
    extent = nodes.groupBy("component").agg(F.greatest(
        F.ceil(F.sum(F.length("flips")) / BLOCK_BYTES), F.ceil(F.count("*") / BLOCK_SKETCHES)).cast("int").alias("blocks"),
        F.bool_and(F.col("node") % 2 == 1).alias("idle")).where("not idle")
    dealt = nodes.join(extent, "component").transform(_dealt, "node").select(
        "component", "low", "high", "block", "node", "n_shingles", "flips")
    return stored(dealt.groupBy("component", "low", "high").applyInArrow(_likely(percent), "a bigint, b bigint"), "likely-links")


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Group the documents that link, directly or through others.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``n_links`` (rows it links to). Texts are lower-cased (A-Z) and cut at
    white space. A text with fewer than ``size`` words is one n-gram; null and
    empty texts have none and link with nothing. Rows with equal sets link with
    each other. Rows that repeat an id with different texts link each by its own
    text. A row without an id is counted and grouped with nothing. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    spark, sketch_path, set_path = docs.sparkSession, fresh_dir(docs.sparkSession, "sketches"), fresh_dir(docs.sparkSession, "ngram-sets")
    sketches = stored(texts.mapInArrow(_sketches(size, percent), SKETCH), "sketches", sketch_path)
    plain = stored(sketches.select("id", "n_shingles", "sign_a", "sign_b"), "set-signatures")
    alike = sketches.where("n_shingles > 0 and id is not null").groupBy("sign_a", "sign_b", "n_shingles").agg(
        F.min(F.struct("id", "hash")).alias("first"), F.count("*").alias("copies"), F.any_value("flips").alias("flips"))
    alike = stored(alike.select(F.monotonically_increasing_id().alias("set"), "first.id", "first.hash", "copies",
                                "n_shingles", "sign_a", "sign_b", "flips"), "sets")

    clusters = components(reduce(DataFrame.unionByName, [_sharing(sketches, alike, part) for part in range(WORD_PARTS)]))
    remove_folder(spark, sketch_path)  # by far the largest table here
    clusters = components(_likely_edges(clusters, alike, percent))
    members = stored(clusters.select(F.shiftright("node", 1).alias("set"), F.col("component").alias("cluster"),
                                     (F.col("node") % 2 == 1).alias("above"))
                     .join(alike.select("set", "id", "hash", "copies", "n_shingles"), "set"), "members")
    extent = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"),
        F.bool_and("above").alias("idle")).where("not idle")
    members = members.join(extent, "cluster").groupBy("id", "hash", "set", "copies").agg(
        F.collect_list(F.struct("cluster", "above", "blocks")).alias("clusters"))  # two at most
    sets = (texts.join(members.hint("merge"), ["id", "hash"])  # members grow with the corpus
            .dropDuplicates(["id", "hash"]).select("set", "copies", "clusters", "text")
            .mapInArrow(_ngram_sets(size), f"set bigint, copies bigint, clusters {CLUSTERS}, ngrams binary"))
    # Stored here, so that the texts' exchange is gone before the sets are dealt out.
    sets = (stored(sets, "ngram-sets", set_path).select("*", F.inline("clusters"))
            .transform(_dealt, "set").select("cluster", "low", "high", "block", "above", "copies", "set", "ngrams"))
    found = stored(sets.groupBy("cluster", "low", "high").applyInArrow(
        _linked(percent), "set bigint, root bigint, links bigint"), "links")
    remove_folder(spark, set_path)

    groups = components(found.select(F.col("set").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "set")
    groups = stored(alike.select("set", "id").join(groups, "set"), "linked-sets")
    groups = groups.join(groups.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("set", "component_id")
    classes = stored(alike.join(groups, "set", "left")
                     .join(found.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
                     .select("sign_a", "sign_b", F.col("n_shingles").alias("linkable"), F.coalesce("component_id", "id").alias("component_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    plain = plain.withColumn("linkable", F.expr("if(id is null or n_shingles = 0, null, n_shingles)"))
    return plain.join(classes, ["sign_a", "sign_b", "linkable"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
