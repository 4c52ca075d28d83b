"""Token ids in a compact binary form, ordered by document.

Ids are replaced by their rank among all ids of the corpus, so that frequent
ones are small numbers, and written with as few bytes as they need: one to four.
The lengths lie apart from the bytes, four to a control byte, so a reader looks
them up in a table and gathers all values at once.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.tables import freed_shuffles, stored
from wardlake.llm.words import slices
from wardlake.session import fresh_dir
from wardlake.sources.files import remove_folder

#: Pieces that an encoder remembers and bytes of text that it cuts at once: about 250 MB of a Python worker's memory.
MOST_PIECES, CUT_BYTES = 300_000, 1 << 20
#: Byte lengths of the four values that a control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)

#: How byte-level vocabularies spell bytes: visible Latin-1 characters as themselves, the others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
SPELLING = {b: 0x100 + k for k, b in enumerate(b for b in range(0x100) if b not in VISIBLE)}
SPACE = chr(SPELLING[0x20])
LAST_LATIN = "\u024F"


class Encoder:
    """Ids of whole texts, with the pieces between spaces looked up where they were seen before.

    A byte-level vocabulary never joins letters across the front of a space
    that follows a visible character, so pieces can be encoded one by one.
    Where a space is followed by more white space or by nothing, that does not
    hold, and the text is encoded in one go. Most new pieces are a Latin word
    with or without punctuation behind it. The vocabulary splits them there, so
    the merges are applied to the word alone.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes | None] = {}
        self.words: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype="<u4").tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, pieces: list[str]) -> None:
        """Add the ids of pieces that follow a space to those known."""
        others = []
        for piece in pieces:
            word = piece.rstrip(string.punctuation)
            if not word.isalpha() or max(word) > LAST_LATIN:
                others.append(piece)
                continue
            if word not in self.words:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(SPELLING)
                self.words[word] = array("I", [token.id for token in self.model.tokenize(SPACE + spelled)]).tobytes()
            tail = piece[len(word):]
            if tail not in self.tails:
                self.tails[tail] = self.encode([tail])[0]
            self.known[piece] = self.words[word] + self.tails[tail]
        self.known.update(zip(others, self.encode([" " + piece for piece in others]), strict=True))
        self.known.update({piece: None for piece in others if not piece or piece[0].isspace()})

    def __call__(self, texts: list[str]) -> list[bytes]:
        pieces = [text.split(" ") for text in texts]
        firsts = self.encode([p[0] for p in pieces])
        if len(self.known) > MOST_PIECES:
            for seen in (self.known, self.words, self.tails):
                seen.clear()
            self.tails[""] = b""
        self.learn(list(set().union(*(p[1:] for p in pieces)).difference(self.known)))
        found = []
        for text, first, p in zip(texts, firsts, pieces, strict=True):
            try:
                found.append(first + b"".join(map(self.known.__getitem__, p[1:])))
            except TypeError:
                found.append(self.encode([text])[0])
        return found


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that they share the pieces seen."""
    return Encoder(path)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit numbers."""
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[:len(values)] = extra
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    parts = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), parts[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    parts = np.frombuffer(data, dtype=np.uint8)
    values = parts[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= parts[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _tokenized(path: str, end_id: int):
    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path), np.array([end_id], dtype="<u4").tobytes()
        for batch in slices(batches, "text", CUT_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x + end for x in encode(texts)], pa.binary())], ["id", "ids"])

    return tokenized


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            own = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"))
            if len(own) > len(counts):
                counts, own = own, counts
            counts[:len(own)] += own
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])


def _packed(ranks: np.ndarray):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            values = [ranks[np.frombuffer(x.as_buffer(), dtype="<u4")] for x in batch.column("ids")]
            pairs = [pack(v) for v in values]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, values), pa.int64()), pa.array([p[0] for p in pairs], pa.binary()),
                 pa.array([p[1] for p in pairs], pa.binary())], ["id", "n_tokens", "control", "data"])

    return packed


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Tokenize every text, add the end id, and write folders ``documents`` and ``vocabulary`` under ``path``.

    Documents lie in ascending order of their ids, in files that follow one
    another by ``shard``. A null text has only the end id; documents without an
    id come first. Other columns are not written.
    """
    spark = docs.sparkSession
    raw_path = fresh_dir(spark, "raw-tokens")
    docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _tokenized(tokenizer_file, end_id), "id bigint, ids binary").write.option("compression", "zstd").parquet(raw_path)
    raw = spark.read.schema("id bigint, ids binary").parquet(raw_path)
    order = Window.orderBy(F.desc("n"), "token")
    (raw.mapInArrow(_counted, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
     .withColumn("rank", F.row_number().over(order) - 1).write.parquet(f"{path}/vocabulary"))
    vocabulary = spark.read.parquet(f"{path}/vocabulary").toPandas()
    ranks = np.zeros(int(vocabulary["token"].max()) + 1 if len(vocabulary) else 1, dtype=np.uint32)
    ranks[vocabulary["token"]] = vocabulary["rank"]
    # Packed first, since only the packed ids then cross the network.
    packed_path = fresh_dir(spark, "packed-tokens")
    packed = stored(raw.mapInArrow(_packed(ranks), "id bigint, n_tokens bigint, control binary, data binary"), "packed-tokens", packed_path)
    remove_folder(spark, raw_path)
    with freed_shuffles(spark):
        (packed.repartitionByRange("id").sortWithinPartitions("id")
         .withColumn("shard", F.spark_partition_id()).write.parquet(f"{path}/documents"))
    remove_folder(spark, packed_path)


def _decoded(tokens: np.ndarray, summary: bool):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            ids = [tokens[unpack(c.as_buffer(), d.as_buffer(), n.as_py())].astype("<u4")
                   for c, d, n in zip(*(batch.column(x) for x in ("control", "data", "n_tokens")), strict=True)]
            last = pa.array([zlib.crc32(x) for x in ids], pa.int64()) if summary else pa.array(
                [x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "n_tokens", "shard")] + [last],
                                             ["id", "n_tokens", "shard", "ids"])

    return decoded


def read_tokens(spark: SparkSession, path: str, summary: bool = False) -> DataFrame:
    """Read written documents: ``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids``.

    With ``summary``, the unsigned CRC-32 of the ids as little-endian 32-bit
    numbers, ``ids_crc32``, takes the place of the ids.
    """
    vocabulary = spark.read.parquet(f"{path}/vocabulary").toPandas()
    tokens = np.zeros(max(len(vocabulary), 1), dtype=np.uint32)
    tokens[vocabulary["rank"]] = vocabulary["token"]
    files = spark.read.parquet(f"{path}/documents")
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    rows = files.mapInArrow(_decoded(tokens, summary),
                            f"id bigint, n_tokens bigint, shard int, ids {'bigint' if summary else 'array<int>'}")
    earlier = Window.partitionBy("shard").orderBy("id", "n_tokens", "ids").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(shards, "shard").select(
        F.col("id").alias("doc_id"), (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
        "n_tokens", F.col("ids").alias("ids_crc32" if summary else "ids"))
