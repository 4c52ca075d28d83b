"""Exact duplicates found by fingerprints that combine from the parts of a text.

The fingerprint of a text is a polynomial of its bytes under two primes. Chunks
are hashed on their own and combined by shifting the left part's value by the
right part's length, so texts of any size are hashed piece by piece. Texts with
equal fingerprints are then compared chunk by chunk: per fingerprint and chunk
position, Spark keeps only the smallest and the largest chunk, so that a
million copies of a text cost no more than their own reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.words import slices

PRIMES = (2147483647, 2147483629)
BASES = (1000003, 69069931)
CHUNK = 1 << 16
_POWERS: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int) -> np.ndarray:
    """Powers of the base from high to low, for a whole chunk."""
    if (base, prime) not in _POWERS:
        steps = [1]
        for _ in range(CHUNK - 1):
            steps.append(steps[-1] * base % prime)
        _POWERS[base, prime] = np.array(steps[::-1], dtype=np.uint64)
    return _POWERS[base, prime]


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int, primes: tuple[int, ...] = PRIMES) -> tuple[int, ...]:
    """Fingerprint of two texts behind one another, from their own."""
    return tuple((a * pow(base, right_length, p) + b) % p for a, b, base, p in zip(left, right, BASES, primes, strict=True))


def fingerprint(data: bytes, primes: tuple[int, ...] = PRIMES) -> tuple[int, ...]:
    """Values of the polynomial whose coefficients are the bytes plus one, highest power first."""
    whole = (0,) * len(primes)
    for begin in range(0, len(data), CHUNK):
        part = np.frombuffer(data, dtype=np.uint8, offset=begin, count=min(CHUNK, len(data) - begin)).astype(np.uint64) + np.uint64(1)
        own = tuple(int((part * _powers(base, p)[CHUNK - len(part):]).sum() % np.uint64(p)) for base, p in zip(BASES, primes, strict=True))
        whole = combine(whole, own, len(part), primes) if begin else own
    return whole


def _fingerprints(primes: tuple[int, ...]):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [x.as_buffer() if x.is_valid else b"" for x in batch.column("text").cast(pa.large_binary())]
            marks = [a << 31 | b for a, b in (fingerprint(t, primes) for t in texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(marks, pa.int64()), pa.array(map(len, texts), pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts])], ["id", "mark", "length", "sha256"])

    return fingerprints


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = [(mark, length, begin, text[begin:begin + CHUNK])
                for mark, length, text in zip(*(batch.column(c).to_pylist() for c in ("mark", "length", "text")), strict=True)
                for begin in range(0, length, CHUNK)]
        for at in range(0, len(rows), 4096):
            part = list(zip(*rows[at:at + 4096], strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(part[0], pa.int64()), pa.array(part[1], pa.int64()),
                                              pa.array(part[2], pa.int64()), pa.array(part[3], pa.binary())],
                                             ["mark", "length", "at", "chunk"])


def exact_duplicates(docs: DataFrame, primes: tuple[int, ...] = PRIMES, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Group rows whose texts are identical; of each group the row with the largest id stays.

    Returns per row ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. Rows that repeat an id and its
    text stay or go together; a row without an id stays only if no equal text has
    one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    marks = stored(texts.mapInArrow(_fingerprints(primes), "id bigint, mark bigint, length bigint, sha256 string"), "marks")
    repeated = marks.groupBy("mark", "length").agg(F.count("*").alias("n")).where("n > 1 and length > 0")
    suspects = stored(marks.join(stored(repeated, "repeated"), ["mark", "length"]).select("id", "mark", "length"), "suspects")
    candidates = texts.join(suspects.distinct().hint("merge"), "id")  # suspects grow with the corpus
    differing = stored(
        candidates.select("mark", "length", "text").where("octet_length(text) = length")
        .mapInArrow(_chunks, "mark bigint, length bigint, at bigint, chunk binary")
        .groupBy("mark", "length", "at").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low <> high").select("mark", "length").distinct(), "differing")
    classes = marks.withColumn("variant", F.lit(""))
    if not differing.isEmpty():  # different texts share a fingerprint: tell them apart by their digests
        apart = differing.withColumn("apart", F.lit(True))
        classes = marks.join(apart, ["mark", "length"], "left").withColumn(
            "variant", F.when(F.col("apart"), F.col("sha256")).otherwise("")).drop("apart")
    groups = stored(classes.groupBy("mark", "length", "variant").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return classes.join(groups, ["mark", "length", "variant"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))
