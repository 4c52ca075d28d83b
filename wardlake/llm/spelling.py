"""Spelling variants: words of a corpus that differ in one character from a more frequent word.

A word gets an end mark and is rotated in every way, as in a permuterm index. A
rotation that begins behind a character and leaves that character out is shared
by all words that have another one in its place, and by the word that has none
there. Sorted rotations therefore bring near words together: a group holds at
most one word for each letter of the alphabet and one more. Counts and best
neighbours are taken from whole groups, so no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.words import SPACES, Words, cut_words, slices

#: In UTF-8, letters from U+00C0 to U+00FF are this byte and one more.
LATIN_LEAD = 0xC3
LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), LATIN_LEAD])


def letter_runs(texts: pa.Array) -> Words:
    """The runs of letters (A-Z, a-z and U+00C0 to U+00FF) of every text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    inside = LETTERS[data]
    inside[1:] |= data[:-1] == LATIN_LEAD
    letters = np.where(inside, data, np.uint8(0x20))
    return cut_words(pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(letters.tobytes())]), SPACES)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        runs = letter_runs(batch.column("text"))
        _, first, counts = np.unique(runs.hashes, return_index=True, return_counts=True)
        data = runs.data.tobytes().lower()
        found = [data[a:b] for a, b in zip(runs.starts[first].tolist(), runs.ends[first].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each run of letters, with A-Z in lower case, occurs in all texts: ``word`` and ``n``."""
    return docs.select(F.col(text_column).alias("text")).mapInArrow(_counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with near words, their number ``n_near`` and the most frequent of them, ``best``."""
    at, length = F.col("at"), F.col("length")
    skips = at > length
    place = F.when(skips, at - length - 1).otherwise(at)
    rotated = (words.select("word", "n", F.length("word").alias("length"))
               .select("*", F.explode(F.sequence(F.lit(0), 2 * length)).alias("at"))
               .select("word", "n", skips.alias("skips"), place.alias("place"))
               .select("word", "n", "skips", F.concat(F.expr("substring(word, place + 1 + int(skips))"), F.lit("\0"), F.expr("substring(word, 1, place)")).alias("rotation"),
                       # the first of equal neighbours stands for all of them, since leaving out any gives one word
                       F.expr("skips and (place = 0 or substring(word, place + 1, 1) <> substring(word, place, 1))").alias("first")))
    group = Window.partitionBy("rotation")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole = F.count(F.when(~F.col("skips"), 1)).over(ranked)
    member = F.struct((-F.col("n")).alias("less"), "word")
    grouped = rotated.select(
        "word", F.count("*").over(ranked).alias("size"),
        F.when(F.col("skips"), F.count(F.when(F.col("skips"), 1)).over(ranked) - 1 + F.col("first").cast("int") * whole)
        .otherwise(F.count(F.when(F.col("first"), 1)).over(ranked)).alias("near"),
        F.first(member).over(ranked).alias("top"), F.nth_value(member, 2).over(ranked).alias("second")).where("size > 1")
    return grouped.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` reaches by following ``form``; every round doubles the steps taken."""
    jumps = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not jumps.where("moved").isEmpty():
        onward = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = stored(jumps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
    return jumps.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Find near words and the usual form of every word (``word``, ``n``).

    Two words are near if one inserted, deleted or replaced character (code
    point) turns one into the other. A word's form is its most frequent near
    word, the smallest in code-point order among equally frequent ones, if it
    occurs at least ``ratio`` times as often. Returns ``word``, ``form`` or null,
    ``root`` (the last word that forms lead to, or the word itself), ``n``,
    ``n_near`` and ``form_n``. Rows that repeat a word are added up; null and
    empty words and counts below one are left out. Other columns are ignored.
    """
    words = stored(words.where("word <> '' and n > 0").groupBy("word").agg(F.sum("n").alias("n")), "words")
    found = words.join(_neighbours(words), "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
                                F.when(usual, -F.col("best.less")).alias("form_n")), "variants")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
