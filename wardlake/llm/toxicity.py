"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: each sentence has a probability from its words, and
a document is toxic if at least one sentence is (noisy-or), or by a small
chance that no sentence explains, which takes up wrong labels. Fitting that to
document labels tells which sentences are at fault.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.words import _LOWER, PUNCTUATION, Words, cut_words, mix, shingle_sets, slices

SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
#: Bytes of a word's beginning that count as its stem.
STEMS = (4, 5, 6, 7)
SENTENCES = "array<struct<begin: bigint, end: bigint, score: double>>"


@dataclass
class ToxicityModel:
    """Word hashes in ascending order with their weights, the weight of every sentence, and the unexplained chance."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    chance: float


def _features(words: Words) -> np.ndarray:
    """Hashes of every word and of its first letters, which inflected and compound forms share; 0 where it has no more."""
    letters = np.zeros(len(words.starts), dtype=np.uint64)
    found = [words.hashes]
    for k in range(max(STEMS)):
        at = words.starts + k
        there = at < words.ends
        letters |= np.where(there, _LOWER[words.data[np.minimum(at, len(words.data) - 1)]], np.uint8(0)).astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in STEMS:
            found.append(np.where(at + 1 < words.ends, mix(letters + np.uint64(k + 1 << 56)), np.uint64(0)))
    return np.stack(found)


def _softplus(x):
    return np.logaddexp(0, x)


def _found(batch: pa.RecordBatch, vocabulary: np.ndarray):
    """Sentences per text, and the vocabulary words and stems found: their text, sentence and index, each once a sentence."""
    words = cut_words(batch.column("text"), PUNCTUATION)
    ended = np.cumsum(SENTENCE_ENDS[words.data], dtype=np.int64) if len(words.data) else np.zeros(1, np.int64)
    rows = words.rows
    sentence = ended[words.starts] + rows if len(rows) else rows
    new = np.ones(len(rows), dtype=bool)
    new[1:] = sentence[1:] != sentence[:-1]
    count = np.bincount(rows[new], minlength=batch.num_rows)
    triples = [np.zeros((0, 3), np.int64)]
    for keys in _features(words) if len(vocabulary) and len(rows) else ():
        at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[at] == keys)
        triples.append(np.stack([rows[hit], sentence[hit], at[hit]], axis=1))
    triples = np.unique(np.concatenate(triples), axis=0)
    return count, triples, words


def _with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of each text's word triples under three hash functions; near copies mostly share them."""
    for batch in slices(batches, "text"):
        marks = np.array([[mix(runs + np.uint64(k)).min() if len(runs) else 0 for k in (1, 2, 3)]
                          for runs in shingle_sets(cut_words(batch.column("text"), PUNCTUATION), 3)], dtype=np.uint64).view(np.int64)
        for k in (0, 1, 2):
            batch = batch.append_column(f"mark{k}", pa.array(marks[:, k].copy()))
        yield batch


def _word_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of a word or stem and the word before it, with the label of their text."""
    for batch in slices(batches, "text"):
        words = cut_words(batch.column("text"), PUNCTUATION)
        before = np.zeros_like(words.hashes)
        before[1:] = words.hashes[:-1]
        before[words.bounds[:-1][words.counts > 0]] = 0
        label = batch.column("toxic").to_numpy().astype(np.uint64)[words.rows]
        if not len(label):
            continue
        pairs = np.concatenate([np.stack([keys, before, label], axis=1)[keys != 0] for keys in _features(words)])
        pairs = np.unique(pairs, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy().view(np.int64)), pa.array(pairs[:, 1].copy().view(np.int64)),
                                          pa.array(pairs[:, 2].astype(np.int64))], ["word", "before", "toxic"])


def _training_hits(vocabulary: np.ndarray):
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            count, triples, _ = _found(batch, vocabulary)
            each = np.split(triples, np.searchsorted(triples[:, 0], np.arange(1, len(count))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(count), pa.array([x[:, 1] for x in each], pa.list_(pa.int64())),
                 pa.array([x[:, 2] for x in each], pa.list_(pa.int64()))], ["toxic", "sentences", "sentence", "word"])

    return hits


def significantly_toxic(toxic: Column, clean: Column, ratio: float) -> Column:
    """Whether the count in toxic texts exceeds the one in ``ratio`` times fewer clean texts by over 2.5 standard errors."""
    return toxic - clean * ratio > 2.5 * F.sqrt(toxic + clean * ratio * ratio)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_per_label: int = 6000,
                   rounds: int = 400) -> ToxicityModel:
    """Fit the model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    At most ``most_per_label`` documents of each label are used, chosen by a
    hash of their ids. Equal texts and most near copies count once, so that the
    copies of one mislabelled text do not teach its words. The shares of the
    labels are weighted back. Words get a weight if they stand behind
    significantly more different words in toxic texts than three times their
    rate in clean ones allows, so that more labelled texts admit more words.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_label) for label in (0, 1)]
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
                    .select("text", "toxic").mapInArrow(_with_marks, "text string, toxic int, mark0 bigint, mark1 bigint, mark2 bigint"),
                    "labelled")
    for mark in ("mark0", "mark1", "mark2"):
        sample = sample.groupBy(mark).agg(F.min(F.struct(*[c for c in sample.columns if c != mark])).alias("row")).select("row.*")
    sample = stored(sample.select("text", "toxic"), "labelled")
    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -12.0, 0.99 if n.get(1) else 0.01)
    words = (sample.mapInArrow(_word_contexts, "word bigint, before bigint, toxic bigint").distinct()
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
             .where(significantly_toxic(F.col("toxic"), 3 * F.col("clean"), n[1] / n[0])).select("word").toPandas())
    vocabulary = np.sort(words["word"].to_numpy(np.int64).view(np.uint64))
    hits = sample.mapInArrow(_training_hits(vocabulary),
                             "toxic int, sentences bigint, sentence array<bigint>, word array<bigint>").toPandas()
    return _fit(hits, vocabulary, [shares[k] / n[k] for k in (0, 1)], rounds)


def _fit(hits, vocabulary: np.ndarray, importance: list[float], rounds: int) -> ToxicityModel:
    toxic = hits["toxic"].to_numpy(bool)
    weight = np.where(toxic, importance[1], importance[0])
    weight = weight / weight.sum()
    lengths = hits["word"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(hits)), lengths)
    word = np.concatenate([np.asarray(x, dtype=np.int64) for x in hits["word"]])
    sentence = np.concatenate([np.asarray(x, dtype=np.int64) for x in hits["sentence"]])
    _, first, sentence = np.unique(np.stack([rows, sentence]), axis=1, return_index=True, return_inverse=True)
    sentence, owner = sentence.ravel(), rows[first]
    plain = hits["sentences"].to_numpy() - np.bincount(owner, minlength=len(hits))
    values = np.concatenate([np.full(len(vocabulary), 2.0), [-8.0, -3.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, bias, chance = values[:-2], values[-2], values[-1]
        scores = bias + np.bincount(sentence, weights[word], len(owner))
        total = _softplus(chance) + plain * _softplus(bias) + np.bincount(owner, _softplus(scores), len(hits))
        slope = weight * np.where(toxic, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)  # of the loss, by total
        by_sentence = slope[owner] / (1 + np.exp(-scores))
        gradient = np.concatenate([
            np.bincount(word, by_sentence[sentence], len(vocabulary)) + 2e-5 * np.sign(weights),
            [by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-bias)), slope.sum() / (1 + np.exp(-chance))]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        values[:-2] = np.maximum(values[:-2], 0)
        values[-2] = min(values[-2], -7.0)  # many harmless sentences must not add up to a toxic text
    return ToxicityModel(vocabulary, values[:-2], float(values[-2]), float(1 / (1 + np.exp(-values[-1]))))


def _document_scores(batch: pa.RecordBatch, model: ToxicityModel):
    """Score of each text; the sentences with known words, their texts and log-odds; and the words."""
    count, triples, words = _found(batch, model.words)
    pairs, first, inverse = np.unique(triples[:, 1], return_index=True, return_inverse=True)
    owner = triples[first, 0]
    logits = model.bias + np.bincount(inverse, model.weights[triples[:, 2]], len(pairs))
    total = (count - np.bincount(owner, minlength=len(count))) * _softplus(model.bias) + np.bincount(
        owner, _softplus(logits), len(count))
    return 1 - (1 - model.chance) * np.exp(-total), pairs, owner, logits, words


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs`` whose ``text`` scores below 0.5, with all their columns."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_document_scores(batch, model)[0] < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def _scored(model: ToxicityModel):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, pairs, owner, logits, words = _document_scores(batch, model)
            guilty: list[list[dict]] = [[] for _ in range(len(scores))]
            if (logits >= 0).any():
                ended = np.cumsum(SENTENCE_ENDS[words.data], dtype=np.int64)
                for k in np.flatnonzero(logits >= 0):
                    row, number = int(owner[k]), int(pairs[k] - owner[k])
                    text = int(words.text_starts[row])
                    stop = int(words.text_starts[row + 1]) if row + 1 < len(scores) else len(words.data)
                    begin = max(text, int(np.searchsorted(ended, number, "left")) + 1 if number else text)
                    end = min(stop, int(np.searchsorted(ended, number + 1, "left")) + 1)
                    letters = (words.data[text:end] & 0xC0) != 0x80
                    guilty[row].append({"begin": int(letters[:begin - text].sum()), "end": int(letters.sum()),
                                        "score": float(1 / (1 + np.exp(-logits[k])))})
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores),
                 pa.array(guilty, kind)], ["doc_id", "held_out", "score", "sentences"])

    return scored


def score_toxicity(docs: DataFrame, model: ToxicityModel, held_out=None) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``).

    Returns per row ``doc_id``, ``held_out`` (the given boolean column, or
    false), ``score`` from 0 to 1, ``predicted`` (1 from a score of 0.5 on) and
    ``sentences``: begin and end, in characters, and score of each toxic
    sentence. Null and empty texts have no sentences and a small score. Other
    columns are ignored.
    """
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out.alias("held_out"), "text")
            .mapInArrow(_scored(model), f"doc_id bigint, held_out boolean, score double, sentences {SENTENCES}")
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"))
