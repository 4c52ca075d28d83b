"""A hidden Markov language model over word classes, trained and applied with Spark.

The most frequent words are classes of their own; the others share classes by
their last letters. Latent states emit classes, and a class emits its words in
proportion to their counts in the training texts. One more state emits nothing
but the end of a text, and every text begins where it left off, so texts that
lie behind one another in a lane do not influence each other.

Baum-Welch runs over all training texts: each task adds up the expected
transitions and emissions of its texts, and Spark sums them by cell. The scaled
forward recursion gives a text's exact likelihood.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.words import _LOWER, Words, cut_words, slices

#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT = 1 << 16
#: Words that are classes of their own, and classes by word ending.
OWN_CLASSES, ENDINGS = 4096, 2048
END = OWN_CLASSES + ENDINGS
LANES, WINDOW = 512, 256
MERGE_AT = 1 << 21

ENCODED = ("row bigint, id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_count double, "
           "log_class double, classes binary, rare array<bigint>")


def word_keys(words: Words) -> np.ndarray:
    """Hashes whose lowest bits tell the word's ending."""
    ending = np.zeros(len(words.starts), dtype=np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        letters = _LOWER[words.data[np.maximum(at, 0)]].astype(np.uint64)
        ending = ending * np.uint64(257) + np.where(at >= words.starts, letters, np.uint64(0))
    ending = (ending * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - ENDINGS.bit_length() + 1)
    return ((words.hashes & ~np.uint64(ENDINGS - 1)) | ending).view(np.int64)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(where, np.concatenate(counts), len(keys)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = [], []
    for batch in slices(batches, "text"):
        found = np.unique(word_keys(cut_words(batch.column("text"))), return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
        if sum(map(len, keys)) > MERGE_AT:
            merged = _merged(keys, counts)
            if len(merged[0]) > MERGE_AT // 2:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, merged)), ["word", "n"])
                keys, counts = [], []
            else:
                keys, counts = [merged[0]], [merged[1]]
    if keys:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(keys, counts))), ["word", "n"])


@dataclass
class Vocabulary:
    """What tasks need to encode texts: frequent words with their counts and classes, and the mass of each class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    masses: np.ndarray
    end_count: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts: DataFrame, n_texts: int) -> Vocabulary:
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
        words, number = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
        classes = np.where(np.arange(len(words)) < OWN_CLASSES, np.arange(len(words)), OWN_CLASSES + (words & (ENDINGS - 1)))
        masses = np.ones(END + 1)
        by_ending = counts.groupBy((F.col("word").bitwiseAND(ENDINGS - 1)).alias("ending")).agg(
            F.sum(F.col("n") + 1).alias("mass")).toPandas()
        masses[OWN_CLASSES + by_ending["ending"].to_numpy(np.int64)] += by_ending["mass"].to_numpy(np.float64)
        np.subtract.at(masses, OWN_CLASSES + (words[:OWN_CLASSES] & (ENDINGS - 1)), number[:OWN_CLASSES] + 1)
        masses[:min(OWN_CLASSES, len(words))] = number[:OWN_CLASSES] + 1
        masses[END] = n_texts + 1
        order = np.argsort(words)
        return cls(words[order], number[order], classes[order].astype(np.uint16), masses, n_texts,
                   int(total[0]) + n_texts, int(total[1]) + (n_texts > 0))


def _encode(vocabulary: Vocabulary):
    v = vocabulary
    log_mass = np.log10(v.masses)
    log_count = np.log10(v.counts + 1.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            words = cut_words(batch.column("text"))
            keys, rows, n = word_keys(words), words.rows, len(words.counts)
            at = np.minimum(np.searchsorted(v.words, keys), max(len(v.words) - 1, 0))
            known = v.words[at] == keys if len(v.words) else np.zeros(len(keys), dtype=bool)
            classes = (OWN_CLASSES + (keys & (ENDINGS - 1))).astype(np.uint16)
            classes[known] = v.classes[at[known]]
            rare, bounds = keys[~known], words.bounds
            rare_bounds = np.concatenate([[0], np.cumsum(np.bincount(rows[~known], minlength=n))]).astype(np.int32)
            arrays = {
                "row": np.arange(row, row + n), "id": batch.column("id"), "held_out": batch.column("held_out"),
                "n_tokens": words.counts + 1,
                "n_known": np.bincount(rows[known], minlength=n) + (v.end_count > 0),
                "log_count": np.bincount(rows[known], log_count[at[known]], n) + np.log10(v.end_count + 1.0),
                "log_class": np.bincount(rows, log_mass[classes], n) + log_mass[END],
                "classes": pa.array([classes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                "rare": pa.ListArray.from_arrays(rare_bounds, rare),
            }
            row += n
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in arrays.values()], list(arrays))

    return encode


@dataclass
class Hmm:
    """``moves[i, j]``: probability of state j after i; ``emits[i, c]``: of class c in state i. State 0 ends texts."""

    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def start(cls, masses: np.ndarray, states: int, seed: int = 7) -> Hmm:
        rng = np.random.default_rng(seed)
        moves = np.full((states + 1, states + 1), 0.05 / states)
        moves[range(states + 1), range(states + 1)] = 0.95
        moves[0] = [0.01] + [0.99 / states] * states
        emits = masses * np.exp(rng.normal(0, 1, (states + 1, len(masses))))
        emits[1:, END] = emits[0, :END] = 0
        return cls(moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))

    def learned(self, moves: np.ndarray, emits: np.ndarray, masses: np.ndarray, prior: float = 200.0) -> Hmm:
        """The next model from expected counts, with a little of the overall class shares in every state."""
        share = masses[:END] / masses[:END].sum()
        moves = moves + 0.1
        emits = emits.copy()
        emits[:, :END] += prior * share
        emits[1:, END] = emits[0, :END] = 0
        emits[0, END] = 1
        return Hmm(moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))


def _lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Lay texts behind one another in lanes of about equal length; also tell each text's lane and begin."""
    lengths = np.array([len(t) + 1 for t in texts])
    lanes = int(np.clip(lengths.sum() // max(int(lengths.max()), WINDOW), 1, LANES))
    ends, places = [(0, k) for k in range(lanes)], [(0, 0)] * len(texts)
    for k in np.argsort(-lengths, kind="stable"):
        end, lane = ends[0]
        places[k] = (lane, end)
        heapq.heapreplace(ends, (end + int(lengths[k]), lane))
    grid = np.full((lanes, max(ends)[0]), END, dtype=np.uint16)
    for text, (lane, begin) in zip(texts, places, strict=True):
        grid[lane, begin:begin + len(text)] = text
    return grid, places


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.uint16) for x in batch.column("classes")]


def _forward(hmm: Hmm, codes: np.ndarray, state: np.ndarray, keep: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward recursion over a window; returns the last state, all scales and the emissions."""
    emitted = hmm.emits[:, codes]
    scales = np.empty(codes.shape, dtype=np.float32)
    turned = np.ascontiguousarray(hmm.moves.T)
    for t in range(len(codes)):
        state = turned @ state
        state *= emitted[:, t]
        np.sum(state, axis=0, out=scales[t])
        state /= scales[t]
        if keep is not None:
            keep[t + 1] = state
    return state, scales, emitted


def _expect(model: Hmm):
    """Expected transitions and emissions of a task's texts, one row per cell.

    Only the state at each window's begin is kept. Looking back from the lanes'
    end, one window at a time is computed anew, which bounds memory.
    """
    hmm = Hmm(model.moves.astype(np.float32), model.emits.astype(np.float32))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = len(hmm.moves)
        moves, emits = np.zeros((states, states)), np.zeros((states, END + 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = _texts(batch)
            grid, _ = _lanes(texts)
            state = np.zeros((states, len(grid)), dtype=np.float32)
            state[0] = 1
            windows = [np.ascontiguousarray(grid[:, begin:begin + WINDOW].T) for begin in range(0, grid.shape[1], WINDOW)]
            begins = [state]
            for codes in windows[:-1]:
                begins.append(_forward(hmm, codes, begins[-1], None)[0])
            later = np.ones_like(state)
            for codes, state in zip(reversed(windows), reversed(begins), strict=True):
                kept = np.empty((len(codes) + 1, *state.shape), dtype=np.float32)
                kept[0] = state
                _, scales, emitted = _forward(hmm, codes, state, kept)
                pairs = np.zeros((states, states), dtype=np.float32)
                for t in range(len(codes) - 1, -1, -1):
                    seen = later * emitted[:, t]
                    seen /= scales[t]
                    pairs += kept[t] @ seen.T
                    kept[t + 1] *= later
                    later = hmm.moves @ seen
                moves += pairs * hmm.moves
                flat = codes.ravel()
                for s in range(1, states):
                    emits[s] += np.bincount(flat, kept[1:, s].ravel(), END + 1)
            moves[0, 0] -= grid.size - sum(len(t) + 1 for t in texts)  # the lanes' unused ends
        cells = np.concatenate([np.maximum(moves, 0).ravel(), emits.ravel()])
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], ["cell", "expected"])

    return expect


def _likelihoods(model: Hmm):
    hmm = Hmm(model.moves.astype(np.float32), model.emits.astype(np.float32))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = _texts(batch)
            grid, places = _lanes(texts)
            state = np.zeros((len(hmm.moves), len(grid)), dtype=np.float32)
            state[0] = 1
            logs = np.empty(grid.shape, dtype=np.float32)
            for begin in range(0, grid.shape[1], WINDOW):
                codes = np.ascontiguousarray(grid[:, begin:begin + WINDOW].T)
                state, scales, _ = _forward(hmm, codes, state, None)
                logs[:, begin:begin + WINDOW] = np.log10(scales.T)
            sums = [logs[lane, begin:begin + len(text) + 1].sum(dtype=np.float64)
                    for text, (lane, begin) in zip(texts, places, strict=True)]
            yield batch.drop_columns(["classes"]).append_column("log_path", pa.array(sums, pa.float64()))

    return likelihoods


def train_hmm(encoded: DataFrame, masses: np.ndarray, states: int = 8, rounds: int = 5) -> Hmm:
    """Baum-Welch over all rows of ``encoded`` that are not held out."""
    texts = encoded.where("not held_out").select("classes")
    hmm = Hmm.start(masses, states)
    for _ in range(rounds):
        cells = texts.mapInArrow(_expect(hmm), "cell bigint, expected double").groupBy("cell").agg(
            F.sum("expected").alias("expected")).toPandas()
        sums = np.zeros((states + 1) * (states + END + 2))
        sums[cells["cell"].to_numpy(np.int64)] = cells["expected"]
        size = (states + 1) ** 2
        hmm = hmm.learned(sums[:size].reshape(states + 1, -1), sums[size:].reshape(states + 1, -1), masses)
    return hmm


def language_model_scores(docs: DataFrame, held_out, states: int = 8, rounds: int = 5, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Train on the texts for which the boolean column ``held_out`` is false and score all texts.

    Texts are lower-cased (A-Z) and cut at white space, and each has one more
    token, its end; null and empty texts have only that. Returns per row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under
    add-one word counts) and ``score`` (under the hidden Markov model). Repeated
    rows and ids are scored one by one; other columns are ignored. With nothing
    to train on, all words share the unseen word's probability.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_column).alias("text"))
    train = texts.where("not held_out")
    counts = stored(train.select("text").mapInArrow(_count_words, "word bigint, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = Vocabulary.of(counts, train.count())
    encoded = stored(texts.mapInArrow(_encode(vocabulary), ENCODED), "encoded")
    hmm = train_hmm(encoded, vocabulary.masses, states, rounds)

    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    scored = encoded.drop("rare", "held_out").mapInArrow(
        _likelihoods(hmm), "row bigint, id bigint, n_tokens bigint, n_known bigint, log_count double, log_class double, log_path double")
    words = F.col("log_count") + F.coalesce("rare_log", F.lit(0.0))
    unseen = float(np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1))
    return (scored.join(encoded.select("row", "held_out"), "row").join(rare, "row", "left")
            .select(F.col("id").alias("doc_id"), "held_out", "n_tokens",
                    (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
                    (words - F.col("n_tokens") * unseen).alias("base_score"),
                    (words - F.col("log_class") + F.col("log_path")).alias("score")))
