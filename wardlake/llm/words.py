"""Words of whole Arrow batches as numpy arrays.

A batch of texts is cut into words and every word gets a 64-bit hash with a few
array operations per byte, so no Python object is made per word. Two different
words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_BLOCK = 1 << 14
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SALTS = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: list[np.ndarray] = []

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes between words: white space only, or every ASCII byte that is no letter or digit.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (_BASE, _INVERSE):
            steps = np.full(_BLOCK + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


@dataclass
class Words:
    """Words of ``len(counts)`` texts, in order."""

    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def cut_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Lower-case A-Z and cut every text at the ``separators``; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(texts), np.int64), none.astype(np.uint64), none, none,
                     np.zeros(0, np.uint8), np.zeros(len(texts), np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    between = separators[data]
    inside = ~between
    before = edge[:-1].copy()
    before[1:] |= between[:-1]
    after = edge[1:].copy()
    after[:-1] |= between[1:]
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(counts, _hash_words(data, starts, ends), starts, ends, data, offsets[:-1])


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial of each word's salted bytes modulo 2**64, in blocks of bounded size."""
    powers, inverses = _powers()
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + _BLOCK, "right"))
        if last <= first:  # one word longer than a block
            word = _LOWER[data[begin:ends[first]]].tobytes()
            hashes[first] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            first += 1
            continue
        part = data[begin:ends[last - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_SALTS[_LOWER[part]] * powers[:len(part)], out=sums[1:])
        low, high = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = (sums[high] - sums[low]) * inverses[low]
        first = last
    return mix(hashes)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold at most ``most`` bytes, or are a single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(sizes):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(first, last - first)
            first = last


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text.

    A text of fewer words has its whole sequence as its only run; a text
    without words has none.
    """
    hashes, bounds = words.hashes, words.bounds
    if len(hashes) >= size:
        runs = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
        for k in range(size):
            runs = mix(runs + hashes[k:len(runs) + k])
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= size:
            yield np.unique(runs[begin:end - size + 1])
        elif end > begin:
            whole = np.zeros(1, dtype=np.uint64)
            for k in range(begin, end):
                whole = mix(whole + hashes[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
