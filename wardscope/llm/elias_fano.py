"""Compact sorted sequences and the n-gram trie built on them.

A level of the trie is one growing sequence: the number of a node's parent times the size of
the vocabulary, plus the node's word. In Elias-Fano form each entry takes its low bits and
about two more. Finding a word below a context means finding one value of the sequence, and
its place is the number of the node, which leads to the next level. All arrays are plain
memory, so a saved trie is mapped from its file and read in place.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np


class SortedSequence:
    """Distinct growing numbers in Elias-Fano form, with vectorised search."""

    def __init__(self, low: np.ndarray, high: np.ndarray, zeros: np.ndarray, shape: np.ndarray):
        self.low, self.high, self.zeros, self.shape = low, high, zeros, shape

    @classmethod
    def of(cls, values: np.ndarray, bound: int) -> SortedSequence:
        """Encode sorted distinct values below ``bound``."""
        n = len(values)
        bits = max(int(bound // max(n, 1)).bit_length() - 1, 0)
        bits = min(-(-bits // 8) * 8, 56)  # whole bytes, stored one column for each
        values = values.astype(np.uint64)
        low = np.stack([(values >> np.uint64(8 * k)).astype(np.uint8) for k in range(bits // 8)]) if bits else np.zeros((0, n), np.uint8)
        bucket = (values >> np.uint64(bits)).astype(np.int64)
        total = n + (int(bound) >> bits) + 2
        marks = np.zeros(-(-total // 64) * 64, dtype=np.uint8)
        marks[bucket + np.arange(n)] = 1
        high = np.packbits(marks, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))]).astype(np.int64)
        longest = int(np.bincount(bucket - bucket[0]).max()) if n else 0
        return cls(low, high, zeros, np.array([n, bits, longest], dtype=np.int64))

    def _upto(self, bucket: np.ndarray) -> np.ndarray:
        """Number of values whose high part is at most ``bucket``."""
        block = np.searchsorted(self.zeros, bucket, side="right") - 1
        left, word, place = bucket - self.zeros[block], ~self.high[block], np.zeros(len(bucket), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= part
            left = left - np.where(beyond, part, 0)
            place += np.where(beyond, width, 0)
            word = np.where(beyond, word >> np.uint64(width), word)
        return block * 64 + place - bucket

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1 where it is missing. Values must be below the bound."""
        n, bits, longest = (int(x) for x in self.shape)
        if not n or not len(values):
            return np.full(len(values), -1, dtype=np.int64)
        bucket = (values.astype(np.uint64) >> np.uint64(bits)).astype(np.int64)
        start, end = np.where(bucket > 0, self._upto(np.maximum(bucket - 1, 0)), 0), self._upto(bucket)
        wanted = values.astype(np.uint64) & np.uint64((1 << bits) - 1)
        stop = end
        for _ in range(longest.bit_length()):
            middle = np.minimum((start + end) // 2, n - 1)
            less = (start < end) & (self._low(middle) < wanted)
            end = np.where(less | (start >= end), end, middle)
            start = np.where(less, middle + 1, start)
        hit = (start < stop) & (self._low(np.minimum(start, n - 1)) == wanted)
        return np.where(hit, start, -1)

    def _low(self, places: np.ndarray) -> np.ndarray:
        out = np.zeros(len(places), dtype=np.uint64)
        for k in range(len(self.low)):
            out |= self.low[k][places].astype(np.uint64) << np.uint64(8 * k)
        return out


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of one byte and the value that each stands for: the mean of its 256th part."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.float32)
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 257)[1:-1]))
    codes = np.searchsorted(edges, values)
    sums, counts = np.bincount(codes, values, 256), np.bincount(codes, minlength=256)
    return codes.astype(np.uint8), (sums / np.maximum(counts, 1)).astype(np.float32)


class NgramTrie:
    """Repeated pairs of words, and the words before them, with quantised logarithms of their counts.

    The first level holds the pairs. The second holds, below each pair, the words that came
    before it: a triple is found by its place relative to its pair. N-grams seen fewer than
    ``least`` times are left out.
    """

    BITS = 32

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.arrays = dict(arrays)
        self.levels = [SortedSequence(*(arrays[f"{part}{k}"] for part in ("low", "high", "zeros", "shape"))) for k in (2, 3)]

    @classmethod
    def of(cls, pairs: np.ndarray, before: np.ndarray, bound: int, least: int = 2) -> NgramTrie:
        """Count occurrences: each has its pair, a number below ``bound``, and the word before it,
        a number below 2 ** BITS, or 0 if there is none."""
        arrays, codes = {}, pairs.astype(np.int64)
        for k in (2, 3):
            seen, counts = np.unique(codes, return_counts=True)
            seen, counts = seen[counts >= least], counts[counts >= least]
            level = SortedSequence.of(seen, bound)
            arrays |= {f"low{k}": level.low, f"high{k}": level.high, f"zeros{k}": level.zeros, f"shape{k}": level.shape}
            arrays[f"count{k}"], arrays[f"value{k}"] = quantise(np.log10(counts))
            if k == 2 and len(seen):
                place = np.minimum(np.searchsorted(seen, codes), len(seen) - 1)
                known = (seen[place] == codes) & (before > 0)
                codes, bound = (place[known] << cls.BITS) + before[known].astype(np.int64), (len(seen) << cls.BITS) + 1
            elif k == 2:
                codes = codes[:0]
        return cls(arrays)

    def save(self, folder: str) -> None:
        """Write one file for each array into an existing folder."""
        for name, values in self.arrays.items():
            np.save(f"{folder}/{name}.npy", values)

    @classmethod
    def open(cls, folder: str) -> NgramTrie:
        """Map a saved trie into memory without reading it."""
        names = [f"{part}{k}" for part in ("low", "high", "zeros", "shape", "count", "value") for k in (2, 3)]
        return cls({name: np.load(f"{folder}/{name}.npy", mmap_mode="r") for name in names})

    def counts(self, pairs: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the counts of pairs and of triples; minus infinity where the trie lacks one."""
        asked, back = np.unique(pairs.astype(np.int64), return_inverse=True)
        pair = self.levels[0].find(asked)[back]
        triple = np.full(len(pairs), -1, dtype=np.int64)
        known = np.flatnonzero((pair >= 0) & (before > 0))
        triple[known] = self.levels[1].find((pair[known] << self.BITS) + before[known].astype(np.int64))
        return self._value(2, pair), self._value(3, triple)

    def _value(self, k: int, places: np.ndarray) -> np.ndarray:
        out = np.full(len(places), -np.inf)
        out[places >= 0] = self.arrays[f"value{k}"][self.arrays[f"count{k}"][places[places >= 0]]]
        return out
