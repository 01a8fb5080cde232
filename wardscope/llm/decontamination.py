"""Finding benchmark passages in a corpus by latent semantic retrieval.

Texts are cut into passages, weighted by TF-IDF over hashed words, and a randomised singular
value decomposition of the passages gives every word a short latent vector. Windows of all
texts are compared with the benchmark items by cosine in that space. Near ones are then
checked word by word: the longest common subsequence must hold most of the item. Unless a
long run of the item is copied exactly, its last words, which often hold the answer, must be
there too, so a text on the same subject is left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table
from wardscope.llm.words import text_blocks, word_hashes

#: Hashed vocabulary and latent dimensions. The fitted model is one float for each pair.
BUCKETS, DIMENSIONS = 1 << 14, 32
PASSAGE_WORDS = 32
#: Cosine from which a window is checked word by word.
NEAR = 0.35
#: Share of an item's words, and of its answer's, that must occur in order.
SIMILARITY, ANSWER_WORDS = 0.8, 5
#: Share of an item that, copied without a change, needs no answer beside it.
EXACT_RUN = 0.5
#: Pairs of a window and an item whose words are looked up together, which bounds memory.
PAIRS_AT_ONCE = 1 << 14
_SHIFT = np.uint64(64 - 14)


def _lower_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text's index, word hashes and each text's first word."""
    for first, data, offsets in text_blocks(pc.utf8_lower(texts)):
        words, starts = word_hashes(data, offsets)
        yield first, words, starts


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse frequency of every word bucket over all texts (column text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, words, _ in _lower_blocks(batch.column(0)):
                total += np.bincount((words >> _SHIFT).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return np.log((counts.sum() + BUCKETS) / (counts + 1)).astype(np.float32)


def latent_vectors(texts: DataFrame, weights: np.ndarray, seed: int = 3) -> np.ndarray:
    """Latent vector of every word bucket, scaled so that strong dimensions don't drown the others.

    Every task multiplies its passages' Gram matrix with the same random matrix; Spark adds
    these up, and one small decomposition gives singular vectors and values (the one-pass
    Nystroem form of randomised SVD). Only BUCKETS by DIMENSIONS numbers reach the driver.
    """
    probe = np.linalg.qr(np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS)))[0]
    weighted = np.ascontiguousarray((probe * weights[:, None]).astype(np.float32).T)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS, BUCKETS))
        for batch in batches:
            for _, words, starts in _lower_blocks(batch.column(0)):
                if not len(words):
                    continue
                bucket = (words >> _SHIFT).astype(np.int64)
                sizes = np.diff(starts)
                place = np.arange(len(words)) - np.repeat(starts[:-1], sizes)
                begins = place % PASSAGE_WORDS == 0
                at = np.flatnonzero(begins)
                squares = np.add.reduceat(weights[bucket] ** 2, at)
                passage = np.cumsum(begins) - 1
                for k in range(DIMENSIONS):  # one at a time, so that the numbers stay in cache
                    sums = np.add.reduceat(weighted[k][bucket], at) / squares
                    total[k] += np.bincount(bucket, weights=sums[passage], minlength=BUCKETS)
        total *= weights
        used = np.flatnonzero(total.any(axis=0))
        columns = [pa.array(used)] + [pa.array(total[k, used]) for k in range(DIMENSIONS)]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket"] + [f"v{k}" for k in range(DIMENSIONS)])

    names = [f"v{k}" for k in range(DIMENSIONS)]
    sums = (texts.mapInArrow(sketch, "bucket long, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]))
    image = np.zeros((BUCKETS, DIMENSIONS))
    for row in sums.collect():
        image[row[0]] = row[1:]
    shift = 1e-6 * np.linalg.norm(image) + 1e-12
    image += shift * probe
    core = probe.T @ image
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    half = image @ (vectors / np.sqrt(np.maximum(values, shift * 1e-3)))
    left, scale, _ = np.linalg.svd(half, full_matrices=False)
    return (left / (scale + np.median(scale)) * weights[:, None]).astype(np.float32)


def common_subsequence(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``text`` and each beginning of ``item``."""
    best = np.zeros(len(item) + 1, dtype=np.int64)
    for word in text:
        best[1:] = np.maximum(best[1:], np.where(item == word, best[:-1] + 1, 0))
        np.maximum.accumulate(best, out=best)
    return best


def longest_run(text: np.ndarray, item: np.ndarray) -> int:
    """Number of words in the longest run that ``text`` and ``item`` share."""
    run, longest = np.zeros(len(item) + 1, dtype=np.int64), 0
    for word in text:
        run[1:] = np.where(item == word, run[:-1] + 1, 0)
        longest = max(longest, int(run.max()))
    return longest


def _is_leak(words: np.ndarray, item: np.ndarray) -> float:
    """Share of the item's words found in order, or 0 if the text doesn't hold the item."""
    share = common_subsequence(words, item)[-1] / len(item)
    if share < SIMILARITY:
        return 0.0
    answer = item[-ANSWER_WORDS:]
    told = common_subsequence(words, answer)[-1] / len(answer)
    return share if told >= SIMILARITY or longest_run(words, item) >= EXACT_RUN * len(item) else 0.0


class BenchmarkIndex:
    """Benchmark items by length class, with their unit vectors in the latent space."""

    def __init__(self, items: list[tuple[int, str | None]], vectors: np.ndarray, weights: np.ndarray):
        self.by_dimension = np.ascontiguousarray(vectors.T)
        self.classes: list[tuple[int, list[int], np.ndarray]] = []
        self.items: dict[int, np.ndarray] = {}
        sizes: dict[int, list[int]] = {}
        for item, text in items:
            words = [w for _, w, _ in _lower_blocks(pa.array([text], pa.string()))]
            if words and len(words[0]):
                self.items[item] = words[0]
                size = 8
                while size < len(words[0]):
                    size = size * 3 // 2
                sizes.setdefault(size, []).append(item)
        for size, members in sorted(sizes.items()):
            sums = np.stack([vectors[(self.items[i] >> _SHIFT).astype(np.int64)].sum(axis=0) for i in members])
            self.classes.append((size, members, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)))
        # A text with four fifths of an item's words has one of any fifth and one more; the
        # rarest ones tell most, so near windows without any of them need no closer look.
        self.rank = {item: k for k, item in enumerate(self.items)}
        rare = []
        for item, words in self.items.items():
            words = words[np.argsort(-weights[(words >> _SHIFT).astype(np.int64)], kind="stable")]
            rare += [(w, self.rank[item]) for w in set(words[: int((1 - SIMILARITY) * len(words) + 1e-9) + 1].tolist())]
        rare.sort()
        self.rare = np.array([w for w, _ in rare], dtype=np.uint64)
        self.rare_of = np.array([k for _, k in rare], dtype=np.int64)
        # Every item's words by their number in the common vocabulary, one item after the other.
        self.sizes = np.array([len(w) for w in self.items.values()], dtype=np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.vocabulary, self.numbers = np.unique(
            np.concatenate([*self.items.values(), np.zeros(0, np.uint64)]), return_inverse=True)

    def _rare_places(self, words: np.ndarray) -> np.ndarray:
        """Sorted codes (item rank * number of words + place) of all rare words in a block."""
        low = np.searchsorted(self.rare, words)
        at = np.flatnonzero(self.rare[np.minimum(low, len(self.rare) - 1)] == words) if len(self.rare) else low[:0]
        times = np.searchsorted(self.rare, words[at], side="right") - low[at]
        entry = np.repeat(low[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.sort(self.rare_of[entry] * (len(words) + 1) + np.repeat(at, times))

    def _vocabulary_places(self, words: np.ndarray) -> np.ndarray:
        """Sorted codes (vocabulary number * number of words + place) of all item words in a block."""
        if not len(self.vocabulary):
            return np.zeros(0, dtype=np.int64)
        number = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[number] == words)
        return np.sort(number[at] * (len(words) + 1) + at)

    def _enough_words(self, places: np.ndarray, span: int, rank: np.ndarray, low: np.ndarray,
                      high: np.ndarray) -> np.ndarray:
        """Whether the words from ``low`` to ``high`` hold, in any order, enough of the item's words."""
        enough = np.zeros(len(rank), dtype=bool)
        for part in range(0, len(rank), PAIRS_AT_ONCE):
            pairs = slice(part, part + PAIRS_AT_ONCE)
            sizes = self.sizes[rank[pairs]]
            ends = np.cumsum(sizes)
            word = np.arange(ends[-1]) + np.repeat(self.begins[rank[pairs]] - ends + sizes, sizes)
            code = self.numbers[word] * span
            following = np.searchsorted(places, code + np.repeat(low[pairs], sizes))
            following = places[np.minimum(following, len(places) - 1)]
            found = (following >= code + np.repeat(low[pairs], sizes)) & (following < code + np.repeat(high[pairs], sizes))
            enough[pairs] = np.add.reduceat(found, ends - sizes, dtype=np.int64) >= SIMILARITY * sizes
        return enough

    def search(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Text number, item and share of the item for every leak in a block of texts."""
        bucket = (words >> _SHIFT).astype(np.int64)
        running = np.zeros((DIMENSIONS, len(words) + 1), dtype=np.float32)
        for k in range(DIMENSIONS):
            np.cumsum(self.by_dimension[k][bucket], out=running[k, 1:])
        lengths = np.diff(starts)
        found: dict[tuple[int, int], float] = {}
        rare, places = self._rare_places(words), self._vocabulary_places(words)
        marks = np.zeros(len(words) + 1, dtype=np.int64)
        marks[rare % (len(words) + 1) + 1] = 1
        told = np.cumsum(marks)  # places before each one that hold a rare word of any item
        for size, members, targets in self.classes:
            step = size // 3
            windows = np.where(lengths > size, -(-(lengths - size) // step) + 1, np.minimum(lengths, 1))
            text = np.repeat(np.arange(len(lengths)), windows)
            number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
            end = np.minimum(starts[text] + number * step + size, starts[text + 1])
            begin = np.maximum(end - size, starts[text])
            sums = (running[:, end] - running[:, begin]).T
            near = (sums @ targets.T) >= NEAR * np.linalg.norm(sums, axis=1, keepdims=True) + 1e-6
            # The item may reach beyond the window that is nearest to it.
            low = np.maximum(begin - size // 2, starts[text])
            high = np.minimum(end + size // 2, starts[text + 1])
            near &= (told[high] > told[low])[:, None]
            window, k = np.nonzero(near)
            rank = np.array([self.rank[m] for m in members])[k]
            code = rank * (len(words) + 1)
            hit = np.searchsorted(rare, code + low[window]) < np.searchsorted(rare, code + high[window])
            window, k, rank = window[hit], k[hit], rank[hit]
            hit = self._enough_words(places, len(words) + 1, rank, low[window], high[window])
            for window, k in zip(window[hit], k[hit]):
                pair = int(text[window]), members[k]
                if pair not in found:
                    share = _is_leak(words[low[window] : high[window]], self.items[pair[1]])
                    if share:
                        found[pair] = share
        for (text_number, item), share in found.items():
            yield text_number, item, share


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
          item_text: str = "text") -> DataFrame:
    """Texts that hold a benchmark item: id, item and share of its words, a row for each pair.

    ``benchmark`` is a test set, which goes to every task whole. Null and empty texts hold
    nothing, items without words are never found, and repeated rows are reported again.
    """
    texts = docs.select(F.col(text).alias("text"))
    items = [(row[0], row[1]) for row in benchmark.select(item, item_text).collect()]
    weights = word_weights(texts)
    index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, latent_vectors(texts, weights), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, starts in _lower_blocks(batch.column(1)):
                rows = list(index.value.search(words, starts))
                if rows:
                    number, found, share = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([first + n for n in number])), pa.array(found, pa.int64()),
                         pa.array(share, pa.float64())], names=["id", "item", "share"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        search, "id long, item long, share double")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, item_id and the share of its words."""
    found = leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.toDF("doc_id", "item_id", "share")
