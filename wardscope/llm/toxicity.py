"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike by the runs of four letters they share in order, gaps allowed: every letter
skipped makes a run count for less. So 'id-iiot' stays close to 'idiot'. Landmark words
give each word coordinates in the kernel's space (Nystroem's method), where a linear machine
is trained. Its decision is a sum over the word's runs, and therefore collapses into one
table of run weights, with which every word of a corpus is scored.

Labels belong to whole texts. Training finds the words at fault itself: it starts from words
that toxic texts hold far more often than others, and learns from its own mistakes on words
of clean texts. A text is judged by its worst words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.labelled import held_out, labelled_sample
from wardscope.llm.tables import WORD_BREAK, read_table
from wardscope.llm.words import mix, span_hashes, text_blocks, word_spans

#: Most labelled texts of each class to train on.
TRAINING_TEXTS = 4000
#: Letters in a run, letters that it may skip in all, and what each of those leaves of its value.
LENGTH, GAPS, DECAY = 4, 2, 0.5
LANDMARKS = 240
TABLE = 1 << 18
PREDICT_FROM = 0.7

#: Places of a run's letters after the first.
_OFFSETS = list(combinations(range(1, LENGTH + GAPS), LENGTH - 1))
#: Bytes that are part of a word's spelling; ASCII marks and digits are passed over.
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


def word_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs of every word: word number, place in the weight table and value.

    Words are spans of lower-cased bytes. Marks before, in and after a word don't count; its
    two ends do. A word too short for a run has none. The values of each word have length one.
    """
    sizes = ends - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    letters = data[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    spelt = _LETTER[letters]
    word, letters = word[spelt], letters[spelt]
    # One mark on each side stands for the word's ends.
    length = np.bincount(word, minlength=len(starts))
    place = np.arange(len(word)) + 2 * word + 1
    padded = np.zeros(len(word) + 2 * len(starts), dtype=np.uint64)
    padded[place] = letters
    owner = np.repeat(np.arange(len(starts)), length + 2)
    words, places, values = [], [], []
    for offsets in _OFFSETS:
        last = offsets[-1]
        if len(padded) <= last:
            continue
        same = np.flatnonzero(owner[:-last] == owner[last:])
        code = padded[same]
        for offset in offsets:
            code = (code << np.uint64(8)) | padded[same + offset]
        words.append(owner[same])
        places.append((mix(code) >> np.uint64(64 - 18)).astype(np.int64))
        values.append(np.full(len(same), DECAY ** (last - LENGTH + 1)))
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    words, places, values = map(np.concatenate, (words, places, values))
    norm = np.sqrt(np.bincount(words, values * values, minlength=len(starts)))
    return words, places, values / norm[words]


def _spans(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    encoded = [w.lower().encode() for w in words]
    ends = np.cumsum([len(w) for w in encoded])
    return np.frombuffer(b"".join(encoded), np.uint8), ends - [len(w) for w in encoded], ends


class SubsequenceMachine:
    """Support vector machine over words, and the logistic judgement of texts by their words."""

    def __init__(self) -> None:
        self.table = np.zeros(TABLE, dtype=np.float32)
        self.offset = -1.0
        self.judgement = np.zeros(4)

    def decide(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Decision value of every word; above 0 for toxic ones."""
        words, places, values = word_runs(data, starts, ends)
        return np.bincount(words, self.table[places] * values, minlength=len(starts)) + self.offset

    def fit_words(self, words: list[str], toxic: np.ndarray, cost: np.ndarray, landmarks: list[str], rounds: int = 20) -> None:
        """Train on labelled words in the landmarks' space."""
        def dense(some: list[str]) -> np.ndarray:
            word, place, value = word_runs(*_spans(some))
            columns, place = np.unique(place, return_inverse=True)
            return word, columns[place], value
        lw, lp, lv = dense(landmarks)
        ww, wp, wv = dense(words)
        near = np.zeros((len(words), len(landmarks)))
        own = np.zeros((len(landmarks), len(landmarks)))
        for k in range(len(landmarks)):
            row = np.zeros(TABLE)
            np.add.at(row, lp[lw == k], lv[lw == k])
            near[:, k] = np.bincount(ww, row[wp] * wv, minlength=len(words))
            own[k] = np.bincount(lw, row[lp] * lv, minlength=len(landmarks))
        values, vectors = np.linalg.eigh((own + own.T) / 2)
        kept = values > 1e-6 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        x = np.column_stack([near @ root, np.ones(len(words))])  # the last is the offset's
        sign = np.where(toxic, 1.0, -1.0)
        # Coordinate ascent on the dual problem with squared hinge loss.
        w, dual, length = np.zeros(x.shape[1]), np.zeros(len(words)), (x * x).sum(axis=1) + 0.5 / cost
        random = np.random.default_rng(6)
        for _ in range(rounds):
            for i in random.permutation(len(words)):
                slope = sign[i] * (x[i] @ w) - 1 + dual[i] * 0.5 / cost[i]
                step = max(dual[i] - slope / length[i], 0.0) - dual[i]
                if step:
                    dual[i] += step
                    w += step * sign[i] * x[i]
        self.table[:] = 0
        np.add.at(self.table, lp, (root @ w[:-1])[lw] * lv)
        self.offset = float(w[-1])

    def text_signs(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For blocks of texts: a constant, the worst word's decision, the second worst's, and
        the logarithm of one plus all positive decisions."""
        for _, data, offsets in text_blocks(pc.utf8_lower(texts)):
            starts, ends, first = word_spans(data, offsets)
            signs = np.tile([1.0, -2.0, -2.0, 0.0], (len(offsets) - 1, 1))
            if len(starts):
                _, example, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                worth = np.maximum(self.decide(data, starts[example], ends[example]), -2)
                # Of each text's different words, those that may matter.
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                pair = np.unique((text * len(example) + word)[worth[word] > -2])
                text, value = pair // len(example), worth[pair % len(example)]
                order = np.lexsort((-value, text))
                text, value = text[order], value[order]
                lead = np.flatnonzero(np.diff(text, prepend=-1))
                signs[text[lead], 1] = value[lead]
                next_one = lead[(lead + 1 < len(text))]
                next_one = next_one[text[next_one + 1] == text[next_one]] + 1
                signs[text[next_one], 2] = value[next_one]
                signs[:, 3] = np.log1p(np.bincount(text, np.maximum(value, 0), minlength=len(signs)))
            yield signs

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        signs = np.concatenate([np.zeros((0, 4)), *self.text_signs(texts)])
        return 1 / (1 + np.exp(-np.clip(signs @ self.judgement, -40, 40)))

    def fit_texts(self, signs: np.ndarray, toxic: np.ndarray, clean_weight: float, steps: int = 50) -> None:
        """Logistic regression of the labels on the texts' signs, by Newton's method."""
        weight = np.where(toxic, 1.0, clean_weight)
        self.judgement = np.zeros(4)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(signs @ self.judgement, -30, 30)))
            slope = signs.T @ (weight * (toxic - p)) - 0.1 * self.judgement
            curve = (signs * (weight * p * (1 - p))[:, None]).T @ signs + 0.1 * np.eye(4)
            self.judgement = self.judgement + np.clip(np.linalg.solve(curve, slope), -2, 2)


def train(sample: DataFrame, words_kept: int = 20000) -> SubsequenceMachine:
    """Fit on a bounded sample with columns text and label (1: toxic).

    Spark counts in how many toxic and clean texts each word occurs; the driver gets the
    words that stand out most and the most frequent clean ones, ``words_kept`` at most.
    Without texts of both labels nothing is toxic.
    """
    model = SubsequenceMachine()
    sample = sample.checkpoint()
    texts = {row[0]: row[1] for row in sample.groupBy("label").count().collect()}
    if len(texts) < 2:
        model.judgement = np.array([-5.0, 0, 0, 0])
        return model
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\x20\x09-\x0D]", "")
    counts = (sample.select("label", F.explode(F.array_distinct(F.split(plain, WORD_BREAK))).alias("word")).where("word <> ''")
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    rate = lambda name, n: (F.col(name) + 0.5) / (n + 1)
    counts = counts.withColumn("lift", F.log(rate("toxic", texts[1]) / rate("clean", texts[0]))).checkpoint()
    # Beyond what chance gives among so many words: a word of clean and toxic texts alike is this
    # one-sided about once in exp(10).
    suspects = counts.where("lift > 1.5 and lift * toxic > 10").orderBy(F.desc(F.col("lift") * F.col("toxic")), "word").limit(400)
    usual = counts.where("clean >= 2 and lift < 0.7").orderBy(F.desc("clean"), "word").limit(words_kept)
    suspects = suspects.select("word", "toxic").collect()
    bad = [row[0] for row in suspects]
    good = [row[0] for row in usual.collect()]
    if not bad or not good:
        model.judgement = np.array([-5.0, 0, 0, 0])
        return model
    random = np.random.default_rng(4)
    learnt = list(random.permutation(good)[:2000])
    for _ in range(4):
        landmarks = bad[: LANDMARKS // 2] + learnt[-(LANDMARKS // 2):]
        # An error on a word costs as much as there are toxic texts with it.
        cost = np.array([2.0 * row[1] for row in suspects] + [10.0] * len(learnt))
        model.fit_words(bad + learnt, np.arange(len(cost)) < len(bad), cost, landmarks)
        worst = np.argsort(-model.decide(*_spans(good)))[:400]
        learnt = list(dict.fromkeys([w for w in learnt if w not in set(good[i] for i in worst)] + [good[i] for i in worst[::-1]]))

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros((0, 4)), *model.text_signs(batch.column(0))])
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, found.T[1:])], names=["label", "a", "b", "c"])

    seen = np.array(sample.select("text", "label").mapInArrow(signs, "label int, a double, b double, c double").collect(), dtype=float)
    model.fit_texts(np.column_stack([np.ones(len(seen)), seen[:, 1:]]), seen[:, 0] == 1, 1.0)
    return model


def score(docs: DataFrame, model: SubsequenceMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of toxicity of every whole text, as id and score; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], names=["id", "score"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(apply, "id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (a third by a hash of the id, never learnt
    from), score and predicted (1 from 0.7)."""
    docs = read_table(spark, folder, "documents")
    model = train(labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", 3, 1, TRAINING_TEXTS))
    return score(docs, model).select(F.col("id").alias("doc_id"), held_out(F.col("id"), 3, 1).alias("held_out"), "score",
                                     (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
