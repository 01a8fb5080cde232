"""The n-gram model against a plain back-off count on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardscope.llm import language_model
from wardscope.llm.language_model import LEAST, PRIOR


def plain_scores(texts, learns):
    """log10 probability of each text, from counts in dictionaries."""
    split = [[*(t or "").split(), None] for t in texts]
    singles, pairs, triples = Counter(), Counter(), Counter()
    for words, counts in zip(split, learns):
        if counts:
            singles.update(words)
            pairs.update(zip([None, *words], words))
            triples.update(zip([None, *words], words, words[1:]))
    unit = sum(singles.values()) + len(singles) + 1
    seen = lambda table, gram: table[gram] if table[gram] >= LEAST else 0

    def token(before, context, word):
        p = (singles[word] + 1) / unit
        n = seen(pairs, (context, word))
        p = (n or PRIOR * p) / (singles[context] + PRIOR)
        if before != "":
            n = seen(triples, (before, context, word))
            p = (n or PRIOR * p) / (seen(pairs, (before, context)) + PRIOR)
        return math.log10(p)

    return [sum(map(token, ["", None, *words], [None, *words], words)) for words in split]


def made_up_texts():
    rng = random.Random(3)
    common, rare = [f"w{i}" for i in range(12)], [f"r{i}" for i in range(300)]
    line = "all rights are reserved by the owner"
    texts = [" ".join(rng.choices(common, k=rng.randrange(30)) + rng.choices(rare, k=4)) + " " + line for _ in range(150)]
    return [*texts, *texts[:20], None, "", "unseen words only", "a " * 500]


@pytest.mark.parametrize("common, crowd", [(2.5e-7, 200_000), (0.01, 200_000), (0.002, 60), (2.0, 60)])
def test_scores_match_a_plain_back_off_count(spark, monkeypatch, common, crowd):
    # Whatever is known everywhere, the scores are the same.
    monkeypatch.setattr(language_model, "COMMON", common)
    monkeypatch.setattr(language_model, "CROWD", crowd)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i % 7 != 2) for i, t in enumerate(texts)], "doc_id long, text string, old boolean")
    got = {r.id: r.score for r in language_model.score(docs, F.col("old")).collect()}
    want = plain_scores(texts, [i % 7 != 2 for i in range(len(texts))])
    assert len(got) == len(texts)
    for i, (text, score) in enumerate(zip(texts, want)):
        assert got[i] == pytest.approx(score, abs=0.02 * (len((text or "").split()) + 1)), text


def test_every_repeated_ngram_counts_however_large_the_corpus(spark):
    # A pair seen twice among many other words still makes its text likelier than its words alone.
    filler = [(i, f"x{i} y{i} z{i}", True) for i in range(10, 4000)]
    docs = spark.createDataFrame([(1, "rare pair", True), (2, "rare pair", True), (3, "rare pair", False), (4, "pair rare", False), *filler],
                                 "doc_id long, text string, old boolean")
    got = {r.id: r.score for r in language_model.score(docs, F.col("old")).where("id < 10").collect()}
    assert got[3] > got[4] + 3


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (None, "c"), (5, "a b"), (5, None)], schema)
    rows = sorted((r.id or 0, r.n_tokens, round(r.score, 6)) for r in language_model.score(docs, F.lit(True)).collect())
    assert [r[:2] for r in rows] == [(0, 2), (0, 3), (0, 3), (5, 1), (5, 3)]
    assert rows[1] == rows[2] and rows[1][2] == rows[4][2]
    assert language_model.score(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    untaught = language_model.score(docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in untaught} == {(0, 0, 0.0)}
