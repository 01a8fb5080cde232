"""Token ids against the encoder's own for whole texts, and exact round trips."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardscope.llm import byte_bpe as bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return bpe._vocabulary(Path(RANKS).read_bytes())[0]


def _long_text(seed: int, pieces: list[str], chars: int) -> str:
    rng, text, size = random.Random(seed), [], 0
    while size < chars:
        text.append(rng.choice(pieces))
        size += len(text[-1])
    return "".join(text)


LONG = [
    _long_text(1, ["don't ", "it''s", "  ", "\n\n", "x1y2 ", "!?", "word", " 12"], 150_000),
    _long_text(2, ["漢字", "。", "かな", "、", "՘", "࢏"], 80_000),  # two code points that older Unicode versions lack
    "a" * 100_000 + " end",  # chunks that agree nowhere
    "start" + " " * 70_000 + "end  ",
    _long_text(3, ["'s", "'", "s", " "], 70_000),
    "é" * bpe.CHUNK, "e" * (bpe.CHUNK + 1), ("ab " * bpe.CHUNK)[: 2 * bpe.CHUNK],
]


def test_ids_are_those_of_the_whole_text(spark, encoding):
    texts = ["", None, " ", "Hello  world\n", "<|endoftext|> is text", "\U0001f600 naïve", *LONG]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (4, "again", 1)],
                                 "doc_id long, text string, ids int")
    got = [(r["id"], np.frombuffer(r["ids"], "<u4").tolist(), r["back"].decode()) for r in
           bpe.encoded(docs, RANKS).withColumn("back", bpe.decoded("ids", RANKS)).collect()]
    want = [(r["doc_id"], encoding.encode_ordinary(r["text"] or ""), r["text"] or "") for r in docs.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert bpe.encoded(docs.limit(0), RANKS).count() == 0


def test_long_texts_are_cut_where_chunks_agree(spark):
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(LONG[:3])], "row long, id long, text string")
    pieces = bpe.stitched_pieces(rows).orderBy("row", "piece").collect()
    assert ["".join(p["text"] for p in pieces if p["row"] == i) for i in range(3)] == LONG[:3]
    assert [sum(p["row"] == i for p in pieces) for i in range(3)] == [5, 3, 1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab'sl 1\n! é漢՘", min_size=2, max_size=40))
def test_a_text_can_be_cut_at_every_place(text):
    encoding = bpe._vocabulary(Path(RANKS).read_bytes())[0]
    for place in bpe._places(text, 0):
        assert encoding.encode_ordinary(text[:place]) + encoding.encode_ordinary(text[place:]) == encoding.encode_ordinary(text)


def test_white_space_too_long_for_the_encoders_own_splitting(encoding):
    ranks, short = Path(RANKS).read_bytes(), 600_000
    for text in ("a" + " " * short + "b", " " * short, "x\n" + "\n" * short + "  y"):
        assert bpe._ids(text, ranks) == encoding.encode_to_numpy(text).astype("<u4").tobytes()
    huge = "a" + " " * 3_000_000 + "b"
    by_id = bpe._vocabulary(ranks)[2]
    assert b"".join(by_id[i] for i in np.frombuffer(bpe._ids(huge, ranks), "<u4")) == huge.encode()


def test_documents_get_digests(spark, scratch, encoding):
    spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    ids = encoding.encode_ordinary("some words")
    assert {tuple(r) for r in bpe.tokenised_documents(spark, scratch).collect()} == {
        (1, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(b"some words")), (2, 0, sha(b""), sha(b""))}
