"""Byte-level BPE: texts to token ids by a published vocabulary, and back.

A long text is dealt over tasks as overlapping chunks. Each chunk is split into pre-tokens on its own. Only
the first few depend on where it begins, so two neighbours soon agree in their overlap, and there
one takes over from the other. The pieces between these places are encoded on their own and give
the same ids as the whole text would. Short texts are one piece.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table

#: Split pattern that belongs to the vocabularies read here.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points of a chunk before the overlap with the next one, and of the overlap.
CHUNK, OVERLAP = 32_768, 512

_PRE_TOKENS = regex.compile(PATTERN)
#: Pairs of characters that never share a pre-token, whatever stands around them. An apostrophe can
#: start a contraction, and white space depends on what follows it.
_APART = regex.compile(r"\p{L}\P{L}|\p{N}\P{N}|[^\s\p{L}\p{N}'][\s\p{L}\p{N}]")


#: White space of at least this length is one pre-token, and longer than the encoder's own splitting can take.
_LONG_SPACE = regex.compile(r"\s{500000,}+")


@lru_cache(maxsize=4)
def _vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, list[bytes]]:
    """From lines of a base64 token and its rank: an encoder of texts, one of single pre-tokens, and the bytes of every id."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    by_id = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        by_id[rank] = token
    return (*(tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
              for pattern in (PATTERN, r"(?s:.+)")), by_id)


def _ids(text: str, ranks: bytes) -> bytes:
    split, whole, _ = _vocabulary(ranks)
    parts, done = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) > CHUNK + OVERLAP else ():
        last = run.end() - (run.end() < len(text))  # the last space belongs to the text after it
        parts += [split.encode_to_numpy(text[done : run.start()]), whole.encode_to_numpy(text[run.start() : last])]
        done = last
    parts.append(split.encode_to_numpy(text[done:]))
    return b"".join(part.astype("<u4").tobytes() for part in parts)


def _places(chunk: str, start: int) -> list[int]:
    """Pre-token boundaries of a chunk within the overlap that begins at ``start``, counted from there."""
    found = []
    for match in _PRE_TOKENS.finditer(chunk):
        at = match.end()
        if at >= min(start + OVERLAP, len(chunk)):
            break
        # Classes of characters can differ between Unicode versions for those that older ones lack.
        pair = chunk[at - 1 : at + 1]
        if at > start and _APART.fullmatch(pair) and "Cn" not in map(unicodedata.category, pair):
            found.append(at - start)
    return found


def _chunks(texts: pa.Array) -> pa.Array:
    return pa.array([[text[i : i + CHUNK + OVERLAP] for i in range(0, len(text), CHUNK)] for text in texts.to_pylist()],
                    pa.list_(pa.string()))


def _edges(chunks: pa.Array) -> pa.Array:
    chunks = chunks.to_pylist()
    return pa.StructArray.from_arrays([pa.array([_places(c, at) for c in chunks], pa.list_(pa.int32())) for at in (0, CHUNK)],
                                      names=["head", "tail"])


def stitched_pieces(texts: DataFrame) -> DataFrame:
    """Cut long texts (columns row, id and text) into pieces that can be encoded on their own.

    Returns row, id, piece and text. Neighbouring chunks that agree nowhere in their overlap, as within a
    very long word, stay in one piece.
    """
    chunks = (texts.select("row", "id", F.posexplode(F.arrow_udf(_chunks, "array<string>")("text")).alias("number", "chunk"))
              .repartition("row", "number").withColumn("edges", F.arrow_udf(_edges, "head array<int>, tail array<int>")("chunk")))
    in_order = Window.partitionBy("row").orderBy("number")
    met = chunks.withColumn("until", F.array_min(F.array_intersect("edges.tail", F.lead("edges.head").over(in_order))))
    start = F.lag("until").over(in_order)
    is_last = F.lead("number").over(in_order).isNull()
    end = F.when(is_last, F.length("chunk")).otherwise(CHUNK + F.coalesce("until", F.lit(0)))
    parts = met.select("row", "id", "number", "chunk", F.coalesce(start, F.lit(0)).alias("start"), end.alias("end"),
                       F.count(start).over(in_order).alias("piece"))
    return (parts.withColumn("part", F.substring("chunk", F.col("start") + 1, F.col("end") - F.col("start")))
            .groupBy("row", "id", "piece").agg(F.expr("listagg(part) WITHIN GROUP (ORDER BY number)").alias("text")))


def encoded(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: id and ids, a row for each row.

    ``ids`` holds unsigned 32-bit integers, lowest byte first, as ``numpy.frombuffer(ids, "<u4")`` reads
    them. Strings that stand for special tokens elsewhere are ordinary text. Null and empty texts have no ids.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([_ids(t, ranks) for t in texts.to_pylist()], pa.binary())

    ids = F.arrow_udf(encode, "binary")("text").alias("ids")
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK
    pieces = stitched_pieces(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()))
    joined = (pieces.select("row", "id", "piece", ids).groupBy("row", "id")
              .agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids")))
    return rows.where(~is_long).select("id", ids).union(joined.select("id", "ids"))


def decoded(ids: str | Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for: those of the text they were made from."""
    ranks = Path(ranks_file).read_bytes()

    def decode(values: pa.Array) -> pa.Array:
        *_, by_id = _vocabulary(ranks)
        return pa.array([b"".join(map(by_id.__getitem__, np.frombuffer(v, "<u4").tolist())) for v in values.to_pylist()],
                        pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with sha256 digests of its ids and of the bytes decoded from them.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    done = encoded(read_table(spark, folder, "documents"), ranks_file).withColumn("bytes", decoded("ids", ranks_file))
    return done.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
