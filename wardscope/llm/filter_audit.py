"""How text filters act together: what each removes, in every order in which they can be applied.

The texts are read once. A transducer goes over their bytes and marks words, capitals, code points and
symbols; everything else is worked out from how many texts fail each combination of filters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table
from wardscope.llm.words import text_blocks

#: What a byte of UTF-8 says by itself.
INSIDE, CAPITAL, CONTINUES, SYMBOL = 1, 2, 4, 8
_CLASSES = np.array([
    INSIDE * (chr(b) not in " \t\n\v\f\r") | CAPITAL * (chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    | CONTINUES * (0x80 <= b < 0xC0) | SYMBOL * (chr(b) in "#$%&*|") for b in range(256)], dtype=np.uint8)

COUNTS = ("words", "distinct_words", "capitals", "chars", "symbols")

#: The filters by letter: when a text fails. The last filter rejects copies of a text with a smaller id.
FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda c: c["words"] < 200,
    "B": lambda c: 100 * c["distinct_words"] < 50 * c["words"],
    "C": lambda c: 100 * c["capitals"] > 2 * c["chars"],
    "D": lambda c: c["symbols"] > 0,
}
COPIES = "E"


def count_texts(texts: pa.Array) -> pa.Array:
    """The COUNTS of every text, in one pass over the bytes of many texts at once.

    The transducer has two states, between words and inside one, and the class of a byte alone
    decides the state after it. So all steps are looked up together, and a word begins or ends where
    the state changes or a text does. Its bytes go into the text's hash table of words, which
    compares them with equally hashed ones.
    """
    columns: list[list[np.ndarray]] = [[] for _ in COUNTS]
    for _, data, offsets in text_blocks(texts):
        classes = _CLASSES[data]
        state = np.zeros(len(data) + 1, dtype=bool)  # before each byte, and at the end
        np.not_equal(classes & INSIDE, 0, out=state[1:])
        fresh = np.zeros(len(data) + 1, dtype=bool)
        fresh[offsets] = True
        after = np.append(state[1:], False)
        begins = np.flatnonzero(after & (~state | fresh))
        ends = np.flatnonzero(state & (~after | fresh))
        first = np.searchsorted(begins, offsets)
        stored = data.tobytes()
        spans = list(zip(begins.tolist(), ends.tolist()))
        distinct = [len({stored[a:b] for a, b in spans[i:j]}) for i, j in zip(first[:-1].tolist(), first[1:].tolist())]

        def marked(kind: int) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(classes & kind), offsets))

        found = (np.diff(first), np.array(distinct), marked(CAPITAL), np.diff(offsets) - marked(CONTINUES), marked(SYMBOL))
        for column, values in zip(columns, found):
            column.append(values.astype(np.int64))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in columns], names=list(COUNTS))


def failures(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """How many texts of each part fail each combination of the filters.

    Columns: part, fails (a bit for each filter, the first lowest), n, good and toxic (how many of them
    are labelled so). Null texts count as empty and null parts as ''. Copies are counted by
    their digest before they meet, so a text with very many copies is no burden; of copies with the same id,
    or of those without one, a single row stands for the original.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    counted = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                          F.sha2(value.cast("binary"), 256).alias("digest"),
                          F.arrow_udf(count_texts, ", ".join(f"{c} long" for c in COUNTS))(value).alias("counts"))
    fails = sum((F.when(rule(F.col("counts")), 1 << bit).otherwise(0) for bit, rule in enumerate(FILTERS.values())), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = counted.select("id", "part", "digest", fails.alias("fails")).join(marks, "id", "left").fillna(0, ["good", "toxic"])
    copies = rows.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    # One row for each part and label at most that has the text.
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("id"), "part", "good", "toxic")
    original = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    split = copies.withColumn("original", original).select("part", "good", "toxic", F.explode(F.array(
        F.struct("fails", F.col("original").cast("long").alias("n")),
        F.struct((F.col("fails") + (1 << len(FILTERS))).alias("fails"), (F.col("n") - F.col("original")).alias("n")))).alias("cell"))
    n = F.col("cell.n")
    return split.groupBy("part", F.col("cell.fails").alias("fails")).agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic"))


def interactions(failed: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every order of the filters, step by step, from the result of :func:`failures`.

    For each part, order and step: texts kept after the step, removed by it, redundant (removed
    earlier though its filter fails them too), failed by its filter only, good and toxic ones removed,
    and the filter's Shapley value: what it removes at its steps, added up over all orders.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    # At most one cell for each combination of filters.
    parts = failed.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(filters)])
    steps = parts.select("part", "cells", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))

    def bits_of(names: Column) -> Column:
        return sum((F.when(F.contains(names, F.lit(name)), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))

    steps = steps.withColumn("own", bits_of(F.substring("filter_order", F.col("step"), F.lit(1)))).withColumn(
        "earlier", bits_of(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    own, earlier = F.col("own"), F.col("earlier")

    def total(condition: Callable[[Column], Column], value: Callable[[Column], Column] = lambda c: c["n"]) -> Column:
        return F.aggregate(F.filter("cells", lambda c: condition(c["fails"])), F.lit(0).cast("long"),
                           lambda sofar, c: sofar + value(c).cast("long"))

    def removed(fails: Column) -> Column:
        return (fails.bitwiseAND(own) > 0) & (fails.bitwiseAND(earlier) == 0)

    return steps.select(
        "part", "filter_order", "step", total(lambda f: f.bitwiseAND(own + earlier) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda f: (f.bitwiseAND(own) > 0) & (f.bitwiseAND(earlier) > 0)).alias("redundant"),
        total(lambda f: f == own).alias("unique_fails"),
        total(removed, lambda c: c["good"]).alias("good_lost"), total(removed, lambda c: c["toxic"]).alias("toxic_lost"),
        # A text that fails k filters is removed by each of them in one of k orders.
        total(lambda f: f.bitwiseAND(own) > 0, lambda c: c["n"] * factorial(len(filters)) / F.bit_count(c["fails"])).alias("shapley"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of all filters for each source of the documents."""
    failed = failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return interactions(failed, [*FILTERS, COPIES])
