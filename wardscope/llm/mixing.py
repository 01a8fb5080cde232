"""Mixing sources to target weights by hierarchical budgeting.

Sources are leaves of a tree (domain, then language, then source). A token budget flows
from the root to the leaves in proportion to their weights. A branch that cannot use its
share, even with its texts repeated as often as allowed, leaves the rest to its siblings;
only what a whole family cannot use goes back to the families beside it. Each leaf then
fills its budget from seeded epochs: whole passes over its texts, then the first texts of
one more pass in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table, word_array

LEVELS = ("domain", "lang", "source")
#: How many times one text may be used.
MAX_EPOCHS = 4
#: Most leaves of the tree whose plan (a short row each) is sent to every task.
BROADCAST_LEAVES = 10_000
#: Slices of a leaf's random order. Only the slice in which the budget ends is sorted.
SLICES = 1 << 12

#: Domain of each source of the corpus tables, and target weights. What is not named counts
#: as the domain 'web', and weighs 1.
SOURCE_DOMAINS = {"src0": "crawl", "src1": "reference", "src2": "reference", "src3": "books", "src4": "books"}
WEIGHTS = {"domain": {"crawl": 1.0, "reference": 1.0, "books": 1.0, "web": 3.0},
           "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def _lookup(column: Column, values: Mapping[str, object], default: object) -> Column:
    out = F.lit(default)
    for name, value in values.items():
        out = F.when(column == name, F.lit(value)).otherwise(out)
    return out


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's `budget` among its rows by `weight`, none above its `room`.

    Sorted by room per unit of weight, the rows that fill up come first; the others share
    what those leave in proportion to their weights, at the first open row's level, which is
    the highest.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), *LEVELS[: len(parent) + 1])
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    nodes = nodes.withColumns({"_used": F.coalesce(F.sum("room").over(before), F.lit(0.0)),
                               "_open": F.sum("weight").over(after)})
    level = (F.col("budget") - F.col("_used")) / F.col("_open")
    nodes = nodes.withColumn("_level", level).withColumn("_full", F.col("room") <= F.col("_level") * F.col("weight"))
    rate = F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy(*parent))
    return (nodes.withColumn("budget", F.when(F.col("_full"), F.col("room")).otherwise(rate * F.col("weight")))
            .drop("_used", "_open", "_level", "_full"))


def leaf_budgets(supply: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float | None = None,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Token budget of every leaf.

    ``supply`` has a row per leaf: domain, lang, source and tokens. ``total`` is the number
    of tokens wanted (the whole usable supply if left out); less is given out only if the whole
    tree cannot supply it. A weight of 0 leaves a branch out.
    """
    weight = {name: _lookup(F.col(name), weights.get(name, {}), 1.0) for name in LEVELS}
    leaves = (supply.withColumns({f"_w_{name}": w for name, w in weight.items()})
              .where((F.col("tokens") > 0) & (F.col("_w_domain") > 0) & (F.col("_w_lang") > 0) & (F.col("_w_source") > 0))
              .withColumn("room", F.col("tokens").cast("double") * max_epochs))
    budgets = None
    for depth in range(1, len(LEVELS) + 1):
        keys = list(LEVELS[:depth])
        nodes = leaves.groupBy(*keys).agg(F.sum("room").alias("room"), F.sum("tokens").alias("_tokens"),
                                           F.max(f"_w_{keys[-1]}").alias("weight"))
        if budgets is None:
            wanted = F.sum("_tokens").over(Window.partitionBy()) if total is None else F.lit(total)
            nodes = nodes.withColumn("budget", wanted.cast("double"))
        else:
            nodes = nodes.join(budgets, keys[:-1])
        budgets = _share_out(nodes, keys[:-1]).select(*keys, "budget")
    return budgets.join(leaves.select(*LEVELS, "tokens"), list(LEVELS))


def mix(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], key: str = "doc_id", tokens: str = "n_tokens",
        max_epochs: int = MAX_EPOCHS, total: float | None = None, seed: int = 11) -> DataFrame:
    """How often each text is used so that the mix meets its target weights.

    ``docs`` has the columns of LEVELS, none of them null, a key and a token count. The rows
    come back with `copies` (0: left out). Texts without tokens are left out. A leaf exceeds
    its budget by less than one text; equal keys share one place in the order.
    """
    place = F.xxhash64(F.lit(seed), F.col(key))
    docs = docs.select(key, *LEVELS, tokens).checkpoint()  # thin rows: the texts are read once
    rows = docs.withColumns({"_place": place, "_slice": F.shiftrightunsigned(place, 64 - 12)})
    slices = rows.groupBy(*LEVELS, "_slice").agg(F.sum(tokens).alias("_tokens")).checkpoint()
    supply = slices.groupBy(*LEVELS).agg(F.sum("_tokens").alias("tokens"))
    leaf = leaf_budgets(supply, weights, total, max_epochs).select(
        *LEVELS, F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs)).cast("int").alias("_whole"),
        "budget", "tokens")
    leaf = leaf.withColumn("_rest", F.col("budget") - F.col("_whole") * F.col("tokens"))
    # The slice in which each leaf's last, partial epoch ends, and the tokens before it.
    running = Window.partitionBy(*LEVELS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (slices.withColumn("_before", F.coalesce(F.sum("_tokens").over(running), F.lit(0)))
            .join(leaf, list(LEVELS)).where((F.col("_before") < F.col("_rest") - 0.5))
            .groupBy(*LEVELS).agg(F.max(F.struct("_slice", "_before")).alias("_end")))
    # A row for each leaf of the tree: as many as there are sources and languages.
    plan = leaf.join(ends, list(LEVELS), "left").select(
        *LEVELS, "_whole", "_rest", F.col("_end._slice").alias("_last"), F.col("_end._before").alias("_start")).checkpoint()
    # Few leaves travel to the rows, which then need no shuffle by source.
    sent = F.broadcast if plan.count() <= BROADCAST_LEAVES else lambda leaves: leaves
    rows = rows.join(sent(plan), list(LEVELS), "left")
    at_end = F.col("_slice") == F.col("_last")
    edge = (rows.where(at_end).groupBy(*LEVELS, "_slice", "_place", "_start", "_rest").agg(F.sum(tokens).alias("_n"))
            .withColumn("_upto", F.col("_start") + F.coalesce(F.sum("_n").over(
                Window.partitionBy(*LEVELS).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .where(F.col("_upto") < F.col("_rest") - 0.5)
            .groupBy(*LEVELS).agg(F.max("_place").alias("_cut")))
    rows = rows.join(sent(edge), list(LEVELS), "left")
    more = F.when(F.col("_slice") < F.col("_last"), 1).when(at_end & (F.col("_place") <= F.col("_cut")), 1).otherwise(0)
    copies = F.when(F.coalesce(F.col(tokens), F.lit(0)) > 0, F.coalesce(F.col("_whole"), F.lit(0)) + more).otherwise(0)
    return rows.withColumn("copies", copies.cast("int")).select(*docs.columns, "copies")


def with_leaves(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Thin rows of the documents table for mixing: key, tree levels and word count."""
    source = F.coalesce("source", F.lit("unknown"))
    return docs.select(key, _lookup(source, SOURCE_DOMAINS, "web").alias("domain"),
                       F.coalesce("lang", F.lit("unknown")).alias("lang"), source.alias("source"),
                       F.size(word_array(F.col("text"))).cast("long").alias("n_tokens"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that the corpus, kept at its size in words, meets
    its target weights: doc_id, domain, lang, source, n_tokens and copies (0: left out)."""
    return mix(with_leaves(read_table(spark, folder, "documents")), WEIGHTS)
