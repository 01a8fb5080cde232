"""Sharding by weighted rendezvous hashing.

Every shard draws a value for a record's key from a hash of both, scaled by the shard's
weight, and the record goes to the lowest. A shard's draw does not depend on the others, so
a new shard only takes records over, and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 17) -> Column:
    """Shard number (from 0) of a key; a shard's share of the keys follows its weight.

    Keys are hashed as text, so 7 and '7' agree. All null keys go to one shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative, with one above zero")
    text = F.coalesce(key.cast("string"), F.lit(""))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(shard), text), 11) + F.lit(0.5)) / F.lit(2.0**53)
            draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in stored order.

    The rows are checkpointed with their position first, so that a recomputed task cannot
    change the numbers. Counts per shard and stored partition give every partition its first
    number; no task sorts a whole shard, however large it or one of its keys is.
    """
    placed = rows.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(shard, "_part").agg(F.count("*").alias("_n"))
              .select(F.col(shard).alias("_shard"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_at"))
    numbered = placed.withColumn("_rank", within)
    return (numbered.join(starts, (numbered[shard] == starts["_shard"]) & (numbered["_part"] == starts["_of"]))
            .withColumn(slot, F.col("_start") + F.col("_rank") - 1)
            .drop("_at", "_part", "_shard", "_of", "_start", "_rank"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place in it of every document, over 24 equal shards.

    One row per document: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32 (0 for a
    null text), law ('key': id and shard count alone decide), shard, slot (gapless from 0 in
    each shard) and grown_shard, the shard with one more shard. Repeated rows are all kept;
    an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return number_within_shards(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
