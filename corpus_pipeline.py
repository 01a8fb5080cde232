"""Corpus preparation from raw documents to training shards.

Each stage takes the documents that its predecessor kept and returns those it keeps, with
the columns of the documents table and a row number; the last puts their shard in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from wardscope.llm.tables import read_table
from wardscope.session import new_work_dir


#: Number of a row, given by the first stage and written with its output. Ids can be missing or
#: repeated, so the stages decide about rows.
ROW = "_corpus_row"


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text passes the base checks and is probably good by the rules' votes.

    Null and empty texts have no words and go. Further columns of the documents stay as they are.
    Adds the column ROW, by which the later stages tell rows apart.
    """
    whole = docs.select("text", F.struct("*").alias("_row"))  # so that no other column meets the counts' names
    return quality_rules.good_rows(whole, ROW).select("_row.*", ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates; texts without words all stay."""
    return docs.join(near_duplicates.near_duplicates(docs, ROW).where("kept").select(F.col("id").alias(ROW)), ROW, "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out rows that hold a passage of the benchmark."""
    leaked = decontamination.leaks(docs, read_table(spark, sf_dir, "benchmark"), ROW)
    return docs.join(leaked.select(F.col("id").alias(ROW)).distinct(), ROW, "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out rows so that sources meet their target weights; a missing source or language counts as one."""
    copies = mixing.mix(mixing.with_leaves(docs, ROW), mixing.WEIGHTS, ROW).where("copies > 0")
    uses = copies.select(ROW, F.explode(F.sequence(F.lit(1), "copies"))).select(ROW)
    return docs.join(uses, ROW).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training shard of every document as ``shard``, or ``training_shard`` if the documents have a
    column of that name. The rows' numbers end here; documents without an id share one shard."""
    name = "training_shard" if "shard" in docs.columns else "shard"
    return docs.drop(ROW).withColumn(name, sharding.rendezvous_shard(F.col("doc_id"), [1.0] * sharding.SHARDS))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", balance_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read again before the next.

    An empty table gives an empty result with the same columns."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
