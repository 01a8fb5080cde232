"""Merging batches of charting into one stored table keyed by ``row_id``.

Each batch inserts the row ids the table does not hold yet; rows already stored
are left as they are.  The stored row ids are laid beside the batch and the first
row of each id is taken, so running a batch again (after a stop, or by mistake) inserts nothing, and a
record of finished batches lets a rerun skip them without reading the table.

The stored rows are partitioned by block of row ids (``row_block`` is the row
id divided by ``block_size``).  Row ids grow with storage order, so a batch
touches few blocks, and the merge reads only those blocks of the table
instead of every stored row id.  Since row ids are unique in the table, one
block holds at most ``block_size`` rows; each block of a batch is written by one
task, as one file.  The rows of a batch are shuffled once, by block; finding the
unseen ids and writing the files both happen there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = "row_block"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def is_merged(spark: SparkSession, table_dir: str, batch_id: str) -> bool:
    """Whether a batch is recorded as merged into the table at ``table_dir``."""
    record = _read_or_none(spark, f"{table_dir}/batches")
    return record is not None and not record.where(F.col("batch_id") == batch_id).isEmpty()


def merge_batch(spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: str,
                key: str = "row_id", block_size: int = 1 << 22) -> bool:
    """Insert the unseen ``key`` values of ``batch`` into ``<table_dir>/rows``.

    Returns False when the batch was already recorded as merged.  Within the
    batch a repeated key is inserted once.  Stored row ids are first narrowed
    to the blocks of the batch, which lets Spark skip the other partitions.
    """
    if is_merged(spark, table_dir, batch_id):
        return False
    rows_path = f"{table_dir}/rows"
    block = F.floor(F.col(key) / F.lit(block_size))
    rows = batch.withColumn(BLOCK, block).withColumn("_new", F.lit(True))
    stored = _read_or_none(spark, rows_path)
    if stored is not None:
        touched = batch.select(block.alias(BLOCK)).distinct()
        existing = stored.where(F.col(key).isNotNull()).select(BLOCK, key).join(touched, BLOCK, "left_semi")
        rows = rows.unionByName(existing.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    first = F.row_number().over(Window.partitionBy(BLOCK, key).orderBy("_new"))
    fresh = rows.repartition(BLOCK).withColumn("_place", first).where("_place = 1 AND _new").drop("_place", "_new")
    fresh.write.mode("append").partitionBy(BLOCK).parquet(rows_path)
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(
        f"{table_dir}/batches")
    return True


def stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table, with the columns of the batches."""
    return spark.read.parquet(f"{table_dir}/rows").drop(BLOCK)
