"""Streaming charting: deduplicated vital signs, latest values, and unit time.

Each job reads its table as a stream, keeps its progress and state in a
checkpoint folder and writes to an exactly-once sink, so stopping and restarting
it (even after a crash) neither loses nor repeats rows.  Jobs run with the
``availableNow`` trigger: every call processes what has arrived since the last
one and stops.

Repeated deliveries are removed with streaming deduplication on ``row_id``.
Its state holds one entry per row id seen, spread over the shuffle partitions;
sessions from :func:`wardscope.session.build_session` keep it in the RocksDB state
store, on disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardscope.functions.temporal import micros_between, micros_to_days
from wardscope.plans import defaults as D


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_vital_signs(charting: DataFrame, d_items: DataFrame, out_dir: str,
                       itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Keep ``<out_dir>/rows`` current with labelled vital-sign rows, one per row id.

    ``charting`` is a streaming DataFrame of chartevents.  Late rows (charted long
    before they are stored) are kept: nothing is dropped by event time.  Returns
    the rows stored so far.
    """
    spark = charting.sparkSession
    items = F.broadcast(d_items.where(F.col("itemid").isin(list(itemids)))
                        .select("itemid", "label"))
    rows = (charting.where(F.col("itemid").isin(list(itemids)))
            .select("row_id", "subject_id", "hadm_id", "charttime", "valuenum", "itemid")
            .dropDuplicates(["row_id"])
            .join(items, "itemid")
            .select("row_id", "subject_id", "hadm_id", "charttime", "valuenum", "itemid",
                    "label"))
    sink = f"{out_dir}/rows"
    _run(rows.writeStream.format("parquet").option("path", sink).outputMode("append"),
         f"{out_dir}/checkpoint")
    return spark.read.schema(rows.schema).parquet(sink)


def _versioned_sink(out_dir: str):
    """A ``foreachBatch`` writer storing each micro-batch's updated rows under its id.

    Rewriting a batch after a restart replaces the same folder, so replays are
    harmless; the current value of a key is its row from the highest batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
    return write


def _latest_version(spark: SparkSession, out_dir: str, schema: StructType,
                    keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    try:
        updates = spark.read.parquet(f"{out_dir}/updates")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        # Nothing has arrived yet.
        return spark.createDataFrame([], schema)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def stream_vital_latest(charting: DataFrame, out_dir: str,
                        itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Per (admission, item): latest charted time, its value and distinct measurements.

    The value at the latest time is the greatest one when several rows share
    it.  State per (admission, item) survives restarts in the checkpoint; rows
    arriving late still update their key.  Returns the current values.
    """
    spark = charting.sparkSession
    measured = (charting.where(F.col("itemid").isin(list(itemids))
                               & F.col("valuenum").isNotNull())
                .select("row_id", "hadm_id", "itemid", "charttime", "valuenum")
                .dropDuplicates(["row_id"]))
    latest = measured.groupBy("hadm_id", "itemid").agg(
        F.max(F.struct("charttime", "valuenum")).alias("_last"),
        F.count(F.lit(1)).alias("n_values"))
    out = latest.select("hadm_id", "itemid", F.col("_last.charttime").alias("last_charttime"),
                        F.col("_last.valuenum").alias("last_value"), "n_values")
    _run(out.writeStream.outputMode("update").foreachBatch(_versioned_sink(out_dir)),
         f"{out_dir}/checkpoint")
    return _latest_version(spark, out_dir, out.schema, ["hadm_id", "itemid"],
                           ["last_charttime", "last_value", "n_values"])


def stream_unit_time(moves: DataFrame, out_dir: str,
                     exclude_unit: str = D.EXCLUDE_UNIT) -> DataFrame:
    """Per (admission, care unit): days from distinct ward movements, kept current.

    Equals the batch unit time over distinct rows: a movement delivered twice
    counts once.  Returns the current values.
    """
    spark = moves.sparkSession
    kept = (moves.where(F.col("curr_careunit").isNotNull()
                        & ~F.col("curr_careunit").contains(exclude_unit))
            .select("row_id", "hadm_id", "curr_careunit", "intime", "outtime")
            .dropDuplicates(["row_id"]))
    per_unit = kept.groupBy("hadm_id", "curr_careunit").agg(
        F.sum(micros_between("intime", "outtime")).alias("unit_micros"))
    _run(per_unit.writeStream.outputMode("update").foreachBatch(_versioned_sink(out_dir)),
         f"{out_dir}/checkpoint")
    current = _latest_version(spark, out_dir, per_unit.schema, ["hadm_id", "curr_careunit"],
                              ["unit_micros"])
    return current.select("hadm_id", "curr_careunit",
                          micros_to_days("unit_micros").alias("unit_days"))
