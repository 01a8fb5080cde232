"""Runs of successive equal states per key, without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_runs(points: DataFrame, key: str, time: str, state: str, value: str, bucket: Column) -> DataFrame:
    """The longest possible runs of successive points of a key in which ``state`` stays the same.

    ``points`` has one row per key and time, and ``bucket`` must not decrease with time. Returns
    key, state, start_time, end_time (the key's next time after the run; null when there is
    none), n_times and lowest_value, the smallest ``value`` of the run.

    Each bucket finds its own runs. Only its first and last run can go on in another bucket, so
    two rows a bucket at most are put in order over the whole key.
    """
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time)
    changed = ~F.col(state).eqNullSafe(F.lag(state).over(in_bucket))
    parts = (points.withColumn("_bucket", bucket)
             .withColumn("_new", F.when(changed | (F.row_number().over(in_bucket) == 1), 1).otherwise(0))
             .withColumn("_run", F.sum("_new").over(in_bucket))
             .groupBy(key, "_bucket", "_run").agg(
                 F.first(state).alias(state), F.min(time).alias("start_time"),
                 F.count(F.lit(1)).alias("n_times"), F.min(value).alias("lowest_value"))
             .withColumn("end_time", F.lead("start_time").over(Window.partitionBy(key, "_bucket").orderBy("_run"))))
    columns = [key, state, "start_time", "end_time", "n_times", "lowest_value"]
    is_edge = (F.col("_run") == 1) | F.col("end_time").isNull()

    by_time = Window.partitionBy(key).orderBy("start_time")
    before = F.lag(F.struct(state, "end_time")).over(by_time)
    goes_on = before.isNotNull() & before["end_time"].isNull() & before[state].eqNullSafe(F.col(state))
    edges = (parts.where(is_edge)
             .select(*columns[:3], F.coalesce("end_time", F.lead("start_time").over(by_time)).alias("end_time"),
                     *columns[4:], F.when(goes_on, 0).otherwise(1).alias("_new"))
             .withColumn("_run", F.sum("_new").over(by_time)))
    joined = edges.groupBy(key, "_run").agg(
        F.first(state).alias(state), F.max_by("end_time", "start_time").alias("end_time"),
        F.min("start_time").alias("start_time"), F.sum("n_times").alias("n_times"),
        F.min("lowest_value").alias("lowest_value"))
    return parts.where(~is_edge).select(*columns).unionByName(joined.select(*columns))
