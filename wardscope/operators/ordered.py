"""The next row of the same key, in a time order, without a window over the whole key.

A window partitioned by the key alone sorts all of a key's rows in one task, so a
key holding a large share of the rows would be handled by a single task.  Here
rows are first split by key and time bucket: the next row inside a bucket comes
from a window over that bucket only.  The last row of a bucket takes the first
row of the key's next non-empty bucket; those first rows are found by a
partial ``min`` aggregate, and the window that links consecutive buckets holds
one row per non-empty bucket of the key, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: str | Column, hours: int) -> Column:
    """Whole ``hours``-long periods since 1970-01-01, from the wall-clock fields."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    elapsed = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 \
        + F.hour(ts)
    return F.floor(elapsed / F.lit(hours))


def with_next(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
              carry: Sequence[str]) -> DataFrame:
    """``df`` plus ``next_<c>`` for each ``c`` in ``carry``: the values of the
    following row of the same ``key`` in ``order`` (null for the key's last row).

    ``bucket`` must not decrease along ``order`` (for instance a time bucket of
    the first order column) and the order must be total within a key, so the
    following row is well defined.  Order columns sort ascending, nulls first.
    """
    fields = [*order, *[c for c in carry if c not in order]]
    b = df.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    stepped = b.select(
        "*", F.lead(F.lit(True), 1, False).over(in_bucket).alias("_has_next"),
        *[F.lead(c).over(in_bucket).alias(f"next_{c}") for c in carry])

    firsts = b.groupBy(key, "_bucket").agg(
        F.min(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_first"))
    linked = firsts.select(key, "_bucket", F.lead("_first").over(
        Window.partitionBy(key).orderBy("_bucket")).alias("_next_first"))

    # Rows with a follower in their bucket are done; the last row of each bucket
    # (one per key and bucket, so this join is never skewed) takes the first
    # row of the next bucket.
    inside = stepped.where("_has_next").drop("_has_next")
    last = (stepped.where(~F.col("_has_next")).select(*b.columns)
            .join(linked, [key, "_bucket"], "left")
            .select(*b.columns, *[F.col("_next_first")[c].alias(f"next_{c}") for c in carry]))
    return inside.unionByName(last).drop("_bucket")
