"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task.  When one admission holds a
tenth or a third of all charting, that task does that share of the work alone.
:func:`salted_join` finds such hot keys from a per-key count, spreads each hot
key's rows over as many shuffle keys as it needs and copies the matching rows of
the other side to each of them.

With ``M`` shares (by default the session's shuffle partitions, and at least
256), a key is hot when it holds more than ``1 / M`` of the rows, and it gets
``ceil(count * M / total)`` salt buckets, so every bucket holds about one
share.  At most ``M`` keys can be hot, so the hot-key table is provably small and
is broadcast without risk; the other side grows by at most ``2 M`` copies of a
hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARES = 256


def default_shares(df: DataFrame) -> int:
    """The session's shuffle partitions, at least :data:`MIN_SHARES`."""
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    # Some deployments let the platform choose (a non-numeric setting).
    return max(MIN_SHARES, int(parts)) if str(parts).isdigit() else MIN_SHARES


def hot_keys(counts: DataFrame, key: str, count_col: str,
             max_hot_keys: int | None = None) -> DataFrame:
    """Keys whose count exceeds ``1 / max_hot_keys`` of the total, with ``_buckets``.

    ``_buckets`` is the number of salt buckets the key needs so that each holds
    at most about ``total / max_hot_keys`` rows.  At most ``max_hot_keys`` keys
    can pass: if more did, their counts alone would exceed the total.  The total
    is a scalar subquery (a global aggregate computed with map-side partial
    counts).
    """
    shares = max_hot_keys or default_shares(counts)
    total = counts.select(F.sum(count_col)).scalar()
    scaled = F.col(count_col).cast("decimal(38,0)") * F.lit(shares)
    # ceil(x) > 1 exactly when x > 1.  Filtering after the per-key aggregate keeps
    # the total in one place in the plan, so the counts are computed once for it.
    return (counts.select(key, F.ceil(scaled / total).cast("long").alias("_buckets"))
            .dropDuplicates([key])
            .where(F.col("_buckets") > 1))


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                salt_col: str, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, splitting hot keys of ``big``.

    ``hot`` holds the hot keys and their ``_buckets`` (see :func:`hot_keys`).
    Rows of ``big`` with a hot key get a salt from ``salt_col`` (a column that
    identifies the row, so a retried task assigns the same salt); rows of
    ``small`` with a hot key are repeated once per bucket.  ``small`` should hold
    few rows per key.
    """
    flags = F.broadcast(hot.select(key, "_buckets"))
    big_s = (big.join(flags, key, "left")
             .withColumn("_salt", F.when(F.col("_buckets").isNotNull(),
                                         F.pmod(F.xxhash64(salt_col), F.col("_buckets")))
                         .otherwise(F.lit(0).cast("long")))
             .drop("_buckets"))
    small_s = (small.join(flags, key, "left")
               .withColumn("_salt", F.explode(
                   F.when(F.col("_buckets").isNotNull(),
                          F.sequence(F.lit(0).cast("long"), F.col("_buckets") - 1))
                   .otherwise(F.array(F.lit(0).cast("long")))))
               .drop("_buckets"))
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")
