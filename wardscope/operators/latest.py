"""Latest row per key, with nulls counted as latest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, time_col: str, tiebreak: Sequence[str],
                   keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``time_col``.

    A null time counts as the latest (descending order with nulls first), and
    ties go to the greatest ``tiebreak`` values.  Implemented as a ``max`` over a
    struct, which Spark aggregates partially on the map side, so a key holding a
    large share of the rows never lands whole in one task.
    """
    ordering = F.struct(
        F.col(time_col).isNull().alias("_open"), F.col(time_col).alias("_t"),
        *[F.col(c).alias(f"_tb{i}") for i, c in enumerate(tiebreak)],
        *[F.col(c).alias(f"_v_{c}") for c in keep])
    best = df.groupBy(key).agg(F.max(ordering).alias("_best"))
    return best.select(key, *[F.col("_best")[f"_v_{c}"].alias(c) for c in keep])
