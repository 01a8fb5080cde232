"""Conditional means per key with a labelled overall row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def means_with_total(df: DataFrame, key: str, micros: str, groups: Mapping[str, Column],
                     total_label: str, scale: float) -> DataFrame:
    """Per ``key`` and overall, the mean of ``micros / scale`` for each row group.

    ``groups`` maps an output column to a row condition (``F.lit(True)`` for all
    rows).  Each mean covers the rows meeting the condition with a non-null
    value, and is null when there are none.  Sums are exact integers
    (``decimal(38,0)``) turned into a double once, so results do not depend on
    row order.  The overall row is computed from the per-key sums and counts, so
    the input is aggregated once, and it exists even when ``df`` is empty.
    """
    value = F.col(micros).cast("decimal(38,0)")
    aggs = []
    for name, cond in groups.items():
        aggs += [F.sum(F.when(cond, value)).alias(f"_s_{name}"),
                 F.count(F.when(cond, value)).alias(f"_c_{name}")]
    per_key = df.groupBy(key).agg(*aggs)
    total = per_key.agg(*[F.sum(f"_s_{n}").alias(f"_s_{n}") for n in groups],
                        *[F.sum(f"_c_{n}").alias(f"_c_{n}") for n in groups]
                        ).select(F.lit(total_label).alias(key), *[
                            c for n in groups for c in (f"_s_{n}", f"_c_{n}")])

    def mean(n: str) -> Column:
        s, c = F.col(f"_s_{n}"), F.col(f"_c_{n}")
        return F.when(c > 0, s.cast("double") / c / F.lit(scale)).alias(n)

    both = per_key.select(key, *[c for n in groups for c in (f"_s_{n}", f"_c_{n}")]) \
        .unionByName(total)
    return both.select(key, *[mean(n) for n in groups])
