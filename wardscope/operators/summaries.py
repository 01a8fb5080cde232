"""Five-number summaries by group: exact (distributed) and approximate.

Spark's exact ``percentile`` aggregate gathers every distinct value of a group in
one task, so a report with four groups would hold the whole input in four tasks.
:func:`five_number_summary` instead finds the exact order statistics in three
distributed steps:

1. one aggregation per group and measure: count, min, max, and approximate
   quantiles just below and above each target (``percentile_approx``, whose
   memory does not grow with the group);
2. one pass that counts values inside those narrow bands per distinct value;
   everything below a band collapses into one count with its largest value,
   everything above it into one with its smallest;
3. a running count over each band, small by construction, which locates the
   exact ranks ``floor(p * (n - 1))`` and ``ceil(p * (n - 1))``.

With accuracy ``A`` the approximate quantiles are within ``n / A`` ranks of
their targets, and the bands of about ``8 n / A`` rows reach ``3 n / A`` ranks to
either side.  In a small group that is less than one rank, so an exact rank can
be the last one before its band or the first one after it; the two values kept
from there hold exactly those ranks.  All group sizes take the same steps.

The result is interpolated linearly between those two order statistics.  If a
band ever failed to contain its ranks the job stops with an error instead of
returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
STAT_NAMES = ("min", "q1", "median", "q3", "max")
DEFAULT_ACCURACY = 10_000
#: Most groups whose quantile targets (three short rows each) are sent to every task.
BROADCAST_GROUPS = 10_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value that equals itself."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _stack(df: DataFrame, groups: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Long form (groups..., ``_measure``, ``_v``); null values are kept so that
    every group appears in the per-group statistics."""
    return df.select(*groups, *[F.col(v).cast("double").alias(v) for v in values]).unpivot(
        list(groups), list(values), "_measure", "_v")


def _wide(stats_long: DataFrame, groups: Sequence[str], names: Mapping[str, str]) -> list[Column]:
    cols = []
    for measure, suffix in names.items():
        for stat in STAT_NAMES:
            cols.append(F.max(F.when((F.col("_measure") == measure) & (F.col("_stat") == stat),
                                     F.col("_value"))).alias(f"{stat}_{suffix}"))
    return cols


def _finish(groups: Sequence[str], names: Mapping[str, str],
            stats_long: DataFrame) -> DataFrame:
    wide = stats_long.groupBy(*groups).agg(*_wide(stats_long, groups, names))
    return wide.select(*groups, *[f"{s}_{suffix}" for suffix in names.values() for s in STAT_NAMES])


def five_number_summary(df: DataFrame, groups: Sequence[str], names: Mapping[str, str],
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact min, quartiles (linear interpolation) and max of each measure, per group.

    ``names`` maps each input column to the suffix of its output columns:
    ``{"hospital_days": "hospital_visit_length"}`` yields ``min_hospital_visit_length``,
    ``q1_...``, ``median_...``, ``q3_...`` and ``max_...``.  Nulls are ignored; a
    group whose values are all null gets nulls.  Every group present in ``df``
    (null keys included) has one output row.
    """
    # The input is read twice (statistics, then bands): materialize its projection
    # once in the shared checkpoint folder, which also cuts the lineage.
    long = _stack(df, groups, list(names)).checkpoint(eager=True)
    keys = [*groups, "_measure"]
    margin = 3.0 / accuracy
    probes = []
    for p in QUARTILES:
        probes += [max(0.0, p - margin), min(1.0, p + margin)]
    stats = long.groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", probes, accuracy).alias("_approx"))

    # One target per group, measure and quartile, with its exact ranks and band.
    targets = stats.select(*keys, "_n", F.explode(F.array(*[
        F.struct(F.lit(p).alias("_p"), F.col("_approx")[2 * i].alias("_lo_v"),
                 F.col("_approx")[2 * i + 1].alias("_hi_v"))
        for i, p in enumerate(QUARTILES)])).alias("_t")).select(
        *keys, "_n", "_t._p", "_t._lo_v", "_t._hi_v")
    pos = F.col("_p") * (F.col("_n") - 1)
    targets = targets.select(*keys, "_p", F.floor(pos).alias("_lo_rank"),
                             F.ceil(pos).alias("_hi_rank"),
                             (pos - F.floor(pos)).alias("_frac"), "_lo_v", "_hi_v")
    if stats.count() <= BROADCAST_GROUPS:  # then the values need no shuffle to meet their targets
        targets = F.broadcast(targets)

    # One row per distinct value inside each band (side 0), one for all values below it
    # (-1) and one for all above it (1).
    placed = null_safe_join(long.where(F.col("_v").isNotNull()), targets, keys).withColumn(
        "_side", F.when(F.col("_v") < F.col("_lo_v"), -1).when(F.col("_v") > F.col("_hi_v"), 1)
        .otherwise(0))
    tkeys = [*keys, "_p", "_lo_rank", "_hi_rank", "_frac"]
    inside = F.when(F.col("_side") == 0, F.col("_v")).alias("_inside")
    band = placed.groupBy(*tkeys, "_side", inside).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.when(F.col("_side") < 0, F.max("_v")).otherwise(F.min("_v")).alias("_bv"))
    w = (Window.partitionBy(*tkeys).orderBy("_side", "_bv")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = band.withColumn("_upto", F.sum("_cnt").over(w)).withColumn(
        "_before", F.col("_upto") - F.col("_cnt"))

    def pick(rank: str) -> Column:
        hit = (F.when(F.col("_side") < 0, F.col(rank) == F.col("_upto") - 1)
               .when(F.col("_side") > 0, F.col(rank) == F.col("_before"))
               .otherwise((F.col("_before") <= F.col(rank)) & (F.col(rank) < F.col("_upto"))))
        return F.max(F.when(hit, F.col("_bv")))

    picked = ranked.groupBy(*tkeys).agg(
        pick("_lo_rank").alias("_v_lo"), pick("_hi_rank").alias("_v_hi"))
    quartiles = picked.select(
        *keys,
        F.when(F.col("_p") == 0.25, "q1").when(F.col("_p") == 0.5, "median")
        .otherwise("q3").alias("_stat"),
        F.when(F.col("_v_lo").isNull() | F.col("_v_hi").isNull(),
               F.raise_error(F.lit("quantile band missed its rank; raise the accuracy")))
        .otherwise(F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("_frac"))
        .alias("_value"))
    extremes = stats.select(*keys, F.explode(F.array(
        F.struct(F.lit("min").alias("_stat"), F.col("_min").alias("_value")),
        F.struct(F.lit("max").alias("_stat"), F.col("_max").alias("_value")))).alias("_e")
    ).select(*keys, "_e._stat", "_e._value")
    return _finish(groups, names, quartiles.unionByName(extremes))


def approx_five_number_summary(df: DataFrame, groups: Sequence[str], names: Mapping[str, str],
                               accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Like :func:`five_number_summary` with approximate quartiles.

    Min and max are exact.  Each quartile is an observed value whose rank is
    within ``1 / accuracy`` of the group's size from the exact rank; memory per
    group is bounded by the accuracy, not by the group size.  One aggregation.
    """
    long = _stack(df, groups, list(names))
    keys = [*groups, "_measure"]
    stats = long.groupBy(*keys).agg(
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", list(QUARTILES), accuracy).alias("_q"))
    stats_long = stats.select(*keys, F.explode(F.array(
        F.struct(F.lit("min").alias("_stat"), F.col("_min").alias("_value")),
        F.struct(F.lit("q1").alias("_stat"), F.col("_q")[0].alias("_value")),
        F.struct(F.lit("median").alias("_stat"), F.col("_q")[1].alias("_value")),
        F.struct(F.lit("q3").alias("_stat"), F.col("_q")[2].alias("_value")),
        F.struct(F.lit("max").alias("_stat"), F.col("_max").alias("_value")))).alias("_e")
    ).select(*keys, "_e._stat", "_e._value")
    return _finish(groups, names, stats_long)
