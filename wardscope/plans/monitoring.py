"""Spells and alerts in the charted vital signs of every admission."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import micros_between, micros_to_hours
from wardscope.operators.runs import state_runs
from wardscope.sources.tables import ClinicalTables

OXYGEN_SATURATION = 220277


def low_oxygen_episodes(t: ClinicalTables, itemid: int = OXYGEN_SATURATION, threshold: float = 90.0) -> DataFrame:
    """Spells of low oxygen saturation: successive measured times of an admission below ``threshold``.

    Each spell lasts until the admission's next measured time, or has no end when it is the last.
    The lowest of several values at one time counts; values outside (0, 100] are error codes.
    """
    lowest = (t.chartevents.where((F.col("itemid") == itemid) & (F.col("valuenum") > 0) & (F.col("valuenum") <= 100))
              .groupBy("hadm_id", "charttime").agg(F.min("valuenum").alias("value"))
              .withColumn("low", F.col("value") < threshold))
    spells = state_runs(lowest, "hadm_id", "charttime", "low", "value", F.to_date("charttime")).where("low")
    return spells.select("hadm_id", "start_time", "end_time",
                         micros_to_hours(micros_between("start_time", "end_time")).alias("hours"), "n_times", "lowest_value")


#: Early warning points of each vital sign: its items, and the highest value that gives each number of points.
NEWS2_POINTS = {
    "breathing": ((220210,), {8: 3, 11: 1, 20: 0, 24: 2, float("inf"): 3}),
    "oxygen": ((220277,), {91: 3, 93: 2, 95: 1, float("inf"): 0}),
    "systolic": ((220050, 220179), {90: 3, 100: 2, 110: 1, 219: 0, float("inf"): 3}),
    "pulse": ((220045,), {40: 3, 50: 1, 90: 0, 110: 1, 130: 2, float("inf"): 3}),
    "temperature": ((223761,), {95: 3, 96.8: 1, 100.4: 0, 102.2: 1, float("inf"): 2}),
}


def _points(value: str, limits: Mapping[float, int]) -> Column:
    return F.coalesce(*[F.when(F.col(value) <= highest, points) for highest, points in limits.items()])


def early_warning_scores(t: ClinicalTables) -> DataFrame:
    """Early warning score of each admission at every time with a vital sign: hadm_id, charttime, score.

    Each sign gives the points of its latest measurement within 24 hours, the most if several
    share that time. These lie on the same calendar day or the one before, so each day is
    handled with the last measurements of the day before it, and no admission as a whole.
    """
    items = [item for ids, _ in NEWS2_POINTS.values() for item in ids]
    measured = t.chartevents.where(F.col("itemid").isin(items) & (F.col("valuenum") > 0) & (F.col("valuenum") < 9999))
    times = measured.groupBy("hadm_id", "charttime").agg(*[
        F.max(F.when(F.col("itemid").isin(list(ids)), F.struct("charttime", _points("valuenum", limits).alias("points")))).alias(sign)
        for sign, (ids, limits) in NEWS2_POINTS.items()]).withColumn("day", F.to_date("charttime"))
    before = times.groupBy("hadm_id", F.date_add("day", 1).alias("day")).agg(*[F.max(sign).alias(sign) for sign in NEWS2_POINTS])
    so_far = Window.partitionBy("hadm_id", "day").orderBy(F.asc_nulls_first("charttime"))

    def points(sign: str) -> Column:
        latest = F.max(sign).over(so_far)
        in_time = latest["charttime"] >= F.col("charttime") - F.make_dt_interval(hours=F.lit(24))
        return F.when(in_time, latest["points"]).otherwise(0)

    return times.unionByName(before, allowMissingColumns=True).select(
        "hadm_id", "charttime", sum(map(points, NEWS2_POINTS), F.lit(0)).alias("score")).where("charttime IS NOT NULL")


def early_warning_alerts(t: ClinicalTables, min_score: int = 7) -> DataFrame:
    """The times at which an admission's early warning score reaches ``min_score``, having been lower or unknown before."""
    scores = early_warning_scores(t).withColumn("critical", F.col("score") >= min_score).withColumn(
        "point", F.struct("charttime", "score"))
    spells = state_runs(scores, "hadm_id", "charttime", "critical", "point", F.to_date("charttime")).where("critical")
    # The lowest point of a spell is its earliest one.
    return spells.select("hadm_id", F.col("start_time").alias("alert_time"), F.col("lowest_value")["score"].alias("score"))
