"""Who was where and when: occupancy of care units, and contacts between patients in a ward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import MICROS_PER_HOUR, micros_between, micros_to_hours
from wardscope.plans import defaults as D
from wardscope.sources.tables import ClinicalTables

def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def joined_presences(stays: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """``stays`` with overlapping and adjoining ones of the same ``keys`` joined into one.

    At most one row for each start reaches the window, however often a stay is repeated.
    """
    by_start = Window.partitionBy(*keys).orderBy(start)
    ends = stays.groupBy(*keys, start).agg(F.max(end).alias(end))
    reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (ends.withColumn("_new", F.when(F.col(start) <= reached, 0).otherwise(1))
            .withColumn("_stay", F.sum("_new").over(by_start))
            .groupBy(*keys, "_stay").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_stay"))


def _hours_begun(ts: str) -> Column:
    """Full hours of the clock since 1970 that come before a moment."""
    micros, hour = micros_between(_epoch(), ts), F.lit(MICROS_PER_HOUR)
    return ((micros + F.pmod(-micros, hour)) / hour).cast("long")


def unit_occupancy(t: ClinicalTables, exclude_unit: str = D.EXCLUDE_UNIT) -> DataFrame:
    """Patients in each care unit at every full hour at which it has any.

    Patients count as one up when they come and one down when they leave, and a running sum over
    the hours gives the number there. It has a row for each hour with a change at most, so a
    unit's rows are bounded by the calendar and not by the number of patients.
    """
    moves = t.transfers.where((F.col("outtime") > F.col("intime")) & ~F.col("curr_careunit").contains(exclude_unit)).select(
        "curr_careunit", "subject_id", _hours_begun("intime").alias("first"), _hours_begun("outtime").alias("after"))
    present = joined_presences(moves.where("after > first"), ["curr_careunit", "subject_id"], "first", "after")
    changes = present.select("curr_careunit", F.explode(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("change")),
        F.struct(F.col("after").alias("hour"), F.lit(-1).alias("change")))).alias("_c")).select("curr_careunit", "_c.*")
    by_hour = Window.partitionBy("curr_careunit").orderBy("hour")
    levels = (changes.groupBy("curr_careunit", "hour").agg(F.sum("change").alias("change"))
              .select("curr_careunit", "hour", F.sum("change").over(by_hour).alias("n_patients"),
                      F.lead("hour").over(by_hour).alias("next")).where("n_patients > 0"))
    hours = levels.select("curr_careunit", F.explode(F.sequence("hour", F.col("next") - 1)).alias("hour"), "n_patients")
    days = F.floor(F.col("hour") / 24).cast("int")
    return hours.select("curr_careunit", (_epoch() + F.make_dt_interval(days, F.pmod("hour", F.lit(24)).cast("int"))).alias("hour"),
                        "n_patients")


def ward_contacts(t: ClinicalTables) -> DataFrame:
    """Pairs of patients who were in the same ward at the same time, a row from either side.

    first_contact is the earliest moment at which both were there, hours_together all such time.
    Stays are cut at midnight and meet within their ward and day, so a ward's patients are
    never compared across its whole history, and each moment counts once.
    """
    moves = t.transfers.where(F.col("curr_wardid").isNotNull() & (F.col("outtime") > F.col("intime")))
    present = joined_presences(moves.select("curr_wardid", "subject_id", "intime", "outtime"),
                               ["curr_wardid", "subject_id"], "intime", "outtime")
    day = F.col("day").cast("timestamp_ntz")
    pieces = (present.withColumn("day", F.explode(F.sequence(F.to_date("intime"), F.to_date("outtime"))))
              .select("curr_wardid", "subject_id", "day", F.greatest("intime", day).alias("start"),
                      F.least("outtime", day + F.make_dt_interval(F.lit(1))).alias("end")).where("start < end"))
    other = pieces.select("curr_wardid", "day", F.col("subject_id").alias("contact_id"),
                          F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    start, end = F.greatest("start", "other_start"), F.least("end", "other_end")
    met = (pieces.join(other, ["curr_wardid", "day"])
           .where((F.col("subject_id") < F.col("contact_id")) & (start < end))
           .groupBy("subject_id", "contact_id", "curr_wardid").agg(
               F.min(start).alias("first_contact"), F.sum(micros_between(start, end)).alias("micros")))
    sides = F.explode(F.array(F.struct("subject_id", "contact_id"),
                              F.struct(F.col("contact_id").alias("subject_id"), F.col("subject_id").alias("contact_id"))))
    return met.select(sides.alias("_s"), "curr_wardid", "first_contact", "micros").select(
        "_s.*", "curr_wardid", "first_contact", micros_to_hours("micros").alias("hours_together"))
