"""Everything that happened to each patient, as one log in order of time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.sources.tables import ClinicalTables


def clinical_events(t: ClinicalTables) -> DataFrame:
    """One row per event of any clinical table, repeated rows and events without a time included.

    A diagnosis has its admission's discharge as its time, as codes are assigned after it.
    """
    coded = t.diagnoses_icd.join(t.admissions.select("hadm_id", "dischtime"), "hadm_id", "left")
    nothing = F.lit(None)

    def events(source: DataFrame, kind: str, key: str, time: str, code: str | Column = nothing, hadm_id: str | Column = "hadm_id",
               number: str | Column = nothing, text: str | Column = nothing) -> DataFrame:
        column = lambda c, dtype: (F.col(c) if isinstance(c, str) else c).cast(dtype)
        return source.select(
            F.lit(kind).alias("event_type"), column(key, "long").alias("source_id"), "subject_id",
            column(hadm_id, "long").alias("hadm_id"), column(time, "timestamp_ntz").alias("event_time"),
            column(code, "string").alias("code"), column(number, "double").alias("value_number"),
            column(text, "string").alias("value_text"))

    return reduce(DataFrame.unionByName, [
        events(t.patients, "birth", "subject_id", "dob", hadm_id=nothing),
        events(t.patients, "death", "subject_id", "dod", hadm_id=nothing),
        events(t.admissions, "admission", "hadm_id", "admittime", "admission_type"),
        events(t.admissions, "discharge", "hadm_id", "dischtime"),
        events(t.icustays, "icu_in", "icustay_id", "intime", "first_careunit"),
        events(t.icustays, "icu_out", "icustay_id", "outtime", "last_careunit"),
        events(t.transfers, "transfer", "row_id", "intime", "curr_careunit"),
        events(t.prescriptions, "drug_start", "row_id", "startdate", "drug"),
        events(t.prescriptions, "drug_end", "row_id", "enddate", "drug"),
        events(t.chartevents, "measurement", "row_id", "charttime", "itemid", number="valuenum", text="value"),
        events(coded, "diagnosis", "row_id", "dischtime", "icd9_code")])


def untimed_events(t: ClinicalTables) -> DataFrame:
    """How many events of each type have no time; types without such events are left out."""
    return clinical_events(t).where("event_time IS NULL").groupBy("event_type").agg(
        F.count_distinct("source_id").alias("n_events"))


def patient_event_log(t: ClinicalTables) -> DataFrame:
    """Events that have a time, each once, with their position in the patient's history from 1.

    Events are ordered by time, type and source row. Each day of a patient is ordered by itself
    and goes on from the number of events before it, so no task sorts a whole history.
    """
    in_day = Window.partitionBy("subject_id", "day").orderBy("event_time", "event_type", "source_id")
    source = F.struct("event_type", "source_id")
    timed = clinical_events(t).where("event_time IS NOT NULL").withColumn("day", F.to_date("event_time"))
    ranked = timed.select("*", F.dense_rank().over(in_day).alias("place"),
                          F.lag(source).over(in_day).eqNullSafe(source).alias("is_copy"))
    earlier = Window.partitionBy("subject_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = ranked.groupBy("subject_id", "day").agg(F.max("place").alias("n")).select(
        "subject_id", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ranked.where("NOT is_copy").join(days, ["subject_id", "day"]).select(
        "event_type", "source_id", "subject_id", "hadm_id", (F.col("before") + F.col("place")).alias("position"),
        "event_time", "code", "value_number", "value_text")
