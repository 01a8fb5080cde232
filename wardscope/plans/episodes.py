"""Per-admission facts for every admission: ages, durations, ICU time sources and
the ward, drug and diagnosis lists as report text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import age_by_days, calendar_age, micros_between
from wardscope.functions.temporal import micros_to_days, micros_to_hours
from wardscope.operators.ordered import hour_bucket, with_next
from wardscope.plans import defaults as D
from wardscope.plans.profiles import diagnosis_lists, drug_lists, icu_micros_per_admission
from wardscope.plans.profiles import titled_diagnoses, ward_lists
from wardscope.plans.units import unit_time_micros
from wardscope.sources.tables import ClinicalTables


def admission_ages(t: ClinicalTables) -> DataFrame:
    """Both ages at each admission: days over 365, and completed calendar years."""
    adm = t.admissions.select("subject_id", "hadm_id", "admittime")
    pat = t.patients.select("subject_id", "dob")
    return adm.join(pat, "subject_id").select(
        "subject_id", "hadm_id", age_by_days("dob", "admittime").alias("age_by_days"),
        calendar_age("dob", "admittime").alias("calendar_age"))


def admission_durations(t: ClinicalTables) -> DataFrame:
    """Hospital days, ICU stay count and summed closed-stay ICU days of every admission."""
    adm = t.admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    icu = icu_micros_per_admission(t)
    return adm.join(icu, "hadm_id", "left").select(
        "subject_id", "hadm_id",
        micros_to_days(micros_between("admittime", "dischtime")).alias("hospital_days"),
        F.coalesce("n_stays", F.lit(0)).cast("long").alias("n_stays"),
        micros_to_days("icu_micros").alias("icu_days"))


def icu_time_sources(t: ClinicalTables, exclude_unit: str = D.EXCLUDE_UNIT) -> DataFrame:
    """ICU time per admission from stay timestamps, stored lengths and ward movements.

    The three are reported side by side and never reconciled.
    """
    stays = t.icustays.groupBy("hadm_id").agg(
        F.sum(micros_between("intime", "outtime")).alias("_stay_micros"),
        F.sum("los").alias("stored_days"))
    moves = unit_time_micros(t, exclude_unit).groupBy("hadm_id").agg(
        F.sum("unit_micros").alias("_move_micros"))
    return stays.join(moves, "hadm_id", "left").select(
        "hadm_id", micros_to_days("_stay_micros").alias("stay_days"), "stored_days",
        micros_to_days("_move_micros").alias("transfer_days"))


def icu_los_mismatches(t: ClinicalTables, gap_days: float = D.LOS_GAP_DAYS) -> DataFrame:
    """ICU stays whose stored length differs from their timestamps by more than a gap."""
    stays = t.icustays.where(F.col("outtime").isNotNull() & F.col("los").isNotNull())
    timed = stays.select("icustay_id", "hadm_id", "los",
                         micros_to_days(micros_between("intime", "outtime"))
                         .alias("timestamp_days"))
    return (timed.withColumn("difference", F.col("los") - F.col("timestamp_days"))
            .where(F.abs(F.col("difference")) > gap_days))


def admission_ward_lists(t: ClinicalTables) -> DataFrame:
    """Per admission with ward movements: their number and ordered ward list."""
    moves = t.transfers.where(F.col("curr_wardid").isNotNull()).select(
        "hadm_id", "curr_careunit", "curr_wardid")
    return ward_lists(moves, ["hadm_id"])


def admission_drug_lists(t: ClinicalTables) -> DataFrame:
    """Per admission with a named drug: distinct drug count and sorted list.

    Drugs are made distinct per admission before the list is built, so repeated
    orders are shuffled once as one row.
    """
    drugs = t.prescriptions.where(F.col("drug").isNotNull()).select("hadm_id", "drug") \
        .distinct()
    return drug_lists(drugs, ["hadm_id"])


def admission_diagnosis_lists(t: ClinicalTables) -> DataFrame:
    """Per admission with a titled diagnosis: count and list in priority order."""
    return diagnosis_lists(titled_diagnoses(t), ["hadm_id"])


def icu_readmissions(t: ClinicalTables, within_hours: float = 48.0,
                     bucket_hours: int = 24) -> DataFrame:
    """ICU stays followed by another ICU stay of the same admission within a gap.

    Stays of an admission are ordered by ``intime`` (then ``icustay_id``); each
    stay is paired with the next one, and kept when the hours from its
    ``outtime`` to the next ``intime`` are at most ``within_hours``.  Negative
    gaps (overlapping stays) are kept; a stay without ``outtime`` is not.  The
    pairing works per admission and ``bucket_hours`` period of ``intime``, so an
    admission with very many stays is not sorted by one task.
    """
    stays = t.icustays.select("subject_id", "hadm_id", "icustay_id", "first_careunit",
                              "intime", "outtime")
    paired = with_next(stays, "hadm_id", ["intime", "icustay_id"],
                       hour_bucket("intime", bucket_hours),
                       ["icustay_id", "first_careunit", "intime"])
    paired = paired.select(
        "subject_id", "hadm_id", "icustay_id", "first_careunit", "outtime",
        "next_icustay_id", F.col("next_first_careunit").alias("next_careunit"),
        "next_intime")
    gap = micros_to_hours(micros_between("outtime", "next_intime"))
    return (paired.withColumn("gap_hours", gap)
            .where(F.col("next_icustay_id").isNotNull() & (F.col("gap_hours") <= within_hours)))


def drug_courses(t: ClinicalTables, gap_days: int = 1) -> DataFrame:
    """Unbroken courses of each drug per patient, joined from successive orders.

    An order that starts at most ``gap_days`` days after the latest end so far continues the
    course, also in another admission.  Names are compared in lower case and without extra
    spaces; orders without a name or dates, or ending before they start, are left out.
    """
    name = F.regexp_replace(F.trim(F.lower("drug")), " +", " ")
    orders = t.prescriptions.select(
        "subject_id", name.alias("drug_name"), F.to_date("startdate").alias("start_date"),
        F.to_date("enddate").alias("end_date"), "row_id").where(
        F.col("drug_name").isNotNull() & (F.col("end_date") >= F.col("start_date"))).distinct()
    # At most one row per patient, drug and calendar day reaches the windows.
    starts = orders.groupBy("subject_id", "drug_name", "start_date").agg(
        F.max("end_date").alias("end_date"), F.count(F.lit(1)).alias("n_orders"))
    by_start = Window.partitionBy("subject_id", "drug_name").orderBy("start_date")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    is_new = F.col("start_date") > F.date_add(F.max("end_date").over(earlier), gap_days)
    courses = (starts.withColumn("_new", F.coalesce(is_new, F.lit(True)).cast("int"))
               .withColumn("_course", F.sum("_new").over(by_start)))
    return courses.groupBy("subject_id", "drug_name", "_course").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sum("n_orders").alias("n_orders")).select(
        "subject_id", "drug_name", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("course_days"), "n_orders")


def concurrent_drugs(t: ClinicalTables, gap_days: int = 1, block_days: int = 32) -> DataFrame:
    """Pairs of drugs that patients were on at the same time, with the patients and days concerned.

    A patient is on a drug on every day of its courses. Courses are cut into blocks of days and
    meet within their patient and block, so a long history is never compared with itself as a whole.
    """
    first, last = F.unix_date("start_date"), F.unix_date("end_date")
    blocks = F.sequence(F.floor(first / block_days), F.floor(last / block_days))
    pieces = drug_courses(t, gap_days).select(
        "subject_id", F.col("drug_name").alias("drug_a"), first.alias("first"), last.alias("last"), F.explode(blocks).alias("block")
    ).withColumn("first", F.greatest("first", F.col("block") * block_days)).withColumn(
        "last", F.least("last", (F.col("block") + 1) * block_days - 1))
    other = pieces.select("subject_id", "block", F.col("drug_a").alias("drug_b"), F.col("first").alias("other_first"),
                          F.col("last").alias("other_last"))
    days = F.least("last", "other_last") - F.greatest("first", "other_first") + 1
    by_patient = (pieces.join(other, ["subject_id", "block"]).where((F.col("drug_a") < F.col("drug_b")) & (days > 0))
                  .groupBy("drug_a", "drug_b", "subject_id").agg(F.sum(days).alias("days")))
    return by_patient.groupBy("drug_a", "drug_b").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("days").alias("shared_days"))
