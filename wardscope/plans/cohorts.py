"""The ICU cohort of patients of a given age with a cardiac-device code, and its outcomes.

The cohort is every ICU stay of an admission where the patient's calendar age
lies in a range and some diagnosis (of any priority) starts with a code prefix.
Outcomes: whether the patient died during a (padded) ICU stay, hospital and ICU
time per admission, five-number summaries of those times by gender and death,
audits of ICU time exceeding hospital time, and a case list of ICU deaths.

Every join here is keyed by an entity id (patient, admission, stay); groups in
the summaries are few, and their quantiles are computed without gathering a
group in one task (see :mod:`wardscope.operators.summaries`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import calendar_age, micros_between, micros_to_days
from wardscope.functions.temporal import within_padded
from wardscope.functions.text import labelled_item, ordered_list
from wardscope.operators.summaries import approx_five_number_summary, five_number_summary
from wardscope.plans import defaults as D
from wardscope.plans.profiles import titled_diagnoses
from wardscope.sources.tables import ClinicalTables

SUMMARY_NAMES = {"hospital_days": "hospital_visit_length", "icu_days": "icu_visit_length"}


def device_code_admissions(t: ClinicalTables, code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Admissions with a diagnosis code starting with ``code_prefix``, and how many."""
    codes = (t.diagnoses_icd.where(F.col("icd9_code").startswith(code_prefix))
             .groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n_codes")))
    return t.admissions.select("subject_id", "hadm_id").join(codes, "hadm_id").select(
        "subject_id", "hadm_id", "n_codes")


def aged_device_admissions(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
                           code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Admissions in the age range with a matching code, with patient details."""
    lo, hi = age_range
    adm = t.admissions.select("hadm_id", "subject_id", "admittime", "dischtime")
    pat = t.patients.select("subject_id", "gender", "dob", "dod")
    coded = t.diagnoses_icd.where(F.col("icd9_code").startswith(code_prefix)).select("hadm_id")
    return (adm.join(pat, "subject_id")
            .where(calendar_age("dob", "admittime").between(lo, hi))
            .join(coded, "hadm_id", "left_semi"))


def cohort_stays(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
                 code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Cohort ICU stays with the stay, admission and patient columns the outcomes use."""
    stays = t.icustays.select("icustay_id", "hadm_id", "first_careunit", "intime", "outtime",
                              "los")
    return aged_device_admissions(t, age_range, code_prefix).join(stays, "hadm_id")


def icu_cohort(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
               code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """(subject, admission, ICU stay) of the cohort, one row per stay."""
    return cohort_stays(t, age_range, code_prefix).select("subject_id", "hadm_id", "icustay_id")


def _death_in_stay(tolerance_hours: float) -> F.Column:
    return within_padded("dod", "intime", "outtime", tolerance_hours)


def icu_death_flags(t: ClinicalTables, tolerance_hours: float = D.TOLERANCE_HOURS,
                    age_range: tuple[int, int] = D.AGE_RANGE,
                    code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Per cohort admission: did the patient die within any of its padded stays."""
    return (cohort_stays(t, age_range, code_prefix)
            .groupBy("subject_id", "hadm_id")
            .agg(F.bool_or(_death_in_stay(tolerance_hours)).alias("icu_death")))


def cohort_visit_lengths(t: ClinicalTables, tolerance_hours: float = D.TOLERANCE_HOURS,
                         age_range: tuple[int, int] = D.AGE_RANGE,
                         code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Per cohort admission: gender, ICU death, hospital days and summed ICU days.

    One aggregation by admission computes all four from the cohort stays; ICU
    time comes from the stay timestamps and skips open stays.
    """
    per_adm = (cohort_stays(t, age_range, code_prefix)
               .groupBy("subject_id", "hadm_id", "gender", "admittime", "dischtime")
               .agg(F.bool_or(_death_in_stay(tolerance_hours)).alias("icu_death"),
                    F.sum(micros_between("intime", "outtime")).alias("_icu_micros")))
    return per_adm.select(
        "subject_id", "hadm_id", "gender", "icu_death",
        micros_to_days(micros_between("admittime", "dischtime")).alias("hospital_days"),
        micros_to_days("_icu_micros").alias("icu_days"))


def stay_length_summary(visits: DataFrame, exact: bool = True) -> DataFrame:
    """Five-number summaries of hospital and ICU days by gender and ICU death.

    Each admission counts once.  ``exact=False`` uses approximate quartiles
    (exact min and max) in a single aggregation, for very large cohorts.
    """
    summarize = five_number_summary if exact else approx_five_number_summary
    return summarize(visits, ["gender", "icu_death"], SUMMARY_NAMES)


def stay_length_table(summary: DataFrame, measure: str, digits: int = D.DIGITS) -> DataFrame:
    """One measure's five columns, rounded with halves to even, for a report table."""
    suffix = SUMMARY_NAMES[measure]
    cols = [f"{s}_{suffix}" for s in ("min", "q1", "median", "q3", "max")]
    return summary.select("gender", "icu_death", *[F.bround(c, digits).alias(c) for c in cols])


def stay_length_audit(visits: DataFrame) -> DataFrame:
    """Flags admissions whose summed ICU time strictly exceeds their hospital time."""
    return visits.select("subject_id", "hadm_id", "hospital_days", "icu_days",
                         F.when(F.col("icu_days") > F.col("hospital_days"), 1).otherwise(0)
                         .cast("int").alias("sanity_check"))


def audit_stay_timestamps(t: ClinicalTables, audit: DataFrame) -> DataFrame:
    """Admission and stay times of every ICU stay of each failed audit."""
    failed = audit.where(F.col("sanity_check") == 1).select("subject_id", "hadm_id")
    adm = t.admissions.select("hadm_id", "admittime", "dischtime")
    stays = t.icustays.select("icustay_id", "hadm_id", "intime", "outtime")
    return failed.join(adm, "hadm_id").join(stays, "hadm_id").select(
        "subject_id", "hadm_id", "icustay_id", "admittime", "dischtime", "intime", "outtime")


def cohort_group_counts(visits: DataFrame) -> DataFrame:
    """Cohort admissions and distinct patients by gender and ICU death."""
    return visits.groupBy("gender", "icu_death").agg(
        F.count(F.lit(1)).alias("n_admissions"),
        F.count_distinct("subject_id").alias("n_patients"))


def icu_death_stays(t: ClinicalTables, tolerance_hours: float = D.TOLERANCE_HOURS,
                    age_range: tuple[int, int] = D.AGE_RANGE,
                    code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Cohort stays whose own padded interval holds the patient's death, with details."""
    return cohort_stays(t, age_range, code_prefix).where(_death_in_stay(tolerance_hours))


def icu_death_cohort(t: ClinicalTables, tolerance_hours: float = D.TOLERANCE_HOURS,
                     age_range: tuple[int, int] = D.AGE_RANGE,
                     code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """(subject, admission, stay) of cohort stays during which the patient died."""
    return icu_death_stays(t, tolerance_hours, age_range, code_prefix).select(
        "subject_id", "hadm_id", "icustay_id")


def top_priority_items(t: ClinicalTables, max_priority: int = D.MAX_PRIORITY) -> DataFrame:
    """Titled diagnoses with ``seq_num <= max_priority``; untitled codes drop out."""
    return titled_diagnoses(t).where(F.col("seq_num") <= max_priority)


def top_priority_diagnoses(t: ClinicalTables, max_priority: int = D.MAX_PRIORITY) -> DataFrame:
    """Per admission: count and ``', '``-joined list of its top-priority titled diagnoses."""
    return top_priority_items(t, max_priority).groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        ordered_list(labelled_item("long_title", "icd9_code"),
                     [F.col("seq_num"), F.col("icd9_code")], ", ").alias("diagnoses"))


def icu_death_listing(t: ClinicalTables, tolerance_hours: float = D.TOLERANCE_HOURS,
                      max_priority: int = D.MAX_PRIORITY,
                      age_range: tuple[int, int] = D.AGE_RANGE,
                      code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Case list of ICU deaths: unit, gender, calendar age, stored ICU days, diagnoses.

    Stays equal on (subject, unit, gender, age, stored days) share one row; a
    stay without a titled top-priority diagnosis is not listed.
    """
    deaths = icu_death_stays(t, tolerance_hours, age_range, code_prefix).select(
        "subject_id", "hadm_id", "first_careunit", "gender",
        calendar_age("dob", "admittime").alias("age"), F.col("los").alias("total_days_in_icu"))
    items = top_priority_items(t, max_priority)
    keys = ["subject_id", "first_careunit", "gender", "age", "total_days_in_icu"]
    return deaths.join(items, "hadm_id").groupBy(*keys).agg(
        ordered_list(labelled_item("long_title", "icd9_code"),
                     [F.col("seq_num"), F.col("icd9_code")], ", ")
        .alias("icd9_diagnoses_and_codes"))


def icu_death_table(listing: DataFrame, digits: int = D.DIGITS) -> DataFrame:
    """The case list with its ICU days rounded, halves to even, for a report."""
    return listing.withColumn("total_days_in_icu", F.bround("total_days_in_icu", digits))


def cohort_follow_up(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
                     code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Per cohort admission: gender, whole days followed since entering intensive care, and
    whether they end in death.

    Death counts when its date lies between those of the first ICU ``intime`` and of the
    discharge; all other admissions are followed to discharge.  ``day`` is null where the
    discharge is missing or before the ICU stay, which leaves nothing to follow.
    """
    start, died = F.to_date("start"), F.to_date("dod")
    left = F.to_date("dischtime")
    death = F.coalesce(died.between(start, left), F.lit(False))
    return (cohort_stays(t, age_range, code_prefix)
            .groupBy("hadm_id", "gender", "dod", "dischtime").agg(F.min("intime").alias("start"))
            .select("hadm_id", "gender", death.alias("died"),
                    F.when(F.col("dischtime") >= F.col("start"),
                           F.datediff(F.when(death, died).otherwise(left), start)).alias("day")))


def cohort_survival(follow_up: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by gender: a row for each day on which an admission ends.

    Admissions are counted per gender and day first, so the windows hold one row per day.
    """
    days = follow_up.where(F.col("day").isNotNull()).groupBy("gender", "day").agg(
        F.count_if("died").alias("n_deaths"), F.count_if(~F.col("died")).alias("n_censored"))
    by_day = Window.partitionBy("gender").orderBy("day")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = days.withColumn("n_at_risk", F.sum(F.col("n_deaths") + F.col("n_censored")).over(onwards))
    survived = 1 - F.col("n_deaths") / F.col("n_at_risk")
    return at_risk.select("gender", "day", "n_at_risk", "n_deaths", "n_censored",
                          F.product(survived).over(by_day).alias("survival"))


def icu_stay_deaths(t: ClinicalTables, tolerance_hours: float = D.TOLERANCE_HOURS) -> DataFrame:
    """Every ICU stay, flagged when the patient's death lies in its padded interval."""
    stays = t.icustays.select("icustay_id", "hadm_id", "subject_id", "intime", "outtime")
    dod = t.patients.select("subject_id", "dod")
    return stays.join(dod, "subject_id", "left").select(
        "icustay_id", "hadm_id", "subject_id",
        _death_in_stay(tolerance_hours).alias("died_in_stay"))
