"""Anchor admissions and their profiles.

For every patient with an order of a given drug, the *anchor* is the admission
holding the latest such order.  The profile of an anchor is its demographics,
hospital and ICU time, ward movements, coded diagnoses and drugs, and two report
rows that collect these into text.  All analyses run for every patient at once;
:func:`patient_anchor` narrows to one patient as the single-patient report does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscope.functions.temporal import age_by_days, micros_between, micros_to_days
from wardscope.functions.text import labelled_item, nulls_last, ordered_list, ward_item
from wardscope.functions.text import sorted_distinct_list
from wardscope.operators.latest import latest_per_key
from wardscope.plans import defaults as D
from wardscope.sources.tables import ClinicalTables

IDS = ["subject_id", "hadm_id"]
PATIENT_TABLES = ("patients", "admissions", "icustays", "transfers", "diagnoses_icd",
                  "prescriptions")


def matching_orders(t: ClinicalTables, drug: str = D.DRUG) -> DataFrame:
    """Prescriptions whose drug contains ``drug`` (case-sensitive; null never matches)."""
    return t.prescriptions.where(F.col("drug").contains(drug)).select(
        "row_id", "subject_id", "hadm_id", "startdate", "drug")


def anchor_admissions(t: ClinicalTables, drug: str = D.DRUG,
                      subject_id: int | None = None) -> DataFrame:
    """Per patient, the admission of the latest matching order.

    A null ``startdate`` counts as latest; among equally latest orders the larger
    ``hadm_id`` wins.  ``subject_id`` restricts to one patient (pushed into the scan).
    """
    orders = t.prescriptions
    if subject_id is not None:
        orders = orders.where(F.col("subject_id") == F.lit(subject_id))
    orders = orders.where(F.col("drug").contains(drug))
    return latest_per_key(orders, "subject_id", "startdate", ["hadm_id"], ["hadm_id"])


def patient_anchor(t: ClinicalTables, subject_id: int = D.SUBJECT_ID,
                   drug: str = D.DRUG) -> DataFrame:
    """The anchor admission of one patient: zero or one row."""
    return anchor_admissions(t, drug, subject_id)


def admission_demographics(t: ClinicalTables, anchors: DataFrame) -> DataFrame:
    """Gender, age (days over 365) and social details of each anchor admission."""
    adm = t.admissions.select("hadm_id", "subject_id", "admittime", "language", "religion",
                              "marital_status", "ethnicity")
    pat = t.patients.select("subject_id", "gender", "dob")
    return (anchors.join(adm, IDS).join(pat, "subject_id")
            .select(*IDS, "gender", age_by_days("dob", "admittime").alias("admission_age_years"),
                    "language", "religion", "marital_status", "ethnicity"))


def icu_micros_per_admission(t: ClinicalTables) -> DataFrame:
    """Per admission with ICU stays: stay count and summed closed-stay microseconds."""
    return t.icustays.groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.sum(micros_between("intime", "outtime")).alias("icu_micros"))


def admission_stay_times(t: ClinicalTables, anchors: DataFrame) -> DataFrame:
    """Hospital days and summed ICU days of each anchor admission that has an ICU stay."""
    adm = t.admissions.select("hadm_id", "admittime", "dischtime")
    icu = icu_micros_per_admission(t)
    return (anchors.join(adm, "hadm_id").join(icu, "hadm_id")
            .select(*IDS,
                    micros_to_days(micros_between("admittime", "dischtime"))
                    .alias("exact_los_in_hospital_days"),
                    micros_to_days("icu_micros").alias("exact_los_in_icu_days")))


def admission_wards(t: ClinicalTables, anchors: DataFrame) -> DataFrame:
    """Every ward movement (with a ward id) of each anchor admission; repeats kept."""
    moves = t.transfers.where(F.col("curr_wardid").isNotNull()).select(
        "hadm_id", "curr_careunit", "curr_wardid")
    return anchors.join(moves, "hadm_id").select(*IDS, "curr_careunit", "curr_wardid")


def titled_diagnoses(t: ClinicalTables) -> DataFrame:
    """Diagnoses whose code has a dictionary title; the dictionary is broadcast.

    The code dictionary has a fixed size (a few thousand codes) that does not
    grow with the number of patients, so broadcasting it is always safe.
    """
    titles = F.broadcast(t.d_icd_diagnoses.select("icd9_code", "long_title"))
    return t.diagnoses_icd.select("hadm_id", "seq_num", "icd9_code").join(titles, "icd9_code")


def admission_diagnoses(t: ClinicalTables, anchors: DataFrame) -> DataFrame:
    """Titled diagnoses of each anchor admission; repeated rows repeat."""
    return anchors.join(titled_diagnoses(t), "hadm_id").select(
        *IDS, "seq_num", "icd9_code", "long_title")


def admission_drugs(t: ClinicalTables, anchors: DataFrame) -> DataFrame:
    """Distinct (byte-equal) drug names of each anchor admission; null is one value."""
    # Distinct (admission, drug) pairs first: repeats collapse on the map side and
    # the shuffle spreads one admission's orders by drug, so an admission with a
    # large share of all orders is not deduplicated by one task.  Each admission
    # then brings at most its distinct drugs to the join.
    orders = t.prescriptions.select("hadm_id", "drug").distinct()
    return anchors.join(orders, "hadm_id").select(*IDS, "drug")


def ward_lists(moves: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: number of ward movements and the ordered ``'WARD (UNIT)'`` list."""
    return moves.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_moves"),
        ordered_list(ward_item("curr_wardid", "curr_careunit"),
                     [F.col("curr_wardid"), *nulls_last("curr_careunit")], " | ")
        .alias("all_wards"))


def diagnosis_lists(diagnoses: DataFrame, keys: list[str], sep: str = " | ") -> DataFrame:
    """Per key: number of titled diagnoses and ``'TITLE (CODE)'`` items by priority."""
    return diagnoses.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_items"),
        ordered_list(labelled_item("long_title", "icd9_code"),
                     [*nulls_last("seq_num"), F.col("icd9_code")], sep).alias("all_diagnoses"))


def drug_lists(drugs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: number of distinct non-null drugs and their sorted list."""
    named = drugs.where(F.col("drug").isNotNull())
    return named.groupBy(*keys).agg(
        F.count_distinct("drug").alias("n_drugs"),
        sorted_distinct_list(F.col("drug"), " | ").alias("all_drugs"))


def admission_summary(t: ClinicalTables, anchors: DataFrame, digits: int = D.DIGITS) -> DataFrame:
    """One report row per anchor with demographics: rounded stay times and ward list.

    Stay times are null for an admission without ICU stays; an admission without
    ward movements gets an empty list.
    """
    demo = admission_demographics(t, anchors)
    times = admission_stay_times(t, anchors).select(
        *IDS, F.bround("exact_los_in_hospital_days", digits).alias("hosp_los"),
        F.bround("exact_los_in_icu_days", digits).alias("total_icu_los"))
    wards = ward_lists(admission_wards(t, anchors), IDS).select(*IDS, "all_wards")
    return (demo.join(times, IDS, "left").join(wards, IDS, "left")
            .withColumn("all_wards", F.coalesce("all_wards", F.lit(""))))


def diagnosis_drug_summary(t: ClinicalTables, anchors: DataFrame) -> DataFrame:
    """One report row per anchor: its titled diagnoses and its distinct drugs as text."""
    diags = diagnosis_lists(admission_diagnoses(t, anchors), IDS).select(*IDS, "all_diagnoses")
    drugs = drug_lists(admission_drugs(t, anchors), IDS).select(*IDS, "all_drugs")
    return (anchors.select(*IDS).join(diags, IDS, "left").join(drugs, IDS, "left")
            .select(*IDS, F.coalesce("all_diagnoses", F.lit("")).alias("all_diagnoses"),
                    F.coalesce("all_drugs", F.lit("")).alias("all_drugs")))


def patient_profile_report(t: ClinicalTables, subject_id: int = D.SUBJECT_ID,
                           drug: str = D.DRUG) -> DataFrame:
    """Admission summary plus diagnosis and drug lists of one patient's anchor.

    Every table is narrowed to the patient first, so its scan skips other patients' rows.
    """
    own = {name: t.table(name).where(F.col("subject_id") == F.lit(subject_id))
           for name in PATIENT_TABLES}
    t = ClinicalTables.from_frames(t.spark, d_icd_diagnoses=t.d_icd_diagnoses, **own)
    anchor = patient_anchor(t, subject_id, drug)
    summary = admission_summary(t, anchor)
    lists = diagnosis_drug_summary(t, anchor)
    return summary.join(lists, IDS)
