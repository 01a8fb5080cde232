"""How ill patients are: comorbidity scores from diagnosis codes, and admissions alike in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import calendar_age
from wardscope.plans import defaults as D
from wardscope.plans.episodes import admission_durations
from wardscope.plans.profiles import patient_anchor
from wardscope.sources.tables import ClinicalTables

#: The conditions of the Charlson index: weight and ICD-9 code families. A range of families
#: includes both ends.
CHARLSON = {
    "myocardial_infarction": (1, "410 412"),
    "heart_failure": (1, "428"),
    "peripheral_vascular": (1, "441 4439 7854 V434"),
    "cerebrovascular": (1, "430-438"),
    "dementia": (1, "290"),
    "chronic_lung": (1, "490-496 500-505 5064"),
    "rheumatic": (1, "7100 7101 7104 7140-7142 71481 725"),
    "peptic_ulcer": (1, "531-534"),
    "mild_liver": (1, "5712 5714-5716"),
    "diabetes": (1, "2500-2503 2507"),
    "paralysis": (2, "342 3441"),
    "diabetes_with_damage": (2, "2504-2506"),
    "kidney": (2, "582 5830-5837 585 586 588"),
    "cancer": (2, "140-172 174-195 200-208"),
    "severe_liver": (3, "4560-4562 5722-5728"),
    "metastatic_cancer": (6, "196-199"),
    "aids": (6, "042-044"),
}


def code_families(text: str) -> list[str]:
    """The prefixes named by families and ranges of families: ``'042-044 725'`` has four."""
    families = []
    for part in text.split():
        first, _, last = part.partition("-")
        families += [first] if not last else [
            str(n).zfill(len(first)) for n in range(int(first), int(last) + 1)]
    return families


def in_families(code: str | Column, families: list[str]) -> Column:
    """Whether a code starts with one of the prefixes; null for a null code."""
    code = F.col(code) if isinstance(code, str) else code
    found = F.lit(False)
    for size in sorted({len(f) for f in families}):
        found = found | F.substring(code, 1, size).isin([f for f in families if len(f) == size])
    return found


def _conditions(t: ClinicalTables) -> DataFrame:
    """Per admission with diagnoses: number of conditions and the sum of their weights."""
    present = t.diagnoses_icd.groupBy("hadm_id").agg(*[
        F.coalesce(F.bool_or(in_families("icd9_code", code_families(codes))), F.lit(False))
        .cast("int").alias(name) for name, (_, codes) in CHARLSON.items()])
    return present.select(
        "hadm_id", sum((F.col(name) for name in CHARLSON), F.lit(0)).alias("n_conditions"),
        sum((F.col(name) * weight for name, (weight, _) in CHARLSON.items()), F.lit(0)).alias("score"))


def admission_comorbidity_scores(t: ClinicalTables) -> DataFrame:
    """Charlson comorbidity score of every admission, from diagnoses of any priority.

    A condition counts once, however many codes show it; an admission without any has score 0.
    """
    return t.admissions.select("subject_id", "hadm_id").join(_conditions(t), "hadm_id", "left").select(
        "subject_id", "hadm_id", F.coalesce("n_conditions", F.lit(0)).alias("n_conditions"),
        F.coalesce("score", F.lit(0)).alias("score"))


def admission_case_mix(t: ClinicalTables) -> DataFrame:
    """What makes admissions comparable: gender in upper case, calendar age and comorbidity
    score of every admission with a patients row, beside the patient's death and the
    admission's own columns."""
    patients = t.patients.select("subject_id", F.upper("gender").alias("gender"), "dob", "dod")
    return (t.admissions.join(patients, "subject_id").join(_conditions(t), "hadm_id", "left")
            .withColumn("age", calendar_age("dob", "admittime"))
            .withColumn("comorbidity", F.coalesce("score", F.lit(0))).drop("n_conditions", "score"))


def similar_admissions(t: ClinicalTables, subject_id: int = D.SUBJECT_ID, drug: str = D.DRUG,
                       k: int = 10) -> DataFrame:
    """The ``k`` admissions of other patients whose diagnosis codes are most like those of one
    patient's anchor admission, with their lengths of stay.

    Similarity is the number of shared codes over the number of codes that either has; ties go
    to the smaller ``hadm_id``. Admissions are counted through their codes, so the base is
    never paired with admissions that share none.
    """
    codes = t.diagnoses_icd.where(F.col("icd9_code").isNotNull()).select("hadm_id", "icd9_code").distinct()
    base = codes.join(patient_anchor(t, subject_id, drug).select("hadm_id"), "hadm_id", "left_semi").select(
        "icd9_code", F.lit(True).alias("_base"))
    shared = F.count("_base")
    either = F.count(F.lit(1)) + F.coalesce(base.select(F.count(F.lit(1))).scalar(), F.lit(0)) - shared
    counted = (codes.join(base, "icd9_code", "left").groupBy("hadm_id")
               .agg(shared.alias("n_shared"), (shared / either).alias("similarity")).where("n_shared > 0"))
    others = t.admissions.where(F.col("subject_id") != subject_id).select("subject_id", "hadm_id")
    best = others.join(counted, "hadm_id").orderBy(F.desc("similarity"), "hadm_id").limit(k)
    # At most k rows reach this window and the broadcasts.
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("similarity"), "hadm_id"))).checkpoint()
    wanted = F.broadcast(ranked.select("hadm_id"))
    stays = admission_durations(ClinicalTables.from_frames(
        t.spark, admissions=t.admissions.join(wanted, "hadm_id", "left_semi"),
        icustays=t.icustays.join(wanted, "hadm_id", "left_semi"))).drop("subject_id")
    return ranked.join(stays, "hadm_id").select(
        "rank", "subject_id", "hadm_id", "n_shared", "similarity", "hospital_days", "icu_days")
