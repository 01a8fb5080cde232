"""Properties that hold on any tables: orderings, subsets, partitions of the cohort,
and results that must not change when rows are repeated or repartitioned."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardscope.plans import cohorts, defaults as D, profiles, units, vitals
from wardscope.sources.tables import ClinicalTables

FOLDERS = ["sf0.01", "sf0.1", "odd"]
STATS = ("min", "q1", "median", "q3", "max")


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quartiles_are_ordered(spark, data_root, folder):
    t = ClinicalTables.from_folder(spark, f"{data_root}/{folder}")
    for row in cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t)).collect():
        for suffix in cohorts.SUMMARY_NAMES.values():
            values = [row[f"{s}_{suffix}"] for s in STATS]
            present = [v for v in values if v is not None]
            assert present == sorted(present)
            assert len(present) in (0, 5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_icu_deaths_are_cohort_stays(spark, data_root, folder):
    t = ClinicalTables.from_folder(spark, f"{data_root}/{folder}")
    deaths = cohorts.icu_death_cohort(t)
    assert deaths.exceptAll(cohorts.icu_cohort(t)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_exposed_and_unexposed_partition_the_cohort(spark, data_root, folder):
    t = ClinicalTables.from_folder(spark, f"{data_root}/{folder}")
    exposure = units.exposure_cohort(t)
    assert exposure.where(F.col("exposed").isNull()).count() == 0
    flags = units.drug_exposure_flags(t).select("hadm_id", F.col("exposed").alias("flag"))
    joined = exposure.join(flags, "hadm_id", "left")
    assert joined.where(F.col("flag").isNull() | (F.col("flag") != F.col("exposed"))).count() == 0
    counts = {r.curr_careunit: (r.n_exposed, r.n_unexposed)
              for r in units.cohort_exposure_counts(exposure).collect()}
    per_unit = Counter(r.curr_careunit for r in exposure.collect())
    assert {u: sum(c) for u, c in counts.items()} == dict(per_unit)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeating_a_qualifying_diagnosis_changes_nothing(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = ClinicalTables.from_folder(spark, path)
    dx = t.diagnoses_icd
    repeated = dx.unionByName(dx.where(F.col("icd9_code").startswith(D.CODE_PREFIX)))
    assert repeated.count() > dx.count()
    t2 = ClinicalTables(spark, path, frames={"diagnoses_icd": repeated})
    assert _bag(cohorts.icu_cohort(t2)) == _bag(cohorts.icu_cohort(t))
    assert _bag(cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t2))) == \
        _bag(cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t)))
    assert _bag(units.unit_stay_comparison(t2)) == _bag(units.unit_stay_comparison(t))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repartitioning_the_inputs_changes_nothing(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    t = ClinicalTables.from_folder(spark, path)
    t2 = ClinicalTables(spark, path, frames={
        "chartevents": t.chartevents.repartition(13, "itemid"),
        "transfers": t.transfers.repartition(5),
        "prescriptions": t.prescriptions.repartition(3, "drug"),
        "icustays": t.icustays.repartition(7)})
    assert _bag(vitals.vital_timeline(t2, profiles.anchor_admissions(t2))) == \
        _bag(vitals.vital_timeline(t, profiles.anchor_admissions(t)))
    assert _bag(units.unit_stay_comparison(t2)) == _bag(units.unit_stay_comparison(t))
    assert _bag(units.unit_transfer_paths(t2)) == _bag(units.unit_transfer_paths(t))
