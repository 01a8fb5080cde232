"""Comorbidity, similar admissions, exposure effect and death risk on small hand-worked tables."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.frames import tables
from wardscope.operators.regression import least_squares
from wardscope.plans.illness import CHARLSON, admission_comorbidity_scores, code_families, similar_admissions
from wardscope.plans.outcomes import cross_fitted_risk, exposure_effect, first_day_vitals, icu_death_risk, log_losses
from wardscope.plans.outcomes import unit_mortality_ratios

# One code inside each condition, with a code just outside it.
EXAMPLES = {
    "myocardial_infarction": ("41071", "411"), "heart_failure": ("4280", "429"), "peripheral_vascular": ("V4340", "442"),
    "cerebrovascular": ("438", "439"), "dementia": ("2900", "291"), "chronic_lung": ("5064", "5065"),
    "rheumatic": ("7142", "7143"), "peptic_ulcer": ("53400", "535"), "mild_liver": ("5716", "5717"),
    "diabetes": ("25030", "2508"), "paralysis": ("3441", "3442"), "diabetes_with_damage": ("25060", "249"),
    "kidney": ("5837", "5838"), "cancer": ("1950", "173"), "severe_liver": ("5728", "5729"),
    "metastatic_cancer": ("1990", "209"), "aids": ("044", "045"),
}


def test_each_condition_has_its_weight_and_ends_where_it_should(spark):
    admissions = "subject_id,hadm_id\n" + "\n".join(f"1,{i}" for i in range(2 * len(CHARLSON)))
    codes = [code for name in CHARLSON for code in EXAMPLES[name]]
    diagnoses = "row_id,hadm_id,icd9_code\n" + "\n".join(f"{i},{i},{code}" for i, code in enumerate(codes))
    t = tables(spark, admissions=admissions, diagnoses_icd=diagnoses)
    found = {r["hadm_id"]: (r["n_conditions"], r["score"]) for r in admission_comorbidity_scores(t).collect()}
    for i, (weight, _) in enumerate(CHARLSON.values()):
        assert found[2 * i] == (1, weight)
        assert found[2 * i + 1] == (0, 0)


def test_conditions_count_once_and_missing_codes_show_nothing(spark):
    t = tables(spark, admissions="subject_id,hadm_id\n1,1\n2,2\n3,3", diagnoses_icd="""
row_id,hadm_id,icd9_code
1,1,4280
1,1,4280
2,1,42823
3,1,1970
4,2,""")
    found = {r["hadm_id"]: (r["n_conditions"], r["score"]) for r in admission_comorbidity_scores(t).collect()}
    assert found == {1: (2, 7), 2: (0, 0), 3: (0, 0)}


def test_ranges_of_families_keep_leading_zeros():
    assert code_families("042-044 V434") == ["042", "043", "044", "V434"]


def test_similar_admissions_rank_by_share_then_id(spark):
    t = tables(
        spark, prescriptions="row_id,subject_id,hadm_id,startdate,drug\n1,3,30,2130-01-01,Simvastatin",
        admissions="subject_id,hadm_id,admittime,dischtime\n" + "\n".join(
            f"{s},{h},2130-01-01,2130-01-03" for s, h in [(3, 30), (3, 31), (4, 40), (5, 50), (6, 60), (7, 70)]),
        diagnoses_icd="row_id,hadm_id,icd9_code\n" + "\n".join(f"{i},{h},{c}" for i, (h, c) in enumerate([
            (30, "A"), (30, "B"), (30, ""), (31, "A"), (31, "B"), (40, "A"), (40, "A"), (50, "B"), (60, "A"),
            (60, "B"), (60, "C"), (70, "C"), (70, "")])),
        icustays="icustay_id,hadm_id,intime,outtime\n1,60,2130-01-01,2130-01-02")
    rows = [tuple(r) for r in similar_admissions(t, k=10).orderBy("rank").collect()]
    assert rows == [(1, 6, 60, 2, 2 / 3, 2.0, 1.0), (2, 4, 40, 1, 0.5, 2.0, None), (3, 5, 50, 1, 0.5, 2.0, None)]
    assert [r[2] for r in similar_admissions(t, k=2).orderBy("rank").collect()] == [6 * 10, 40]
    assert similar_admissions(t, subject_id=4).count() == 0


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(200), rng.integers(0, 2, 200), rng.integers(18, 90, 200)]).astype(int)
    y = 10**12 + 3 * 10**10 * x[:, 1] - 10**9 * x[:, 2] + rng.integers(0, 10**11, 200)
    df = spark.createDataFrame([(*map(int, row), int(v)) for row, v in zip(x, y)], "a int, b int, c int, y long")
    got = least_squares(df, ["a", "b", "c"], "y", 10**9).toPandas()
    coefficients, residual, _, _ = np.linalg.lstsq(x.astype(float), y / 1e9, rcond=None)
    errors = np.sqrt(residual[0] / 197 * np.diag(np.linalg.inv(x.T @ x)))
    assert got["coefficient"].to_numpy() == pytest.approx(coefficients, rel=1e-9)
    assert got["std_error"].to_numpy() == pytest.approx(errors, rel=1e-9)
    dependent = least_squares(df.withColumn("b2", df.b * 2), ["a", "b", "b2"], "y").collect()
    assert all(r["coefficient"] is None and r["std_error"] is None and r["n_rows"] == 200 for r in dependent)
    few = least_squares(df.limit(3), ["a", "b", "c"], "y").collect()
    assert all(r["coefficient"] is None and r["n_rows"] == 3 for r in few)
    assert [r["n_rows"] for r in least_squares(df.limit(0), ["a", "b"], "y").collect()] == [0, 0]


def test_exposure_effect_leaves_out_what_it_says(spark):
    # Days in intensive care = 1 + 2 * exposed + 0.5 * male + age / 10, without noise.
    people = [(i, "MFmf"[i % 4], 20 + 7 * i % 60, i % 3 == 0, i % 5 == 0) for i in range(12)]
    patients, admissions, stays, orders, codes = [], [], [], [], []
    start = datetime(2150, 6, 1)
    for i, gender, age, exposed, ill in people:
        days = 1 + 2 * exposed + 0.5 * (gender in "Mm") + age / 10
        patients.append(f"{i},{gender},{2150 - age}-01-01")
        admissions.append(f"{i},{i},2150-06-01")
        stays.append(f"{i},{i},2150-06-01,{start + timedelta(days=days)}")
        orders += [f"{i},{i},Simvastatin 40mg"] * 2 * exposed
        codes += [f"{i},{i},4280"] * ill
    patients += ["50,,2100-01-01", "51,M,1850-01-01", "52,F,2140-01-01", "53,F,2100-01-01"]
    admissions += [f"{i},{i},2150-06-01" for i in (50, 51, 52, 53, 54)]
    stays += [f"{i},{i},2150-06-01,2150-09-01" for i in (50, 51, 52, 54)] + ["53,53,2150-06-01,"]
    t = tables(spark, patients="subject_id,gender,dob\n" + "\n".join(patients),
               admissions="subject_id,hadm_id,admittime\n" + "\n".join(admissions),
               icustays="icustay_id,hadm_id,intime,outtime\n" + "\n".join(stays),
               prescriptions="row_id,hadm_id,drug\n" + "\n".join(orders),
               diagnoses_icd="row_id,hadm_id,icd9_code\n" + "\n".join(codes))
    got = {r["term"]: r for r in exposure_effect(t).collect()}
    assert [round(got[name]["coefficient"], 6) for name in ("constant", "exposed", "male", "age", "comorbidity")] == [
        1.0, 2.0, 0.5, 0.1, 0.0]
    assert {r["n_admissions"] for r in got.values()} == {12}


def test_risk_never_comes_from_a_model_that_saw_the_group(spark):
    # Each group has its own input, and its label is a coin toss. A model that saw the group would know it.
    rng = np.random.default_rng(3)
    labels = rng.random(300) < 0.3
    names = [f"x{i}" for i in range(10)]
    codes = rng.normal(size=(300, 10))
    rows = [(g, bool(labels[g]), *map(float, codes[g])) for g in range(300) for _ in range(2)]
    df = spark.createDataFrame(rows, "g int, died boolean, " + ", ".join(f"{n} double" for n in names))
    scored = cross_fitted_risk(df, names, "g", "died")
    loss, base = log_losses(scored, "died")
    assert scored.columns == ["g", "died", "risk"] and scored.count() == 600
    assert 0.97 * base < loss < 1.1 * base
    # A group's risks stay as they are when its own labels are turned round.
    turned = df.withColumn("died", (df.g == 7) != df.died)
    one, two = (cross_fitted_risk(d, names, "g", "died").where("g = 7").first()["risk"] for d in (df, turned))
    assert one == pytest.approx(two, rel=1e-6)


def test_risk_with_one_outcome_only_or_no_rows(spark):
    df = spark.createDataFrame([(g, False, 1.0) for g in range(50)], "g int, died boolean, x double")
    assert all(0 < r["risk"] < 0.05 for r in cross_fitted_risk(df, ["x"], "g", "died").collect())
    single = cross_fitted_risk(df.limit(1), ["x"], "g", "died").collect()
    assert [r["risk"] for r in single] == [0.5]
    assert cross_fitted_risk(df.limit(0), ["x"], "g", "died").count() == 0


def test_only_the_first_day_counts_for_the_risk(spark):
    t = tables(spark, icustays="""
icustay_id,subject_id,hadm_id,intime,outtime
1,1,1,2130-01-01 22:00:00,2130-01-03
2,2,2,2130-01-01,2130-01-01 12:00:00
3,3,3,2130-01-01,
4,4,4,2130-01-01,2130-01-02""", chartevents="""
row_id,hadm_id,itemid,charttime,valuenum
1,1,220045,2130-01-01 21:59:00,10
2,1,220045,2130-01-01 22:00:00,70
3,1,220045,2130-01-02 21:59:00,90
4,1,220045,2130-01-02 12:00:00,110
5,1,220045,2130-01-02 22:00:00,200
6,1,220045,2130-01-02 13:00:00,9999
7,1,220045,2130-01-02 13:00:00,-1
8,9,220045,2130-01-02 13:00:00,55""")
    row = first_day_vitals(t, t.icustays).collect()
    assert [(r["icustay_id"], r["low_220045"], r["high_220045"], r["last_220045"], r["low_220277"]) for r in row] == [
        (1, 70, 110, 90, None)]
    scored = {r["icustay_id"]: r for r in icu_death_risk(t).collect()}
    assert set(scored) == {1, 4}
    assert all(0 < r["risk"] < 1 and r["died"] is False for r in scored.values())


def test_units_are_compared_over_patients_alike(spark):
    # Four alike admissions with two deaths, and one of another kind (no gender) that survives.
    t = tables(spark, patients="""
subject_id,gender,dob,dod
1,M,2080-01-01,2130-01-02
2,m,2080-01-01,2130-01-05 00:00:00
3,M,2080-01-01,2130-01-06
4,M,2080-01-01,
5,,2080-01-01,""", admissions="subject_id,hadm_id,admittime,dischtime\n" + "\n".join(
        f"{i},{i},2130-01-01 10:00:00,2130-01-05 09:00:00" for i in range(1, 6)) + "\n4,6,2130-01-01,", icustays="""
icustay_id,hadm_id,first_careunit,intime
11,1,CCU,2130-01-02
10,1,MICU,2130-01-02
2,2,CCU,2130-01-02
3,3,CCU,2130-01-02
4,4,MICU,2130-01-02
5,5,SICU,2130-01-02
6,6,SICU,2130-01-02""")
    assert {tuple(r) for r in unit_mortality_ratios(t).collect()} == {
        ("MICU", 2, 1, 1.0, 1.0), ("CCU", 2, 1, 1.0, 1.0), ("SICU", 1, 0, 0.0, None)}
