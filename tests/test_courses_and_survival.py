"""Drug courses, survival and report forms worked out by hand on made-up rows."""

from datetime import date

import pytest

from tests.frames import tables
from wardscope import jobs
from wardscope.plans import cohorts, episodes


def test_courses_join_close_orders_and_ignore_unusable_ones(spark):
    t = tables(spark, prescriptions="""
row_id,subject_id,hadm_id,startdate,enddate,drug
1,1,1,2100-01-01,2100-01-10,Aspirin
2,1,1,2100-01-02,2100-01-03, ASPIRIN
3,1,2,2100-01-11,2100-01-12,aspirin
3,1,2,2100-01-11,2100-01-12,aspirin
4,1,2,2100-01-14,2100-01-14,Aspirin
5,1,2,2100-01-13,2100-01-14,Aspirin  EC
6,1,2,2100-01-20,2100-01-19,Aspirin
7,1,2,2100-01-13,,Aspirin
8,1,2,2100-01-13,2100-01-14,
9,2,3,2100-01-13,2100-01-13,Aspirin
""")
    got = {tuple(r) for r in episodes.drug_courses(t).collect()}
    # The order of 11 January continues the first, which outlasts the second.
    assert got == {
        (1, "aspirin", date(2100, 1, 1), date(2100, 1, 12), 12, 3),
        (1, "aspirin", date(2100, 1, 14), date(2100, 1, 14), 1, 1),
        (1, "aspirin ec", date(2100, 1, 13), date(2100, 1, 14), 2, 1),
        (2, "aspirin", date(2100, 1, 13), date(2100, 1, 13), 1, 1)}


def test_survival_by_day(spark):
    # Five women: a death on day 2 (a date without time), one discharged that day, a death
    # after discharge, an earlier date of death, and a death on the day of discharge.
    t = tables(spark, patients="""
subject_id,gender,dob,dod
1,F,2040-01-01,2102-01-03
2,F,2040-01-01,
3,F,2040-01-01,2102-02-01
4,F,2040-01-01,2101-12-31
5,F,2040-01-01,2102-01-06
6,F,2040-01-01,
7,,2040-01-01,
8,F,2040-01-01,
""", admissions="""
subject_id,hadm_id,admittime,dischtime
1,1,2102-01-01,2102-01-09
2,2,2102-01-01,2102-01-03 23:00:00
3,3,2102-01-01,2102-01-05
4,4,2102-01-01,2102-01-06
5,5,2102-01-01,2102-01-06 10:00:00
6,6,2102-01-01,
7,7,2102-01-01,2102-01-01 13:00:00
8,8,2102-01-01,2102-01-01 11:00:00
""", icustays="\n".join(["hadm_id,icustay_id,intime", "1,100,2102-01-04"] + [
        f"{k},{k},2102-01-01 12:00:00" for k in range(1, 9)]),
        diagnoses_icd="\n".join(["hadm_id,icd9_code"] + [f"{k},V4501" for k in range(1, 9)]))
    follow_up = cohorts.cohort_follow_up(t)
    assert {r.hadm_id for r in follow_up.where("day IS NULL").collect()} == {6, 8}
    got = {(r.gender, r.day): tuple(r)[2:] for r in cohorts.cohort_survival(follow_up).collect()}
    assert got == {
        ("F", 2): (5, 1, 1, pytest.approx(4 / 5)), ("F", 4): (3, 0, 1, pytest.approx(4 / 5)),
        ("F", 5): (2, 1, 1, pytest.approx(2 / 5)), (None, 0): (1, 0, 1, 1.0)}


def test_death_table_rounds_halves_to_even_and_keeps_equal_rows(spark):
    listing = spark.createDataFrame([(1, 0.125), (1, 0.1249), (2, None)],
                                    "subject_id long, total_days_in_icu double")
    got = sorted(cohorts.icu_death_table(listing).collect(), key=lambda r: r.subject_id)
    assert [tuple(r) for r in got] == [(1, 0.12), (1, 0.12), (2, None)]


@pytest.mark.parametrize("name", ["vital_signs", "vital_timeline", "all_admission_vital_signs",
                                  "vital_panels", "vital_hourly_profile"])
def test_series_read_charting_once_besides_the_admission_table(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in line and "charttime" in line]
    assert len(scans) == 1


def test_profile_report_filters_every_table_by_patient(spark, data_root):
    plan = jobs.patient_profile_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan()
    scans = [line for line in plan.toString().splitlines() if "FileScan parquet" in line]
    assert scans and all("subject_id" in line.split("DataFilters")[1] for line in scans
                         if "long_title" not in line)
