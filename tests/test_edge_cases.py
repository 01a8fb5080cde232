"""Edge cases of ages, durations, ordering, death bounds, titles and rounding.
All rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.frames import tables
from wardscope.functions.temporal import age_by_days, calendar_age, days_between, within_padded
from wardscope.plans import cohorts, episodes, profiles, units


def test_calendar_age_around_leap_day(spark):
    df = spark.createDataFrame([
        (datetime(2040, 2, 29, 12), datetime(2100, 2, 28)),
        (datetime(2040, 2, 29, 12), datetime(2100, 3, 1)),
        (datetime(2040, 5, 10), datetime(2106, 5, 9, 23, 59, 59)),
        (datetime(2040, 5, 10), datetime(2106, 5, 10)),
        (datetime(2040, 5, 10, 8), datetime(2106, 5, 10, 7, 59, 59)),
    ], "dob timestamp_ntz, at timestamp_ntz")
    ages = [r[0] for r in df.select(calendar_age("dob", "at")).collect()]
    assert ages == [59, 60, 65, 66, 65]


def test_two_ages_differ_before_birthday(spark):
    df = spark.createDataFrame([(datetime(2040, 1, 10), datetime(2100, 1, 1))],
                               "dob timestamp_ntz, at timestamp_ntz")
    row = df.select(age_by_days("dob", "at"), calendar_age("dob", "at")).collect()[0]
    assert tuple(row) == (60, 59)


def test_open_stays_are_skipped(spark):
    t = tables(spark, admissions="""
subject_id,hadm_id,admittime,dischtime
1,1,2100-01-01,2100-01-05
1,2,2100-02-01,
""", icustays="""
hadm_id,icustay_id,intime,outtime
1,10,2100-01-01,2100-01-02 12:00:00
1,11,2100-01-03,
2,20,2100-02-01,
""")
    got = {r.hadm_id: (r.hospital_days, r.n_stays, r.icu_days)
           for r in episodes.admission_durations(t).collect()}
    assert got == {1: (4.0, 2, 1.5), 2: (None, 1, None)}


def test_null_start_date_wins_then_larger_admission(spark):
    t = tables(spark, prescriptions="""
subject_id,hadm_id,startdate,drug
1,10,2100-01-01,Simvastatin 40mg Tab
1,11,,Ezetimibe-Simvastatin
2,20,2100-01-05,Simvastatin
2,21,2100-01-05,Simvastatin
2,19,2100-01-04,Simvastatin
3,30,2100-01-01,SIMVASTATIN
4,40,2100-01-01,
""")
    assert sorted(tuple(r) for r in profiles.anchor_admissions(t).collect()) == [(1, 11), (2, 21)]
    assert [tuple(r) for r in profiles.patient_anchor(t, 2).collect()] == [(2, 21)]
    assert profiles.patient_anchor(t, 3).count() == 0


def test_anchor_without_icu_stay(spark):
    t = tables(spark, patients="""
subject_id,gender,dob
1,F,2040-01-01
""", admissions="""
subject_id,hadm_id,admittime,dischtime
1,10,2100-01-01,2100-01-03
""", prescriptions="""
subject_id,hadm_id,startdate,drug
1,10,2100-01-02,Simvastatin
""")
    anchors = profiles.anchor_admissions(t)
    assert profiles.admission_stay_times(t, anchors).count() == 0
    row = profiles.admission_summary(t, anchors).collect()[0]
    assert (row.hosp_los, row.total_icu_los, row.all_wards) == (None, None, "")


def test_death_bounds(spark):
    df = spark.createDataFrame([
        (datetime(2100, 1, 1, 0), datetime(2100, 1, 1, 6), datetime(2100, 1, 2)),
        (datetime(2100, 1, 2, 6, 0, 1), datetime(2100, 1, 1, 6), datetime(2100, 1, 2)),
        (datetime(2100, 1, 2, 6), datetime(2100, 1, 1, 6), datetime(2100, 1, 2)),
        (datetime(2100, 1, 1, 7), datetime(2100, 1, 1, 6), None),
        (None, datetime(2100, 1, 1, 6), datetime(2100, 1, 2)),
    ], "dod timestamp_ntz, intime timestamp_ntz, outtime timestamp_ntz")
    flags = [r[0] for r in df.select(within_padded("dod", "intime", "outtime", 6)).collect()]
    assert flags == [True, False, True, False, False]


def test_death_in_two_padded_stays(spark):
    t = tables(spark, patients="""
subject_id,gender,dob,dod
1,F,2040-01-01,2101-01-10 03:00:00
""", admissions="""
subject_id,hadm_id,admittime,dischtime
1,10,2101-01-01,2101-01-10 05:00:00
""", icustays="""
hadm_id,icustay_id,first_careunit,intime,outtime,los
10,100,MICU,2101-01-01,2101-01-10,9.0
10,101,CCU,2101-01-10 02:00:00,2101-01-10 04:00:00,0.08
10,102,SICU,2101-01-10 04:00:00,,
""", diagnoses_icd="""
hadm_id,seq_num,icd9_code
10,1,V4500
""")
    assert sorted(r.icustay_id for r in cohorts.icu_death_cohort(t).collect()) == [100, 101]
    assert [tuple(r) for r in cohorts.icu_death_flags(t).collect()] == [(1, 10, True)]


def test_untitled_codes_drop_without_promotion(spark):
    t = tables(spark, diagnoses_icd="""
hadm_id,seq_num,icd9_code
1,1,9991
1,2,9992
1,3,9993
1,4,0010
2,2,0010
2,1,0020
2,,0030
""", d_icd_diagnoses="""
icd9_code,long_title
0010,Alpha
0020,Beta
0030,Gamma
""")
    got = {r.hadm_id: (r.n_items, r.diagnoses) for r in cohorts.top_priority_diagnoses(t).collect()}
    assert got == {2: (2, "Beta (0020), Alpha (0010)")}
    lists = {r.hadm_id: r.all_diagnoses for r in episodes.admission_diagnosis_lists(t).collect()}
    assert lists == {1: "Alpha (0010)", 2: "Beta (0020) | Alpha (0010) | Gamma (0030)"}


def test_empty_movements_still_give_total_row(spark):
    t = tables(spark)
    rows = [tuple(r) for r in units.unit_stay_comparison(t).collect()]
    assert rows == [("All ICUs", None, None, None, None)]
    assert [tuple(r) for r in units.unit_mean_with_total(t).collect()] == [("All ICUs", None, 0)]


def test_halves_round_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 2)).collect()] == [0.12, 0.38, 2.5]


def test_wards_keep_repeats_and_sort_null_units_last(spark):
    t = tables(spark, transfers="""
hadm_id,curr_careunit,curr_wardid,intime,outtime
1,MICU,23,2100-01-01,2100-01-02
1,MICU,23,2100-01-02,2100-01-03
1,,7,2100-01-03,2100-01-04
1,CCU,7,2100-01-04,2100-01-05
1,,,2100-01-05,
""")
    row = episodes.admission_ward_lists(t).collect()[0]
    assert (row.n_moves, row.all_wards) == (4, "7 (CCU) | 7  | 23 (MICU) | 23 (MICU)")


def test_drug_lists_sort_by_bytes(spark):
    t = tables(spark, prescriptions="""
subject_id,hadm_id,drug
1,1,Senna
1,1,SW
1,1,Senna
1,1,senna
1,1,
""")
    row = episodes.admission_drug_lists(t).collect()[0]
    assert (row.n_drugs, row.all_drugs) == (3, "SW | Senna | senna")


def test_days_between_keeps_negative_and_fraction(spark):
    df = spark.createDataFrame([(datetime(2100, 1, 2), datetime(2100, 1, 1, 12))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(days_between("a", "b")).collect()[0][0] == pytest.approx(-0.5)


def test_durations_ignore_session_time_zone(spark):
    df = spark.createDataFrame([
        (datetime(2100, 3, 14, 1, 30), datetime(2100, 3, 14, 3, 30, 0, 250000)),
        (datetime(2100, 11, 7, 0, 59, 59, 999999), datetime(2100, 11, 7, 2)),
        (datetime(2100, 1, 2), datetime(2099, 12, 31, 23)),
    ], "a timestamp_ntz, b timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = [r[0] for r in df.select(days_between("a", "b") * 24).collect()]
        ages = [r[0] for r in df.select(calendar_age("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == pytest.approx([2.0 + 0.25 / 3600, 1 + 1e-6 / 3600, -25.0], abs=1e-12)
    assert ages == [0, 0, -1]
