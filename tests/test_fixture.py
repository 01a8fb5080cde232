"""A small hand-computed example covering the profile, vital-sign, cohort and unit
analyses.  Every row is made up for the test."""

import pytest

from tests.frames import tables
from wardscope.plans import cohorts, profiles, units, vitals

PATIENTS = """
subject_id,gender,dob,dod
1,M,2040-03-10,
2,F,2038-06-01,2100-07-05 06:00:00
3,F,2040-01-10,
4,M,2035-01-01,2100-09-03 06:00:01
"""
ADMISSIONS = """
subject_id,hadm_id,admittime,dischtime,language,religion,marital_status,ethnicity
1,10,2100-03-10,2100-03-14,L1,R1,S1,X1
1,11,2101-05-01,2101-05-09,L1,R1,S2,X1
2,20,2100-07-01,2100-07-04,,R2,S1,X2
3,30,2100-01-01,2100-01-03,L2,,S1,X1
4,40,2100-09-01,2100-09-03,L1,R1,,X2
"""
ICUSTAYS = """
hadm_id,icustay_id,first_careunit,intime,outtime,los
10,100,CCU,2100-03-10,2100-03-11,1.0
11,110,MICU,2101-05-01,2101-05-03,2.0
11,111,CCU,2101-05-05,2101-05-06,1.0
20,200,MICU,2100-07-01,2100-07-05,4.0
30,300,SICU,2100-01-01,2100-01-02,1.0
40,400,CCU,2100-09-01,2100-09-03,2.0
"""
TRANSFERS = """
hadm_id,curr_careunit,curr_wardid,intime,outtime
10,CCU,7,2100-03-10,2100-03-11
11,MICU,23,2101-05-01,2101-05-02
11,MICU,23,2101-05-02,2101-05-03
11,,9,2101-05-03,2101-05-05
11,CCU,7,2101-05-05,2101-05-06
11,,,2101-05-09,
20,MICU,23,2100-07-01,2100-07-05
30,SICU,33,2100-01-01,2100-01-02
30,NWARD,40,2100-01-02,2100-01-03
40,CCU,7,2100-09-01,2100-09-03
"""
DIAGNOSES = """
hadm_id,seq_num,icd9_code
10,1,V4501
11,1,0010
11,2,V4501
11,3,V4502
20,1,0010
20,2,9999
20,3,0020
20,4,V4501
30,1,V4501
40,1,V4502
"""
CODES = '''
icd9_code,long_title
0010,"Alpha, acute"
0020,Beta
V4501,Device A
V4502,Device B
'''
PRESCRIPTIONS = """
subject_id,hadm_id,startdate,drug
1,10,2100-03-11,Simvastatin
1,11,2101-05-02,Simvastatin
1,11,2101-05-03,Simvastatin
1,11,2101-05-02,SZ Mix
2,20,2100-07-02,simvastatin
"""
CHARTEVENTS = """
row_id,hadm_id,itemid,charttime,valuenum
1,11,900001,2101-05-01 01:00:00,1
2,11,220045,2101-05-01 02:00:00,80
3,11,220179,2101-05-01 02:30:00,120
4,11,220045,2101-05-01 03:30:00,90
5,11,220045,2101-05-05 02:00:00,70
"""
ITEMS = """
itemid,label,category
220045,Pulse,Routine Vital Signs
220179,Systolic,Routine Vital Signs
900001,Other,Other
"""


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, patients=PATIENTS, admissions=ADMISSIONS, icustays=ICUSTAYS,
                  transfers=TRANSFERS, diagnoses_icd=DIAGNOSES, d_icd_diagnoses=CODES,
                  prescriptions=PRESCRIPTIONS, chartevents=CHARTEVENTS, d_items=ITEMS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_anchor_is_latest_matching_admission(t):
    assert rows(profiles.anchor_admissions(t)) == [(1, 11)]


def test_demographics_and_stay_times(t):
    anchors = profiles.anchor_admissions(t)
    assert rows(profiles.admission_demographics(t, anchors)) == [
        (1, 11, "M", 61, "L1", "R1", "S2", "X1")]
    assert rows(profiles.admission_stay_times(t, anchors)) == [(1, 11, 8.0, 3.0)]


def test_summary_lists(t):
    anchors = profiles.anchor_admissions(t)
    summary = profiles.admission_summary(t, anchors).collect()[0]
    assert summary.all_wards == "7 (CCU) | 9  | 23 (MICU) | 23 (MICU)"
    assert (summary.hosp_los, summary.total_icu_los) == (8.0, 3.0)
    lists = profiles.diagnosis_drug_summary(t, anchors).collect()[0]
    assert lists.all_diagnoses == "Alpha, acute (0010) | Device A (V4501) | Device B (V4502)"
    assert lists.all_drugs == "SZ Mix | Simvastatin"


def test_vital_counts_timeline_and_panels(t):
    anchors = profiles.anchor_admissions(t)
    counts = {r.label: r.unique_measures for r in vitals.vital_sign_counts(t, anchors).collect()}
    assert counts == {"Pulse": 3, "Systolic": 1}
    timeline = vitals.vital_timeline(t, anchors)
    hours = sorted((r.label, r.hours_since_admission) for r in timeline.collect())
    assert hours == [("Pulse", 0.0), ("Pulse", 1.5), ("Pulse", 96.0), ("Systolic", 0.5)]
    panels = sorted((r.label, r.hours_since_admission, r.panel)
                    for r in vitals.vital_panels(timeline).collect())
    assert panels == [("Pulse", 0.0, "Heart Rate"), ("Pulse", 1.5, "Heart Rate"),
                      ("Systolic", 0.5, "Blood Pressure")]


def test_cohort_and_death_flags(t):
    assert sorted(r.icustay_id for r in cohorts.icu_cohort(t).collect()) == [100, 110, 111, 200, 400]
    flags = {r.hadm_id: r.icu_death for r in cohorts.icu_death_flags(t).collect()}
    assert flags == {10: False, 11: False, 20: True, 40: False}


def test_stay_length_summary(t):
    summary = {(r.gender, r.icu_death): tuple(r)[2:] for r in
               cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t)).collect()}
    assert summary == {
        ("F", True): (3.0, 3.0, 3.0, 3.0, 3.0, 4.0, 4.0, 4.0, 4.0, 4.0),
        ("M", False): (2.0, 3.0, 4.0, 6.0, 8.0, 1.0, 1.5, 2.0, 2.5, 3.0)}
    approx = cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t), exact=False)
    assert approx.count() == 2


def test_audit(t):
    audit = {r.hadm_id: r.sanity_check for r in
             cohorts.stay_length_audit(cohorts.cohort_visit_lengths(t)).collect()}
    assert audit == {10: 0, 11: 0, 20: 1, 40: 0}


def test_death_listing(t):
    assert rows(cohorts.icu_death_listing(t)) == [
        (2, "MICU", "F", 62, 4.0, "Alpha, acute (0010), Beta (0020)")]


def test_unit_comparison(t):
    got = {r.curr_careunit: tuple(r)[1:] for r in units.unit_stay_comparison(t).collect()}
    expected = {"CCU": (4 / 3, 4 / 3, 1.0, 2.0), "MICU": (3.0, 3.0, 2.0, 4.0),
                "SICU": (1.0, None, None, None), "All ICUs": (11 / 6, 2.0, 4 / 3, 3.0)}
    assert got.keys() == expected.keys()
    for unit, values in expected.items():
        for a, b in zip(got[unit], values):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)
