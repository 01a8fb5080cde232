"""Event log, early warning alerts, concurrent drugs and group comparison on small hand-worked tables."""

from datetime import datetime

import pytest

from tests.frames import tables
from wardscope.plans.episodes import concurrent_drugs
from wardscope.plans.monitoring import early_warning_alerts, early_warning_scores
from wardscope.plans.outcomes import baseline_characteristics
from wardscope.plans.timeline import patient_event_log, untimed_events


def test_the_log_numbers_each_event_once_and_counts_those_without_a_time(spark):
    t = tables(
        spark, patients="subject_id,dob,dod\n1,2070-01-01,2130-01-02\n2,2080-01-01,",
        admissions="hadm_id,subject_id,admittime,dischtime,admission_type\n10,1,2130-01-01 08:00:00,2130-01-02 09:00:00,URGENT",
        transfers="row_id,subject_id,hadm_id,intime,curr_careunit\n7,1,10,2130-01-01 08:00:00,\n7,1,10,2130-01-01 08:00:00,",
        diagnoses_icd="row_id,subject_id,hadm_id,icd9_code\n5,1,10,0010\n4,1,10,V450\n6,1,99,V450",
        prescriptions="row_id,subject_id,hadm_id,startdate,enddate,drug\n3,1,10,2130-01-02,,Aspirin",
        chartevents="row_id,subject_id,hadm_id,itemid,charttime,value,valuenum\n9,1,10,220045,2130-01-02 08:30:00,80,80")
    log = sorted((r.subject_id, r.position, r.event_type, r.source_id, r.hadm_id, r.code) for r in patient_event_log(t).collect())
    assert log == [
        (1, 1, "birth", 1, None, None), (1, 2, "admission", 10, 10, "URGENT"), (1, 3, "transfer", 7, 10, None),
        (1, 4, "death", 1, None, None), (1, 5, "drug_start", 3, 10, "Aspirin"), (1, 6, "measurement", 9, 10, "220045"),
        (1, 7, "diagnosis", 4, 10, "V450"), (1, 8, "diagnosis", 5, 10, "0010"), (1, 9, "discharge", 10, 10, None),
        (2, 1, "birth", 2, None, None)]
    assert {tuple(r) for r in untimed_events(t).collect()} == {("death", 1), ("drug_end", 1), ("diagnosis", 1)}


def test_alerts_add_the_latest_points_of_a_day_and_come_once_a_spell(spark):
    t = tables(spark, chartevents="""
row_id,hadm_id,itemid,charttime,valuenum
1,1,220210,2130-01-01 12:00:00,25
2,1,220277,2130-01-01 13:00:00,91
3,1,220045,2130-01-02 12:00:00,91
3,1,220045,2130-01-02 12:00:00,91
4,1,220045,2130-01-02 12:30:00,131
5,1,220050,2130-01-02 12:45:00,111
6,1,220179,2130-01-02 12:45:00,90
7,1,220179,2130-01-02 12:50:00,9999
8,1,223761,2130-01-02 12:55:00,102.3
9,1,220277,2130-01-02 13:30:00,96
10,1,220210,2130-01-02 14:00:00,8
11,2,220210,2130-01-01,0""")
    scores = {r.charttime: r.score for r in early_warning_scores(t).collect()}
    at = lambda day, hour, minute=0: datetime(2130, 1, day, hour, minute)
    assert scores == {
        at(1, 12): 3, at(1, 13): 6, at(2, 12): 7,  # a measurement of exactly a day ago still counts
        at(2, 12, 30): 6, at(2, 12, 45): 9, at(2, 12, 55): 11, at(2, 13, 30): 8, at(2, 14): 11}
    alerts = sorted(tuple(r) for r in early_warning_alerts(t).collect())
    assert alerts == [(1, at(2, 12), 7), (1, at(2, 12, 45), 9)]


def test_shared_days_count_once_for_each_patient_and_across_blocks(spark):
    t = tables(spark, prescriptions="""
row_id,subject_id,hadm_id,startdate,enddate,drug
1,1,1,2130-01-01,2130-04-10,Aspirin
2,1,2,2130-01-31,2130-02-02,heparin
3,1,2,2130-02-02,2130-02-05, Heparin
3,1,2,2130-02-02,2130-02-05, Heparin
4,1,3,2130-04-10,2130-04-20,HEPARIN
5,2,4,2130-01-01,2130-01-01,heparin
6,2,4,2130-01-01,2130-01-01,ASPIRIN
7,3,5,2130-01-01,2130-01-02,heparin
8,3,5,2130-01-03,2130-01-04,aspirin""")
    assert [tuple(r) for r in concurrent_drugs(t).collect()] == [("aspirin", "heparin", 2, 8)]


def test_groups_are_compared_by_means_and_shares(spark):
    people = [(1, "m", "2068-01-01"), (2, "F", "2066-01-01"), (3, "F", "2070-01-01"), (4, "F", "2068-01-01")]
    t = tables(
        spark, patients="subject_id,gender,dob\n" + "\n".join(f"{s},{g},{b}" for s, g, b in people),
        admissions="hadm_id,subject_id,admittime,admission_type,marital_status\n" + "\n".join(
            f"{s}0,{s},2130-06-01,URGENT,{'SINGLE' if s == 1 else ''}" for s, _, _ in people),
        diagnoses_icd="row_id,hadm_id,icd9_code\n" + "\n".join(f"{s},{s}0,V4501" for s, _, _ in people),
        transfers="row_id,hadm_id,curr_careunit,intime,outtime\n" + "\n".join(
            f"{2 * s + k},{s}0,{unit},2130-06-01,2130-06-02" for s, _, _ in people for k, unit in enumerate(["MICU", "CCU"])),
        prescriptions="row_id,hadm_id,drug\n1,10,Simvastatin\n2,20,Simvastatin 10mg")
    rows = {(r.characteristic, r.level): tuple(r)[2:] for r in baseline_characteristics(t).collect()}
    assert rows["age", None] == (2, 2, 63.0, 61.0, pytest.approx(2 / 2 ** 0.5))
    assert rows["comorbidity", None] == (2, 2, 0.0, 0.0, None)
    assert rows["gender", "M"] == (2, 2, 0.5, 0.0, pytest.approx(0.5 / 0.125 ** 0.5))
    assert rows["admission_type", "URGENT"] == (2, 2, 1.0, 1.0, None)
    assert rows["marital_status", None][2:4] == (0.5, 1.0)
    assert len(rows) == 2 + 2 + 1 + 1 + 2 + 1


def test_an_empty_cohort_still_has_its_means(spark):
    rows = [tuple(r) for r in baseline_characteristics(tables(spark)).collect()]
    assert sorted(rows) == [("age", None, 0, 0, None, None, None), ("comorbidity", None, 0, 0, None, None, None)]
