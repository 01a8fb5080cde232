"""Consistency checks on small made-up tables, against counts done by hand."""

from tests.frames import tables
from wardscope.plans import quality


def test_rule_counts_and_one_quarantine_row_per_repeated_row(spark):
    chart_header = "row_id,subject_id,hadm_id,itemid,charttime,value"
    # Row 1 appears 40 times (39 extra copies); row 2 twice, differing only in value,
    # so it is not a repeat; row 3 names an item the dictionary lacks, twice.
    chart = "\n".join([chart_header]
                      + ["1,9,100,211,2150-01-01 00:00:00,80"] * 40
                      + ["2,9,100,211,2150-01-01 01:00:00,81",
                         "2,9,100,211,2150-01-01 01:00:00,82",
                         "3,9,100,999,2150-01-01 02:00:00,7",
                         "3,9,100,999,2150-01-01 02:00:00,7"])
    t = tables(
        spark,
        admissions="""hadm_id,subject_id,admittime,dischtime
100,9,2150-01-01 00:00:00,2150-01-05 00:00:00
101,9,2150-02-02 00:00:00,2150-02-01 00:00:00
102,9,2150-03-01 00:00:00,""",
        icustays="""icustay_id,hadm_id,subject_id,intime,outtime
500,100,9,2150-01-01 00:00:00,
501,100,9,2150-01-02 00:00:00,2150-01-03 00:00:00""",
        transfers="""row_id,subject_id,hadm_id,intime,curr_careunit
7,9,100,2150-01-01 00:00:00,MICU
7,9,100,2150-01-01 00:00:00,MICU
7,9,100,2150-01-01 00:00:00,MICU
8,9,100,2150-01-01 00:00:00,""",
        diagnoses_icd="""row_id,subject_id,hadm_id,seq_num,icd9_code
1,9,100,1,4019
2,9,100,2,XXXX
3,9,100,3,""",
        d_icd_diagnoses="""icd9_code,short_title,long_title
4019,HTN,Hypertension""",
        chartevents=chart,
        d_items="""itemid,label,dbsource,linksto,param_type
211,Heart Rate,carevue,chartevents,Numeric""",
    )
    violations = quality.rule_violations(t)
    counts = {r.rule: r.n_rows for r in quality.violation_counts(violations).collect()}
    assert counts == {
        "discharge_before_admit": 1, "open_admission": 1, "open_icu_stay": 1,
        "unknown_diagnosis_code": 1, "unknown_item": 2, "repeated_transfer_row": 2,
        "repeated_diagnosis_row": 0, "repeated_chart_row": 40,
    }
    repeats = violations.where("rule = 'repeated_chart_row'").collect()
    assert sorted(r.copies for r in repeats) == [1, 39]
    assert violations.where("rule = 'unknown_item'").count() == 2
