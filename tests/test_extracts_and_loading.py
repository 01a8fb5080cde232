"""CSV extracts keep text and nulls; loading checks declared types.
The text values are made up for the tests."""

import glob
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from wardscope.sources.extracts import read_extract, write_extract
from wardscope.sources.loading import load_clinical_tables, typed_table
from wardscope.sources.schemas import TABLE_SCHEMAS
from wardscope.sources.tables import ClinicalTables, table_path

TRICKY = [
    (1, "0010", "Alpha, acute ", 'He said "no"', None, 2.675, datetime(2150, 1, 1, 6, 30)),
    (2, "V4501", " leading", "", "x", None, None),
    (3, None, "naïve – dash", "line", "y", 1e-07, datetime(2150, 2, 3, 4, 5, 6, 123456)),
]
SCHEMA = ("id long, code string, title string, quote string, other string, x double, "
          "t timestamp_ntz")


def test_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    write_extract(df, f"{scratch}/extract")
    back = read_extract(spark, f"{scratch}/extract", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(p).read() for p in sorted(
        glob.glob(f"{scratch}/extract/*.csv")))
    assert text.startswith("id,code,title,quote,other,x,t")
    assert "NULL" in text and "2150-01-01 06:30:00" in text


def test_typed_table_rejects_values_that_do_not_fit(spark):
    raw = spark.createDataFrame([("1", "F"), ("two", "M")], "subject_id string, gender string")
    full = raw.selectExpr("subject_id", "gender", "CAST(NULL AS timestamp_ntz) AS dob",
                          "CAST(NULL AS timestamp_ntz) AS dod",
                          "CAST(NULL AS timestamp_ntz) AS dod_hosp", "'1' AS expire_flag")
    with pytest.raises(Exception, match="table patients, column subject_id"):
        typed_table(full, "patients").collect()
    good = full.where("subject_id = '1'")
    assert typed_table(good, "patients").schema == TABLE_SCHEMAS["patients"]


def test_load_writes_typed_tables(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    counts = {r.table_name: r.row_count
              for r in load_clinical_tables(spark, source, f"{scratch}/typed").collect()}
    assert set(counts) == set(TABLE_SCHEMAS)
    for name, n in counts.items():
        assert spark.read.parquet(table_path(source, name)).count() == n
    typed = ClinicalTables.from_folder(spark, f"{scratch}/typed")
    original = ClinicalTables.from_folder(spark, source)
    assert typed.diagnoses_icd.exceptAll(original.diagnoses_icd).count() == 0
    assert typed.chartevents.exceptAll(original.chartevents).count() == 0
    assert original.chartevents.exceptAll(typed.chartevents).count() == 0
    # Each written charting file is ordered by item, then admission.
    files = glob.glob(f"{table_path(f'{scratch}/typed', 'chartevents')}/*.parquet")
    assert files
    for path in files:
        keys = pq.read_table(path, columns=["itemid", "hadm_id"]).to_pylist()
        pairs = [(k["itemid"], k["hadm_id"]) for k in keys]
        assert pairs == sorted(pairs)


def test_report_extracts_count_what_they_write(spark, data_root, scratch):
    from wardscope.plans.reports import build_reports, write_report_extracts

    t = ClinicalTables.from_folder(spark, f"{data_root}/odd")
    counts = {r.report: r.row_count for r in write_report_extracts(t, f"{scratch}/reports").collect()}
    reports = build_reports(t)
    assert set(counts) == set(reports)
    for name, df in reports.items():
        lowered = df.select(*[df[c].alias(c.lower()) for c in df.columns])
        back = read_extract(spark, f"{scratch}/reports/{name}", lowered.schema)
        assert back.count() == counts[name] == df.count()
