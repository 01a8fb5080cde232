"""Each analysis equals its DuckDB reference statement on the stored tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_tables
from wardscope import jobs
from wardscope.plans import reference_sql, reference_sql_names

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: duckdb_tables(f"{data_root}/{name}") for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, data_root, connections, folder, name):
    spark_rows = getattr(jobs, name)(spark, f"{data_root}/{folder}").toPandas()
    duck_rows = connections[folder].execute(reference_sql(name)).df()
    assert_same_rows(spark_rows, duck_rows)


def test_anchor_for_one_patient_equals_filtered_all(spark, data_root):
    folder = f"{data_root}/odd"
    every = jobs.anchor_admissions(spark, folder)
    for row in every.limit(5).collect():
        from wardscope.plans.profiles import patient_anchor
        from wardscope.sources.tables import ClinicalTables
        one = patient_anchor(ClinicalTables.from_folder(spark, folder), row.subject_id)
        assert [tuple(r) for r in one.collect()] == [tuple(row)]
