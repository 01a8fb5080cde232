"""Physical plans stay JVM-side and distributed: no Python UDFs, no cartesian or
nested-loop joins, no windows without a partition key, and filters reach the scans."""

import re

import pytest

from wardscope import jobs

# Jobs that write output while they run; their plans are checked elsewhere.
WRITERS = {"load_clinical_tables", "clinical_data_checks", "write_report_extracts",
           "extract_round_trip", "streaming_vital_signs", "vital_hourly_latest",
           "streaming_unit_time"}
NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and n not in WRITERS
               and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"
    assert not re.search(r"Window \[.*\], \[\], \[", plan), f"{name} has an unpartitioned window"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(jobs.first_chart_time(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [In(itemid" in plan
    assert "ReadSchema: struct<hadm_id:bigint,itemid:int,charttime:timestamp_ntz>" in plan


def test_exact_summaries_never_gather_a_group(spark, data_root):
    # Spark's exact percentile keeps a whole group in one task; the summaries avoid it.
    plan = _plan(jobs.stay_length_summary(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"\bpercentile\(", plan)
    assert "percentile_approx" in plan
