"""Values that are easily read wrongly: numbers before line breaks, fractions in whole-number
columns, and text with line breaks in CSV extracts."""

import pytest
from pyspark.sql import functions as F

from wardscope.plans.vitals import NUMBER_PATTERN
from wardscope.sources.extracts import read_extract, write_extract
from wardscope.sources.loading import typed_table
from wardscope.sources.schemas import TABLE_SCHEMAS


def test_a_number_before_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("-1.5e3",)], "value string")
    assert [r[0] for r in rows.select(F.col("value").rlike(NUMBER_PATTERN)).collect()] == [True, False, False, True]


@pytest.mark.parametrize("itemid, fits", [(220045.0, True), (1.9, False)])
def test_a_fraction_does_not_fit_a_whole_number_column(spark, itemid, fits):
    schema = TABLE_SCHEMAS["d_items"]
    raw = spark.createDataFrame([("x",)], "label string").select(
        *[F.lit(itemid).alias(f.name) if f.name == "itemid" else F.lit("x").cast(f.dataType).alias(f.name) for f in schema.fields])
    if fits:
        assert typed_table(raw, "d_items").first()["itemid"] == 220045
    else:
        with pytest.raises(Exception, match="does not fit int"):
            typed_table(raw, "d_items").collect()


def test_text_with_line_breaks_survives_an_extract(spark, scratch):
    rows = spark.createDataFrame([(1, "one\ntwo, \"three\""), (2, "plain")], "id int, title string")
    write_extract(rows, f"{scratch}/x")
    assert sorted(map(tuple, read_extract(spark, f"{scratch}/x", rows.schema).collect())) == sorted(map(tuple, rows.collect()))
