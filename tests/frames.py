"""Building small clinical tables from CSV-like text for tests."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StructType, TimestampNTZType,
)

from wardscope.sources.schemas import TABLE_SCHEMAS
from wardscope.sources.tables import ClinicalTables


def _parse(text: str, dtype):
    if text == "":
        return None
    if isinstance(dtype, (LongType, IntegerType)):
        return int(text)
    if isinstance(dtype, DoubleType):
        return float(text)
    if isinstance(dtype, TimestampNTZType):
        fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
        return datetime.strptime(text, fmt)
    return text


def frame(spark: SparkSession, table: str, text: str) -> DataFrame:
    """Rows of ``table`` from CSV text with a header naming a subset of its columns.

    An empty field is null; a date without a time is midnight.
    """
    reader = csv.reader(io.StringIO(text.strip()))
    header = next(reader)
    schema = TABLE_SCHEMAS[table]
    sub = StructType([schema[c] for c in header])
    rows = [tuple(_parse(v, schema[c].dataType) for c, v in zip(header, rec)) for rec in reader]
    return spark.createDataFrame(rows, sub)


def tables(spark: SparkSession, **texts: str) -> ClinicalTables:
    """A table bundle from CSV text per table; absent tables are empty."""
    return ClinicalTables.from_frames(
        spark, **{name: frame(spark, name, text) for name, text in texts.items()})
