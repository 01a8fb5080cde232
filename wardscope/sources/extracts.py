"""CSV extracts: written with a header and ``NULL`` for nulls, read back typed.

Text is written unchanged (leading zeros, commas, quotes and leading or trailing
spaces survive), timestamps as ``yyyy-MM-dd HH:mm:ss`` (with a fraction when one
is present), and reading always uses a declared schema, never inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NULL",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def _text_timestamps(df: DataFrame) -> DataFrame:
    # Whole-second timestamps as 'yyyy-MM-dd HH:mm:ss'; a fraction only when present.
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
            whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
            frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            c = F.when(F.date_trunc("second", c) == c, whole).otherwise(frac)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_extract(df: DataFrame, path: str, mode: str = "errorifexists",
                  headings: Sequence[str] | None = None) -> None:
    """Write ``df`` as a CSV folder with a header: ``headings``, or its lower-case column names."""
    named = _text_timestamps(df).toDF(*(headings or [c.lower() for c in df.columns]))
    named.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract with a declared schema; ``NULL`` reads as null.

    A value that does not fit its column type stops the read (FAILFAST).  Text may hold
    line breaks, so each file is read by one task; extracts are reports, not large tables.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST")
            .option("multiLine", "true").csv(path))
