"""Reading the corpus tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of the six ASCII white-space characters part words; nothing else does.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as a Parquet file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once for each row however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def id_remainder(key: Column, parts: int) -> Column:
    """A stable split of ids into parts: crc32 of the id's text, modulo ``parts``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts
