"""The bundle of clinical tables that every analysis takes as input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardscope.sources.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order and types.

    Columns missing from ``df`` become typed nulls and extra columns are dropped,
    so hand-built inputs with only the columns an analysis needs are accepted.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    """Location of one table: ``<folder>/<name>.parquet`` (a file or a folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class ClinicalTables:
    """Lazily opened clinical tables, each with its declared schema.

    Tables are opened on first access, so an analysis only touches the files it
    reads.  Build one from a folder of Parquet tables with :meth:`from_folder`,
    or from DataFrames with :meth:`from_frames`.
    """

    NAMES = tuple(TABLE_SCHEMAS)

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ClinicalTables":
        return cls(spark, folder=folder)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "ClinicalTables":
        unknown = set(frames) - set(TABLE_SCHEMAS)
        if unknown:
            raise ValueError(f"unknown clinical tables: {sorted(unknown)}")
        return cls(spark, frames={k: conform(v, TABLE_SCHEMAS[k]) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            schema = TABLE_SCHEMAS[name]
            if self.folder is None:
                self._frames[name] = self.spark.createDataFrame([], schema)
            else:
                self._frames[name] = self.spark.read.schema(schema).parquet(
                    table_path(self.folder, name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
