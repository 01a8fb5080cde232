"""Streaming reads of clinical tables arriving as Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardscope.sources.schemas import TABLE_SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` from Parquet files arriving in ``folder``.

    A table stored as a folder of part files (``<name>.parquet/``) is streamed from that
    folder.  Otherwise ``file_glob`` selects the table's files in ``folder`` (default
    ``<name>.parquet``, one file per table).  Files are taken in arrival order,
    ``max_files_per_trigger`` at a time; the schema is the declared one.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if file_glob is None and _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table's path is a folder: its files then lie below it, not at it."""
    try:
        files = spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False  # its files are yet to arrive
        raise
    return bool(files) and not files[0].path.endswith(path.rsplit("/", 1)[1])
