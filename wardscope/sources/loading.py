"""Loading the clinical tables into typed tables, with strict type checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardscope.sources.schemas import TABLE_SCHEMAS
from wardscope.sources.tables import table_path

# Sort keys of each stored table, applied within each write task (no shuffle).
# Charting is read mostly by item (a few vital-sign items) and joined by
# admission; clustering the rows this way lets the Parquet min/max statistics
# of each row group skip most of the file for an item filter.  The other tables
# are joined by admission or patient.
CLUSTER_KEYS = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "icustays": ("hadm_id", "intime"),
    "transfers": ("hadm_id", "intime"),
    "diagnoses_icd": ("hadm_id", "seq_num"),
    "prescriptions": ("hadm_id",),
    "chartevents": ("itemid", "hadm_id", "charttime"),
    "d_items": ("itemid",),
    "d_icd_diagnoses": ("icd9_code",),
}


def typed_table(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` cast to the declared schema of table ``name``.

    Every declared column must be present.  A non-null value that does not fit
    its declared type raises an error naming the table and column, instead of
    silently becoming null.  Text columns pass through unchanged.
    """
    schema = TABLE_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns {missing}")
    cols = []
    for field in schema.fields:
        src = F.col(field.name)
        if raw.schema[field.name].dataType == field.dataType:
            cols.append(src.alias(field.name))
            continue
        cast = src.try_cast(field.dataType)
        message = F.concat(F.lit(f"table {name}, column {field.name}: value '"),
                           src.cast("string"), F.lit(f"' does not fit {field.dataType.simpleString()}"))
        lost = cast.isNull()
        if isinstance(raw.schema[field.name].dataType, NumericType) and isinstance(field.dataType, NumericType):
            # A number must come back unchanged: 1.9 is not an int.
            lost = lost | (cast.try_cast(raw.schema[field.name].dataType) != src)
        cols.append(F.when(src.isNotNull() & lost, F.raise_error(message))
                    .otherwise(cast).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def load_clinical_tables(spark: SparkSession, source: str, target: str,
                         parallelism: int = 9) -> DataFrame:
    """Read each clinical table from ``source``, check and cast it to its declared
    schema, and write it as Parquet under ``target`` (``<name>.parquet`` folders,
    readable by :meth:`ClinicalTables.from_folder`).

    Each write task sorts its rows by the table's :data:`CLUSTER_KEYS`.  The
    tables are written by independent jobs submitted from ``parallelism``
    driver threads.  Returns one row per table with the number of rows written,
    observed in the write job itself.
    """
    def load(name: str) -> tuple[str, int]:
        raw = spark.read.parquet(table_path(source, name))
        observation = Observation()
        (typed_table(raw, name).observe(observation, F.count(F.lit(1)).alias("rows"))
         .sortWithinPartitions(*CLUSTER_KEYS.get(name, ()))
         .write.mode("errorifexists").parquet(table_path(target, name)))
        return name, int(observation.get["rows"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(load, TABLE_SCHEMAS))
    return spark.createDataFrame(counts, "table_name string, row_count long")
