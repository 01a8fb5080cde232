"""Consistency checks of the clinical tables.

Each rule selects the rows breaking it.  :func:`rule_violations` returns them as
one table with the rule's name, ready to be written aside for review, and
:func:`violation_counts` counts them per rule (every rule appears, with 0 when
nothing breaks it).  Inputs are never changed.

A row repeated in every column is set aside once, with ``copies`` holding the
number of extra copies; every other breaking row has ``copies`` 1.  The repeats
are found by an aggregation that collapses copies on the map side, so a row
copied into a large share of a table never has its copies gathered, or emitted,
by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardscope.sources.tables import ClinicalTables

RULES = ("discharge_before_admit", "open_admission", "open_icu_stay", "unknown_diagnosis_code",
         "unknown_item", "repeated_transfer_row", "repeated_diagnosis_row", "repeated_chart_row")


def _row_json(columns: list[str]) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def _each(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as one breaking row."""
    return df.withColumn("copies", F.lit(1).cast("long"))


def _extra_copies(df: DataFrame) -> DataFrame:
    """Each row repeated in every column, once, with its number of extra copies."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") > 1).withColumn("copies", F.col("_n") - 1).drop("_n")


def rule_violations(t: ClinicalTables) -> DataFrame:
    """Rows breaking each rule: ``rule``, ``source_table``, the row as JSON and
    ``copies``, the number of breaking rows it stands for."""
    adm, icu, dx = t.admissions, t.icustays, t.diagnoses_icd
    # Both dictionaries have a fixed size and are broadcast for the anti-joins.
    codes = F.broadcast(t.d_icd_diagnoses.select("icd9_code"))
    items = F.broadcast(t.d_items.select("itemid"))
    checks = [
        ("discharge_before_admit", "admissions",
         _each(adm.where(F.col("dischtime") < F.col("admittime")))),
        ("open_admission", "admissions", _each(adm.where(F.col("dischtime").isNull()))),
        ("open_icu_stay", "icustays", _each(icu.where(F.col("outtime").isNull()))),
        ("unknown_diagnosis_code", "diagnoses_icd",
         _each(dx.where(F.col("icd9_code").isNotNull()).join(codes, "icd9_code", "left_anti"))),
        ("unknown_item", "chartevents",
         _each(t.chartevents.join(items, "itemid", "left_anti"))),
        ("repeated_transfer_row", "transfers", _extra_copies(t.transfers)),
        ("repeated_diagnosis_row", "diagnoses_icd", _extra_copies(dx)),
        ("repeated_chart_row", "chartevents", _extra_copies(t.chartevents)),
    ]
    parts = [df.select(F.lit(rule).alias("rule"), F.lit(table).alias("source_table"),
                       _row_json([c for c in df.columns if c != "copies"]).alias("row_json"),
                       "copies") for rule, table, df in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def violation_counts(violations: DataFrame) -> DataFrame:
    """Breaking rows per rule, with every rule present."""
    spark = violations.sparkSession
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    counts = violations.groupBy("rule").agg(F.sum("copies").alias("n_rows"))
    return rules.join(counts, "rule", "left").select(
        "rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
