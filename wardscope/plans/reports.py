"""Running every report and saving each as a CSV extract."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardscope.plans import cohorts, profiles, units, vitals
from wardscope.plans import defaults as D
from wardscope.sources.extracts import read_extract, write_extract
from wardscope.sources.tables import ClinicalTables


def build_reports(t: ClinicalTables) -> dict[str, DataFrame]:
    """Report name -> lazy DataFrame, with default parameters.

    The anchors and the stay-length summary are built once and shared by the
    reports that use them.
    """
    anchors = profiles.anchor_admissions(t)
    summary = cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t))
    comparison = units.unit_stay_comparison(t)
    return {
        "admission_summary": profiles.admission_summary(t, anchors),
        "diagnosis_drug_summary": profiles.diagnosis_drug_summary(t, anchors),
        "vital_panels": vitals.vital_panels(vitals.vital_timeline(t, anchors)),
        "hospital_stay_table": cohorts.stay_length_table(summary, "hospital_days"),
        "icu_stay_table": cohorts.stay_length_table(summary, "icu_days"),
        "icu_death_listing": cohorts.icu_death_listing(t),
        "unit_stay_comparison": comparison,
        "unit_stay_long": units.unit_stay_long(comparison),
    }


def write_observed(df: DataFrame, write: Callable[[DataFrame], None], *aggregates: Column) -> dict[str, int]:
    """Run ``write`` on ``df`` and return aggregates over the rows it wrote.

    They are observed inside the write job itself, so the output is not read again.
    """
    observation = Observation()
    write(df.observe(observation, *aggregates))
    return observation.get


def write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote."""
    return int(write_observed(df, write, F.count(F.lit(1)).alias("rows"))["rows"])


def write_report_extracts(t: ClinicalTables, out_dir: str, parallelism: int = 8) -> DataFrame:
    """Write every report as ``<out_dir>/<report>`` CSV folders.

    The reports are independent, so their write jobs are submitted from
    ``parallelism`` driver threads and run side by side on the cluster.
    Returns one row per report with the number of rows written.
    """
    reports = build_reports(t)

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        return name, write_counted(df, lambda d: write_extract(d, f"{out_dir.rstrip('/')}/{name}"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(write, reports.items()))
    return t.spark.createDataFrame(counts, "report string, row_count long")


@dataclass(frozen=True)
class ReportChoices:
    """Whom the report tables are about; every table they concern follows them."""

    subject_id: int = D.SUBJECT_ID
    drug: str = D.DRUG
    age_range: tuple[int, int] = D.AGE_RANGE
    code_prefix: str = D.CODE_PREFIX


_STAY_HEADINGS = ("Gender", "Died in ICU", "Min", "Q1", "Median", "Q3", "Max")
#: Headings of each report table, in the order of its columns.
REPORT_HEADINGS = {
    "patient_summary": ("Gender", "Age at Admission", "Language", "Religion", "Marital Status", "Ethnicity",
                        "Hospital Admission", "All ICU Visits", "Wards Visited"),
    "patient_lists": ("Diagnoses", "Prescriptions"),
    "hospital_stays": _STAY_HEADINGS,
    "icu_stays": _STAY_HEADINGS,
    "icu_deaths": ("Subject ID", "First Careunit", "Sex", "Age", "Days in ICU",
                   "Top Priority ICD9 Diagnoses/Codes"),
}


def report_table_data(t: ClinicalTables, choices: ReportChoices) -> dict[str, DataFrame]:
    """The rows of each report table, with as many columns as it has headings."""
    profile = profiles.patient_profile_report(t, choices.subject_id, choices.drug).drop(*profiles.IDS).checkpoint()
    lists = ["all_diagnoses", "all_drugs"]
    cohort = {"age_range": choices.age_range, "code_prefix": choices.code_prefix}
    summary = cohorts.stay_length_summary(cohorts.cohort_visit_lengths(t, **cohort))
    return {
        "patient_summary": profile.drop(*lists),
        "patient_lists": profile.select(*lists),
        "hospital_stays": cohorts.stay_length_table(summary, "hospital_days"),
        "icu_stays": cohorts.stay_length_table(summary, "icu_days"),
        "icu_deaths": cohorts.icu_death_table(cohorts.icu_death_listing(t, **cohort)),
    }


def write_report_tables(t: ClinicalTables, out_dir: str, choices: ReportChoices = ReportChoices(),
                        parallelism: int = 5) -> DataFrame:
    """Write the five report tables under their headings, as CSV folders ``<out_dir>/<table>``.

    Returns a row per table and heading: its position, the table's rows and how many of them
    have a value there, all counted while writing.
    """
    def write(item: tuple[str, DataFrame]) -> list[tuple]:
        name, df = item
        headings = REPORT_HEADINGS[name]
        seen = write_observed(df, lambda d: write_extract(d, f"{out_dir.rstrip('/')}/{name}", headings=headings),
                              F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in df.columns])
        return [(name, place, heading, seen["rows"], seen[column])
                for place, (heading, column) in enumerate(zip(headings, df.columns), start=1)]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [row for part in pool.map(write, report_table_data(t, choices).items()) for row in part]
    return t.spark.createDataFrame(
        rows, "report_table string, position int, heading string, n_rows long, n_filled long")


def extract_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as an extract and read it back with ``df``'s own schema."""
    write_extract(df, path)
    return read_extract(df.sparkSession, path, df.schema)
