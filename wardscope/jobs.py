"""Runnable jobs: one function per analysis, taking a session and a table folder.

Each job opens the clinical tables stored as ``<folder>/<name>.parquet`` and
returns the analysis as a DataFrame with default parameters.  Most run nothing until the
caller acts on it; the vital-sign series, exact summaries and survival first run a part
whose result they use more than once.  Jobs that write (typed tables, extracts, streams)
do so below a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardscope.plans import cohorts, episodes, illness, monitoring, outcomes, profiles, quality, reports, units
from wardscope.plans import timeline, vitals, wards
from wardscope.session import new_work_dir
from wardscope.sources.loading import load_clinical_tables as _load
from wardscope.sources.tables import ClinicalTables
from wardscope.streaming import charting
from wardscope.streaming.sources import table_stream


_log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str) -> ClinicalTables:
    return ClinicalTables.from_folder(spark, folder)


def _anchored(spark, folder):
    t = _t(spark, folder)
    return t, profiles.anchor_admissions(t)


# Loading ---------------------------------------------------------------------------

def load_clinical_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, new_work_dir(spark, "typed-tables"))


# Anchor admissions and profiles -----------------------------------------------------

def anchor_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.anchor_admissions(_t(spark, folder))


def patient_anchor_admission(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.patient_anchor(_t(spark, folder))


def admission_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.admission_demographics(*_anchored(spark, folder))


def admission_stay_times(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.admission_stay_times(*_anchored(spark, folder))


def admission_wards(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.admission_wards(*_anchored(spark, folder))


def admission_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.admission_diagnoses(*_anchored(spark, folder))


def admission_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.admission_drugs(*_anchored(spark, folder))


def admission_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.admission_summary(*_anchored(spark, folder))


def diagnosis_drug_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.diagnosis_drug_summary(*_anchored(spark, folder))


def patient_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.patient_profile_report(_t(spark, folder))


def matching_drug_orders(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.matching_orders(_t(spark, folder))


# Vital signs --------------------------------------------------------------------------

def vital_signs(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.vital_signs(*_anchored(spark, folder))


def vital_sign_counts(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.vital_sign_counts(*_anchored(spark, folder))


def vital_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.vital_timeline(*_anchored(spark, folder))


def vital_panels(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.vital_panels(vitals.vital_timeline(*_anchored(spark, folder)))


def all_admission_vital_signs(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.all_admission_vital_signs(_t(spark, folder))


def vital_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.vital_hourly_profile(_t(spark, folder))


def item_measure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.item_measure_counts(_t(spark, folder))


def first_chart_time(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.first_chart_time(_t(spark, folder))


def chart_value_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return vitals.chart_value_numbers(_t(spark, folder))


# ICU cohort and outcomes --------------------------------------------------------------

def icu_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.icu_cohort(_t(spark, folder))


def icu_death_flags(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.icu_death_flags(_t(spark, folder))


def cohort_visit_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_visit_lengths(_t(spark, folder))


def stay_length_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.stay_length_summary(cohorts.cohort_visit_lengths(_t(spark, folder)))


def stay_length_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.stay_length_summary(cohorts.cohort_visit_lengths(_t(spark, folder)),
                                       exact=False)


def hospital_stay_table(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.stay_length_table(stay_length_summary(spark, folder), "hospital_days")


def icu_stay_table(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.stay_length_table(stay_length_summary(spark, folder), "icu_days")


def stay_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.stay_length_audit(cohorts.cohort_visit_lengths(_t(spark, folder)))


def audit_stay_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return cohorts.audit_stay_timestamps(
        t, cohorts.stay_length_audit(cohorts.cohort_visit_lengths(t)))


def cohort_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_group_counts(cohorts.cohort_visit_lengths(_t(spark, folder)))


def icu_death_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.icu_death_cohort(_t(spark, folder))


def icu_death_listing(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.icu_death_listing(_t(spark, folder))


def icu_death_table(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.icu_death_table(icu_death_listing(spark, folder))


def cohort_survival(spark: SparkSession, folder: str) -> DataFrame:
    follow_up = cohorts.cohort_follow_up(_t(spark, folder)).checkpoint()
    _log.warning("cohort survival leaves out %d admissions without usable follow-up",
                 follow_up.where("day IS NULL").count())
    return cohorts.cohort_survival(follow_up)


def icu_stay_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.icu_stay_deaths(_t(spark, folder))


def device_code_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.device_code_admissions(_t(spark, folder))


def top_priority_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.top_priority_diagnoses(_t(spark, folder))


# Care units ---------------------------------------------------------------------------

def unit_time(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_time(_t(spark, folder))


def exposure_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return units.exposure_cohort(_t(spark, folder))


def unit_stay_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_stay_comparison(_t(spark, folder))


def unit_stay_long(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_stay_long(units.unit_stay_comparison(_t(spark, folder)))


def unit_mean_with_total(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_mean_with_total(_t(spark, folder))


def drug_exposure_flags(spark: SparkSession, folder: str) -> DataFrame:
    return units.drug_exposure_flags(_t(spark, folder))


def cohort_exposure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return units.cohort_exposure_counts(units.exposure_cohort(_t(spark, folder)))


# Every admission ----------------------------------------------------------------------

def admission_ages(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.admission_ages(_t(spark, folder))


def admission_durations(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.admission_durations(_t(spark, folder))


def icu_time_sources(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.icu_time_sources(_t(spark, folder))


def icu_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.icu_readmissions(_t(spark, folder))


def drug_courses(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.drug_courses(_t(spark, folder))


def concurrent_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.concurrent_drugs(_t(spark, folder))


def icu_los_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.icu_los_mismatches(_t(spark, folder))


def admission_unit_paths(spark: SparkSession, folder: str) -> DataFrame:
    return units.admission_unit_paths(_t(spark, folder))


def unit_transfer_paths(spark: SparkSession, folder: str) -> DataFrame:
    return units.unit_transfer_paths(_t(spark, folder))


def admission_ward_lists(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.admission_ward_lists(_t(spark, folder))


def admission_drug_lists(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.admission_drug_lists(_t(spark, folder))


def admission_diagnosis_lists(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.admission_diagnosis_lists(_t(spark, folder))


# Illness and outcomes -------------------------------------------------------------------

def admission_comorbidity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return illness.admission_comorbidity_scores(_t(spark, folder))


def similar_admissions(spark: SparkSession, folder: str) -> DataFrame:
    return illness.similar_admissions(_t(spark, folder))


def exposure_effect(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.exposure_effect(_t(spark, folder))


def icu_death_risk(spark: SparkSession, folder: str) -> DataFrame:
    scored = outcomes.icu_death_risk(_t(spark, folder)).checkpoint()
    _log.warning("log loss of the estimated risks: %s; of the overall share of deaths: %s",
                 *outcomes.log_losses(scored, "died"))
    return scored


def unit_mortality_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.unit_mortality_ratios(_t(spark, folder))


def baseline_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.baseline_characteristics(_t(spark, folder))


def early_warning_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.early_warning_alerts(_t(spark, folder))


def patient_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log, stored as a table; events that have no place in it are counted in the job's log."""
    t, path = _t(spark, folder), f"{new_work_dir(spark, 'event-log')}/events"
    timeline.patient_event_log(t).write.parquet(path)
    untimed = {r["event_type"]: r["n_events"] for r in timeline.untimed_events(t).collect()}
    _log.warning("events without a time: %s", untimed or "none")
    return spark.read.parquet(path)


def low_oxygen_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.low_oxygen_episodes(_t(spark, folder))


def unit_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return wards.unit_occupancy(_t(spark, folder))


def ward_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return wards.ward_contacts(_t(spark, folder))


# Data checks and extracts --------------------------------------------------------------

def clinical_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per rule, from the rows written aside to a quarantine table."""
    path = f"{new_work_dir(spark, 'quarantine')}/violations"
    quality.rule_violations(_t(spark, folder)).write.parquet(path)
    return quality.violation_counts(spark.read.parquet(path))


def write_report_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.write_report_extracts(_t(spark, folder), new_work_dir(spark, "extracts"))


def report_tables(spark: SparkSession, folder: str,
                  choices: reports.ReportChoices = reports.ReportChoices()) -> DataFrame:
    return reports.write_report_tables(_t(spark, folder), new_work_dir(spark, "report-tables"), choices)


def extract_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    listing = cohorts.icu_death_listing(_t(spark, folder))
    path = f"{new_work_dir(spark, 'extracts')}/icu_death_listing"
    return reports.extract_round_trip(listing, path)


# Streaming ----------------------------------------------------------------------------

# A first load of a large table goes in steps of this many files, and resumes at the last one.
FILES_PER_TRIGGER = 1000


def streaming_vital_signs(spark: SparkSession, folder: str) -> DataFrame:
    stream = table_stream(spark, folder, "chartevents", max_files_per_trigger=FILES_PER_TRIGGER)
    return charting.stream_vital_signs(stream, _t(spark, folder).d_items,
                                       new_work_dir(spark, "vital-stream"))


def vital_hourly_latest(spark: SparkSession, folder: str) -> DataFrame:
    stream = table_stream(spark, folder, "chartevents", max_files_per_trigger=FILES_PER_TRIGGER)
    return charting.stream_vital_latest(stream, new_work_dir(spark, "vital-latest"))


def streaming_unit_time(spark: SparkSession, folder: str) -> DataFrame:
    stream = table_stream(spark, folder, "transfers", max_files_per_trigger=FILES_PER_TRIGGER)
    return charting.stream_unit_time(stream, new_work_dir(spark, "unit-time-stream"))
