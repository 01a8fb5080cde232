"""Time per care unit from ward movements, and comparisons of cohort groups.

Unit time sums the lengths of the ward movements of an admission in each care
unit.  The comparison averages those (admission, unit) times per unit and
overall for four groups: everyone, the age and device cohort, and cohort
admissions with and without an order of the drug.  The four means come from one
aggregation with conditional sums; the overall row is derived from the per-unit
sums, so it averages (admission, unit) rows, not unit means.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import MICROS_PER_DAY, calendar_age, micros_between
from wardscope.functions.temporal import micros_to_days
from wardscope.functions.text import ordered_list
from wardscope.operators.means import means_with_total
from wardscope.operators.ordered import hour_bucket, with_next
from wardscope.plans import defaults as D
from wardscope.sources.tables import ClinicalTables

COMPARISON_COLUMNS = tuple(D.GROUP_LABELS)


def unit_time_micros(t: ClinicalTables, exclude_unit: str = D.EXCLUDE_UNIT) -> DataFrame:
    """Per (admission, care unit): summed closed-movement microseconds."""
    moves = t.transfers.where(F.col("curr_careunit").isNotNull()
                              & ~F.col("curr_careunit").contains(exclude_unit))
    return moves.groupBy("hadm_id", "curr_careunit").agg(
        F.sum(micros_between("intime", "outtime")).alias("unit_micros"))


def unit_time(t: ClinicalTables, exclude_unit: str = D.EXCLUDE_UNIT) -> DataFrame:
    """Days per admission in each care unit (null when every movement is open)."""
    return unit_time_micros(t, exclude_unit).select(
        "hadm_id", "curr_careunit", micros_to_days("unit_micros").alias("unit_days"))


def exposed_admissions(t: ClinicalTables, drug: str = D.DRUG) -> DataFrame:
    """Distinct admissions with an order whose drug contains ``drug``."""
    return t.prescriptions.where(F.col("drug").contains(drug)).select("hadm_id").distinct()


def drug_exposure_flags(t: ClinicalTables, drug: str = D.DRUG) -> DataFrame:
    """Every admission with ``exposed``: some order of it names the drug."""
    exposed = exposed_admissions(t, drug).withColumn("_x", F.lit(True))
    return (t.admissions.select("subject_id", "hadm_id").join(exposed, "hadm_id", "left")
            .select("subject_id", "hadm_id", F.coalesce("_x", F.lit(False)).alias("exposed")))


def cohort_admissions(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
                      code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Admissions whose patient's calendar age is in range and that carry a code of
    the family; no ICU stay is required."""
    lo, hi = age_range
    adm = t.admissions.select("hadm_id", "subject_id", "admittime")
    pat = t.patients.select("subject_id", "dob")
    coded = t.diagnoses_icd.where(F.col("icd9_code").startswith(code_prefix)).select("hadm_id")
    return (adm.join(pat, "subject_id")
            .where(calendar_age("dob", "admittime").between(lo, hi))
            .join(coded, "hadm_id", "left_semi").select("subject_id", "hadm_id"))


def _flagged_unit_time(t: ClinicalTables, age_range, code_prefix, drug,
                       exclude_unit) -> DataFrame:
    """Unit time with ``in_cohort`` and ``exposed`` flags (never null)."""
    cohort = cohort_admissions(t, age_range, code_prefix).withColumn("in_cohort", F.lit(True))
    exposed = exposed_admissions(t, drug).withColumn("exposed", F.lit(True))
    return (unit_time_micros(t, exclude_unit)
            .join(cohort, "hadm_id", "left").join(exposed, "hadm_id", "left")
            .withColumn("in_cohort", F.coalesce("in_cohort", F.lit(False)))
            .withColumn("exposed", F.coalesce("exposed", F.lit(False))))


def exposure_cohort(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
                    code_prefix: str = D.CODE_PREFIX, drug: str = D.DRUG,
                    exclude_unit: str = D.EXCLUDE_UNIT) -> DataFrame:
    """Cohort (admission, unit) times flagged by drug exposure in the same admission."""
    flagged = _flagged_unit_time(t, age_range, code_prefix, drug, exclude_unit)
    return flagged.where("in_cohort").select(
        "subject_id", "hadm_id", "curr_careunit",
        micros_to_days("unit_micros").alias("unit_days"), "exposed")


def unit_stay_comparison(t: ClinicalTables, age_range: tuple[int, int] = D.AGE_RANGE,
                         code_prefix: str = D.CODE_PREFIX, drug: str = D.DRUG,
                         exclude_unit: str = D.EXCLUDE_UNIT,
                         total_label: str = D.TOTAL_LABEL) -> DataFrame:
    """Mean days per care unit and overall, for the four groups."""
    flagged = _flagged_unit_time(t, age_range, code_prefix, drug, exclude_unit)
    cohort, exposed = F.col("in_cohort"), F.col("exposed")
    groups = dict(zip(COMPARISON_COLUMNS, (
        F.lit(True), cohort, cohort & exposed, cohort & ~exposed)))
    return means_with_total(flagged, "curr_careunit", "unit_micros", groups, total_label,
                            float(MICROS_PER_DAY))


def unit_mean_with_total(t: ClinicalTables, exclude_unit: str = D.EXCLUDE_UNIT,
                         total_label: str = D.TOTAL_LABEL) -> DataFrame:
    """Mean unit days and row count per care unit, plus an overall row."""
    ut = unit_time_micros(t, exclude_unit)
    per_unit = ut.groupBy("curr_careunit").agg(
        F.sum(F.col("unit_micros").cast("decimal(38,0)")).alias("_s"),
        F.count("unit_micros").alias("_c"), F.count(F.lit(1)).alias("n_rows"))
    total = per_unit.agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"),
                         F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows")) \
        .select(F.lit(total_label).alias("curr_careunit"), "_s", "_c", "n_rows")
    both = per_unit.unionByName(total)
    return both.select("curr_careunit", F.when(F.col("_c") > 0, F.col("_s").cast("double")
                                               / F.col("_c") / F.lit(float(MICROS_PER_DAY)))
                       .alias("mean_days"), "n_rows")


def unit_stay_long(comparison: DataFrame, units: Sequence[str] = D.UNITS,
                   days_range: tuple[float, float] = D.DAYS_RANGE,
                   labels: Mapping[str, str] = D.GROUP_LABELS,
                   total_label: str = D.TOTAL_LABEL) -> DataFrame:
    """The comparison in long form for chosen units, with group labels and the
    overall mean of each column; values outside ``days_range`` become null."""
    lo, hi = days_range
    cols = list(labels)
    long = comparison.unpivot(["curr_careunit"], cols, "variable", "value")
    # One row per care unit and column: small whatever the size of the tables.
    total = F.when(F.col("curr_careunit") == F.lit(total_label), F.col("value"))
    long = long.withColumn("overall_value", F.max(total).over(Window.partitionBy("variable")))
    label_expr = None
    for name, label in labels.items():
        cond = F.col("variable") == F.lit(name)
        label_expr = F.when(cond, label) if label_expr is None else label_expr.when(cond, label)
    chosen = long.where(F.col("curr_careunit").isin(list(units)))
    return chosen.select(
        "curr_careunit", "variable",
        F.when(F.col("value").between(lo, hi), F.col("value")).alias("value"),
        label_expr.alias("group_label"), "overall_value")


def cohort_exposure_counts(exposure: DataFrame) -> DataFrame:
    """Per care unit: exposed and unexposed cohort rows and distinct admissions."""
    return exposure.groupBy("curr_careunit").agg(
        F.count(F.when(F.col("exposed"), 1)).alias("n_exposed"),
        F.count(F.when(~F.col("exposed"), 1)).alias("n_unexposed"),
        F.count_distinct("hadm_id").alias("n_admissions"))


def admission_unit_paths(t: ClinicalTables, sep: str = D.PATH_SEP) -> DataFrame:
    """Per admission: its care units in order of ward movement, with consecutive
    movements in the same unit merged into one step, and the number of steps.

    Movements without a care unit are left out; order is ``intime``, then
    ``row_id``.  A movement ends a step when the next movement of the admission
    is in another unit (or there is none).  The next movement comes from
    :func:`with_next`, which does not sort all movements of an admission in one
    task; copies of a movement fall inside one step, so they need no removal.
    """
    moves = t.transfers.where(F.col("curr_careunit").isNotNull()).select(
        "hadm_id", "row_id", "intime", "curr_careunit")
    stepped = with_next(moves, "hadm_id", ["intime", "row_id"], hour_bucket("intime", 24),
                        ["curr_careunit"])
    ends = stepped.where(F.col("next_curr_careunit").isNull()
                         | (F.col("next_curr_careunit") != F.col("curr_careunit")))
    return ends.groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        ordered_list(F.col("curr_careunit"), [F.col("intime"), F.col("row_id")], sep)
        .alias("unit_path"))


def unit_transfer_paths(t: ClinicalTables, sep: str = D.PATH_SEP) -> DataFrame:
    """How many admissions followed each path of care units (see
    :func:`admission_unit_paths`); a common path is counted with map-side
    partial aggregation."""
    return (admission_unit_paths(t, sep).groupBy("unit_path", "n_units")
            .agg(F.count(F.lit(1)).alias("n_admissions")))
