"""Vital-sign series, counts and timelines from charted measurements.

``chartevents`` is by far the largest table, and one long admission can hold a
large share of it.  Nothing here groups its rows by admission in one task:
counts and first times are map-side partial aggregates, and attaching an
admission's first time to its rows goes through :func:`salted_join`, which
spreads hot admissions over many tasks.  The item dictionary has a fixed size
and is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardscope.functions.temporal import micros_between, micros_to_hours
from wardscope.operators.skew import hot_keys, salted_join
from wardscope.plans import defaults as D
from wardscope.sources.tables import ClinicalTables

VITAL_COLS = ["charttime", "valuenum", "itemid", "label"]


def labelled_measurements(t: ClinicalTables, itemids: Sequence[int] = D.VITAL_ITEMIDS,
                          extra: Sequence[str] = ()) -> DataFrame:
    """Charted rows of the chosen items that exist in the item dictionary, labelled.

    The item filter is pushed into the Parquet scan; the dictionary (fixed size,
    a few hundred items) is broadcast, so no charting row is shuffled here.
    """
    items = F.broadcast(t.d_items.where(F.col("itemid").isin(list(itemids)))
                        .select("itemid", "label"))
    rows = t.chartevents.where(F.col("itemid").isin(list(itemids))).select(
        "row_id", "subject_id", "hadm_id", "charttime", "valuenum", "itemid", *extra)
    return rows.join(items, "itemid")


def _attach_admissions(rows: DataFrame, admissions: DataFrame | None) -> DataFrame:
    """Attach each row's admission facts and the admission's first ``charttime``.

    The per-admission table is checkpointed (one row per admission), so charting is read
    twice: once for it and once for the rows.  One partial aggregate gives every admission's first time and row count; it
    is narrowed to ``admissions`` (a per-admission table, such as the anchors)
    when given.  A single salted join then both keeps the rows of those
    admissions and attaches their facts, spreading each admission that holds
    more than one shuffle partition's share of the rows over as many tasks as
    its count needs.  Hot admissions are found among all admissions, before the
    narrowing: the rows of a heavy admission outside ``admissions`` are shuffled
    to the join too (to be dropped there), and must be spread as well.
    """
    counts = rows.groupBy("hadm_id").agg(F.min("charttime").alias("_first"),
                                         F.count(F.lit(1)).alias("_n")).checkpoint()
    hot = hot_keys(counts, "hadm_id", "_n")
    per_adm = counts.drop("_n")
    if admissions is not None:
        per_adm = per_adm.join(admissions, "hadm_id")
    return salted_join(rows, per_adm, "hadm_id", hot, salt_col="row_id")


def _hours_since_first() -> Column:
    return micros_to_hours(micros_between("_first", "charttime"))


def vital_signs(t: ClinicalTables, anchors: DataFrame,
                itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Labelled measurements of the chosen items in each anchor admission."""
    rows = labelled_measurements(t, itemids).drop("subject_id")
    return _attach_admissions(rows, anchors).select("subject_id", "hadm_id", *VITAL_COLS)


def vital_timeline(t: ClinicalTables, anchors: DataFrame,
                   itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Vital signs plus ``hours_since_admission``: hours since the admission's first
    selected measurement (not since admission time), so the earliest row has 0."""
    rows = labelled_measurements(t, itemids).drop("subject_id")
    return _attach_admissions(rows, anchors).select(
        "subject_id", "hadm_id", *VITAL_COLS, _hours_since_first().alias("hours_since_admission"))


def panel_of(itemid: Column, panels: Mapping[str, Sequence[int]]) -> Column:
    """The panel label of an item, null when it is in no panel."""
    expr = None
    for label, ids in panels.items():
        cond = itemid.isin(list(ids))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def vital_panels(timeline: DataFrame, panels: Mapping[str, Sequence[int]] = D.VITAL_PANELS,
                 hours_range: tuple[float, float] = D.HOURS_RANGE) -> DataFrame:
    """Plot-ready points: measured values within the hour window, with their panel.

    The window applies to hours already computed over all selected items.
    """
    lo, hi = hours_range
    return (timeline.withColumn("panel", panel_of(F.col("itemid"), panels))
            .where(F.col("valuenum").isNotNull() & F.col("panel").isNotNull()
                   & F.col("hours_since_admission").between(lo, hi)))


def vital_sign_counts(t: ClinicalTables, anchors: DataFrame,
                      category: str = D.VITAL_CATEGORY) -> DataFrame:
    """Per anchor admission and item label of the category: measured values.

    Charting is first reduced to per-(admission, item) counts, so only that
    small result meets the anchors.
    """
    per_item = measure_counts_by_item(t, category)
    return (per_item.join(anchors, "hadm_id")
            .groupBy("subject_id", "hadm_id", "label")
            .agg(F.sum("_n").alias("unique_measures")))


def measure_counts_by_item(t: ClinicalTables, category: str) -> DataFrame:
    """Per (admission, item, label) of the category: rows with a non-null value."""
    items = F.broadcast(t.d_items.where(F.col("category") == F.lit(category))
                        .select("itemid", "label"))
    return (t.chartevents.select("hadm_id", "itemid", "valuenum").join(items, "itemid")
            .groupBy("hadm_id", "itemid", "label")
            .agg(F.count("valuenum").alias("_n")))


def item_measure_counts(t: ClinicalTables, category: str = D.VITAL_CATEGORY) -> DataFrame:
    """Per admission and item label of the category: rows with a non-null value."""
    items = F.broadcast(t.d_items.where(F.col("category") == F.lit(category))
                        .select("itemid", "label"))
    return (t.chartevents.select("hadm_id", "itemid", "valuenum").join(items, "itemid")
            .groupBy("hadm_id", "label").agg(F.count("valuenum").alias("n_values")))


def all_admission_vital_signs(t: ClinicalTables,
                              itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Labelled vital-sign series of every admission with hours since its first one."""
    rows = labelled_measurements(t, itemids)
    return _attach_admissions(rows, None).select(
        "subject_id", "hadm_id", *VITAL_COLS, _hours_since_first().alias("hours_since_first"))


def first_chart_time(t: ClinicalTables, itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Per admission: earliest charting time of the items and the number of rows."""
    return (t.chartevents.where(F.col("itemid").isin(list(itemids)))
            .groupBy("hadm_id").agg(F.min("charttime").alias("first_charttime"),
                                    F.count(F.lit(1)).alias("n_rows")))


# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; no surrounding white space.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def chart_value_numbers(t: ClinicalTables) -> DataFrame:
    """Each chart value's text read as a number; text that is not a number is null."""
    value = F.col("value")
    number = F.when(value.rlike(NUMBER_PATTERN), value.try_cast("double"))
    return t.chartevents.select("row_id", "itemid", "value", number.alias("value_number"))


def vital_hourly_profile(t: ClinicalTables, itemids: Sequence[int] = D.VITAL_ITEMIDS) -> DataFrame:
    """Per admission, item and whole hour since the admission's first selected
    measurement: rows, measured values, and their min, max and mean.

    The binned series behind the vital-sign panels, for every admission.  The
    bins of a long admission are separate groups, and the aggregation is partial
    on the map side, so a long admission is not gathered in one task.  Labels are
    attached to the bins, so that measurements are sorted and grouped without them.
    """
    chosen = F.col("itemid").isin(list(itemids))
    items = t.d_items.where(chosen).groupBy("itemid", "label").agg(F.count(F.lit(1)).alias("_entries"))
    rows = (t.chartevents.where(chosen).select("row_id", "subject_id", "hadm_id", "charttime", "valuenum", "itemid")
            .join(F.broadcast(items.select("itemid")), "itemid", "left_semi"))
    binned = _attach_admissions(rows, None).withColumn(
        "hour", F.floor(_hours_since_first()).cast("int"))
    bins = binned.groupBy("subject_id", "hadm_id", "itemid", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("valuenum").alias("n_values"),
        F.min("valuenum").alias("min_value"), F.max("valuenum").alias("max_value"),
        F.avg("valuenum").alias("mean_value"))
    # A measurement counts once for each entry of its item in the dictionary.
    return bins.join(F.broadcast(items), "itemid").select(
        "subject_id", "hadm_id", "itemid", "label", "hour", (F.col("n_rows") * F.col("_entries")).alias("n_rows"),
        (F.col("n_values") * F.col("_entries")).alias("n_values"), "min_value", "max_value", "mean_value")
