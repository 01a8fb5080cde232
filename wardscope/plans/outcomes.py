"""Outcomes of admissions and stays, compared with other patients and estimated in advance."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardscope.functions.temporal import MICROS_PER_DAY, calendar_age
from wardscope.operators.regression import least_squares
from wardscope.plans import defaults as D
from wardscope.plans.cohorts import icu_stay_deaths
from wardscope.plans.illness import admission_case_mix
from wardscope.plans.profiles import icu_micros_per_admission
from wardscope.plans.units import exposed_admissions, exposure_cohort
from wardscope.sources.tables import ClinicalTables

#: Terms of the exposure model, in the order of its rows.
EFFECT_TERMS = ("constant", "exposed", "male", "age", "comorbidity")


def exposure_effect(t: ClinicalTables, drug: str = D.DRUG, age_range: tuple[int, int] = (18, 89)) -> DataFrame:
    """ICU days that go with an order of the drug, once age, gender and comorbidity are allowed for.

    Least squares over admissions with closed ICU time, a gender and an age in range (shifted
    birth dates give ages near 300). One row per term: coefficient in days, standard error and
    the number of admissions used.
    """
    exposed = exposed_admissions(t, drug).withColumn("_exposed", F.lit(1))
    rows = (admission_case_mix(t).where(F.col("age").between(*age_range) & F.col("gender").isin("M", "F"))
            .join(icu_micros_per_admission(t).where("icu_micros IS NOT NULL"), "hadm_id")
            .join(exposed, "hadm_id", "left")
            .select(F.lit(1).alias("constant"), F.coalesce("_exposed", F.lit(0)).alias("exposed"),
                    (F.col("gender") == "M").cast("int").alias("male"), "age", "comorbidity", "icu_micros"))
    return least_squares(rows, EFFECT_TERMS, "icu_micros", MICROS_PER_DAY).withColumnRenamed("n_rows", "n_admissions")


#: Values of the vital signs at rest in a healthy adult. An item without measurements is taken to be normal.
NORMAL_VITALS = {220045: 80, 220050: 120, 220051: 75, 220179: 120, 220180: 75, 220210: 16, 220277: 97, 223761: 98.6}
ERROR_CODES = (9999, 999999)


def first_day_vitals(t: ClinicalTables, stays: DataFrame, hours: int = 24) -> DataFrame:
    """Per stay: lowest, highest and latest value of each vital sign in its first ``hours``, as
    columns low_, high_ and last_ with the item's id.

    A stay meets only the charting of the calendar days that its window touches, so a long
    admission is spread over its days. Repeated rows change none of the three.
    """
    until = F.col("intime") + F.make_dt_interval(hours=F.lit(hours))
    day = F.sequence(F.to_date("intime"), F.to_date(until))
    windows = stays.select("icustay_id", "hadm_id", "intime", until.alias("until"), F.explode(day).alias("day"))
    values = t.chartevents.where(
        F.col("itemid").isin(list(NORMAL_VITALS)) & (F.col("valuenum") > 0) & ~F.col("valuenum").isin(list(ERROR_CODES))
    ).select("hadm_id", F.to_date("charttime").alias("day"), "charttime", "row_id", "itemid", "valuenum")
    in_window = (F.col("charttime") >= F.col("intime")) & (F.col("charttime") < F.col("until"))
    aggregates = []
    for item in NORMAL_VITALS:
        value = F.when(F.col("itemid") == item, F.col("valuenum"))
        at = F.when(F.col("itemid") == item, F.struct("charttime", "row_id"))
        aggregates += [F.min(value).alias(f"low_{item}"), F.max(value).alias(f"high_{item}"),
                       F.max_by("valuenum", at).alias(f"last_{item}")]
    return values.join(windows, ["hadm_id", "day"]).where(in_window).groupBy("icustay_id").agg(*aggregates)


def stay_risk_inputs(t: ClinicalTables, hours: int = 24) -> tuple[DataFrame, list[str]]:
    """Stays of at least ``hours`` with their outcome and the numbers a model may use, all known by then."""
    stays = t.icustays.where(F.col("outtime") >= F.col("intime") + F.make_dt_interval(hours=F.lit(hours))).select(
        "icustay_id", "subject_id", "hadm_id", "intime")
    age = F.least(calendar_age("dob", "admittime"), F.lit(90)) / 10.0 - 6
    patient = t.patients.select("subject_id", F.upper("gender").alias("gender"), "dob")
    rows = (stays.join(patient, "subject_id", "left")
            .join(t.admissions.select("hadm_id", "admittime"), "hadm_id", "left")
            .join(first_day_vitals(t, stays, hours), "icustay_id", "left")
            .join(icu_stay_deaths(t).select("icustay_id", F.col("died_in_stay").alias("died")), "icustay_id"))
    numbers = [F.coalesce(age, F.lit(0.0)).alias("age"),
               F.coalesce((F.col("gender") == "M").cast("double"), F.lit(0.5)).alias("male"),
               F.coalesce(F.col("low_220045").isNull().cast("double"), F.lit(1.0)).alias("unmeasured")]
    for item, normal in NORMAL_VITALS.items():
        # Relative to the normal value, and never further away than twice of it.
        numbers += [F.coalesce(F.least(F.col(f"{kind}_{item}") / normal, F.lit(3.0)) - 1, F.lit(0.0)).alias(f"{kind}_{item}")
                    for kind in ("low", "high", "last")]
    names = ["age", "male", "unmeasured", *[f"{kind}_{item}" for item in NORMAL_VITALS for kind in ("low", "high", "last")]]
    return rows.select("icustay_id", "subject_id", "died", *numbers), names


def cross_fitted_risk(rows: DataFrame, inputs: Sequence[str], group: str, outcome: str, folds: int = 5,
                      prior_rows: float = 100.0) -> DataFrame:
    """``rows`` with ``risk``, the probability of ``outcome`` by a logistic regression fitted without
    any row of the same ``group``.

    Groups are dealt over ``folds`` by a hash; each fold is scored by a model of the others.
    ``prior_rows`` is how many rows it takes to outweigh the assumption that no input matters. No
    risk is nearer to 0 or 1 than one case among the model's rows could show, which also
    holds where these rows have one outcome only, or none.
    """
    fold = F.pmod(F.xxhash64(group), F.lit(folds)).cast("int")
    rows = rows.withColumn("_fold", fold).withColumn("_label", F.col(outcome).cast("double")).checkpoint()
    counts = {r["_fold"]: r for r in rows.groupBy("_fold").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_label").alias("cases")).collect()}
    points = VectorAssembler(inputCols=list(inputs), outputCol="_inputs").transform(rows).select("_fold", "_inputs", "_label")

    def risk_of(k: int) -> Column:
        n = sum(r["n"] for f, r in counts.items() if f != k)
        cases = sum(r["cases"] for f, r in counts.items() if f != k)
        least = 1 / (n + 2)
        if not 0 < cases < n:
            return F.lit((cases + 1) / (n + 2))
        model = LogisticRegression(featuresCol="_inputs", labelCol="_label", regParam=prior_rows / n, maxIter=20).fit(
            points.where(F.col("_fold") != k))
        score = sum((F.col(c) * float(w) for c, w in zip(inputs, model.coefficients)), F.lit(model.intercept))
        return F.greatest(F.lit(least), F.least(F.lit(1 - least), 1 / (1 + F.exp(-score))))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        risks = list(pool.map(risk_of, range(folds)))
    own = F.coalesce(*[F.when(F.col("_fold") == k, risk) for k, risk in enumerate(risks)])
    return rows.select(*[c for c in rows.columns if c not in {*inputs, "_fold", "_label"}], own.alias("risk"))


def log_losses(scored: DataFrame, outcome: str) -> tuple[float | None, float | None]:
    """Mean log loss of ``risk``, and that of giving every row the overall share of ``outcome``."""
    case = F.col(outcome).cast("double")
    row = scored.agg(F.avg(-F.log(F.when(F.col(outcome), F.col("risk")).otherwise(1 - F.col("risk")))).alias("loss"),
                     F.avg(case).alias("share")).select(
        "loss", -(F.when(F.col("share") > 0, F.col("share") * F.log("share")).otherwise(0)
                  + F.when(F.col("share") < 1, (1 - F.col("share")) * F.log(1 - F.col("share"))).otherwise(0))).first()
    return row[0], row[1]


def icu_death_risk(t: ClinicalTables, hours: int = 24) -> DataFrame:
    """Risk of dying in each ICU stay, estimated ``hours`` after its start for stays that last so long.

    Uses age, gender and the vital signs charted until then. Stays without them are scored too,
    and no stay by a model that saw its patient.
    """
    rows, inputs = stay_risk_inputs(t, hours)
    return cross_fitted_risk(rows, inputs, "subject_id", "died")


def unit_mortality_ratios(t: ClinicalTables) -> DataFrame:
    """Hospital deaths of each first care unit beside those expected from its patients' age, gender and comorbidity.

    An admission's risk is the share of deaths among all admissions alike in these, in any unit.
    Admissions are counted by unit and kind first, so only these counts are compared.
    """
    unit = t.icustays.groupBy("hadm_id").agg(
        F.min(F.struct("intime", "icustay_id", "first_careunit"))["first_careunit"].alias("first_careunit"))
    died = F.coalesce(F.to_date("dod").between(F.to_date("admittime"), F.to_date("dischtime")), F.lit(False))

    def band(value: str, starts: Sequence[int]) -> Column:
        return sum((F.when(F.col(value) >= start, 1).otherwise(0) for start in starts), F.lit(0))

    kind = ["gender", "age_band", "comorbidity_band"]
    counts = (admission_case_mix(t).where("dischtime IS NOT NULL").join(unit, "hadm_id")
              .withColumn("age_band", band("age", (18, 45, 65, 80))).withColumn("comorbidity_band", band("comorbidity", (1, 3, 5)))
              .groupBy("first_careunit", *kind).agg(F.count(F.lit(1)).alias("n"), F.count_if(died).alias("deaths")))
    alike = Window.partitionBy(*kind)
    expected = F.col("n") * F.sum("deaths").over(alike) / F.sum("n").over(alike)
    return counts.withColumn("expected", expected).groupBy("first_careunit").agg(
        F.sum("n").alias("n_admissions"), F.sum("deaths").alias("n_deaths"), F.sum("expected").alias("expected_deaths")
    ).withColumn("ratio", F.when(F.col("expected_deaths") > 0, F.col("n_deaths") / F.col("expected_deaths")))


def baseline_characteristics(t: ClinicalTables, drug: str = D.DRUG, age_range: tuple[int, int] = D.AGE_RANGE,
                             code_prefix: str = D.CODE_PREFIX) -> DataFrame:
    """Cohort admissions with and without the drug side by side, to show where the groups differ.

    Age and comorbidity have a row each with the groups' means; gender, admission type, insurance,
    marital status and ethnicity have one for each level, with its share of either group.
    ``difference`` is standardised: divided by the root of the mean of both groups' variances.
    """
    groups = exposure_cohort(t, age_range, code_prefix, drug).select("hadm_id", "exposed").distinct()
    rows = admission_case_mix(t).join(groups, "hadm_id")
    sides = {"exposed": F.col("exposed"), "unexposed": ~F.col("exposed")}
    means = [F.struct(
        F.lit(name).alias("characteristic"), F.lit(None).cast("string").alias("level"),
        *[F.count_if(side).alias(f"n_{group}") for group, side in sides.items()],
        *[F.avg(F.when(side, F.col(name))).alias(f"{group}_value") for group, side in sides.items()],
        *[F.var_samp(F.when(side, F.col(name))).alias(f"{group}_variance") for group, side in sides.items()])
        for name in ("age", "comorbidity")]
    numbers = rows.agg(F.array(*means).alias("_rows")).select(F.inline("_rows"))

    kinds = ["gender", "admission_type", "insurance", "marital_status", "ethnicity"]
    levels = rows.unpivot(["exposed"], kinds, "characteristic", "level").groupBy("characteristic", "level").agg(
        *[F.count_if(side).alias(group) for group, side in sides.items()])
    whole = Window.partitionBy("characteristic")  # one row for each level
    shares = levels.select("*", *[F.sum(group).over(whole).alias(f"n_{group}") for group in sides])
    for group in sides:
        share = F.try_divide(group, f"n_{group}")
        shares = shares.withColumn(f"{group}_value", share).withColumn(f"{group}_variance", share * (1 - share))
    spread = F.sqrt((F.col("exposed_variance") + F.col("unexposed_variance")) / 2)
    return numbers.unionByName(shares.drop(*sides)).select(
        "characteristic", "level", "n_exposed", "n_unexposed", "exposed_value", "unexposed_value",
        F.try_divide(F.col("exposed_value") - F.col("unexposed_value"), spread).alias("difference"))
