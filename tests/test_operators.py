"""Operators checked against brute-force results on rows the tests build."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardscope.operators.latest import latest_per_key
from wardscope.operators.ordered import hour_bucket, with_next
from wardscope.operators.skew import hot_keys, salted_join
from wardscope.operators.summaries import approx_five_number_summary, five_number_summary

NAMES = {"x": "x", "y": "y"}


def _values(seed, n):
    rng = np.random.default_rng(seed)
    # Groups of very different sizes; many ties; some nulls.
    g = rng.choice(["a", "b", "c", None], size=n, p=[0.7, 0.2, 0.09, 0.01])
    x = np.round(rng.gamma(2.0, 3.0, size=n), 3)
    y = rng.integers(0, 50, size=n).astype(float)
    y[rng.random(n) < 0.05] = np.nan
    return g, x, y


def _frame(spark, g, x, y):
    rows = [(None if gi is None else str(gi), bool(i % 2), float(xi),
             None if np.isnan(yi) else float(yi)) for i, (gi, xi, yi) in enumerate(zip(g, x, y))]
    return spark.createDataFrame(rows, "g string, f boolean, x double, y double")


def _expected(g, x, y, flags):
    out = {}
    keys = {(gi, fi) for gi, fi in zip(g, flags)}
    for key in keys:
        mask = np.array([(gi, fi) == key for gi, fi in zip(g, flags)])
        vals = []
        for col in (x, y):
            v = col[mask]
            v = v[~np.isnan(v)]
            if len(v) == 0:
                vals += [None] * 5
            else:
                vals += [float(v.min()), *[float(np.percentile(v, q, method="linear"))
                                          for q in (25, 50, 75)], float(v.max())]
        out[key] = vals
    return out


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_exact_summary_matches_numpy(spark, accuracy):
    g, x, y = _values(7, 20_000)
    df = _frame(spark, g, x, y)
    got = {(r.g, r.f): list(r)[2:] for r in five_number_summary(
        df, ["g", "f"], NAMES, accuracy=accuracy).collect()}
    flags = [bool(i % 2) for i in range(len(g))]
    expected = _expected(g, x, y, flags)
    assert got.keys() == expected.keys()
    for key, vals in expected.items():
        for a, b in zip(got[key], vals):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_exact_summary_of_every_group_size(spark, accuracy):
    rng = np.random.default_rng(5)
    values = {n: rng.integers(0, max(2, n // 2), n) * 1.5 if n % 2 else rng.random(n)
              for n in [*range(1, 60), 99, 100, 101, 150, 333]}
    df = spark.createDataFrame([(n, float(v)) for n, vs in values.items() for v in vs], "g int, x double")
    got = {r.g: list(r)[1:] for r in five_number_summary(df, ["g"], {"x": "x"}, accuracy=accuracy).collect()}
    assert got == {n: pytest.approx(list(np.percentile(vs, [0, 25, 50, 75, 100])), rel=1e-12)
                   for n, vs in values.items()}


def test_all_null_measure_gives_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), (None, 5.0, 1.0)],
                               "g string, x double, y double")
    got = {r.g: list(r)[1:] for r in five_number_summary(df, ["g"], NAMES).collect()}
    assert got == {"a": [1.0, 1.25, 1.5, 1.75, 2.0] + [None] * 5,
                   None: [5.0] * 5 + [1.0] * 5}


def test_approx_summary_rank_error_within_one_percent(spark):
    g, x, y = _values(11, 20_000)
    df = _frame(spark, g, x, y)
    got = approx_five_number_summary(df, ["g"], NAMES).collect()
    for r in got:
        mask = np.array([gi == r.g for gi in g])
        v = np.sort(x[mask])
        n = len(v)
        assert r.min_x == v[0] and r.max_x == v[-1]
        for p, q in ((0.25, r.q1_x), (0.5, r.median_x), (0.75, r.q3_x)):
            assert q in set(v)
            rank = np.searchsorted(v, q, side="right")
            assert abs(rank - p * n) <= 0.01 * n + 1


def test_salted_join_equals_plain_join(spark):
    # One key holds a third of the rows.
    big = spark.range(30_000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(999)).otherwise(F.col("id") % 500).alias("k"))
    small = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v")) \
        .unionByName(spark.createDataFrame([(999, -1)], "k long, v long"))
    counts = big.groupBy("k").count()
    hot = hot_keys(counts, "k", "count", max_hot_keys=8)
    # 10,000 of 30,000 rows at shares of 30,000 / 8 need three buckets.
    assert [(r.k, r._buckets) for r in hot.collect()] == [(999, 3)]
    salted = salted_join(big, small, "k", hot, salt_col="row_id")
    plain = big.join(small, "k")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_hot_keys_are_bounded(spark):
    counts = spark.createDataFrame([(i, 1) for i in range(100)], "k long, n long")
    assert hot_keys(counts, "k", "n", max_hot_keys=4).count() == 0


def test_hot_key_buckets_hold_about_one_share(spark):
    # Sizes 5,000, 1,000, 200 and 94 ones: total 6,294; with 64 shares one share is
    # about 98 rows, so the first three keys are hot.
    sizes = [(1, 5000), (2, 1000), (3, 200)] + [(10 + i, 1) for i in range(94)]
    counts = spark.createDataFrame(sizes, "k long, n long")
    hot = {r.k: r._buckets for r in hot_keys(counts, "k", "n", max_hot_keys=64).collect()}
    total = sum(n for _, n in sizes)
    share = total / 64
    assert set(hot) == {1, 2, 3}
    for k, n in sizes[:3]:
        assert n / hot[k] <= share < n / (hot[k] - 1) if hot[k] > 1 else n <= 2 * share


def test_latest_per_key_nulls_first_then_tiebreak(spark):
    df = spark.createDataFrame([
        (1, 10, "2100-01-01"), (1, 11, None), (1, 12, "2100-02-01"),
        (2, 20, "2100-01-05"), (2, 21, "2100-01-05"),
    ], "k long, h long, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "t", ["h"], ["h"]).collect())
    assert got == [(1, 11), (2, 21)]


@pytest.mark.parametrize("bucket_hours", [1, 6, 100_000])
def test_with_next_matches_sorted_brute_force(spark, bucket_hours):
    from datetime import datetime, timedelta
    rng = np.random.default_rng(7)
    base = datetime(2150, 1, 1)
    rows = []
    for i in range(400):
        # Key 1 holds most rows; times repeat so the id breaks ties; some labels are null.
        key = 1 if rng.random() < 0.6 else int(rng.integers(2, 12))
        ts = base + timedelta(minutes=int(rng.integers(0, 3 * 24 * 60)) // 30 * 30)
        label = None if rng.random() < 0.1 else f"u{int(rng.integers(0, 5))}"
        rows.append((key, i, ts, label))
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, label string")
    got = {(r.k, r.id): (r.next_id, r.next_label, r.next_ts) for r in with_next(
        df, "k", ["ts", "id"], hour_bucket("ts", bucket_hours), ["id", "label", "ts"]).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for cur, nxt in zip(mine, mine[1:] + [None]):
            want[(key, cur[1])] = (None, None, None) if nxt is None else (nxt[1], nxt[3], nxt[2])
    assert got == want


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    # One key holds half the rows; without salting all of them meet in one task.
    big = spark.range(20_000).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 2 == 0, F.lit(5000)).otherwise(F.col("id") % 1000).alias("k"))
    small = spark.range(1000).unionByName(spark.range(5000, 5001)).select(
        F.col("id").alias("k"), F.lit(1).alias("v"))
    hot = hot_keys(big.groupBy("k").count(), "k", "count", max_hot_keys=16)
    previous = {key: spark.conf.get(key) for key in (
        "spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(big, small, "k", hot, salt_col="row_id")
        tasks = (joined.where("k = 5000").select(F.spark_partition_id().alias("p"))
                 .distinct().count())
        assert joined.where("k = 5000").count() == 10_000
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    # Half the rows at 16 shares need 8 buckets, spread over the 8 shuffle partitions.
    assert tasks > 1


def test_with_next_spreads_a_hot_key_over_tasks(spark):
    from datetime import datetime, timedelta
    base = datetime(2150, 1, 1)
    # Key 1 holds every row, one per hour over ten days.
    rows = [(1, i, base + timedelta(hours=i)) for i in range(240)]
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = with_next(df, "k", ["ts", "id"], hour_bucket("ts", 24), ["id"])
        tasks = out.select(F.spark_partition_id()).distinct().count()
        got = {r.id: r.next_id for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert got == {i: (i + 1 if i < 239 else None) for i in range(240)}
    assert tasks > 1


def test_hour_bucket_counts_whole_periods_since_1970(spark):
    from datetime import datetime, timedelta
    rng = np.random.default_rng(3)
    # Times on both sides of 1970 and far in the future, to the second.
    stamps = [datetime(1960, 1, 1) + timedelta(seconds=int(s))
              for s in rng.integers(0, 250 * 365 * 86400, size=300)]
    df = spark.createDataFrame([(t,) for t in stamps], "ts timestamp_ntz")
    for hours in (1, 6, 24):
        got = [r.b for r in df.select("ts", hour_bucket("ts", hours).alias("b"))
               .orderBy("ts").collect()]
        want = [((t - datetime(1970, 1, 1)) // timedelta(hours=1)) // hours for t in sorted(stamps)]
        assert got == want


def test_exact_summary_joins_its_targets_without_a_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS g", "CAST(id AS double) AS x")
    plan = five_number_summary(df, ["g"], {"x": "x"})._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
