import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.stats import t_two_sided_p
from marketlake.operators.dedup import drop_exact_repeats, keep_first, keep_first_of_few
from marketlake.operators.keys import dense_key, row_key
from marketlake.operators.quantiles import exact_quantiles
from marketlake.plans import analysis as A


def test_dense_key_equals_a_global_row_number(spark):
    rnd = random.Random(7)
    # Made-up ids, including accented and upper-case ones, to exercise code point order.
    ids = list({"".join(rnd.choice("abcXYZé019") for _ in range(rnd.randint(1, 8))) for _ in range(3000)})
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["k"] for r in dense_key(df, ["id"], "k", num_partitions=7).collect()}
    want = {r["id"]: r["k"] for r in df.withColumn("k", F.row_number().over(Window.orderBy("id"))).collect()}
    assert got == want


def test_row_key_numbers_each_row_once(spark):
    df = spark.range(0, 1000).repartition(5)
    keys = sorted(r["k"] for r in row_key(df, "k", num_partitions=3).collect())
    assert keys == list(range(1, 1001))


def test_keep_first_takes_the_smallest_position_and_null_keys_are_equal(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), (None, 5, "n1"), (None, 2, "n2"), ("b", 9, "z")]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    got = sorted((r["k"] or "", r["v"]) for r in keep_first(df, ["k"], ["pos"]).collect())
    assert got == [("", "n2"), ("a", "y"), ("b", "z")]


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_exact_quantiles_match_linear_interpolation(spark, n):
    rnd = np.random.default_rng(n)
    values = rnd.integers(0, 50, size=n).astype(float)   # many repeats
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "v", probs, num_partitions=4)
    want = np.quantile(values, probs, method="linear")
    assert np.allclose(got, want)


def test_exact_quantiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]) == [None]


def test_student_t_p_values():
    assert math.isclose(t_two_sided_p(2.228138851986274, 10.0), 0.05, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(1.959963984540054, 1e9), 0.05, rel_tol=1e-5)
    assert math.isclose(t_two_sided_p(0.0, 5.0), 1.0)
    assert math.isclose(t_two_sided_p(-3.0, 3.0), t_two_sided_p(3.0, 3.0))
    assert t_two_sided_p(None, 3.0) is None


def test_fourier_fit_recovers_a_known_series(spark):
    # A made-up series: trend plus weekly and yearly waves, no noise.
    days = pd.date_range("2020-01-01", periods=800, freq="D")
    t = np.arange(800, dtype=float)
    y = 100 + 0.5 * t + 10 * np.sin(2 * np.pi * t / 7) + 20 * np.cos(2 * np.pi * 2 * t / 365.25)
    df = spark.createDataFrame(pd.DataFrame({"full_date": days.date, "revenue": y}))
    out = A.fourier_forecast(df, horizon=30).toPandas().sort_values("full_date")
    tf = np.arange(800, 830, dtype=float)
    want = 100 + 0.5 * tf + 10 * np.sin(2 * np.pi * tf / 7) + 20 * np.cos(2 * np.pi * 2 * tf / 365.25)
    assert np.allclose(out["yhat"].to_numpy(), want, atol=1e-6)


def test_changepoint_forecast_follows_a_trend_and_brackets_it(spark):
    # A made-up series whose slope changes halfway, plus a weekly wave.
    days = pd.date_range("2021-01-01", periods=400, freq="D")
    t = np.arange(400, dtype=float)
    y = 50 + np.where(t < 200, 0.2 * t, 40 + 1.0 * (t - 200)) + 5 * np.sin(2 * np.pi * t / 7)
    df = spark.createDataFrame(pd.DataFrame({"full_date": days.date, "revenue": y}))
    out = A.changepoint_forecast(df, horizon=14).toPandas().sort_values("full_date")
    tf = np.arange(400, 414, dtype=float)
    want = 50 + 40 + 1.0 * (tf - 200) + 5 * np.sin(2 * np.pi * tf / 7)
    assert np.max(np.abs(out["yhat"].to_numpy() - want)) < 3.0
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()


def test_trend_weekday_forecast_equals_a_direct_fit(spark):
    # A made-up series with a trend and a Sunday bump, checked against the
    # same model fitted directly with NumPy.
    days = pd.date_range("2022-01-03", periods=70, freq="D")
    t = np.arange(70, dtype=float)
    y = 10 + 2 * t + np.where(days.dayofweek == 6, 7.0, 0.0) + np.sin(t)
    df = spark.createDataFrame(pd.DataFrame({"full_date": days.date, "revenue": y}))
    out = A.trend_weekday_forecast(df, horizon=7).toPandas().sort_values("full_date")
    b, a = np.polyfit(t, y, 1)
    resid = y - (a + b * t)
    effect = pd.Series(resid).groupby(days.dayofweek).mean()
    future = pd.date_range(days[-1] + pd.Timedelta(days=1), periods=7, freq="D")
    tf = np.arange(70, 77, dtype=float)
    want = a + b * tf + effect.reindex(future.dayofweek).to_numpy()
    assert np.allclose(out["yhat"].to_numpy(), want, rtol=1e-9, atol=1e-9)


def test_grouped_quantiles_match_per_group_interpolation(spark):
    from marketlake.operators.quantiles import grouped_quantiles

    rnd = np.random.default_rng(3)
    # One hot group with most of the rows, a few small ones, one with a single value, NULL values ignored.
    rows = [("hot", float(v)) for v in rnd.integers(0, 200, 3000)]
    rows += [(g, float(v)) for g in ("a", "b", "c") for v in rnd.normal(size=int(rnd.integers(2, 40)))]
    rows += [("one", 7.0), ("one", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: (r["n"], [r["q0"], r["q1"], r["q2"]])
           for r in grouped_quantiles(df, ["g"], "v", probs, num_partitions=5).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        n, qs = got[key]
        assert n == len(part)
        assert np.allclose(qs, np.quantile(part["v"], probs, method="linear"))


def test_keep_first_with_a_key_holding_a_third_of_the_rows(spark):
    # Made-up rows: key "hot" holds a third of them, spread over many partitions.
    rows = [("hot" if i % 3 == 0 else f"k{i}", 10_000 - i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, pos int, v int").repartition(16)
    got = {r["k"]: r["v"] for r in keep_first(df, ["k"], ["pos"]).collect()}
    assert len(got) == 1 + 2000
    assert got["hot"] == max(i for i in range(3000) if i % 3 == 0)


def test_reports_do_not_depend_on_the_partitioning(spark, data_dir):
    import os

    from marketlake import catalog
    from marketlake.plans import reports as R

    view = catalog.refreshed(spark, os.path.join(data_dir, "sf0.001")).sales_view()
    before = sorted(map(tuple, R.monthly_revenue(view).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, R.monthly_revenue(view.repartition(1)).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, R.monthly_revenue(view.repartition(13)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == one == many


def test_rows_of_single_keys_are_not_shuffled(spark):
    rows = [(None, 3, "c"), (None, 1, "a"), ("x", 2, "b"), ("x", 0, "z"), *((f"k{i}", i, "v") for i in range(50))]
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    got = keep_first_of_few(df, ["k"], ["pos"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, keep_first(df, ["k"], ["pos"]).collect()), key=str)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Window") and "Window" not in plan[:plan.index("LeftAnti")]


def test_repeated_keys_of_written_rows_are_counted(spark):
    from marketlake.operators.validate import unique, violations

    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3), (None, 3)], "k string, n int")
    found = violations(rows, "t", [unique("k", "n"), unique("n")], written=True)
    assert [row["violations"] for row in found.collect()] == [3, 3]


def test_unique_keys_of_written_rows_are_not_shuffled(spark):
    from marketlake.operators.validate import unique, violations

    rows = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    found = violations(rows, "t", [unique("k")], written=True)
    assert [tuple(row) for row in found.collect()] == [("t", "unique", "k", 0)]
    assert "hashpartitioning(k" not in found._jdf.queryExecution().executedPlan().toString()


def test_exact_repeats_are_dropped_and_other_rows_stay_in_place(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), (None, "a"), (None, None), (None, None)], "k string, v string")
    kept = drop_exact_repeats(rows)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [("a", None), ("a", "x"), (None, "a"), (None, None)]))
    single = kept._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[0]
    assert "LeftAnti" in single
