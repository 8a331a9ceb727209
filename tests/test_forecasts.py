"""Forecasts of series made up for the tests, against direct least squares."""

import datetime

import numpy as np
import pytest

from marketlake.plans import analysis as A

START = datetime.date(2021, 3, 1)


def series(spark, days, name="a"):
    values = [100.0 + 3 * t + 20 * np.sin(t) + t % 7 for t in range(days)]
    return values, spark.createDataFrame([(name, START + datetime.timedelta(t), float(y)) for t, y in enumerate(values)], "name string, full_date date, revenue double")


@pytest.mark.parametrize("days", [1, 10, 900])  # below 28 days the fit isn't unique
def test_fourier_forecast_equals_least_squares_over_all_days(spark, days):
    values, daily = series(spark, days)
    coef = np.linalg.lstsq(A.fourier_design(np.arange(days, dtype=float)), np.array(values), rcond=None)[0]
    want = A.fourier_design(np.arange(days, days + 90, dtype=float)) @ coef
    for parts in (1, 7):
        rows = A.fourier_forecast(daily.repartition(parts)).orderBy("full_date").collect()
        assert [row.full_date for row in rows] == [START + datetime.timedelta(days + i) for i in range(90)]
        assert np.allclose([row.yhat for row in rows], want, rtol=1e-6, atol=1e-4)


def test_each_series_has_its_own_forecast(spark):
    _, one = series(spark, 400)
    _, other = series(spark, 700, "b")
    both = A.fourier_forecast(one.union(other), ["name"]).collect()
    for name, daily in (("a", one), ("b", other)):
        alone = {row.full_date: row.yhat for row in A.fourier_forecast(daily).collect()}
        assert {row.full_date: pytest.approx(row.yhat) for row in both if row.name == name} == alone


def test_one_day_gives_a_flat_line(spark):
    _, daily = series(spark, 1)
    assert {row.yhat for row in A.trend_weekday_forecast(daily).collect()} == {100.0}


def test_bands_widen_around_the_forecast(spark):
    _, daily = series(spark, 800)
    rows = A.changepoint_forecast(daily).orderBy("full_date").collect()
    widths = [row.yhat_upper - row.yhat_lower for row in rows]
    assert len(rows) == 90 and widths == sorted(widths) and widths[0] > 0
    assert all(row.yhat_lower < row.yhat < row.yhat_upper for row in rows)
