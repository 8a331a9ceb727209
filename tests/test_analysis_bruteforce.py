"""Analyses without SQL, checked against direct pandas/NumPy computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from marketlake import catalog
from marketlake.functions.stats import t_two_sided_p
from marketlake.plans import analysis as A
from marketlake.plans import reports as R


@pytest.fixture(scope="module")
def raw_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_ab_readout_equals_a_direct_welch_test(spark, raw_dir):
    got = {r["variant"]: r.asDict() for r in catalog.ab_test_readout(spark, raw_dir).collect()}
    jobs = catalog.refreshed(spark, raw_dir)
    purchases = A.customer_purchases(jobs.warehouse("fact_order_items"), jobs.warehouse("dim_customer"),
                                     jobs.warehouse("dim_date")).toPandas()
    spend = purchases.groupby("customer_unique_id")["total_item_value"].apply(lambda s: float(sum(s)))
    variant = spend.index.map(lambda u: "B" if ord(u[-1]) % 2 == 1 else "A")
    a, b = spend[variant == "A"], spend[variant == "B"]
    assert got["A"]["customers"] == len(a) and got["B"]["customers"] == len(b)
    assert math.isclose(got["A"]["mean_value"], a.mean()) and math.isclose(got["B"]["var_value"], b.var(ddof=1))
    se_a, se_b = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (b.mean() - a.mean()) / math.sqrt(se_a + se_b)
    dof = (se_a + se_b) ** 2 / (se_a ** 2 / (len(a) - 1) + se_b ** 2 / (len(b) - 1))
    assert math.isclose(got["B"]["lift"], b.mean() / a.mean() - 1)
    assert math.isclose(got["B"]["t_stat"], t) and math.isclose(got["B"]["dof"], dof)
    assert math.isclose(got["B"]["p_value"], t_two_sided_p(t, dof))
    assert got["A"]["lift"] is None and got["A"]["p_value"] is None


def test_fourier_forecast_equals_a_direct_least_squares_fit(spark, raw_dir):
    got = catalog.fourier_revenue_forecast(spark, raw_dir).toPandas().sort_values("full_date")
    daily = R.daily_revenue(catalog.view(spark, raw_dir)).toPandas().sort_values("full_date")
    dates = pd.to_datetime(daily["full_date"])
    t = (dates - dates.iloc[0]).dt.days.to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(A.fourier_design(t), daily["revenue"].astype(float).to_numpy(), rcond=None)
    tf = np.arange(t[-1] + 1, t[-1] + 91)
    assert len(got) == 90
    assert pd.to_datetime(got["full_date"]).iloc[0] == dates.iloc[-1] + pd.Timedelta(days=1)
    assert np.allclose(got["yhat"].to_numpy(), A.fourier_design(tf) @ coef, rtol=1e-6, atol=1e-6)
