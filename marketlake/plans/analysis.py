"""Customer segmentation, the experiment readout and revenue forecasts.

* RFM: per person (``customer_unique_id``), recency, frequency and spend,
  scored against exact quintile cut points over all customers.
* A/B readout: per-variant count, mean and variance of customer spend, then
  lift, Welch's t, Welch-Satterthwaite degrees of freedom and p-value.
* Forecasts: an additive model -- linear trend plus weekday effects (pure
  aggregates), or trend plus weekly and yearly Fourier terms fitted per
  series with NumPy on the executors, or a changepoint trend with
  seasonality and uncertainty bands in the manner of "Forecasting at Scale"
  (Taylor and Letham, 2018).  One model per series; series are grouped by
  key, so many series train in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.stats import t_two_sided_p_udf
from marketlake.functions.time import iso_weekday
from marketlake.operators.quantiles import grouped_quantiles
from marketlake.session import ship_package, stored

SEGMENTS = [(13, "Champions"), (10, "Loyal Customers"), (7, "Potential Customers"), (5, "At Risk Customers")]
LOWEST_SEGMENT = "Lost Customers"
QUINTILE_CUTS = [0.2, 0.4, 0.6, 0.8]


# --------------------------------------------------------------------------- customers

def customer_purchases(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows with the person behind each customer record and the purchase day."""
    return (fact.join(customers.select("customer_key", "customer_unique_id"), "customer_key")
            .join(calendar.select(F.col("date_key").alias("purchase_date_key"), "full_date"), "purchase_date_key"))


def _raw_score(c: Column, cuts: Sequence[float | None]) -> Column:
    out = F.lit(1)
    for cut in cuts:
        if cut is not None:
            out = out + F.when(c > F.lit(float(cut)), 1).otherwise(0)
    return out


def rfm_segments(purchases: DataFrame) -> DataFrame:
    """Recency (days from the last purchase to the day after the latest
    purchase overall), frequency (distinct orders) and monetary value (sum of
    item totals) per person, scored 1-5 against exact quintile cut points;
    recency is reversed.  Ties share a score."""
    per = purchases.groupBy("customer_unique_id").agg(
        F.max("full_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.sum("total_item_value").cast("decimal(20,2)").alias("monetary"))
    # Written once: the latest day, the cut points and the scores are read from the same rows.
    per = stored(per, "rfm")
    latest = per.agg(F.max("_last")).first()[0]
    as_of = None if latest is None else latest + pd.Timedelta(days=1)
    per = per.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last")).cast("int")).drop("_last")
    measures = ("recency_days", "frequency", "monetary")
    long = per.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                                          for m in measures])).alias("_m")).select("_m.*")
    names = [f"c{i}" for i in range(len(QUINTILE_CUTS))]
    cut_rows = {r["measure"]: [r[c] for c in names]
                for r in grouped_quantiles(long, ["measure"], "v", QUINTILE_CUTS, names).collect()}
    cuts = {m: cut_rows.get(m, [None] * len(names)) for m in measures}
    scored = per.withColumns({
        "r_score": (F.lit(6) - _raw_score(F.col("recency_days"), cuts["recency_days"])).cast("int"),
        "f_score": _raw_score(F.col("frequency"), cuts["frequency"]).cast("int"),
        "m_score": _raw_score(F.col("monetary").cast("double"), cuts["monetary"]).cast("int"),
    }).withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    seg = F.lit(LOWEST_SEGMENT)
    for threshold, name in reversed(SEGMENTS):
        seg = F.when(F.col("rfm_score") >= threshold, F.lit(name)).otherwise(seg)
    return scored.withColumn("segment", seg).select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        "rfm_score", "segment")


def rfm_segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, spend, mean recency, frequency and spend, and revenue share per segment."""
    total = segments.agg(F.sum("monetary")).first()[0]
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(20,2)").alias("total_monetary"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"),
        (F.sum("monetary").cast("double") / F.count(F.lit(1))).alias("avg_monetary"),
    ).withColumn("revenue_share", F.col("total_monetary").cast("double") * 100.0
                 / F.lit(float(total) if total else None).cast("double"))


# --------------------------------------------------------------------------- experiment

def odd_last_character_variant(id_col: Column) -> Column:
    """Stand-in assignment: 'B' when the code point of the id's last
    character is odd, else 'A'."""
    return F.when(F.ascii(F.substring(id_col, -1, 1)) % 2 == 1, F.lit("B")).otherwise(F.lit("A"))


def ab_test_readout(purchases: DataFrame, variant: Column | None = None) -> DataFrame:
    """Welch two-sample readout of per-person spend by variant."""
    ship_package(purchases.sparkSession)
    per = purchases.groupBy("customer_unique_id").agg(
        F.sum("total_item_value").cast("double").alias("metric"))
    assign = variant if variant is not None else odd_last_character_variant(F.col("customer_unique_id"))
    stats = per.withColumn("variant", assign).groupBy("variant").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("metric").alias("mean_value"),
        F.var_samp("metric").alias("var_value"))
    # One row per variant: the control's three numbers are set beside each.
    n_a, m_a, v_a = (F.max(F.when(F.col("variant") == "A", F.col(c))).over(Window.partitionBy())
                     for c in ("customers", "mean_value", "var_value"))
    stats = stats.withColumns({"n_a": n_a, "m_a": m_a, "v_a": v_a})
    is_b = F.col("variant") == "B"
    se_a = F.try_divide("v_a", "n_a")
    se_b = F.col("var_value") / F.col("customers")
    se = se_a + se_b
    # Without spread in either variant, or with one customer, there is no test: NULL.
    t = F.try_divide(F.col("mean_value") - F.col("m_a"), F.sqrt(se))
    dof = F.try_divide(se * se, F.try_divide(se_a * se_a, F.col("n_a") - 1)
                       + F.try_divide(se_b * se_b, F.col("customers") - 1))
    out = stats.withColumns({
        "lift": F.when(is_b, F.try_divide("mean_value", "m_a") - 1),
        "t_stat": F.when(is_b, t),
        "dof": F.when(is_b, dof),
    })
    return out.withColumn("p_value", F.when(is_b & F.col("t_stat").isNotNull(), t_two_sided_p_udf(F.col("t_stat"), F.col("dof")))).select(
        "variant", "customers", "mean_value", "var_value", "lift", "t_stat", "dof", "p_value")


# --------------------------------------------------------------------------- forecasts

SERIES = "_series"


def _keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(SERIES, F.lit(0)), [SERIES]


def trend_weekday_fit(daily: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Per series: OLS trend ``a + b*t`` on days since the series' first day,
    and the mean residual per ISO weekday.  ``daily`` holds ``(keys...,
    full_date, revenue)``.  Returns (one row per series with a, b, first and
    last day; one row per series and weekday with its effect)."""
    df = daily.withColumn("y", F.col("revenue").cast("double"))
    first = df.groupBy(*keys).agg(F.min("full_date").alias("_first"))
    df = df.join(first, list(keys)).withColumn("t", F.datediff("full_date", "_first").cast("double"))
    # A single fitted day has no slope: the line is flat at its value.
    line = df.groupBy(*keys).agg(F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("a"), F.regr_slope("y", "t").alias("b"),
                                 F.first("_first").alias("_first"), F.max("full_date").alias("_last"))
    line = line.withColumn("b", F.coalesce("b", F.lit(0.0)))
    resid = df.join(line.select(*keys, "a", "b"), list(keys)).withColumn(
        "r", F.col("y") - (F.col("a") + F.col("b") * F.col("t")))
    effects = resid.groupBy(*keys, iso_weekday(F.col("full_date")).alias("dow")).agg(F.avg("r").alias("effect"))
    return line, effects


def _predict(line: DataFrame, effects: DataFrame, keys: Sequence[str], days: DataFrame) -> DataFrame:
    """``days``: (keys..., full_date) to predict with the fitted line and weekday effects."""
    d = (days.join(line, list(keys))
         .withColumns({"t": F.datediff("full_date", "_first").cast("double"),
                       "dow": iso_weekday(F.col("full_date"))})
         .join(effects, list(keys) + ["dow"], "left"))
    return d.withColumn("yhat", F.col("a") + F.col("b") * F.col("t") + F.coalesce(F.col("effect"), F.lit(0.0)))


def trend_weekday_forecast(daily: DataFrame, keys: Sequence[str] = (), horizon: int = 90) -> DataFrame:
    """``horizon`` days after each series' last day: ``(keys..., full_date, yhat)``."""
    daily, keys = _keyed(daily, keys)
    line, effects = trend_weekday_fit(daily, keys)
    future = line.select(*keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))
                         .alias("full_date"))
    out = _predict(line, effects, keys, future).select(*keys, "full_date", "yhat")
    return out.drop(SERIES) if SERIES in keys else out


def forecast_accuracy(daily: DataFrame, holdout: int = 90) -> DataFrame:
    """Fit on all but the last ``holdout`` days (t from the first day), predict
    the held-out days and score them: MAE and MAPE (days with revenue 0 are
    left out of MAPE)."""
    daily, keys = _keyed(daily, ())
    first, last = daily.agg(F.min("full_date"), F.max("full_date")).first()
    if first is None or (last - first).days < holdout + 1:
        raise ValueError(f"a series must be longer than the {holdout} days held out by two days at least")
    cut = last - pd.Timedelta(days=holdout)
    train = daily.where(F.col("full_date") <= F.lit(cut))
    test = daily.where(F.col("full_date") > F.lit(cut))
    line, effects = trend_weekday_fit(train, keys)
    # t counts from the first day of the whole series, which is the first training day.
    scored = _predict(line, effects, keys, test.select(*keys, "full_date", "revenue"))
    y, err = F.col("revenue").cast("double"), F.abs(F.col("revenue").cast("double") - F.col("yhat"))
    return scored.agg(
        F.count(F.lit(1)).cast("int").alias("days_scored"),
        F.avg(err).alias("mae"),
        (F.avg(F.when(y != 0, err / F.abs(y))) * 100.0).alias("mape"),
        F.count_if(y != 0).cast("int").alias("days_in_mape"),
    )


def _fourier(t: np.ndarray, period: float, order: int) -> list[np.ndarray]:
    cols = []
    for k in range(1, order + 1):
        cols += [np.sin(2 * math.pi * k * t / period), np.cos(2 * math.pi * k * t / period)]
    return cols


def fourier_design(t: np.ndarray, weekly: int = 3, yearly: int = 10) -> np.ndarray:
    return np.column_stack([np.ones_like(t), t] + _fourier(t, 7.0, weekly) + _fourier(t, 365.25, yearly))


def _reduced(x: np.ndarray) -> np.ndarray:
    """The triangular factor of a QR decomposition: as many rows as columns at
    most, and the same least-squares problem."""
    return np.linalg.qr(x, mode="r") if len(x) > x.shape[1] else x


def fourier_forecast(daily: DataFrame, keys: Sequence[str] = (), horizon: int = 90) -> DataFrame:
    """Least-squares fit of trend plus 3 weekly and 10 yearly Fourier pairs per
    series (minimum-norm solution when not unique), forecast ``horizon`` days.

    Each task reduces its days of a series to a small triangular matrix.  Only
    these matrices meet in one group, where they give the solution that all days
    together would."""
    ship_package(daily.sparkSession)
    daily, keys = _keyed(daily, keys)
    ends = daily.groupBy(*keys).agg(F.min("full_date").alias("_first"), F.max("full_date").alias("_last"))
    key_schema = ", ".join(f"`{k}` {t}" for k, t in daily.select(*keys).dtypes)
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    timed = daily.join(ends.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_first", "_last"), same).select(
        *keys, "_first", "_last", F.datediff("full_date", "_first").cast("double").alias("t"), F.col("revenue").cast("double").alias("y"))

    def reduced(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for _, days in part.groupby([*keys, "_first", "_last"], dropna=False, sort=False):
                out = days[[*keys, "_first", "_last"]].head(1).copy()
                out["rows"] = [_reduced(np.column_stack([fourier_design(days["t"].to_numpy()), days["y"]])).ravel()]
                yield out

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        width = fourier_design(np.zeros(1)).shape[1] + 1
        rows = _reduced(np.vstack([row.reshape(-1, width) for row in part["rows"]]))
        coef, *_ = np.linalg.lstsq(rows[:, :-1], rows[:, -1], rcond=None)
        first, last = pd.Timestamp(part["_first"].iloc[0]), pd.Timestamp(part["_last"].iloc[0])
        future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
        out = pd.DataFrame({"full_date": future.date, "yhat": fourier_design((future - first).days.to_numpy(dtype=float)) @ coef})
        for k in reversed(keys):
            out.insert(0, k, part[k].iloc[0])
        return out

    matrices = timed.mapInPandas(reduced, f"{key_schema}, _first date, _last date, rows array<double>")
    out = matrices.groupBy(*keys).applyInPandas(fit, f"{key_schema}, full_date date, yhat double")
    return out.drop(SERIES) if SERIES in keys else out


def _changepoint_fit(t: np.ndarray, y: np.ndarray, cps: np.ndarray, seasonal: np.ndarray,
                     prior_scale: float, seasonality_scale: float, iterations: int = 30):
    """Penalised least squares for ``y ~ k + m t + sum delta_j (t - s_j)+ + seasonal``.

    A Laplace prior of scale ``prior_scale`` on the rate changes and a normal
    prior of scale ``seasonality_scale`` on the seasonal terms become an L1
    and an L2 penalty against the squared error; the L1 term is solved by
    iteratively reweighted ridge steps.  ``sigma`` is the residual scale.
    """
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0)
    x = np.column_stack([np.ones_like(t), t, hinge, seasonal])
    n_cp = len(cps)
    start = np.linalg.lstsq(x, y, rcond=None)[0]
    sigma2 = max(float(np.mean((y - x @ start) ** 2)), 1e-12)
    beta = start
    for _ in range(iterations):
        delta = beta[2:2 + n_cp]
        pen = np.zeros(x.shape[1])
        pen[2:2 + n_cp] = 2.0 * sigma2 / prior_scale / (np.abs(delta) + 1e-6)
        pen[2 + n_cp:] = sigma2 / seasonality_scale ** 2
        new = np.linalg.solve(x.T @ x + np.diag(pen), x.T @ y)
        if np.allclose(new, beta, rtol=1e-8, atol=1e-10):
            beta = new
            break
        beta = new
    sigma = float(np.sqrt(np.mean((y - x @ beta) ** 2)))
    return beta, sigma


def changepoint_forecast(daily: DataFrame, keys: Sequence[str] = (), horizon: int = 90,
                         n_changepoints: int = 25, changepoint_range: float = 0.8,
                         changepoint_prior_scale: float = 0.05, seasonality_prior_scale: float = 10.0,
                         interval_width: float = 0.8) -> DataFrame:
    """Piecewise-linear trend with up to ``n_changepoints`` rate changes in the
    first ``changepoint_range`` of the history, weekly (order 3) and yearly
    (order 10) seasonality, and uncertainty bands from the variance of future
    rate changes and noise.  Returns ``(keys..., full_date, yhat, yhat_lower,
    yhat_upper, trend)`` for ``horizon`` days after each series' last day."""
    ship_package(daily.sparkSession)
    daily, keys = _keyed(daily, keys)
    key_schema = ", ".join(f"`{k}` {t}" for k, t in daily.select(*keys).dtypes)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("full_date")
        dates = pd.to_datetime(pdf["full_date"])
        days = ((dates - dates.iloc[0]).dt.days).to_numpy(dtype=float)
        span = max(days[-1], 1.0)
        t = days / span
        y_raw = pdf["revenue"].astype(float).to_numpy()
        scale = float(np.max(np.abs(y_raw))) or 1.0
        y = y_raw / scale
        n_hist = int(np.floor(len(t) * changepoint_range))
        k = min(n_changepoints, max(n_hist - 1, 0))
        cps = t[np.linspace(0, n_hist - 1, k + 1).round().astype(int)][1:] if k > 0 else np.zeros(0)
        beta, sigma = _changepoint_fit(t, y, cps, fourier_design(days)[:, 2:], changepoint_prior_scale,
                                       seasonality_prior_scale)
        future = pd.date_range(dates.iloc[-1] + pd.Timedelta(days=1), periods=horizon, freq="D")
        fdays = ((future - dates.iloc[0]).days).to_numpy(dtype=float)
        ft = fdays / span
        n_cp = len(cps)
        trend = beta[0] + beta[1] * ft + (np.maximum(ft[:, None] - cps[None, :], 0.0) @ beta[2:2 + n_cp]
                                          if n_cp else 0.0)
        season = fourier_design(fdays)[:, 2:] @ beta[2 + n_cp:]
        yhat = trend + season
        # The spread of a day: noise, and rate changes as frequent and as large as
        # the fitted ones (Laplace), each of which moves the trend from its day on.
        size = float(np.mean(np.abs(beta[2:2 + n_cp]))) if n_cp else 0.0
        step = np.diff(np.concatenate([[t[-1]], ft]))
        ahead = np.maximum(ft[:, None] - ft[None, :] + step[None, :], 0.0)
        spread = np.sqrt(sigma ** 2 + (2 * size ** 2 * np.minimum(n_cp * step, 1.0) * ahead ** 2).sum(1))
        reach = NormalDist().inv_cdf((1 + interval_width) / 2) * spread
        out = pd.DataFrame({"full_date": future.date, "yhat": yhat * scale, "yhat_lower": (yhat - reach) * scale,
                            "yhat_upper": (yhat + reach) * scale, "trend": trend * scale})
        for key in keys:
            out.insert(0, key, pdf[key].iloc[0])
        return out

    schema = f"{key_schema}, full_date date, yhat double, yhat_lower double, yhat_upper double, trend double"
    out = daily.select(*keys, "full_date", F.col("revenue").cast("double").alias("revenue")).groupBy(*keys) \
        .applyInPandas(fit, schema)
    return out.drop(SERIES) if SERIES in keys else out
