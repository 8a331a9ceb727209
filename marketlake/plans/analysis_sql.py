"""Reference SQL (DuckDB) for segmentation and the trend-plus-weekday forecasts."""

from __future__ import annotations

from marketlake.plans.reports_sql import DAILY_REVENUE_SQL
from marketlake.plans.warehouse_sql import WITH_STAR

_RFM_CTES = f"""{WITH_STAR},
purchases AS (
  SELECT c.customer_unique_id, d.full_date, f.order_id, f.total_item_value
  FROM fact_order_items f JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.purchase_date_key = d.date_key),
per AS (
  SELECT customer_unique_id, max(full_date) AS last_day, count(DISTINCT order_id) AS frequency,
         CAST(sum(total_item_value) AS DECIMAL(20,2)) AS monetary
  FROM purchases GROUP BY customer_unique_id),
rec AS (
  SELECT *, CAST(date_diff('day', last_day, (SELECT max(last_day) FROM per) + INTERVAL 1 DAY) AS INTEGER)
         AS recency_days FROM per),
cuts AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m FROM rec),
scored AS (
  SELECT rec.customer_unique_id, rec.recency_days, rec.frequency, rec.monetary,
         CAST(6 - (1 + (recency_days > r[1])::INT + (recency_days > r[2])::INT + (recency_days > r[3])::INT
                   + (recency_days > r[4])::INT) AS INTEGER) AS r_score,
         CAST(1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT
              + (frequency > f[4])::INT AS INTEGER) AS f_score,
         CAST(1 + (CAST(monetary AS DOUBLE) > m[1])::INT + (CAST(monetary AS DOUBLE) > m[2])::INT
              + (CAST(monetary AS DOUBLE) > m[3])::INT + (CAST(monetary AS DOUBLE) > m[4])::INT AS INTEGER) AS m_score
  FROM rec, cuts),
rfm AS (
  SELECT *, r_score + f_score + m_score AS rfm_score,
         CASE WHEN r_score + f_score + m_score >= 13 THEN 'Champions'
              WHEN r_score + f_score + m_score >= 10 THEN 'Loyal Customers'
              WHEN r_score + f_score + m_score >= 7 THEN 'Potential Customers'
              WHEN r_score + f_score + m_score >= 5 THEN 'At Risk Customers'
              ELSE 'Lost Customers' END AS segment
  FROM scored)"""

RFM_SEGMENTS_SQL = f"{_RFM_CTES} SELECT * FROM rfm"

RFM_SEGMENT_SUMMARY_SQL = f"""{_RFM_CTES}
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(20,2)) AS total_monetary,
       avg(recency_days::DOUBLE) AS avg_recency_days, avg(frequency::DOUBLE) AS avg_frequency,
       sum(monetary)::DOUBLE / count(*) AS avg_monetary,
       sum(monetary)::DOUBLE * 100.0 / (SELECT sum(monetary)::DOUBLE FROM rfm) AS revenue_share
FROM rfm GROUP BY segment"""


def _trend_weekday(series_sql: str, keys: list[str], fit_filter: str = "true", horizon: int = 90,
                   predict_days: str | None = None) -> str:
    """``series_sql`` yields (keys..., full_date, y)."""
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    on = " AND ".join([f"s.{c} = l.{c}" for c in keys]) or "true"
    on_e = " AND ".join([f"x.{c} = e.{c}" for c in keys] + ["x.dow = e.dow"])
    grp = f"GROUP BY {k}" if keys else ""
    first = f"(SELECT {kc}min(full_date) AS first_day, max(full_date) AS last_day FROM series {grp})"
    future = predict_days or (f"SELECT l.* EXCLUDE (a, b, first_day, last_day), "
                              f"CAST(unnest(generate_series(l.last_day + INTERVAL 1 DAY, "
                              f"l.last_day + INTERVAL {horizon} DAY, INTERVAL 1 DAY)) AS DATE) AS full_date FROM line l")
    return f"""series AS ({series_sql}),
bounds AS {first},
fitted AS (SELECT s.*, CAST(date_diff('day', l.first_day, s.full_date) AS DOUBLE) AS t FROM series s
           JOIN bounds l ON {on} WHERE {fit_filter}),
line AS (SELECT {kc}regr_intercept(y, t) AS a, coalesce(regr_slope(y, t), 0.0) AS b,
                min(full_date) AS first_day, max(full_date) AS last_day FROM fitted {grp}),
effects AS (SELECT {"f." + ", f.".join(keys) + ", " if keys else ""}isodow(f.full_date) AS dow,
                   avg(f.y - (l.a + l.b * f.t)) AS effect
            FROM fitted f JOIN line l ON {" AND ".join([f"f.{c} = l.{c}" for c in keys]) or "true"}
            {"GROUP BY " + ", ".join("f." + c for c in keys) + ", isodow(f.full_date)" if keys
             else "GROUP BY isodow(f.full_date)"}),
future AS ({future}),
pred AS (SELECT x.*, l.a + l.b * CAST(date_diff('day', l.first_day, x.full_date) AS DOUBLE)
                + coalesce(e.effect, 0.0) AS yhat
         FROM (SELECT *, isodow(full_date) AS dow FROM future) x
         JOIN line l ON {" AND ".join([f"x.{c} = l.{c}" for c in keys]) or "true"}
         LEFT JOIN effects e ON {on_e})"""


REVENUE_FORECAST_SQL = (
    f"WITH daily AS ({DAILY_REVENUE_SQL}), "
    + _trend_weekday("SELECT full_date, CAST(revenue AS DOUBLE) AS y FROM daily", [])
    + " SELECT full_date, yhat FROM pred")

CATEGORY_REVENUE_FORECAST_SQL = f"""{WITH_STAR},
sv_span AS (SELECT min(full_date) AS lo, max(full_date) AS hi FROM sales_view),
sv_days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM sv_span),
cats AS (SELECT DISTINCT product_category_name_english FROM sales_view WHERE product_category_name_english IS NOT NULL),
cat_daily AS (SELECT product_category_name_english, full_date, sum(total_item_value) AS revenue
              FROM sales_view GROUP BY 1, 2),
grid AS (SELECT c.product_category_name_english, d.full_date, CAST(coalesce(x.revenue, 0) AS DOUBLE) AS y
         FROM cats c JOIN sv_days d ON true LEFT JOIN cat_daily x
           ON x.product_category_name_english = c.product_category_name_english AND x.full_date = d.full_date),
""" + _trend_weekday("SELECT * FROM grid", ["product_category_name_english"]) + \
    " SELECT product_category_name_english, full_date, yhat FROM pred"

FORECAST_ACCURACY_SQL = (
    f"WITH daily AS ({DAILY_REVENUE_SQL}), "
    + _trend_weekday("SELECT full_date, CAST(revenue AS DOUBLE) AS y FROM daily", [],
                     fit_filter="s.full_date <= (SELECT max(full_date) FROM daily) - INTERVAL 90 DAY",
                     predict_days="SELECT full_date, y AS actual FROM series WHERE full_date > "
                                  "(SELECT max(full_date) FROM daily) - INTERVAL 90 DAY")
    + """ SELECT CAST(count(*) AS INTEGER) AS days_scored, avg(abs(actual - yhat)) AS mae,
             100.0 * avg(CASE WHEN actual <> 0 THEN abs(actual - yhat) / abs(actual) END) AS mape,
             CAST(count(*) FILTER (WHERE actual <> 0) AS INTEGER) AS days_in_mape FROM pred""")
