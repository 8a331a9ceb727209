"""Profiles of the staging tables: one report per question, each the union
of the per-table profiles of the nine raw tables as staged (the load stamp
excluded)."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import profile as P
from marketlake.operators.quantiles import grouped_quantiles


def _union(parts: list[DataFrame | None]) -> DataFrame:
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def each_table(tables: Mapping[str, DataFrame], fn: Callable[[DataFrame, str], DataFrame | None]) -> DataFrame:
    return _union([fn(df, name) for name, df in tables.items()])


def profile_missing(tables):
    return each_table(tables, P.missing_profile).select(
        "table_name", "column_name", "row_count", "null_count", "null_share")


def profile_types(tables):
    return each_table(tables, P.type_profile).select(
        "table_name", "column_name", "stored_type", "non_null", "as_integer", "as_number", "as_timestamp",
        "fitted_type")


def profile_duplicates(tables):
    return each_table(tables, P.duplicate_profile)


def profile_numeric(tables):
    """Numeric summaries; the quartiles come from one distributed exact
    quantile pass over the values of every numeric column of every table."""
    stats = each_table(tables, lambda df, t: P.numeric_profile(df, t, quartiles=False))
    values = _union([None if (lv := P.numeric_long(df)) is None else lv.withColumn("table_name", F.lit(t))
                     for t, df in tables.items()])
    quart = grouped_quantiles(values, ["table_name", "column_name"], "value", [0.25, 0.5, 0.75],
                              ["q1", "median", "q3"]).drop("n")
    return stats.join(quart, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "value_count", "min_value", "max_value", "non_positive", "mean_value",
        "stddev_value", "q1", "median", "q3")


def approx_profile_quartiles(tables, accuracy: int = 10000):
    return each_table(tables, lambda df, t: P.numeric_profile(df, t, quartiles=True, accuracy=accuracy)).select(
        "table_name", "column_name", "value_count", "q1", "median", "q3")


def profile_cardinality(tables):
    return each_table(tables, P.cardinality)


def approx_profile_cardinality(tables, rsd: float = 0.02):
    return each_table(tables, lambda df, t: P.approx_cardinality(df, t, rsd))


def profile_top_values(tables, k: int = 5):
    counts = each_table(tables, lambda df, t: P.value_counts(df, t, P.string_columns(df)))
    return P.top_values(counts, k)


def profile_extremes(tables, k: int = 10):
    return each_table(tables, lambda df, t: P.extremes(df, t, k))


def profile_histogram(tables, bins: int = 10):
    return each_table(tables, lambda df, t: P.histogram(df, t, bins))


def profile_correlation(tables):
    return each_table(tables, P.correlations)


def column_contents(tables):
    """Per column: the table's rows, missing values and distinct present values."""
    distinct = profile_cardinality(tables).select("table_name", "column_name", F.col("distinct_count").alias("distinct_values"))
    return profile_missing(tables).join(distinct, ["table_name", "column_name"]).select(
        "table_name", "column_name", "row_count", F.col("null_count").alias("missing_values"), "distinct_values")


def profile_staging(tables):
    """Per column: stored type, missing values, distinct present values and
    the table's exact duplicate rows, in one report."""
    missing = profile_missing(tables)
    types = each_table(tables, lambda df, t: df.sparkSession.createDataFrame(
        [(t, c, d) for c, d in P.column_types(df)], "table_name string, column_name string, data_type string"))
    distinct = profile_cardinality(tables).select("table_name", "column_name", "distinct_count")
    dups = profile_duplicates(tables).select("table_name", "duplicate_rows")
    return (types.join(missing, ["table_name", "column_name"]).join(distinct, ["table_name", "column_name"])
            .join(F.broadcast(dups), "table_name")
            .select("table_name", "column_name", "data_type", "row_count", "null_count", "null_share",
                    "distinct_count", "duplicate_rows"))
