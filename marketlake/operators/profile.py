"""Column profiling operators over one table.

Per-column statistics are computed in one aggregation per table and then
unpivoted into one row per column.  Value-level profiles (distinct counts,
frequent values, extremes, histograms) unpivot the values to
``(column_name, value)`` and aggregate with map-side partial aggregation, so
a column dominated by one value costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.functions.numbers import DECIMAL_NUMBER, INTEGER_NUMBER
from marketlake.functions.text import strip
from marketlake.functions.time import parse_timestamp

NUMERIC_TYPES = ("int", "bigint", "double", "float", "smallint", "tinyint")
FLOATING_TYPES = ("double", "float")


def column_types(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in column_types(df) if t in NUMERIC_TYPES]


def string_columns(df: DataFrame) -> list[str]:
    return [c for c, t in column_types(df) if t == "string"]


def missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if dtype in FLOATING_TYPES else col.isNull()


def present_value(c: str, dtype: str) -> Column:
    """The value, or NULL when it is missing (NULL or floating NaN)."""
    return F.when(~missing(c, dtype), F.col(c))


def _unpivot_row(agg: DataFrame, table: str, columns: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>__<i>`` into one row per
    column: ``(table_name, column_name, <fields>)``."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.struct(F.lit(c).alias("column_name"),
                              *[F.col(f"{name}__{i}").cast(dtype).alias(name) for name, dtype in fields]))
    return agg.select(F.explode(F.array(*parts)).alias("_r")).select(
        F.lit(table).alias("table_name"), "_r.*")


def missing_profile(df: DataFrame, table: str) -> DataFrame:
    """Missing values (NULL or NaN; blank text is a value) per column."""
    types = column_types(df)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(missing(c, t)).alias(f"null_count__{i}") for i, (c, t) in enumerate(types)])
    for i in range(len(types)):
        agg = agg.withColumn(f"row_count__{i}", F.col("_rows"))
    out = _unpivot_row(agg, table, [c for c, _ in types], [("row_count", "bigint"), ("null_count", "bigint")])
    return out.withColumn("null_share", F.try_divide(F.col("null_count").cast("double"),
                                                     F.col("row_count").cast("double")))


def type_profile(df: DataFrame, table: str) -> DataFrame:
    """Stored type and the type the values fit.  Text columns are tested as
    integers, decimal numbers and ``yyyy-MM-dd HH:mm:ss`` timestamps."""
    types = column_types(df)
    exprs = []
    for i, (c, t) in enumerate(types):
        col = F.col(c)
        exprs.append(F.count(col).alias(f"non_null__{i}"))
        if t == "string":
            s = strip(col)
            exprs += [F.count_if(s.rlike(INTEGER_NUMBER)).alias(f"as_integer__{i}"),
                      F.count_if(s.rlike(DECIMAL_NUMBER)).alias(f"as_number__{i}"),
                      F.count_if(parse_timestamp(col).isNotNull()).alias(f"as_timestamp__{i}")]
        else:
            exprs += [F.lit(None).cast("bigint").alias(f"{k}__{i}") for k in ("as_integer", "as_number",
                                                                               "as_timestamp")]
    agg = df.agg(*exprs)
    for i, (c, t) in enumerate(types):
        agg = agg.withColumn(f"stored_type__{i}", F.lit(t))
    out = _unpivot_row(agg, table, [c for c, _ in types],
                       [("stored_type", "string"), ("non_null", "bigint"), ("as_integer", "bigint"),
                        ("as_number", "bigint"), ("as_timestamp", "bigint")])
    n = F.col("non_null")
    fitted = (F.when(F.col("stored_type") != "string", F.col("stored_type"))
              .when((n > 0) & (F.col("as_timestamp") == n), F.lit("timestamp"))
              .when((n > 0) & (F.col("as_integer") == n), F.lit("bigint"))
              .when((n > 0) & (F.col("as_number") == n), F.lit("double"))
              .otherwise(F.lit("string")))
    return out.withColumn("fitted_type", fitted)


def duplicate_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct whole rows (NULL equal to NULL, NaN to NaN) and exact
    duplicate rows, as one row."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).select(
        F.lit(table).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"))


def numeric_profile(df: DataFrame, table: str, quartiles: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, range, non-positive values, mean and sample deviation of every
    numeric column over its non-missing values, in one aggregation; with
    ``quartiles``, also ``percentile_approx`` quartiles (bounded memory; the
    exact quartiles come from :mod:`marketlake.operators.quantiles`)."""
    types = [(c, t) for c, t in column_types(df) if t in NUMERIC_TYPES]
    if not types:
        return None
    exprs = []
    for i, (c, t) in enumerate(types):
        v = present_value(c, t).cast("double")
        exprs += [F.count(v).alias(f"value_count__{i}"), F.min(v).alias(f"min_value__{i}"),
                  F.max(v).alias(f"max_value__{i}"), F.count_if(v <= 0).alias(f"non_positive__{i}"),
                  F.avg(v).alias(f"mean_value__{i}"), F.stddev_samp(v).alias(f"stddev_value__{i}")]
        if quartiles:
            exprs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q__{i}"))
    agg = df.agg(*exprs)
    fields = [("value_count", "bigint"), ("min_value", "double"), ("max_value", "double"),
              ("non_positive", "bigint"), ("mean_value", "double"), ("stddev_value", "double")]
    if quartiles:
        for i in range(len(types)):
            agg = agg.withColumns({f"q1__{i}": F.col(f"_q__{i}")[0], f"median__{i}": F.col(f"_q__{i}")[1],
                                   f"q3__{i}": F.col(f"_q__{i}")[2]})
        fields += [("q1", "double"), ("median", "double"), ("q3", "double")]
    return _unpivot_row(agg, table, [c for c, _ in types], fields)


def value_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """``(table_name, column_name, value, value_count)`` for every present value
    of the given columns, values as text (floating values normalised so that
    -0.0 and 0.0 are one value)."""
    types = dict(column_types(df))
    cols = columns if columns is not None else list(types)
    if not cols:
        return None
    as_text = []
    for c in cols:
        v = present_value(c, types[c])
        if types[c] in FLOATING_TYPES:
            v = v + F.lit(0.0)
        as_text.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*as_text)).alias("_v")).select("_v.*").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count")).select(
        F.lit(table).alias("table_name"), "column_name", "value", "value_count")


def cardinality(df: DataFrame, table: str, counts: DataFrame | None = None) -> DataFrame:
    """Present values, distinct present values, identifier flag and distinct
    share per column (exact; text compared exactly)."""
    types = column_types(df)
    counts = counts if counts is not None else value_counts(df, table)
    distinct = counts.groupBy("column_name").agg(F.sum("value_count").alias("non_null"),
                                                 F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(i, c) for i, (c, _) in enumerate(types)],
                                            "_ord int, column_name string")
    return (names.join(distinct, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "_ord",
                    F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))
            .withColumns({
                "is_identifier": (F.col("distinct_count") == F.col("non_null")) & (F.col("non_null") > 0),
                "distinct_share": F.try_divide(F.col("distinct_count").cast("double"),
                                               F.col("non_null").cast("double")),
            }).orderBy("_ord").drop("_ord"))


def approx_cardinality(df: DataFrame, table: str, rsd: float = 0.02) -> DataFrame:
    """Exact present values and a HyperLogLog++ estimate of distinct present
    values per column.  Values are unpivoted to ``(column_name, value)`` and
    one sketch is kept per column group, so the aggregation buffer does not
    widen with the number of columns and only the sketches are shuffled.
    ``rsd`` 0.02 puts the 10% error bound at five standard errors."""
    types = column_types(df)
    parts = []
    for c, t in types:
        v = present_value(c, t)
        if t in FLOATING_TYPES:
            v = v + F.lit(0.0)
        parts.append(F.struct(F.lit(c).alias("column_name"), v.cast("string").alias("value")))
    long = df.select(F.explode(F.array(*parts)).alias("_v")).select("_v.*")
    est = long.groupBy("column_name").agg(F.count("value").alias("non_null"),
                                          F.approx_count_distinct("value", rsd).alias("approx_distinct_count"))
    names = df.sparkSession.createDataFrame([(i, c) for i, (c, _) in enumerate(types)],
                                            "_ord int, column_name string")
    return (names.join(est, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "_ord",
                    F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                    F.coalesce("approx_distinct_count", F.lit(0)).cast("bigint").alias("approx_distinct_count"))
            .orderBy("_ord").drop("_ord"))


def top_values(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column; ties by value (code point order)."""
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("value_count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("table_name", "column_name", "rank", "value", "value_count"))


def numeric_long(df: DataFrame) -> DataFrame:
    """``(column_name, value)`` for every present value of every numeric column, as double."""
    types = [(c, t) for c, t in column_types(df) if t in NUMERIC_TYPES]
    if not types:
        return None
    parts = [F.struct(F.lit(c).alias("column_name"), present_value(c, t).cast("double").alias("value"))
             for c, t in types]
    return df.select(F.explode(F.array(*parts)).alias("_v")).select("_v.*").where(F.col("value").isNotNull())


def extremes(df: DataFrame, table: str, k: int = 10) -> DataFrame:
    """The ``k`` largest present values of every numeric column.  The rank
    filter is planned as a partial top-k before the shuffle."""
    long = numeric_long(df)
    if long is None:
        return None
    w = Window.partitionBy("column_name").orderBy(F.col("value").desc())
    return (long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(F.lit(table).alias("table_name"), "column_name", "rank", "value"))


def histogram(df: DataFrame, table: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of every numeric column: bin i spans
    [min + (i-1)w, min + iw) with w = (max - min) / bins; the last bin also
    holds the maximum.  Every bin is reported, empty ones with 0."""
    long = numeric_long(df)
    if long is None:
        return None
    bounds = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    lo, w, v = F.col("_lo"), F.col("_w"), F.col("value")
    guess = F.least(F.greatest(F.floor((v - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    # The division above can land one bin off; the bounds decide.
    fix_down = F.when((guess > 1) & (v < lo + (guess - 1) * w), guess - 1).otherwise(guess)
    fixed = F.when((fix_down < bins) & (v >= lo + fix_down * w), fix_down + 1).otherwise(fix_down)
    binned = long.join(F.broadcast(bounds), "column_name").select(
        "column_name", F.when(w == 0, F.lit(1)).otherwise(fixed).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("bin_count"))
    grid = bounds.select("column_name", "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select(F.lit(table).alias("table_name"), "column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
                    F.coalesce("bin_count", F.lit(0)).cast("bigint").alias("bin_count")))


def correlations(df: DataFrame, table: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns over rows where
    both are present; NULL for fewer than two rows or a constant column."""
    types = [(c, t) for c, t in column_types(df) if t in NUMERIC_TYPES]
    pairs = [(a, b) for i, a in enumerate(types) for b in types[i + 1:]]
    if not pairs:
        return None
    exprs = []
    for i, ((a, ta), (b, tb)) in enumerate(pairs):
        both = ~missing(a, ta) & ~missing(b, tb)
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        exprs += [F.count_if(both).alias(f"pair_rows__{i}"), F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"_corr__{i}")]
    agg = df.agg(*exprs)
    parts = []
    for i, ((a, _), (b, _)) in enumerate(pairs):
        r, n = F.col(f"_corr__{i}"), F.col(f"pair_rows__{i}")
        parts.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                              n.cast("bigint").alias("pair_rows"),
                              F.when((n >= 2) & ~F.isnan(r), r).alias("correlation")))
    return agg.select(F.explode(F.array(*parts)).alias("_r")).select(F.lit(table).alias("table_name"), "_r.*")
