"""Reference SQL (DuckDB) for the profiles, generated per table and column
from the raw schemas."""

from __future__ import annotations

from marketlake.functions.numbers import DECIMAL_NUMBER, INTEGER_NUMBER
from marketlake.plans.sql_expressions import strip, ts
from marketlake.schemas import RAW_TABLES

_NUMERIC = ("int", "bigint", "double")


def _cols(table):
    return [(f.name, f.dataType.simpleString()) for f in RAW_TABLES[table][1].fields]


def _missing(c, t):
    return f"({c} IS NULL OR isnan({c}))" if t == "double" else f"({c} IS NULL)"


def _present(c, t):
    return f"(CASE WHEN NOT {_missing(c, t)} THEN {c} END)"


def _union(parts):
    return "\nUNION ALL\n".join(parts)


def _full(pattern):
    return pattern.lstrip("^").removesuffix(r"\z")


def _missing_sql():
    parts = []
    for t in RAW_TABLES:
        for c, d in _cols(t):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {_missing(c, d)}) AS null_count, "
                         f"count(*) FILTER (WHERE {_missing(c, d)})::DOUBLE / nullif(count(*), 0) AS null_share "
                         f"FROM {t}")
    return _union(parts)


PROFILE_MISSING_SQL = _missing_sql()


def _types_sql():
    parts = []
    for t in RAW_TABLES:
        for c, d in _cols(t):
            if d == "string":
                s = strip(c)
                parts.append(
                    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'string' AS stored_type, count({c}) AS non_null, "
                    f"count(*) FILTER (WHERE regexp_full_match({s}, '{_full(INTEGER_NUMBER)}')) AS as_integer, "
                    f"count(*) FILTER (WHERE regexp_full_match({s}, '{_full(DECIMAL_NUMBER)}')) AS as_number, "
                    f"count({ts(c)}) AS as_timestamp FROM {t}")
            else:
                parts.append(f"SELECT '{t}', '{c}', '{d}', count({c}), NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM {t}")
    body = _union(parts)
    return (f"SELECT *, CASE WHEN stored_type <> 'string' THEN stored_type "
            f"WHEN non_null > 0 AND as_timestamp = non_null THEN 'timestamp' "
            f"WHEN non_null > 0 AND as_integer = non_null THEN 'bigint' "
            f"WHEN non_null > 0 AND as_number = non_null THEN 'double' ELSE 'string' END AS fitted_type "
            f"FROM ({body})")


PROFILE_TYPES_SQL = _types_sql()

PROFILE_DUPLICATES_SQL = _union([
    f"SELECT '{t}' AS table_name, count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t in RAW_TABLES])


def _numeric_sql():
    parts = []
    for t in RAW_TABLES:
        for c, d in _cols(t):
            if d not in _NUMERIC:
                continue
            v = f"CAST({_present(c, d)} AS DOUBLE)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({v}) AS value_count, min({v}) AS min_value, "
                f"max({v}) AS max_value, count(*) FILTER (WHERE {v} <= 0) AS non_positive, avg({v}) AS mean_value, "
                f"stddev_samp({v}) AS stddev_value, quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
                f"quantile_cont({v}, 0.75) AS q3 FROM {t}")
    return _union(parts)


PROFILE_NUMERIC_SQL = _numeric_sql()


def _values(t, c, d):
    v = _present(c, d)
    if d == "double":
        v = f"CAST({v} + 0.0::DOUBLE AS VARCHAR)"
    return f"SELECT '{t}' AS table_name, '{c}' AS column_name, {v} AS value FROM {t}"


def _cardinality_sql():
    parts = []
    for t in RAW_TABLES:
        for c, d in _cols(t):
            v = _present(c, d)
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({v}) AS non_null, "
                         f"count(DISTINCT {v}) AS distinct_count FROM {t}")
    return (f"SELECT *, distinct_count = non_null AND non_null > 0 AS is_identifier, "
            f"distinct_count::DOUBLE / nullif(non_null, 0) AS distinct_share FROM ({_union(parts)})")


PROFILE_CARDINALITY_SQL = _cardinality_sql()


def _top_values_sql():
    parts = []
    for t in RAW_TABLES:
        for c, d in _cols(t):
            if d == "string":
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS value_count "
                             f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}")
    return (f"SELECT table_name, column_name, CAST(row_number() OVER (PARTITION BY table_name, column_name "
            f"ORDER BY value_count DESC, value) AS INTEGER) AS rank, value, value_count FROM ({_union(parts)}) "
            f"QUALIFY rank <= 5")


PROFILE_TOP_VALUES_SQL = _top_values_sql()


def _long_numeric():
    parts = []
    for t in RAW_TABLES:
        for c, d in _cols(t):
            if d in _NUMERIC:
                parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_present(c, d)} AS DOUBLE) AS value "
                             f"FROM {t}")
    return f"(SELECT * FROM ({_union(parts)}) WHERE value IS NOT NULL)"


PROFILE_EXTREMES_SQL = (f"SELECT table_name, column_name, CAST(row_number() OVER (PARTITION BY table_name, column_name "
                        f"ORDER BY value DESC) AS INTEGER) AS rank, value FROM {_long_numeric()} QUALIFY rank <= 10")

PROFILE_HISTOGRAM_SQL = f"""
WITH v AS {_long_numeric()},
b AS (SELECT table_name, column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 10.0::DOUBLE AS w
      FROM v GROUP BY table_name, column_name),
g AS (SELECT b.*, CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper
      FROM b, range(1, 11) r(i))
SELECT g.table_name, g.column_name, g.bin, g.lower, g.upper,
       (SELECT count(*) FROM v WHERE v.table_name = g.table_name AND v.column_name = g.column_name
          AND ((g.w = 0 AND g.bin = 1) OR (g.w > 0 AND ((v.value >= g.lower AND v.value < g.upper)
               OR (g.bin = 10 AND v.value = g.hi))))) AS bin_count
FROM g"""


def _correlation_sql():
    parts = []
    for t in RAW_TABLES:
        num = [(c, d) for c, d in _cols(t) if d in _NUMERIC]
        for i, (a, da) in enumerate(num):
            for b, db in num[i + 1:]:
                both = f"(NOT {_missing(a, da)} AND NOT {_missing(b, db)})"
                parts.append(
                    f"SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, "
                    f"count(*) FILTER (WHERE {both}) AS pair_rows, "
                    f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 THEN corr(CASE WHEN {both} THEN {a}::DOUBLE END, "
                    f"CASE WHEN {both} THEN {b}::DOUBLE END) END AS correlation FROM {t}")
    return f"SELECT table_name, column_a, column_b, pair_rows, CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation FROM ({_union(parts)})"


PROFILE_CORRELATION_SQL = _correlation_sql()

PROFILE_STAGING_SQL = f"""
WITH m AS ({PROFILE_MISSING_SQL}), c AS ({PROFILE_CARDINALITY_SQL}), d AS ({PROFILE_DUPLICATES_SQL}),
t AS ({_union([f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{d}' AS data_type" for t in RAW_TABLES
               for c, d in _cols(t)])})
SELECT t.table_name, t.column_name, t.data_type, m.row_count, m.null_count, m.null_share, c.distinct_count,
       d.duplicate_rows
FROM t JOIN m USING (table_name, column_name) JOIN c USING (table_name, column_name) JOIN d USING (table_name)"""
