"""Validation rules, their violation counts and the gate that stops a job.

A rule set is evaluated as one aggregation for all row rules (not NULL,
positive, non-negative, in range) plus one aggregation per uniqueness rule,
and reported as ``(table_name, rule, column_name, violations)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dedup import hash_counts

RULE_KINDS = ("not_null", "unique", "positive", "non_negative", "range_1_5")


@dataclass(frozen=True)
class Rule:
    """One validation rule.  ``columns == ('*',)`` means the whole row.
    ``allow_null`` lets NULL pass a range rule."""

    kind: str
    columns: tuple[str, ...]
    allow_null: bool = False

    def __post_init__(self):
        if self.kind not in RULE_KINDS:
            raise ValueError(f"unknown rule {self.kind!r}")

    @property
    def column_name(self) -> str:
        return "+".join(self.columns)

    def failing(self) -> Column:
        """Predicate that is true on a violating row (row rules only)."""
        c = F.col(self.columns[0])
        if self.kind == "not_null":
            return c.isNull()
        ok = {"positive": c > 0, "non_negative": c >= 0, "range_1_5": c.between(1, 5)}[self.kind]
        return ~F.coalesce(ok, F.lit(self.allow_null))


def not_null(*cols: str) -> list[Rule]:
    return [Rule("not_null", (c,)) for c in cols]


def positive(*cols: str) -> list[Rule]:
    return [Rule("positive", (c,)) for c in cols]


def non_negative(*cols: str, allow_null: bool = False) -> list[Rule]:
    return [Rule("non_negative", (c,), allow_null) for c in cols]


def unique(*cols: str) -> Rule:
    return Rule("unique", tuple(cols))


class ValidationError(AssertionError):
    """A table failed one or more of its rules; nothing was written."""


def violations(df: DataFrame, table_name: str, rules: Sequence[Rule], written: bool = False) -> DataFrame:
    """Violation counts of ``rules`` on ``df``, one row per rule, in rule order.

    ``written`` says that the rows are stored, so that reading them twice is
    cheap: hashes are then counted first, and the keys themselves only where a
    hash repeats.  Where none does, no key can."""
    row_rules = [(i, r) for i, r in enumerate(rules) if r.kind != "unique"]
    parts = []
    if row_rules:
        agg = df.agg(*[F.count_if(r.failing()).alias(f"v{i}") for i, r in row_rules])
        stack = ", ".join(f"{i}, '{r.kind}', '{r.column_name}', v{i}" for i, r in row_rules)
        parts.append(agg.selectExpr(f"stack({len(row_rules)}, {stack}) as (ord, rule, column_name, violations)"))
    for i, r in enumerate(rules):
        if r.kind != "unique":
            continue
        cols = df.columns if r.columns == ("*",) else list(r.columns)
        if written and hash_counts(df, cols).where("n > 1").isEmpty():
            parts.append(df.sparkSession.range(1).select(F.lit(i).alias("ord"), F.lit("unique").alias("rule"),
                                                         F.lit(r.column_name).alias("column_name"), F.lit(0).alias("violations")))
            continue
        dup = (df.groupBy(*cols).count()
               .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("violations"))
               .select(F.lit(i).alias("ord"), F.lit("unique").alias("rule"),
                       F.lit(r.column_name).alias("column_name"), "violations"))
        parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.select(F.lit(table_name).alias("table_name"), "rule", "column_name",
                       F.col("violations").cast("bigint").alias("violations"), "ord")
            .orderBy("ord").drop("ord"))


def gate(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """Raise :class:`ValidationError` when any rule has violations.

    ``report`` holds one row per rule, so collecting it is small.
    Returns the report rows when every count is zero.
    """
    rows = [tuple(r) for r in report.collect()]
    bad = [r for r in rows if r[3] > 0]
    if bad:
        detail = "; ".join(f"{t}.{c} {k}: {v}" for t, k, c, v in bad)
        raise ValidationError(f"validation failed: {detail}")
    return rows
