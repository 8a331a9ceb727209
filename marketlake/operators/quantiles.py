"""Exact quantiles, per group, without gathering a group into one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer on one task.  Here the values are first counted per (group, value)
(a partial aggregation), the distinct (group, value) pairs are
range-partitioned and sorted, each partition's running count is computed
within the partition, and the partition totals become offsets (one row per
partition, broadcast).  A group's start offset and size then give every
value its rank range within the group, and the values sitting at the ranks a
quantile needs are picked by conditional aggregation.  The largest group
costs no more memory than a small one.

Quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted
values (0-based), repeats included, the rule of Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.session import new_work_dir

_LOW_BITS = 33
_ONE = "_quantile_group"


def grouped_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                      names: Sequence[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """One row per group with a non-NULL value: the group columns, ``n`` (the
    number of values) and one column per probability (``names``, default
    ``q0``, ``q1``, ...)."""
    spark = df.sparkSession
    names = list(names or [f"q{i}" for i in range(len(probs))])
    groups = list(groups)
    keys = groups or [_ONE]
    src = df if groups else df.withColumn(_ONE, F.lit(0))
    counts = (src.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w")))
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "quantiles")
    order = [*keys, "_v"]
    (counts.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
     .withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path))
    marked = spark.read.parquet(path).withColumn("_pid", F.shiftright("_mid", _LOW_BITS))
    totals = marked.groupBy("_pid").agg(F.sum("_w").alias("_total"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_total").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    cum = (marked.join(F.broadcast(offsets), "_pid")
           .withColumn("_end", F.col("_offset") + F.sum("_w").over(running))
           .withColumn("_start", F.col("_end") - F.col("_w")))
    starts = cum.groupBy(*keys).agg(F.min("_start").alias("_g0"), F.sum("_w").alias("n")).select(
        *[F.col(k).alias(f"_g_{k}") for k in keys], "_g0", "n")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    rel = cum.join(starts, cond).select(
        *keys, "_v", (F.col("_start") - F.col("_g0")).alias("_s"), (F.col("_end") - F.col("_g0")).alias("_e"), "n")
    aggs = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when((F.col("_s") <= lo) & (lo < F.col("_e")), F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when((F.col("_s") <= hi) & (hi < F.col("_e")), F.col("_v"))).alias(f"_hi{i}"),
                 F.first(pos - lo).alias(f"_fr{i}")]
    picked = rel.groupBy(*keys).agg(*aggs)
    out = picked.select(*keys, F.col("n").cast("bigint").alias("n"), *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(names[i])
        for i in range(len(probs))])
    return out if groups else out.drop(_ONE)


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    num_partitions: int | None = None) -> list[float | None]:
    """Quantiles of the non-NULL values of ``column`` as numbers (one row comes back)."""
    row = grouped_quantiles(df, [], column, probs, num_partitions=num_partitions).first()
    if row is None:
        return [None for _ in probs]
    return [row[f"q{i}"] for i in range(len(probs))]
