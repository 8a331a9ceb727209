"""Deduplication: keep the first row per key, or drop exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.session import stored

_RN, _HASH = "_keep_first_rn", "_key_hash"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key, "first" meaning smallest ``order``.

    NULL keys are equal to each other.  Spark plans ``row_number() = 1`` as a
    partial ``WindowGroupLimit`` before the shuffle and a final one after it,
    so each map task forwards at most one row per key: a key holding a large
    share of the rows does not land whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def apart(df: DataFrame, keys: Sequence[str], again: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of a stored table whose key occurs once, and those that may
    share theirs, which should be few.

    Hashes of the keys are counted first.  A key whose hash occurs once can't
    repeat, so its row stays where it is, and only the others need a shuffle.
    ``again`` has the rows of ``df`` for the further readings, where ``df``
    itself should be computed only once (it counts its rows, for example)."""
    again = df if again is None else again
    key = F.xxhash64(*keys)
    repeated = stored(hash_counts(again, keys).where("n > 1").select(_HASH), "repeated-keys")
    single = df.withColumn(_HASH, key).join(repeated, _HASH, "left_anti").drop(_HASH)
    return single, again.withColumn(_HASH, key).join(repeated, _HASH, "left_semi").drop(_HASH)


def hash_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How often each hash of the keys occurs, as ``n``.  Equal keys have equal hashes."""
    return df.select(F.xxhash64(*keys).alias(_HASH)).groupBy(_HASH).agg(F.count(F.lit(1)).alias("n"))


def keep_first_of_few(df: DataFrame, keys: Sequence[str], order: Sequence[str], again: DataFrame | None = None) -> DataFrame:
    """``keep_first`` for stored tables in which few keys repeat (see :func:`apart`)."""
    single, several = apart(df, keys, again)
    return single.unionByName(keep_first(several, keys, order))


def drop_exact_repeats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows of a stored table that equal another row in every column of
    ``columns`` (NULL equal to NULL).  Few should repeat (see :func:`apart`)."""
    columns = list(columns or df.columns)
    single, several = apart(df, columns)
    return single.unionByName(several.dropDuplicates(columns))
