"""Surrogate keys numbered 1..N without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted, each row gets ``monotonically_increasing_id``
(partition index in the upper bits, position in the partition in the lower
bits), and the result is written once to a folder below the checkpoint root,
so that the sampled range boundaries and the ids are fixed and the lineage is
cut.  Each partition's row count then becomes an offset; the offsets table
has one row of two numbers per partition, so it is small whatever the data
hold, and it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.session import stored

_MID, _PID, _OFF = "_key_mid", "_key_pid", "_key_offset"
_LOW_BITS = 33


def _number(df: DataFrame, key_name: str) -> DataFrame:
    marked = stored(df.withColumn(_MID, F.monotonically_increasing_id()), "keys")
    counts = marked.groupBy(F.shiftright(F.col(_MID), _LOW_BITS).alias(_PID)).count()
    offsets = counts.select(
        _PID,
        (F.sum("count").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_OFF),
    ).fillna(0, [_OFF])
    low_mask = (1 << _LOW_BITS) - 1
    keyed = marked.join(F.broadcast(offsets), F.shiftright(F.col(_MID), _LOW_BITS) == F.col(_PID))
    key = (F.col(_OFF) + F.col(_MID).bitwiseAND(F.lit(low_mask)) + 1).cast("bigint")
    return keyed.withColumn(key_name, key).drop(_MID, _PID, _OFF)


def dense_key(df: DataFrame, order: Sequence[str], key_name: str, num_partitions: int | None = None, distinct: bool = False) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N without gaps in ascending
    ``order`` (strings compare by code point).  ``order`` must be unique for
    the keys to be fully determined.  ``distinct`` drops repeated rows first,
    within the ranges that the numbering needs anyway."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order)
    return _number((ranged.distinct() if distinct else ranged).sortWithinPartitions(*order), key_name)


def row_key(df: DataFrame, key_name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N, each once, in no fixed order.
    The rows are first spread over a bounded number of partitions."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _number(df.repartition(n), key_name)
