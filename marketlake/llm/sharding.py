"""Shards of bounded size by extendible hashing.

Every row has a 64-bit address: 32 bits from its key, then 32 bits from its
place in the table, which only part rows that share a key.  A directory lists
address prefixes.  It starts with the whole table as one bucket, and a bucket
that is larger than the byte limit splits on one more bit, until each fits.
Small buckets keep their short prefix.

The splits are worked out on cells, the totals of a fine prefix, so rows are
read once and only totals are shuffled.  Cells that are still too large, as
when one key holds much of the table, are divided again by further bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import stored, with_row

ADDRESS_BITS, FIRST_BITS, MORE_BITS = 64, 40, 12


def _prefix(address: str, of: int | Column, to: int | Column) -> Column:
    """The first ``to`` bits of a number of ``of`` bits."""
    return F.expr(f"shiftrightunsigned({address}, {of} - {to})")


def shard_directory(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """``(bits, cells)`` for each round of division, where ``cells`` leads from a
    cell of that many bits to its shard (null: look in the next round)."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(FIRST_BITS, 4 + max(0, math.ceil(math.log2(max(1, total / limit)))))
    rounds, low = [], 0
    while True:
        cells = rows.groupBy(_prefix("address", ADDRESS_BITS, bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("n_rows"))
        nodes = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(bits)))).withColumn("prefix", _prefix("cell", bits, "depth"))
        fit = (nodes.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
               .where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == ADDRESS_BITS)))
        shards = (nodes.join(fit, ["depth", "prefix"], "left").groupBy("cell")
                  .agg(F.min(F.when(F.col("shard_rows").isNotNull(), F.struct("depth", "prefix", "shard_bytes", "shard_rows"))).alias("shard")))
        shards = stored(shards, "shards")
        rounds.append((bits, shards))
        large = shards.where("shard is null").select("cell")
        if large.isEmpty():
            return rounds
        rows = rows.withColumn("cell", _prefix("address", ADDRESS_BITS, bits)).join(large, "cell", "left_semi").drop("cell")
        low, bits = bits + 1, min(ADDRESS_BITS, bits + MORE_BITS)


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``n_bytes`` (UTF-8 length of the
    text, null: 0), ``shard`` (the address bits that name it, empty if there is
    one shard), and the shard's ``shard_bytes`` and ``shard_rows``.

    Every shard holds at most ``limit`` bytes, except that a row larger than
    the limit has a shard of its own.  Rows that share a key, or have none,
    stay together as long as they fit.  ``docs`` must be read from files."""
    rows = stored(with_row(docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("bigint").alias("n_bytes"))).select(
        "key", "n_bytes", F.expr("(xxhash64(key) & -4294967296L) | shiftrightunsigned(xxhash64(_row), 32)").alias("address")), "addresses")
    rest, parts = rows, []
    for bits, shards in shard_directory(rows, limit):
        found = rest.withColumn("cell", _prefix("address", ADDRESS_BITS, bits)).join(shards, "cell")
        parts.append(found.where("shard is not null").select(
            F.col("key").alias(key), "n_bytes", F.expr("if(shard.depth = 0, '', lpad(bin(shard.prefix), shard.depth, '0'))").alias("shard"), "shard.shard_bytes", "shard.shard_rows"))
        rest = found.where("shard is null").select("key", "n_bytes", "address")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
