"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal numbers of words.  Slot i looks at the
point ``frac(i * golden ratio)`` on a line that the sources divide in
proportion to their targets, so every stretch of the mix, however short, has
each source close to its share.  The slots of a source are ranked, and the
n-th slot takes the n-th block of the source's shuffled documents.  A source that
is repeated starts again from the front, and its blocks and slots go on counting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.rows import ROW, stored, whole_rows, with_row

GOLDEN = (math.sqrt(5) - 1) / 2
BLOCK_WORDS = 4096
_CELLS, _CHUNK = 4096, 1 << 12


def _sources(sized: DataFrame, weights: list[int], repeats: int) -> DataFrame:
    """One row per source: its rank, size and target.  Targets share the whole
    size by weight; none exceeds ``repeats`` times its source, and what is over
    goes to the others by weight.  This is a common level ``weight * x``, cut at
    the limits: the limits are passed in the order in which a rising level
    meets them."""
    one_task = Window.orderBy(F.lit(0))  # these windows see one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    earlier = Window.orderBy("meets", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = one_task.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
            .withColumn("most", F.col("source_size") * repeats).withColumn("meets", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("meets"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce("level", F.lit(0.0))))
            .withColumn("takes", F.round("target").cast("bigint"))
            .withColumn("until", F.sum("takes").over(Window.orderBy("source_no")))
            .select("source", "source_no", "source_size", "target", "takes", "total", F.col("until") - F.col("takes"), "until")
            .toDF("source", "source_no", "source_size", "target", "takes", "total", "since", "until"))


def _before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows ahead within ``source_no``.  Each
    ``chunk`` is summed on its own and then moved by the totals of the chunks
    before it, so a large source is spread over many tasks."""
    totals = df.groupBy("source_no", "chunk").agg(F.sum(value).alias("total"))
    ahead = Window.partitionBy("source_no").orderBy("chunk")
    offsets = totals.select("source_no", "chunk", (F.sum("total").over(ahead) - F.col("total")).alias("offset"))
    within = Window.partitionBy("source_no", "chunk").orderBy(order, ROW)
    return df.withColumn("upto", F.sum(value).over(within)).join(offsets, ["source_no", "chunk"]).withColumn(name, F.col("offset") + F.col("upto") - F.col(value)).drop("offset", "upto")


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``(source_no, block, slot)``: which slot takes each block of a source.  A
    source too small to be met by a slot shares one with another source."""
    points = (sources.sparkSession.range(slots).withColumnRenamed("id", ROW)
              .withColumn("point", F.expr(f"({ROW} + 1) * {GOLDEN!r}D % 1")).withColumn("cell", F.floor(F.col("point") * _CELLS)))
    shares = (sources.where("takes > 0").withColumn("mixed", F.max("until").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .select("source_no", (F.col("since") / F.col("mixed")).alias("low"), (F.col("until") / F.col("mixed")).alias("high"))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS)))))
    hits = points.join(shares, "cell").where("point >= low and point < high").select("source_no", ROW, F.lit(1).alias("one"), F.floor(F.col(ROW) / _CHUNK).alias("chunk"))
    met = _before(hits, ROW, "one", "block").select("source_no", "block", F.col(ROW).alias("slot"))
    missed = sources.where("takes > 0").join(met.select("source_no").distinct(), "source_no", "left_anti")
    return met.unionByName(missed.select("source_no", F.lit(0).cast("bigint").alias("block"), F.expr(f"bigint(source_no * {GOLDEN!r}D % 1 * {slots})").alias("slot")))


def _block_of(word: Column) -> Column:
    """The block that a word of a source falls into.  The first ``longer`` blocks
    hold ``width + 1`` words each, the others ``width``."""
    ahead = F.col("longer") * (F.col("width") + 1)
    return F.when(word < ahead, F.floor(word / (F.col("width") + 1))).otherwise(F.col("longer") + F.floor((word - ahead) / F.greatest("width", F.lit(1))))


def _pieces(docs: DataFrame, weights: list[int], repeats: int, block_words: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """What each slot takes from each document: ``pass``, ``slot`` and ``words``.
    A document that no slot takes has one row without them."""
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = stored(with_row(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), words.alias("size"))), "sizes")
    sources = stored(_sources(sized, weights, repeats), "sources")
    slots = stored(schedule(sources, -(-(sources.agg(F.max("until")).first()[0] or 0) // block_words)), "slots")
    # A source's blocks share its target evenly, so that its slots take all of it.
    blocks = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("blocks"))
    sources = (sources.withColumnRenamed("source", "named").join(blocks, "source_no", "left").fillna(1, ["blocks"])
               .withColumns({"width": F.expr("takes div blocks"), "longer": F.expr("takes % blocks")}))
    chunks = max(1, -(-sized.count() // _CHUNK))
    ordered = (sized.join(sources, F.col("source").eqNullSafe(F.col("named")))
               .withColumn("place", F.xxhash64(F.lit("mix"), "id", ROW)).withColumn("chunk", F.floor((F.col("place") / 2.0**64 + 0.5) * chunks)))
    begins = F.col("start") + F.col("source_size") * F.col("pass")
    passes = (_before(ordered, "place", "size", "start")
              .withColumn("pass", F.explode_outer(F.filter(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda again: (F.col("size") > 0) & (F.col("start") + F.col("source_size") * again < F.col("takes")))))
              .withColumn("begins", begins).withColumn("ends", F.least(F.col("begins") + F.col("size"), F.col("takes")))
              .withColumn("block", F.explode_outer(F.when(F.col("pass").isNotNull(), F.sequence(_block_of(F.col("begins")), _block_of(F.col("ends") - 1))))))
    first = F.col("block") * F.col("width") + F.least("block", "longer")
    after = first + F.col("width") + (F.col("block") < F.col("longer")).cast("int")
    return passes.join(slots, ["source_no", "block"], "left").select(
        ROW, "id", "size", "source_size", "target", "place", "pass", "slot",
        F.when(F.col("slot").isNotNull(), F.least("ends", after) - F.greatest("begins", first)).alias("words"))


def mix_sources(docs: DataFrame, weights: list[int], repeats: int = 3, block_words: int = BLOCK_WORDS,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: the id, ``size`` in words, ``source_size``,
    ``target`` of its source, ``taken`` (words that the slots of the mix take,
    repeats counted), ``slot`` (the first that takes it; null if none does) and
    the row's number.

    ``weights`` go to the sources in code point order, null last, and repeat.
    Null and empty texts have no words and are never taken.  The same table
    gives the same mix.  ``docs`` must be read from files."""
    pieces = _pieces(docs, weights, repeats, block_words, id_column, text_column, source_column)
    return pieces.groupBy(ROW, "id", "size", "source_size", "target").agg(F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("taken"), F.min("slot").alias("slot")).select(
        F.col("id").alias(id_column), "size", "source_size", "target", "taken", "slot", ROW)


def mixed_documents(docs: DataFrame, weights: list[int], repeats: int = 3, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix in the order of its slots, with the columns of
    ``docs``: a document appears once for each pass over its source that takes
    words from it, in the first slot that does.  The document at the end of a
    source's share is taken whole."""
    pieces = _pieces(docs, weights, repeats, block_words, "doc_id", "text", "source").where("words > 0")
    mix = pieces.groupBy(ROW, "pass").agg(F.min("slot").alias("_slot"), F.min("place").alias("_place"))
    return whole_rows(docs).join(mix, ROW).orderBy("_slot", "_place", ROW, "pass").select("doc.*")
