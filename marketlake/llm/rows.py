"""Helpers shared by the text operators: streaming Python over Arrow batches,
stored intermediate tables and row identities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_work_dir, ship_package

ROW = "_row"
ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "tinyint": pa.int8(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()),
}
_SCAN_TASKS, _BATCH_ROWS = "spark.sql.files.minPartitionNum", "spark.sql.execution.arrow.maxRecordsPerBatch"
_SLICE_ROWS, _SLICE_BYTES, _BATCH = 256, 4 << 20, "1000"
_FLUSH_ROWS, _FLUSH_BYTES = 4096, 4 << 20


def small_batches(df: DataFrame) -> None:
    """Send whole texts to Python in batches of ``_BATCH`` rows, not Spark's
    10,000, which an executor holds several times over.  The setting stays for
    the session, as plans run later; one that the session changed itself is kept."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_ROWS) == "10000":
        conf.set(_BATCH_ROWS, _BATCH)


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], columns: dict[str, str]) -> DataFrame:
    """Run ``function`` over the rows of each partition as one stream of tuples
    and return the tuples it yields.  ``columns`` names the result's columns
    and their SQL types.  Memory holds a slice of the input and one batch of
    results at a time, whatever the size of the partition."""
    small_batches(df)
    ship_package(df.sparkSession)
    names, types = list(columns), [ARROW_TYPES[t] for t in columns.values()]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in source:
                step = max(1, min(_SLICE_ROWS, _SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
                for start in range(0, batch.num_rows, step):
                    part = batch.slice(start, step)
                    yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

        def packed(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*held, strict=True), types, strict=True)], names)

        held, size = [], 0
        for row in function(rows()):
            held.append(row)
            size += sum(8 * len(value) if isinstance(value, list) else len(value) for value in row if isinstance(value, (str, bytes, list)))
            if len(held) >= _FLUSH_ROWS or size >= _FLUSH_BYTES:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return df.mapInArrow(batches, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back:
    lineage ends there, so a lost executor costs no recomputation."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row(df: DataFrame) -> DataFrame:
    """Number the rows by their place in the stored table.  Every scan of the
    same files gives the same numbers, retried tasks included, so rows that
    repeat an id, or have none, can still be told apart.  ``df`` must be read
    from files (see ``stored``).

    How Spark cuts files into tasks depends on the number of cores, which
    changes when executors come and go.  The number is therefore fixed for the
    session, unless the session already sets it."""
    session = df.sparkSession
    if session.conf.get(_SCAN_TASKS, None) is None:
        session.conf.set(_SCAN_TASKS, session.sparkContext.defaultParallelism)
    return df.withColumn(ROW, F.monotonically_increasing_id())


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number is in ``rows``, with the columns of
    ``docs``, whatever their names."""
    return whole_rows(docs).join(rows.select(ROW), ROW, "left_semi").select("doc.*")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc``, all columns of a row in one, and the row's number."""
    return with_row(docs.select(F.struct("*").alias("doc")))
