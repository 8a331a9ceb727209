"""The staging layer: every raw row unchanged, stamped with its load time and
its position in the raw file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import LOADED_AT, POSITION, RAW_TABLES, STAGING_NAME, raw_columns
from marketlake.sources.lake import Lake
from marketlake.sources.raw import MissingInputError, RawSource


def load_time_literal(loaded_at: datetime | None = None):
    """One ``timestamp_ntz`` value per table load (now, unless given)."""
    ts = loaded_at or datetime.now()
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp_load(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``_loaded_at``, equal on every row of this load."""
    return df.withColumn(LOADED_AT, load_time_literal(loaded_at))


def staged(spark: SparkSession, raw: RawSource, raw_table: str, loaded_at: datetime | None = None) -> DataFrame:
    """A raw table as the staging layer holds it, without writing it: the raw
    columns, ``_loaded_at`` and the raw file position."""
    df = stamp_load(raw.read(spark, raw_table, with_position=True), loaded_at)
    return df.select(*raw_columns(raw_table), LOADED_AT, *POSITION)


def read_staged(spark: SparkSession, lake: Lake, raw_table: str) -> DataFrame:
    """A staging table as written by :func:`ingest_staging`."""
    return lake.read(spark, "staging", STAGING_NAME[raw_table])


def ingest_staging(spark: SparkSession, raw: RawSource, lake: Lake,
                   loaded_at: datetime | None = None,
                   tables: list[str] | None = None, parallelism: int = 8) -> DataFrame:
    """Load the raw tables into staging, in manifest order.

    Each staging table is replaced, schema included.  A missing raw table
    or column raises :class:`~marketlake.sources.raw.MissingInputError` at that
    table: the inputs are checked in order first, the tables before the faulty
    one are loaded and stay, none after it is touched.  Independent tables load
    as concurrent Spark jobs.  Row counts are observed during the write, so
    the load reads each raw table once.  Returns ``(table_name, row_count)``.
    """
    frames, fault = {}, None
    for raw_table in tables or list(RAW_TABLES):
        try:
            frames[raw_table] = staged(spark, raw, raw_table, loaded_at)
        except MissingInputError as error:
            fault = error
            break

    def load(raw_table: str, df: DataFrame) -> tuple[str, int]:
        obs = Observation()
        lake.overwrite(df.observe(obs, F.count(F.lit(1)).alias("rows")), "staging", STAGING_NAME[raw_table])
        return STAGING_NAME[raw_table], int(obs.get["rows"])

    counts = run_concurrently([lambda item=item: load(*item) for item in frames.items()], parallelism)
    if fault is not None:
        raise fault
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_concurrently(tasks, parallelism: int) -> list:
    """Run independent Spark jobs from a few driver threads; results in task
    order.  The first failure is raised after the others finish."""
    from concurrent.futures import ThreadPoolExecutor

    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
        for e in errors:
            if e is not None:
                raise e
        return [f.result() for f in futures]
