"""Reading raw tables with their declared schema and their file positions."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import POSITION, SOURCE_FILE, SOURCE_ROW, raw_schema

# Text the CSV reader of a data-frame library treats as missing; applied to
# string columns of CSV input after the scan, as Spark keeps them as text.
CSV_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null"]


class MissingInputError(FileNotFoundError):
    """A raw table the job needs, or one of its columns, does not exist."""


def _file_status(spark: SparkSession, path: str):
    """Hadoop's status of a path, None if nothing is there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


@dataclass(frozen=True)
class RawSource:
    """Where the raw feed lives: one Parquet (or CSV) file or folder per table,
    named ``<table>.parquet`` (or ``<table>.csv``) under ``base_dir``."""

    base_dir: str
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{table}.{self.fmt}"

    def exists(self, spark: SparkSession, table: str) -> bool:
        return _file_status(spark, self.path(table)) is not None

    def file_time(self, spark: SparkSession, table: str) -> int | None:
        """When the table's file was written; None for a folder of files."""
        status = _file_status(spark, self.path(table))
        return status.getModificationTime() if status is not None and status.isFile() else None

    def state(self, spark: SparkSession, tables: list[str]) -> tuple:
        """What tells one delivery of the tables from another: the number of each
        table's files, their size and the time of the newest."""
        found = []
        for table in tables:
            status = _file_status(spark, self.path(table))
            files = [] if status is None else [status]
            if files and status.isDirectory():
                files = [f for f in status.getPath().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(status.getPath()) if f.isFile()]
            found.append((len(files), sum(f.getLen() for f in files), max((f.getModificationTime() for f in files), default=0)))
        return tuple(found)

    def check_columns(self, spark: SparkSession, table: str) -> None:
        """Raise if the files lack a declared column: reading by a declared
        schema would give NULL for it."""
        found = spark.read.format(self.fmt).option("header", True).load(self.path(table)).columns
        lacking = set(map(str.lower, raw_schema(table).fieldNames())) - set(map(str.lower, found))
        if lacking:
            raise MissingInputError(f"raw table {table!r} has no column {', '.join(sorted(lacking))}")

    def read(self, spark: SparkSession, table: str, with_position: bool = True) -> DataFrame:
        """Read a raw table by its declared column names and types.

        With ``with_position`` the frame also carries ``_source_file`` and
        ``_source_row``: the file a row came from and its index in that file.
        Parquet exposes the index as ``_metadata.row_index``; a CSV file is read
        whole by one task, as any field may hold line breaks, so a monotonically
        increasing id preserves its order.  Large CSV tables come as folders of
        many files.
        """
        if not self.exists(spark, table):
            raise MissingInputError(f"raw table {table!r} not found at {self.path(table)}")
        schema = raw_schema(table)
        if self.fmt in ("parquet", "csv"):
            self.check_columns(spark, table)
        if self.fmt == "parquet":
            df = spark.read.schema(schema).parquet(self.path(table))
            if with_position:
                df = df.withColumns({
                    SOURCE_FILE: F.col("_metadata.file_path"),
                    SOURCE_ROW: F.col("_metadata.row_index"),
                })
        elif self.fmt == "csv":
            df = read_csv(spark, self.path(table), schema)
            if with_position:
                df = df.withColumns({
                    SOURCE_FILE: F.input_file_name(),
                    SOURCE_ROW: F.monotonically_increasing_id(),
                })
        else:
            raise ValueError(f"unsupported raw format {self.fmt!r}")
        return df.select(*schema.fieldNames(), *(POSITION if with_position else []))


def read_stream(raw: RawSource, spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw Parquet table as a stream of its files, with file positions.

    The table may be one file or a folder of files arriving over time; a
    single file is watched through its folder with a file-name filter."""
    if raw.fmt != "parquet":
        raise ValueError("streams are read from Parquet files")
    path = raw.path(table)
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = _file_status(spark, path)
    if status is not None and status.isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    return df.withColumns({SOURCE_FILE: F.col("_metadata.file_path"), SOURCE_ROW: F.col("_metadata.row_index")}) \
        .select(*raw_schema(table).fieldNames(), *POSITION)


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV file with doubled quotes, taking the declared columns
    by their names in the header, in any order; a missing one is an error.
    Missing-value tokens become NULL.  ``multi_line`` allows line breaks in
    quoted fields, at the price of one task per file."""
    df = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').csv(path)
    cols = []
    for f in schema.fields:
        c = F.when(~F.col(f.name).isin(CSV_NULL_TOKENS), F.col(f.name))
        if f.dataType.simpleString() != "string":
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
