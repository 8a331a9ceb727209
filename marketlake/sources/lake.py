"""The table store: three layers (staging, clean, warehouse) of Parquet tables
under one root folder.

Each write of a table goes to a new version folder, and only after the write
has fully succeeded is the version committed by creating an empty marker
file.  Readers use the latest committed version.  Replacing a table is
therefore atomic -- a stopped write is never read -- and nothing is ever
deleted: earlier versions stay until a retention job the operator runs
removes them.

Tables of a layer that belong together are written under one version name and
committed by a single marker of the layer, so readers see all of them change
at once.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import TABLE_CODEC

LAYERS = ("staging", "clean", "warehouse")
COMMITS = "_commits"


class IncompleteTableError(FileNotFoundError):
    """A stored table has no committed version."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def commit_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create the empty marker ``<folder>/_commits/<name>``."""
    fs, path = _fs(spark, f"{folder}/{COMMITS}/{name}")
    fs.create(path, False).close()


def committed(spark: SparkSession, folder: str) -> list[str]:
    """Names committed under ``folder``, in commit order."""
    fs, path = _fs(spark, f"{folder}/{COMMITS}")
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path))


@dataclass(frozen=True)
class Lake:
    """Versioned Parquet tables at ``<root>/<layer>/<table>/<version>``."""

    root: str

    def layer_dir(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}"

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.layer_dir(layer)}/{table}"

    def path(self, spark: SparkSession, layer: str, table: str) -> str:
        """Folder of the latest committed version."""
        folder = self.table_dir(layer, table)
        own = committed(spark, folder)
        for version in sorted({*own, *committed(spark, self.layer_dir(layer))}, reverse=True):
            fs, path = _fs(spark, f"{folder}/{version}")
            if version in own or fs.exists(path):
                return f"{folder}/{version}"
        raise IncompleteTableError(f"{layer}.{table} has no committed version")

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        try:
            return bool(self.path(spark, layer, table))
        except IncompleteTableError:
            return False

    def size_bytes(self, spark: SparkSession, layer: str, table: str) -> int:
        """Bytes on disk of the current version (a metadata call, no scan)."""
        fs, path = _fs(spark, self.path(spark, layer, table))
        return int(fs.getContentSummary(path).getLength())

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(spark, layer, table))

    def write_version(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
                      options: dict[str, str] | None = None, version: str | None = None) -> tuple[str, str]:
        """Write a new, not yet committed version; returns (version, folder).
        Readers do not see it until :meth:`commit` or, for tables written under
        one ``version`` name, :meth:`commit_together`."""
        version = version or new_version()
        folder = f"{self.table_dir(layer, table)}/{version}"
        writer = df.write.mode("errorifexists").option("compression", TABLE_CODEC)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return version, folder

    def commit(self, spark: SparkSession, layer: str, table: str, version: str) -> None:
        """Make a written version the table's current one."""
        commit_marker(spark, self.table_dir(layer, table), version)

    def commit_together(self, spark: SparkSession, layer: str, version: str) -> None:
        """Make ``version`` the current one of every table of the layer that has it."""
        commit_marker(spark, self.layer_dir(layer), version)

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
                  options: dict[str, str] | None = None) -> None:
        """Replace a table, schema included: write a new version, then commit it."""
        version, _ = self.write_version(df, layer, table, partition_by, options)
        self.commit(df.sparkSession, layer, table, version)
