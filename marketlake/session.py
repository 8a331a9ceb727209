"""Session settings and the shared working folder.

Jobs that materialise intermediate results (dense keys, validated tables)
write them below the cluster's checkpoint folder, ``spark.checkpoint.dir``,
which must be a shared file system path on a cluster.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions; the rest
# keep plans in generated code and parquet scans vectorised.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.enableVectorizedReader": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streams keep a row per key; RocksDB holds them on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not root and sc_dir:
        root = sc_dir
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketlake-{purpose}-{uuid.uuid4().hex[:12]}"


#: Ids are random letters, which Spark's default codec stores at full length.
TABLE_CODEC = "zstd"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the checkpoint root and read it back."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", TABLE_CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per application,
    as ``--py-files`` does.  The archive is written on the driver, which serves
    it to every executor, so the checkpoint folder's file system doesn't matter."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), "marketlake"), "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
