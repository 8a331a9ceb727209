"""The text operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    byte_pairs, centroids, collocations, exact_dedup, license_notices, mixing, page_text, repeated_text, secret_scan, sharding, simhash,
    toxicity, weighted_sampling)

SHARD_BYTES = 64 << 20
SOURCE_WEIGHTS = [1, 2, 3]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, of 64 MiB of text at most."""
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARD_BYTES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, access keys, tokens and long hexadecimal strings."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.withColumn("base", F.filter("spans", lambda span: span["kind"].isin(base))).select(
        "doc_id", *[F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in base],
        F.expr(f"sha2({listed.format('base')}, 256)").alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return repeated_text.remove_repeats(_table(spark, folder, "documents")).drop("kept")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents")).drop("_row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents")).drop("_row")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return weighted_sampling.compare_with_edits(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    return byte_pairs.round_trip(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS).drop("_row")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def license_notices_found(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document: where the names of licenses stand,
    and the labels of these and of all notices, changed wording included."""
    found = license_notices.find_notices(_table(spark, folder, "documents"))
    certain = F.filter("notices", lambda notice: (notice["notice"] < len(license_notices.NAMES)) & (notice["edits"] == 0))
    labels = "array_join(array_sort(array_distinct({}.label)), ',')"
    return found.withColumn("certain", certain).selectExpr(
        "doc_id", "n_words", "bigint(size(certain)) as n_base", "array_min(certain.word) as first_word", "array_max(certain.word) as last_word",
        f"{labels.format('certain')} as base_labels", f"{labels.format('notices')} as labels", "coalesce(array_max(notices.likeness), 0D) as score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 16, with distances and inertia."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings")).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.top_phrases(_table(spark, folder, "documents"))
