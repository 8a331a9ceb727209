"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before has kept and
the folder of the source tables.  All but the last return documents with the
same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import byte_pairs, exact_dedup, mixing, simhash, toxicity
from marketlake.llm.queries import SOURCE_WEIGHTS
from marketlake.llm.rows import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target shares; documents may repeat."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document's tokens."""
    return byte_pairs.encode_texts(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over ``documents``.  Each result is stored before the
    next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
