"""All stages of the corpus pipeline in turn, over whole tables."""

import os
from collections import Counter

import pytest

import corpus_pipeline as P
from marketlake.llm import byte_pairs
from marketlake.llm.exact_dedup import normalised


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_stage_works_on_what_the_one_before_kept(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    codec = byte_pairs.Codec(byte_pairs.read_ranks(byte_pairs.default_ranks()))
    for i, (_, stage) in enumerate(P.STAGES):
        before = docs.collect()
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        after = docs.collect()
        if i < 4:
            assert docs.columns == list(before[0].asDict()) and set(after) <= set(before)
        if i in (1, 2):
            assert max(Counter(normalised(row.text) for row in after).values()) == 1
            assert i == 2 or len(after) == len({normalised(row.text) for row in before})
        if i == 0:
            assert len(after) >= 0.8 * len(before)
    assert Counter((row.doc_id, codec.decode(row.ids)) for row in after) == Counter((row.doc_id, (row.text or "").encode()) for row in before)
