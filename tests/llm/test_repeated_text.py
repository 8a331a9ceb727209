"""Strings with so much around them that their windows are filed anew."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import repeated_text
from marketlake.llm.rows import ROW, with_row


@pytest.fixture
def crowded(monkeypatch):
    monkeypatch.setattr(repeated_text, "LARGE_BYTES", 1000)


def _stored(spark, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(20).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def _words(seed, n):
    # Random letters, made up for the test.
    letters = random.Random(seed)
    return ["".join(letters.choices("abcdefgh", k=7)) for _ in range(n)]


def test_copies_in_many_files_give_one_row_per_stretch(spark, tmp_path, crowded):
    text = " ".join(_words(1, 100))
    docs = with_row(_stored(spark, tmp_path, [text] * 40))
    found, _ = repeated_text._search(docs.select(ROW, F.col("text").cast("binary").alias("text"), F.lit(1).cast("bigint").alias("copies")), 200, (64, 132, 166, 200))
    assert found.count() == 40 * len(list(repeated_text.stretches(text.encode(), 200, 64)))


def test_changed_copies_lose_every_repeated_window(spark, tmp_path, crowded):
    texts, chance = [], random.Random(2)
    for i in range(40):
        words = _words(1, 100)
        if i % 4:
            words[chance.randrange(100)] = f"changed{i}"
        texts.append(" ".join(words))
    counts = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
    for row in repeated_text.remove_repeats(_stored(spark, tmp_path, texts)).collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - 199) if counts[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        kept = "".join(letter for j, letter in enumerate(text) if j not in gone)
        assert (row.n_removed, text if row.kept is None else row.kept.decode()) == (len(gone), kept)
