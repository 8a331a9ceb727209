"""Odd tables: missing and repeated ids, missing, empty and very long texts,
no rows at all, and extra columns named like those the operators use."""

import hashlib
import os
import re
import subprocess
import sys
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs, collocations, exact_dedup, mixing, page_text, repeated_text, secret_scan, sharding, simhash, toxicity, weighted_sampling
from marketlake.llm.rows import map_rows

LONG = " ".join(f"word{i % 5000}x{i}" for i in range(150_000))
TEXTS = [(None, None), (None, "a b"), (1, ""), (1, ""), (2, LONG), (3, LONG), (4, " \t "), (5, "a b"), (5, "a b"), (6, "\U0001d518 é"), (7, LONG + " end")]
NAMES = ["_row", "id", "key", "doc", "_copies", "kept", "fingerprint", "size", "part", "n"]


@pytest.fixture(scope="module", params=["odd rows", "no rows"])
def docs(request, spark, tmp_path_factory):
    rows = TEXTS if request.param == "odd rows" else []
    path = f"{tmp_path_factory.mktemp('docs')}/documents.parquet"
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in NAMES)
    spark.createDataFrame([(key, text, None if i % 3 else "web", *[f"{name}{i}" for name in NAMES]) for i, (key, text) in enumerate(rows)], schema).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_shards(docs, rows):
    found = sharding.assign_shards(docs, 1 << 20).collect()
    assert ids(found) == ids(rows)
    assert all(row.shard_bytes <= 1 << 20 or row.shard_rows == 1 for row in found)


def test_secrets(docs, rows):
    found = secret_scan.find_secrets(docs).collect()
    assert ids(found) == ids(rows) and not any(row.spans for row in found)


def test_repeated_passages(docs, rows):
    found = repeated_text.remove_repeats(docs).collect()
    assert ids(found) == ids(rows)
    left = {row.doc_id: row.n_bytes - row.n_removed for row in found}
    assert not rows or (left[2], left[3], left[7]) == (0, 0, len(" end"))
    assert all(row.n_removed == 0 for row in found if row.doc_id not in (2, 3, 7))


def test_equal_documents(docs, rows):
    found = exact_dedup.duplicate_groups(docs).collect()
    assert ids(found) == ids(rows)
    groups = Counter(re.sub("[\x20\x09-\x0d]+", " ", row.text or "") for row in rows)
    assert Counter(row.text_sha256 for row in found if row.kept) == Counter(hashlib.sha256(text.encode()).hexdigest() for text in groups)
    assert {(row.doc_id, row.keep_id) for row in found} == ({(None, 1), (None, 5), (1, 1), (2, 2), (3, 2), (4, 4), (5, 5), (6, 6), (7, 7)} if rows else set())
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert set(kept.collect()) <= set(rows)


def test_near_documents(docs, rows):
    found = simhash.near_duplicate_groups(docs).collect()
    assert ids(found) == ids(rows)
    assert {row.component_id for row in found} == ({1, 2, 5, 6} if rows else set())
    assert sum(row.kept for row in found) == len({row.component_id for row in found})
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and set(kept.collect()) <= set(rows)


def test_fingerprints(docs, rows):
    found = weighted_sampling.compare_with_edits(docs).collect()
    assert ids(found) == ids(rows)
    assert Counter(row.n_chars for row in found) == Counter(len(row.text or "") for row in rows)


def test_tokens(docs, rows):
    found = byte_pairs.round_trip(docs).collect()
    assert Counter((row.doc_id, row.decoded_sha256) for row in found) == Counter((row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest()) for row in rows)


def test_mix(docs, rows):
    found = mixing.mix_sources(docs, [1, 2, 3]).collect()
    assert ids(found) == ids(rows) and all(0 <= row.taken <= 3 * row["size"] for row in found)
    mixed = mixing.mixed_documents(docs, [1, 2, 3])
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(rows)


def test_toxicity(spark, docs, rows):
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 1), (2, None), (5, 1)], "doc_id long, toxic int")
    for marked in (labels, labels.limit(0)):
        found = toxicity.score_toxicity(docs, marked).collect()
        assert ids(found) == ids(rows) and all(0 <= row.score <= 1 for row in found)
    assert toxicity.drop_toxic(docs, labels.limit(0)).columns == docs.columns


PAGE = "<html><head><title>t</title></head><body><nav>Home</nav>{}<div class='footer'>Imprint</div></body></html>"
PAGES = [
    (1, "http://a.org/x/1", PAGE.format("<div>Site line</div><div>One &amp;  only</div><p>Second<br>line</p>"), "One & only\n\nSecond line"),
    (2, "http://a.org/x/2", PAGE.format("<div>Site line</div><div>Another text</div>"), "Another text"),
    (3, "http://b.org/", PAGE.format("<article><h1>Title</h1><p>Body</p><section id='comments'>Nice!</section></article><div>Else</div>"), "Title\n\nBody"),
    (3, "http://[broken", "", ""),
    (None, None, None, ""),
]


@pytest.mark.parametrize("rows", [PAGES, []])
def test_page_texts(spark, tmp_path, rows):
    spark.createDataFrame([row[:3] + ("x",) for row in rows], "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages")
    found = page_text.extract_text(spark.read.parquet(f"{tmp_path}/pages")).collect()
    assert Counter(map(tuple, found)) == Counter((key, url, text, len(text)) for key, url, _, text in rows)


@pytest.mark.parametrize(("html", "lines"), [
    ("<div class='layout has-sidebar'><article><header class='entry-header'><h1>Head</h1></header><p>Body</p></article></div>", ["Head", "Body"]),
    ("<form id='page'><article><p>Body</p></article></form>", ["Body"]),
    ("<article><p>Story</p><section class='comments'><article>Nice, nice!</article></section><div class='cookie-banner'>Ok?</div></article>", ["Story"]),
])
def test_only_whole_class_names_set_lines_aside(html, lines):
    assert page_text.page_lines(html)[0] == lines


def texts_of(spark, path, pages):
    spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string").write.parquet(path)
    return [row.text for row in page_text.extract_text(spark.read.parquet(path)).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark, tmp_path):
    story, other = (PAGE.format(f"<div>Site line</div><p>{text}</p>") for text in ("A story told at length", "Something else"))
    copies = ["http://a.org/s/1", "https://a.org/s/1", "http://a.org/s/1?ref=x", "http://a.org/s/1"]
    found = texts_of(spark, f"{tmp_path}/pages", [*((url, story) for url in copies), ("http://a.org/t", other), ("http://b.org/s", story), ("https://b.org/s", story)])
    assert found == ["A story told at length"] * 4 + ["Something else"] + ["Site line\n\nA story told at length"] * 2


def test_template_lines_in_articles_are_deleted(spark, tmp_path):
    article = "<article><p>{}</p><p>Tell your friends about us</p></article>"
    stories = ["One story of the day", "Quite another matter", "One story of the day"]
    assert texts_of(spark, f"{tmp_path}/pages", [(f"http://a.org/{i}", PAGE.format(article.format(story))) for i, story in enumerate(stories)]) == stories


def test_mix_is_interleaved_in_every_pass(spark, tmp_path):
    # Made-up texts: the small source has to be taken three times.
    rows = [(i, "one two three four", "a" if i % 10 else "b") for i in range(1000)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    mixed = [row.source for row in mixing.mixed_documents(docs, [1, 1], block_words=16).collect()]
    assert mixed.count("b") == 300
    tenths = [mixed[at:at + len(mixed) // 10].count("b") for at in range(0, len(mixed) // 10 * 10, len(mixed) // 10)]
    assert all(20 <= n <= 40 for n in tenths)


@pytest.fixture(scope="module")
def spellings(spark):
    # Made-up texts, from which only letter sequences are counted.
    letters = toxicity.letter_model(spark.createDataFrame([("the idiot is a blöder idiot and blöd",)] * 50, "text string"))
    return toxicity._Spellings(letters, {"idiot", "blod", "идиот"})


@pytest.mark.parametrize("text", ["idi" + "o" * 40 + "t", "1d" + "i" * 3000 + "0t"])
def test_long_stretched_words_are_restored(spellings, text):
    assert [word for word, _, _ in spellings.words(text)] == ["idiot"]


@pytest.mark.parametrize(("text", "word"), [("blöd", "blod"), ("blööööd", "blod"), ("b l ö d", "blod"), ("идиот", "идиот"), ("идиооооот", "идиот"), ("и д и о т", "идиот"), ("иди0т_2", "идиот")])
def test_accents_and_other_scripts_survive_restoring(spellings, text, word):
    assert word in [found for found, _, _ in spellings.words(text)]


def test_one_very_long_piece_needs_bounded_memory():
    # Made-up letters without a space.  A process of its own, so that its peak is the codec's.
    code = """
import random
from marketlake.llm.byte_pairs import Codec, default_ranks, read_ranks
codec = Codec(read_ranks(default_ranks()))
text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
ids = codec.encode(text)
assert codec.decode(ids) == text.encode() and codec.encode(text[:5000])[:1000] == ids[:1000]
assert codec.transducer.n_moves <= 300_000 and len(codec.transducer.fits) <= 300_000
print(int(next(line for line in open("/proc/self/status") if line.startswith("VmHWM")).split()[1]) >> 10)
"""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, check=True)
    assert int(done.stdout) < 400


def test_pieces_still_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MOST_PIECES", 8)
    codec, encoded = byte_pairs.Codec(byte_pairs.read_ranks(byte_pairs.default_ranks())), []
    encode = codec.transducer.encode
    monkeypatch.setattr(codec.transducer, "encode", lambda piece: encoded.append(piece) or encode(piece))
    for number in range(100):
        text = f"often {number} again"
        assert codec.decode(codec.encode(text)) == text.encode()
    assert encoded.count(b"often") == encoded.count(b" again") == 1
    assert len(codec.known) <= 8 and len(codec.known.older) <= 8


def test_sequences_are_the_same_in_steps():
    words = np.array([0, 0, 1, 2, 0, 3, 4, 5, 6, 7, 1])
    steps = [collocations._sequences(words[start:start + 5], min(2, len(words) - start)) for start in range(0, len(words), 2)]
    assert [np.concatenate(part).tolist() for part in zip(*steps)] == [part.tolist() for part in collocations._sequences(words, len(words))]
    trie = collocations.HatTrie()
    for step in steps:  # the first holds rare words only
        trie.add(*step)
    assert len(trie) == 6


def test_large_values_reach_python_few_at_a_time(spark):
    def peak(rows):
        tracemalloc.start()
        for _ in rows:
            pass
        yield (tracemalloc.get_traced_memory()[1],)
        tracemalloc.stop()

    large = spark.range(0, 64, 1, 1).select(F.expr("repeat('x', 1000000)").alias("text"))
    # 64 MB are the Arrow batch itself; as Python objects, all values at once would take as much again.
    assert map_rows(large, peak, {"peak": "bigint"}).first()[0] < 80 << 20


def test_sentences_that_articles_share_by_chance_stay(spark, tmp_path):
    # Made-up stories: neighbours have a sentence in common, in the middle or at
    # an end; all of them begin and end with the same line.
    stories = [["It rained", f"Story {i}", "Nobody was hurt"] if i % 4 < 2 else [f"Story {i}", "It rained", f"End {i}"] for i in range(8)]
    pages = [(f"http://a.org/{i}", PAGE.format("<article>" + "".join(f"<p>{line}</p>" for line in ["By our staff", *story, "Tell your friends"]) + "</article>")) for i, story in enumerate(stories)]
    assert texts_of(spark, f"{tmp_path}/pages", pages) == ["\n\n".join(story) for story in stories]
    assert texts_of(spark, f"{tmp_path}/two", [("http://b.org/1", PAGE.format("<article><p>It rained</p><p>One</p></article>")),
                                               ("http://b.org/2", PAGE.format("<article><p>It rained</p><p>Two</p></article>"))]) == ["It rained\n\nOne", "It rained\n\nTwo"]


@pytest.mark.parametrize("html", ["<p>same</p>" * 100_000, "<div>" * 100_000 + "</p></b>" * 100_000, "<b>" * 100_000 + "<p>x" * 100_000, "<li>x" * 100_000])
def test_time_grows_with_a_page_and_not_with_its_square(html):
    start = time.process_time()
    lines = page_text.page_lines(html)[1]
    assert page_text.common_lines(lines, lines[1:]) == list(range(max(0, len(lines) - 1)))
    assert time.process_time() - start < 20
