"""License notices, vector clusters and phrases, against plain single-machine
versions over whole tables, and on odd rows that the tests make up."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlake.llm import centroids, collocations, license_notices, queries

SMALL = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


# ---------------------------------------------------------------- license notices

def test_names_of_licenses(spark, folder):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    found = queries.license_notices_found(spark, folder).collect()
    texts = {row["doc_id"]: row["text"] for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    assert Counter(row.doc_id for row in found) == Counter(list(texts))
    for row in found:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (texts[row.doc_id] or "").translate(SMALL))
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert (row.score == 1) >= bool(places) and 0 <= row.score <= 1


# Made-up notices, some with slips of the pen.
NOTICES = [
    (1, "Released under the MIT Licence.", [("mit", "MIT Licence", 1)]),
    (2, "MIT license, mit-LICENSE; mit\u00a0license", [("mit", "MIT license", 0), ("mit", "mit-LICENSE", 0), ("mit", "mit\u00a0license", 1)]),
    (3, "é – Permission is hereby granted, free of charge, to any persn obtaining a copie of this", [("mit", "Permission is hereby granted, free of charge, to any persn obtaining a copie", 3)]),
    (4, "GNU Lesser General Public License", [("gpl", "General Public License", 0), ("lgpl", "Lesser General Public License", 0)]),
    (5, "He may permit licenses in general; the public licks ice", []),
    (None, None, []),
    (None, "", []),
]


def test_changed_notices_and_their_spans(spark):
    rows = [(key, text, "x", 1) for key, text, _ in NOTICES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string, n_words int")
    found = Counter((row.doc_id, *sorted((notice.label, notice.start, notice.end, notice.edits) for notice in row.notices)) for row in license_notices.find_notices(docs).collect())
    assert found == Counter((key, *sorted((label, text.index(part), text.index(part) + len(part), edits) for label, part, edits in notices)) for key, text, notices in NOTICES)
    assert license_notices.find_notices(docs.limit(0)).collect() == []


def test_every_change_within_the_bound_is_found():
    finder = license_notices.Finder(license_notices.NAMES)
    for i, notice in enumerate(license_notices.NAMES):
        for at in range(1, len(notice.words) - 1):
            changed = [notice.words[:at] + "x" + notice.words[at:], notice.words[:at] + notice.words[at + 1:], notice.words[:at] + "x" + notice.words[at + 1:]]
            assert all(any(match.notice == i for match in finder.matches(f" so {text} so ")) for text in changed)


# ---------------------------------------------------------------- clusters

def plain_clusters(vectors, clusters, rounds):
    kept = {key: np.floor(64 * np.array(x, float)).astype(int) for key, x in vectors if x is not None and len(x) == 64 and all(v is not None and np.isfinite(v) for v in x)}
    first = sorted(kept, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())[:clusters]
    middle = [kept[key] for key in first]
    for last in range(rounds + 1):
        nearest = {key: min((int(((x - c) ** 2).sum()), k) for k, c in enumerate(middle)) for key, x in kept.items()}
        members = defaultdict(list)
        for key, (_, k) in nearest.items():
            members[k].append(kept[key])
        if last < rounds:
            middle = [sum(members[k]) // len(members[k]) if members[k] else c for k, c in enumerate(middle)]
    inertia = Counter()
    for distance, k in nearest.values():
        inertia[k] += distance
    return {key: (k, distance, inertia[k], inertia.total(), middle[k].tolist()) for key, (distance, k) in nearest.items()}


def clustered(frame):
    return {row.vec_id: (row.cluster, row.distance, row.cluster_inertia, row.inertia, row.centroid) for row in frame.collect()}


def test_clusters(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    want = plain_clusters([(row["vec_id"], row["embedding"]) for row in table], 16, 3)
    assert clustered(centroids.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))) == want
    digests = {row.vec_id: row.centroid_sha256 for row in queries.vector_clusters(spark, folder).collect()}
    assert digests == {key: hashlib.sha256(",".join(map(str, row[4])).encode()).hexdigest() for key, row in want.items()}


def test_clusters_of_odd_vectors(spark):
    # Made-up vectors: wrong lengths, missing parts, ties, large and negative values.
    rows = [(i, [float((i * j) % 7 - 3) * scale for j in range(64)]) for i, scale in enumerate([1, 1, 0.01, 0, 0, 50, -50, 1000])]
    rows += [(20, None), (21, []), (22, [0.5] * 63), (23, [None] + [0.5] * 63), (24, [float("nan")] + [0.5] * 63), (25, [float("-inf")] + [0.5] * 63)]
    vectors = spark.createDataFrame([(key, x, "x", 0) for key, x in rows], "vec_id long, embedding array<double>, planes string, cluster int")
    for clusters in (3, 16):
        assert clustered(centroids.cluster_vectors(vectors, clusters)) == plain_clusters(rows, clusters, 3)
    assert centroids.cluster_vectors(vectors.where("vec_id > 19")).collect() == []
    twice = centroids.cluster_vectors(vectors.union(vectors), 3)
    assert twice.count() == 16 and twice.groupBy("vec_id").agg({"cluster": "min", "distance": "max"}).count() == 8
    with pytest.raises(ValueError, match="too large"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>"))


# ---------------------------------------------------------------- phrases

def plain_phrases(docs, least, most):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(SMALL)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        often = [phrase for phrase, a in f.items() if len(phrase) > 1 and a >= least]
        covered = {phrase[i:i + k] for phrase in often for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1) if 100 * f[phrase] >= 80 * f[phrase[i:i + k]]}
        scored = []
        for phrase in set(often) - covered:
            a = f[phrase]
            score, _, left, right = min((2_000_000 * a // (f[phrase[:k]] + f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        rows += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score) for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows)


def test_phrases(spark, folder):
    docs = [(row["lang"], row["text"]) for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()]
    assert sorted(map(tuple, queries.phrase_collocations(spark, folder).collect())) == plain_phrases(docs, 30, 2000)


# Made-up texts: control signs inside words, a missing language, one word over and over.
ODD = [("en", "New York, new york! A\x01b new\tyork a"), ("en", "a a a a a a a"), (None, "new york new york"), ("und", "New York"), ("fr", None), ("fr", ""), ("en", "\x1f! a\x01b new york \x1f a")]


def test_phrases_of_odd_texts(spark):
    docs = spark.createDataFrame([(lang, text, "x", 0) for lang, text in ODD] * 3, "lang string, text string, words string, n int")
    for most in (5, 100):
        assert sorted(map(tuple, collocations.top_phrases(docs, 2, most).collect())) == plain_phrases(ODD * 3, 2, most)
    assert collocations.top_phrases(docs.limit(0)).collect() == []


def test_trie_bursts_and_spills_without_losing_a_count(monkeypatch):
    monkeypatch.setattr(collocations, "_BURST", 50)
    random = np.random.default_rng(1)
    first, after = random.integers(1, 6, 20_000), random.integers(0, 9, 20_000) << 42 | random.integers(0, 9, 20_000) << 21 | random.integers(0, 9, 20_000)
    trie, counts = collocations.HatTrie(), Counter()

    def taken(spilt):
        one, rest, n = (column.tolist() for column in spilt)
        assert list(zip(one, rest, strict=True)) == sorted(set(zip(one, rest, strict=True)))
        for a, b, count in zip(one, rest, n, strict=True):
            counts[a, b] += count

    for start in range(0, 20_000, 1000):
        trie.add(first[start:start + 1000], after[start:start + 1000])
        if len(trie) > 500:
            taken(trie.spill(0.5))
    assert any(isinstance(child, collocations._Node) for child in trie.root.values())
    taken(trie.spill())
    assert counts == Counter(zip(first.tolist(), after.tolist(), strict=True)) and len(trie) == 0
