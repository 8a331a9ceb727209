"""Each text operator over whole tables, against plain single-machine versions."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
import tiktoken
import xxhash

from marketlake.llm import queries
from marketlake.llm.byte_pairs import SPLIT_PATTERN, default_ranks, read_ranks
from marketlake.llm.page_text import page_lines

SPACE = "[\x20\x09-\x0d]+"


def sha(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def docs(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def by_id(frame):
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_shards_fit_their_limit(spark, folder, docs):
    from marketlake.llm.sharding import assign_shards

    rows = by_id(assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), 40_000))
    assert set(rows) == set(docs)
    held = defaultdict(list)
    for row in rows.values():
        assert row.n_bytes == len((docs[row.doc_id]["text"] or "").encode())
        held[row.shard].append(row)
    for shard, members in held.items():
        assert sum(row.n_bytes for row in members) == members[0].shard_bytes
        assert members[0].shard_bytes <= 40_000 or len(members) == 1
        assert not any(other != shard and other.startswith(shard) for other in held)
        sibling = [row for other, rest in held.items() if other.startswith(shard[:-1]) for row in rest]
        assert not shard or sum(row.n_bytes for row in sibling) > 40_000, "a bucket split that fitted"


def test_secrets(spark, folder, docs):
    rules = [("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]
    rows = by_id(queries.document_secrets(spark, folder))
    assert set(rows) == set(docs)
    for key, row in rows.items():
        spans = sorted((m.start(), i, m.end()) for i, (_, rule, group, least) in enumerate(rules) for m in rule.finditer(docs[key]["text"] or "") if len(m[group]) >= least)
        assert row.base_sha256 == sha(",".join(f"{rules[i][0]}:{a}:{b}" for a, i, b in spans))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(i == kind for _, i, _ in spans) for kind in range(3))


def test_repeated_passages(spark, folder, docs):
    texts = {key: (row["text"] or "").encode() for key, row in docs.items()}
    counts = Counter(hash(text[i:i + 200]) for text in texts.values() for i in range(len(text) - 199))
    rows = by_id(queries.repeated_passages(spark, folder))
    assert set(rows) == set(texts)
    for key, text in texts.items():
        covered = bytearray(len(text))
        for i in range(len(text) - 199):
            if counts[hash(text[i:i + 200])] > 1:
                covered[i:i + 200] = b"\1" * 200
        row = rows[key]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(covered), len(re.findall(b"\1+", covered)))
        assert row.kept_sha256 == sha(bytes(byte for byte, gone in zip(text, covered, strict=True) if not gone))


def test_equal_documents(spark, folder, docs):
    groups = defaultdict(list)
    for key, row in docs.items():
        groups[re.sub(SPACE, " ", row["text"] or "")].append(key)
    rows = by_id(queries.duplicate_documents(spark, folder))
    assert {key: (row.keep_id, row.group_size, row.kept, row.text_sha256) for key, row in rows.items()} == {
        key: (min(group), len(group), key == min(group), sha(text)) for text, group in groups.items() for key in group}


def _fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_documents(spark, folder, docs):
    prints = {key: _fingerprint(row["text"]) for key, row in docs.items()}
    component = {key: key for key in prints}

    def root(key):
        while component[key] != key:
            key = component[key]
        return key

    keys = sorted(prints)
    for i, one in enumerate(keys):
        for other in keys[i + 1:]:
            if (prints[one] ^ prints[other]).bit_count() <= 3:
                low, high = sorted((root(one), root(other)))
                component[high] = low
    rows = by_id(queries.near_duplicate_documents(spark, folder))
    assert {key: (row.fingerprint, row.component_id) for key, row in rows.items()} == {key: (f"{value:016x}", root(key)) for key, value in prints.items()}
    assert Counter(row.component_id for row in rows.values() if row.kept) == Counter({root(key): 1 for key in keys})


def test_fingerprints_estimate_similarity(spark, folder, docs):
    rows, errors = by_id(queries.document_fingerprints(spark, folder)), []
    order = sorted(docs, reverse=True)
    words = {key: Counter((docs[key]["text"] or "").lower().split()) for key in order}
    for key, following in zip(order, order[1:] + order[:1], strict=True):
        text, after, row = docs[key]["text"] or "", docs[following]["text"] or "", rows[key]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha(edited))
        for other, estimate in ((words[following], row.near_next), (Counter(edited.lower().split()), row.near_edited)):
            both = sum((words[key] | other).values())
            errors.append(estimate - (sum((words[key] & other).values()) / both if both else 1))
    assert abs(sum(errors) / len(errors)) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.06
    by_text = defaultdict(set)
    for key, row in rows.items():
        by_text[docs[key]["text"] or ""].add(row.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_page_texts_lose_only_what_most_pages_of_a_host_share(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    read = [(urlsplit(page["url"] or "").hostname or "", *page_lines(page["html"])) for page in pages]
    having, size = Counter((host, line) for host, marked, _ in read for line in set(marked)), Counter(host for host, marked, _ in read if marked)
    found = defaultdict(list)
    for row in queries.page_texts(spark, folder).collect():
        assert row.n_chars == len(row.text)
        found[row.page_id, row.url].append(row.text)
    for page, (host, marked, others) in zip(pages, read, strict=True):
        shared = {line for line in marked if having[host, line] >= 3 and 2 * having[host, line] > size[host]}
        texts = [text.split("\n\n") if text else [] for text in found[page["page_id"], page["url"]]]
        if marked:
            assert any([line for line in text if line not in shared] == [line for line in marked if line not in shared] for text in texts)
        else:
            assert any(set(text) <= set(others) for text in texts)


def test_tokens(spark, folder, docs):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, read_ranks(default_ranks()).splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = by_id(queries.document_tokens(spark, folder))
    assert set(rows) == set(docs)
    for key, row in rows.items():
        ids = encoding.encode_ordinary(docs[key]["text"] or "")
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(docs[key]["text"] or ""))


def test_mix(spark, folder, docs):
    rows = by_id(queries.source_mix(spark, folder))
    sizes = {key: len(re.findall("[^\x20\x09-\x0d]+", row["text"] or "")) for key, row in docs.items()}
    sources = sorted({row["source"] for row in docs.values()}, key=lambda s: (s is None, (s or "").encode()))
    held = Counter()
    for key, row in docs.items():
        held[row["source"]] += sizes[key]
    targets, free, rest = {}, dict(zip(sources, [1, 2, 3] * len(sources), strict=False)), sum(sizes.values())
    while free:
        level = rest / sum(free.values())
        over = [s for s, weight in free.items() if weight * level > 3 * held[s]]
        for s in over or list(free):
            targets[s] = 3 * held[s] if over else free[s] * level
            del free[s]
        rest = sum(held.values()) - sum(targets.values())
    taken = Counter()
    for key, row in rows.items():
        source = docs[key]["source"]
        assert (row["size"], row.source_size) == (sizes[key], held[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sources)
    assert by_id(queries.source_mix(spark, folder)) == rows


def test_toxicity_on_unseen_documents(spark, folder, docs):
    rows = by_id(queries.toxic_documents(spark, folder))
    assert set(rows) == set(docs)
    assert all(row.held_out == (zlib.crc32(str(key).encode()) % 3 == 1) and row.predicted == (row.score >= 0.7) for key, row in rows.items())
    labels = {row["doc_id"]: row["toxic"] for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    unseen = [row for key, row in rows.items() if row.held_out and labels.get(key) is not None]
    toxic = [row for row in unseen if labels[row.doc_id]]
    assert sum(row.predicted for row in toxic) >= 0.5 * len(toxic)
    assert sum(row.predicted for row in unseen if not labels[row.doc_id]) <= 0.03 * len(unseen)


def test_most_unseen_toxic_documents_are_found(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    unseen = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic").avg("predicted")
    found = dict(unseen.collect())
    assert found[1] >= 0.9 and found[0] <= 0.01
