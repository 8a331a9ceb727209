"""Exact deduplication of texts with radix tries.

Texts that are equal once each run of white space is one space form a group;
the row with the smallest id owns it.  Each map task first inserts its texts
into a radix trie, so a text copied a million times leaves a task once.  The
distinct texts are then dealt out by length and content hash, and every such
key gets a trie of its own that compares the full byte strings.

Memory stays bounded: a map-side trie that outgrows its limit hands its
largest subtree to the shuffle and forgets it; the receiving tries are dropped
as soon as their key is complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import ROW, map_rows, type_of, with_row

TRIE_BYTES = 32 << 20


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes with each run of ASCII white space as one space; null is empty."""
    raw = (text or "").encode()
    if not raw:
        return b""
    inner = b" ".join(raw.split())  # bytes.split() cuts at 20 and 09-0D, no others
    if not inner:
        return b" "
    return b" " * raw[:1].isspace() + inner + b" " * raw[-1:].isspace()


class RadixTrie:
    """Compressed trie over byte strings.  A node is ``[edge, children, owner,
    count]``; ``owner`` is the smallest identifier inserted at that node."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None, 0]
        self.bytes = 0

    def insert(self, key: bytes, owner: tuple, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, owner, count]
                self.bytes += len(key) - at + 200
                return
            edge = child[0]
            if not key.startswith(edge, at):
                child = self._split(node, child, _shared(edge, key, at))
            at += len(child[0])
            node = child
        node[2] = owner if node[2] is None else min(node[2], owner)
        node[3] += count

    def _split(self, parent: list, child: list, at: int) -> list:
        upper = [child[0][:at], {child[0][at]: child}, None, 0]
        parent[1][upper[0][0]] = upper
        child[0] = child[0][at:]
        self.bytes += 200
        return upper

    def take_subtree(self) -> Iterator[tuple[bytes, tuple, int]]:
        """Remove the subtree below the root that holds most bytes and yield its entries."""
        sizes = {first: sum(len(edge) + 200 for edge in _edges(child)) for first, child in self.root[1].items()}
        first = max(sizes, key=sizes.get)
        self.bytes -= sizes[first]
        yield from _entries(self.root[1].pop(first))

    def entries(self) -> Iterator[tuple[bytes, tuple, int]]:
        yield from _entries(self.root)


def _shared(edge: bytes, key: bytes, at: int) -> int:
    """Length of the common prefix of ``edge`` and ``key[at:]``, by halving."""
    low, high = 0, min(len(edge), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == key[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _edges(node: list) -> Iterator[bytes]:
    stack = [node]
    while stack:
        node = stack.pop()
        yield node[0]
        stack.extend(node[1].values())


def _entries(node: list) -> Iterator[tuple[bytes, tuple, int]]:
    stack = [(b"", node)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node[0]
        if node[3]:
            yield key, node[2], node[3]
        stack.extend((key, child) for child in node[1].values())


def _record(key: bytes, owner: tuple, count: int) -> tuple:
    missing, identifier, row = owner
    return len(key), xxhash.xxh3_64_intdigest(key) - (1 << 63), key, None if missing else identifier, row, count


def _distinct(rows: Iterator[tuple]) -> Iterator[tuple]:
    trie = RadixTrie()
    for identifier, row, text in rows:
        trie.insert(normalised(text), (identifier is None, identifier, row))
        while trie.bytes > TRIE_BYTES and trie.root[1]:
            yield from (_record(*entry) for entry in trie.take_subtree())
    yield from (_record(*entry) for entry in trie.entries())


def _owners(rows: Iterator[tuple]) -> Iterator[tuple]:
    def closed(trie: RadixTrie) -> Iterator[tuple]:
        for key, (missing, identifier, row), count in trie.entries():
            yield hashlib.sha256(key).hexdigest(), None if missing else identifier, row, count

    trie, current = RadixTrie(), None
    for length, content, key, identifier, row, count in rows:
        if (length, content) != current:
            yield from closed(trie)
            trie, current = RadixTrie(), (length, content)
        trie.insert(key, (identifier is None, identifier, row), count)
    yield from closed(trie)


def _marks(rows: Iterator[tuple]) -> Iterable[tuple]:
    return ((identifier, row, hashlib.sha256(normalised(text)).hexdigest()) for identifier, row, text in rows)


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept``, ``text_sha256`` of the normalised text,
    and the row's number.

    Null texts count as empty.  Rows without an id never win over rows with
    one.  Of rows that repeat both id and text, the first in the table stays.
    ``docs`` must be read from files."""
    kind = type_of(docs, id_column)
    source = with_row(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).select("id", ROW, "text")
    texts = map_rows(source, _distinct, {"n": "int", "content": "bigint", "body": "binary", "id": kind, ROW: "bigint", "copies": "bigint"})
    owners = map_rows(texts.repartition("n", "content").sortWithinPartitions("n", "content"), _owners,
                      {"text_sha256": "string", "keep_id": kind, "keep_row": "bigint", "group_size": "bigint"})
    marks = map_rows(source, _marks, {id_column: kind, ROW: "bigint", "text_sha256": "string"})
    return marks.join(owners, "text_sha256").select(
        id_column, "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"), "text_sha256", ROW)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged."""
    from marketlake.llm.rows import keep_rows

    return keep_rows(docs, duplicate_groups(docs).where("kept"))
