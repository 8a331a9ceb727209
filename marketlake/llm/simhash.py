"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints link when at most three bits differ.  Three bits touch at
most three of the eight bytes, so linked fingerprints share at least five
bytes in place, and of any five of the eight byte positions three lie in the
same half.  The inverted index therefore lists fingerprints under three
positional bytes of one half (eight such triples): no link is missed, and a
list holds one fingerprint in 2^24, where an index on single bytes would hold
one in 256 and its pairs would grow with the square of the corpus.  Within a
list, pairs are kept that share five bytes, and then verified bit by bit.

Links are searched between distinct fingerprints; documents that share one are
joined by it.  A long list is cut into blocks that meet in pairs, each pair in
a task of its own, and every task returns a spanning forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.rows import ROW, keep_rows, map_rows, stored, type_of, with_row

SEED = 42
BYTES, BLOCK = 8, 4096


def fingerprint(text: str | None, words: int = 3) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word
    shingles, repeats included.  Fewer words make one shingle, none give zero."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate(([0], ends[:-words])).tolist()
    hashed, seed = xxhash.xxh64_intdigest, SEED
    values = np.fromiter((hashed(joined[a:b], seed) for a, b in zip(starts, (ends[words - 1:] - 1).tolist(), strict=True)), ">u8", len(starts))
    counts = np.zeros(64, np.int64)
    for part in range(0, len(values), 1 << 16):
        counts += np.unpackbits(values[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(values)).tobytes())


def fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, the row's number and the fingerprint (as a signed long) of every row."""
    def signed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for identifier, row, text in rows:
            value = fingerprint(text, words)
            yield identifier, row, value - (1 << 64) if value >> 63 else value

    source = with_row(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).select("id", ROW, "text")
    return map_rows(source, signed, {"id": type_of(docs, id_column), ROW: "bigint", "fingerprint": "bigint"})


def _masks(most: int) -> list[int]:
    """Byte masks of which two fingerprints that differ in ``most`` bits agree on
    at least one: enough bytes of the half that keeps more of them."""
    together = -(-(BYTES - most) // 2)
    masks = [sum(0xFF << 8 * byte for byte in chosen) for half in (range(4), range(4, 8)) for chosen in combinations(half, together)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _forest(values: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Links that connect what pairs within ``most`` bits connect, at most one per value."""
    left = np.unique(values)
    while left.size:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            one = queue.pop()
            unlike = left ^ one
            shared = (unlike.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            near = shared >= BYTES - most
            near[near] = np.bitwise_count(unlike[near].view(np.uint64)) <= most
            yield from ((int(one), int(other)) for other in left[near])
            queue.extend(left[near])
            left = left[~near]


def linked_fingerprints(values: DataFrame, most: int = 3) -> DataFrame:
    """``(a, b)`` links that connect every two of the distinct ``fingerprint``
    values within ``most`` (0 to 7) differing bits, directly or through others."""
    if not 0 <= most < BYTES:
        raise ValueError("the index needs at least one byte that is sure to agree")
    lists = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("part")) for k, mask in enumerate(_masks(most))]))
    postings = values.select("fingerprint", lists.alias("p")).select("fingerprint", "p.k", "p.part")
    sizes = postings.groupBy("k", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = (postings.join(sizes, ["k", "part"])
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("blocks = 1 or own <> other")
              .select("k", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))

    def links(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[:4]):
            yield from _forest(np.fromiter((row[4] for row in group), np.int64), most)

    key = ["k", "part", "i", "j"]
    return map_rows(blocks.repartition(*key).sortWithinPartitions(*key), links, {"a": "bigint", "b": "bigint"})


def near_duplicate_groups(docs: DataFrame, words: int = 3, most: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``fingerprint`` in hexadecimal,
    ``component_id`` (smallest id that can be reached over links, its own
    included), ``kept`` (true for one row of each group) and the row's number.

    Null and empty texts have fingerprint zero and link like any other.  Null
    ids are never the smallest unless a group has no other."""
    marked = stored(fingerprints(docs, words, id_column, text_column), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", ROW)).alias("first")
    values = stored(marked.groupBy("fingerprint").agg(first), "fingerprints")
    parts = stored(connected_components(linked_fingerprints(values.select("fingerprint"), most)), "components")
    grouped = values.join(parts, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("first").alias("first"))
    owners = grouped.select("fingerprint", "component").join(least, "component").select("fingerprint", "first")
    return marked.join(owners, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), ROW)


def drop_near_duplicates(docs: DataFrame, words: int = 3, most: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged."""
    return keep_rows(docs, near_duplicate_groups(docs, words, most).where("kept"))
