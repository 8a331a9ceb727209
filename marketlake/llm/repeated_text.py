"""Removal of passages that occur more than once in a corpus, to the byte.

Every window of ``length`` bytes that starts at two places, in one document or
in two, is a repeat, and all bytes it covers are removed.

Repeats are found on a Burrows-Wheeler transform.  Its suffix intervals are
extended backwards, breadth first, which gives the common prefixes of
neighbouring suffixes by increasing length.  The extension stops at ``length``:
borders that have no value by then part suffixes that share at least that much.

The corpus is divided so that equal windows meet.  Each window is filed under
the smallest hash of the 64-byte strings in it, which equal windows share, and
neighbouring windows under one hash make a stretch.  Stretches whose hash
occurs once are done with.  Equal stretches are counted once, and the distinct
ones go, hash by hash, to a transform of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import ROW, map_rows, stored, type_of, with_row

LENGTH, ANCHOR = 200, 64
POOL_BYTES = 1 << 18
LARGE_BYTES = 2 << 20  # of different surroundings of one string, from which on longer strings are used
_END = 0xFF  # no byte of UTF-8


def _intervals(order: np.ndarray, border: np.ndarray, before: np.ndarray, length: int, known: int) -> np.ndarray:
    """Places of the suffix ``order`` whose common prefix with the place ahead is
    ``length`` or more.  ``border`` marks prefixes shorter than ``known``, and
    ``before`` has the byte in front of each suffix."""
    n = len(order)
    valued = np.append(border, True)
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    moved = np.empty(n, np.int32)  # where the suffix one byte longer stands
    moved[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], n)
    for _ in range(known, length):
        if not starts.size:
            break
        sizes = ends - starts
        owner = np.repeat(np.arange(len(starts)), sizes)
        places = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        clean = before[places] != _END
        last = clean & (following[places] >= ends[owner])
        first = clean & (previous[places] < starts[owner])
        # An interval extended by each byte in it: from its first such suffix to its last.
        low = moved[places[first]][np.argsort(owner[first] << 8 | before[places[first]])]
        high = moved[places[last]][np.argsort(owner[last] << 8 | before[places[last]])] + 1
        new = ~valued[high]
        starts, ends = low[new], high[new]
        valued[ends] = True
    return ~valued[:-1]


def _suffix_order(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes by their first ``length`` bytes at least, and the places at which
    the first eight bytes change."""
    n = len(data)
    key = np.concatenate([data, np.full(8, _END, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        key = key[:-width] << np.uint64(8 * width) | key[width:]
    key = key[:n]
    order = np.argsort(key, kind="stable")
    border = np.append(True, key[order[1:]] != key[order[:-1]])
    first, width = border.copy(), 8
    rank = np.empty(n + 1, np.int64)
    rank[n] = n
    while width < length:
        starts = np.flatnonzero(border)
        rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
        open_places = np.flatnonzero(~(border & np.append(border[1:], True)))
        if not open_places.size:
            break
        suffixes = order[open_places]
        pair = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + width, n)]
        turn = np.argsort(pair, kind="stable")
        order[open_places] = suffixes[turn]
        pair = pair[turn]
        border[open_places[1:]] |= pair[1:] != pair[:-1]
        width *= 2
    return order, first


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text a flag for every window of ``length`` (8 or more) bytes:
    whether it also starts elsewhere in these texts."""
    data = np.frombuffer(b"".join(text + bytes([_END]) for text in texts), np.uint8)
    order, first = _suffix_order(data, length)
    long = _intervals(order, first, data[order - 1], length, 8)
    repeated = np.empty(len(data), bool)
    repeated[order] = long | np.append(long[1:], False)
    starts = np.cumsum([0] + [len(text) + 1 for text in texts])
    return [repeated[at:at + max(0, len(text) - length + 1)] for at, text in zip(starts, texts, strict=False)]


def stretches(text: bytes, length: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
    """``(hash, start, windows, places)`` for neighbouring windows filed under one
    hash; ``places`` tells at how many places the hashed string stands."""
    if len(text) < length:
        return
    hashed = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < anchor:  # hashes of strings twice as long, from their halves
        step = min(width, anchor - width)
        hashed = hashed[:-step] + hashed[step:] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width)
        width += step
    hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    least, width, span = hashed, 1, length - anchor + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(np.append(starts, len(least)))
    for value, start, windows in zip(least[starts].tolist(), starts.tolist(), counts.tolist(), strict=True):
        places = 1 if windows == 1 else int(np.count_nonzero(hashed[start:start + windows + span - 1] == np.uint64(value)))
        yield value - (1 << 63), start, windows, places


def _runs(flags: np.ndarray) -> bytes:
    """Starts and ends of the runs of true flags."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0])))).astype("u4").tobytes()


def remove_covered(text: bytes, windows: list[tuple[int, int]], length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the bytes of repeated windows, and the spans removed.
    ``windows`` are ranges of starts."""
    spans: list[list[int]] = []
    for start, end in sorted(windows):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end + length - 1)
        else:
            spans.append([start, end + length - 1])
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), [tuple(span) for span in spans]


def _pool(held: list[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple]:
    for (key, content, copies, _), flags in zip(held, repeated_starts([body for *_, body in held], length), strict=True):
        if copies > 1:
            flags = np.ones(len(flags), bool)
        if flags.any():
            yield key, content, _runs(flags)


def _large(variants: DataFrame) -> DataFrame:
    """Keys whose stretches are too many for one transform."""
    sizes = variants.groupBy("key").agg(F.sum(F.length("body").cast("bigint")).alias("n"))
    return stored(sizes.where(F.col("n") > LARGE_BYTES).select("key"), "large-keys")


def _search(source: DataFrame, length: int, anchors: tuple[int, ...]) -> tuple[DataFrame, DataFrame]:
    """``source`` has ``_row``, ``text`` in bytes and ``copies``.  Returns the
    repeated windows as ``(_row, start, runs)``, and the table of texts read:
    kind ``plain`` with a digest where nothing can repeat, else ``text``.

    A text with several copies repeats as a whole.  It only serves to find its
    windows in the others, and has no rows of its own in the result."""
    anchor = anchors[0]

    def filed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, text, copies in rows:
            for key, _, _, places in stretches(text, length, anchor):
                yield key, row, places * copies, copies == 1

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        variants: dict[tuple[int, int], list] = {}
        size = 0
        for row, text, copies, keys in rows:
            if not keys:
                yield "plain", row, None, None, len(text), None, None, hashlib.sha256(text).hexdigest()
                continue
            yield "text", row, None, None, None, None, text, None
            wanted = set(keys)
            for key, start, windows, places in stretches(text, length, anchor):
                if key in wanted:
                    body = text[start:start + windows + length - 1]
                    content = xxhash.xxh3_64_intdigest(body) - (1 << 63)
                    if copies == 1:
                        yield "place", row, key, content, start, None, None, None
                    if (key, content) in variants:
                        variants[key, content][0] += copies
                    else:
                        variants[key, content] = [copies, body]
                        size += len(body) + 200
            if size > 128 * POOL_BYTES:
                yield from (("variant", None, *names, None, *held, None) for names, held in variants.items())
                variants, size = {}, 0
        yield from (("variant", None, *names, None, *held, None) for names, held in variants.items())

    def pooled(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, group in groupby(rows, key=lambda row: row[0]):
            if size > POOL_BYTES:
                yield from _pool(held, length)
                held, size = [], 0
            for (key, content), same in groupby(group, key=lambda row: row[:2]):
                same = list(same)
                held.append((key, content, sum(row[2] for row in same), same[0][3]))
                size += len(same[0][3])
        if held:
            yield from _pool(held, length)

    keys = stored(map_rows(source.select(ROW, "text", "copies"), filed, {"key": "bigint", ROW: "bigint", "places": "bigint", "open": "boolean"}), "stretches")
    often = keys.groupBy("key").agg(F.sum("places").alias("n"), F.max("open").alias("open")).where("n > 1 and open").select("key")
    wanted = keys.select("key", ROW).join(often, "key", "left_semi").groupBy(ROW).agg(F.collect_set("key").alias("keys"))
    found = stored(map_rows(source.select(ROW, "text", "copies").join(wanted, ROW, "left"), cut, {
        "kind": "string", ROW: "bigint", "key": "bigint", "content": "bigint", "start": "int", "copies": "bigint", "body": "binary", "digest": "string"}), "passages")
    variants = found.where("kind = 'variant'").select("key", "content", "copies", "body")
    columns = {"key": "bigint", "content": "bigint", "runs": "binary"}
    again = None
    if len(anchors) > 1:
        # Many different stretches around one frequent string: file their windows anew, under longer strings.
        crowded = _large(variants)
        if not crowded.isEmpty():
            merged = stored(variants.join(crowded, "key", "left_semi").groupBy("key", "content").agg(F.sum("copies").alias("copies"), F.first("body").alias("body")), "merged")
            large = _large(merged)
            variants = variants.join(crowded, "key", "left_anti").unionByName(merged.join(large, "key", "left_anti"))
            if not large.isEmpty():
                again = with_row(stored(merged.join(large, "key", "left_semi"), "large"))
    runs = map_rows(variants.repartition("key").sortWithinPartitions("key", "content"), pooled, columns).withColumn("offset", F.lit(0))
    if again is not None:
        def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, content, size in rows:
                yield key, content, _runs(np.ones(size - length + 1, bool))

        repeated = map_rows(again.where("copies > 1").select("key", "content", F.length("body")), whole, columns).withColumn("offset", F.lit(0))
        deeper, _ = _search(again.select(ROW, F.col("body").alias("text"), "copies"), length, anchors[1:])
        # A stretch without copies has one place, so its windows are not multiplied by the join below.
        runs = runs.unionByName(repeated).unionByName(deeper.join(again.select(ROW, "key", "content"), ROW).select("key", "content", "runs", F.col("start").alias("offset")))
    places = found.where("kind = 'place'").select(ROW, "key", "content", "start")
    return places.join(runs, ["key", "content"]).select(ROW, (F.col("start") + F.col("offset")).alias("start"), "runs"), found.where("kind in ('plain', 'text')")


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` of the text, ``n_removed``
    bytes in ``n_spans`` runs, ``kept_sha256`` of the rest and ``kept``, the rest
    itself in bytes where something was removed (this may split a character) and
    null where the text stays as it is.

    Null texts are empty; texts shorter than ``length`` have no repeats.  A text
    that occurs in several rows repeats in each of them.  ``docs`` must be read
    from files."""
    if length < ANCHOR:
        raise ValueError(f"repeats have {ANCHOR} bytes at least")
    source = with_row(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")))
    middle = (ANCHOR + length) // 2
    runs, texts = _search(source.select(ROW, "text", F.lit(1).cast("bigint").alias("copies")), length, tuple(sorted({ANCHOR, middle, (middle + length) // 2, length})))
    windows = runs.groupBy(ROW).agg(F.collect_list("start").alias("starts"), F.collect_list("runs").alias("runs"))

    def removed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, text, starts, found in rows:
            ranges = []
            for start, packed in zip(starts or (), found or (), strict=True):
                ends = np.frombuffer(packed, "u4").astype(int) + start
                ranges += zip(ends[::2].tolist(), ends[1::2].tolist(), strict=True)
            kept, spans = remove_covered(text, ranges, length)
            yield row, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept

    columns = {ROW: "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept_sha256": "string", "kept": "binary"}
    changed = map_rows(texts.where("kind = 'text'").select(ROW, F.col("body")).join(windows, ROW, "left"), removed, columns)
    plain = texts.where("kind = 'plain'").select(ROW, F.col("start").cast("bigint"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), "digest", F.lit(None).cast("binary"))
    return source.select("id", ROW).join(changed.union(plain.toDF(*columns)), ROW).select(F.col("id").alias(id_column), *[c for c in columns if c != ROW])
