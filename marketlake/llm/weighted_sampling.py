"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each of the
fingerprint's samples picks one word and a rounded weight, by gamma and
uniform numbers that depend only on the word and the sample.  Two texts pick
the same in a share of samples that estimates their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.rows import map_rows, stored, type_of

SAMPLES = 64
_TERMS, _KEPT_WORDS = 512, 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Two numbers in (0, 1) from each 64-bit integer."""
    halves = (bits.view(np.uint32) >> np.uint32(9)).view(np.int32).astype(np.float32)
    halves += np.float32(0.5)
    halves *= np.float32(2.0**-23)
    return halves


def _gamma(bits: np.ndarray) -> np.ndarray:
    """One number for each integer, from the gamma distribution of shape 2."""
    numbers, n = _uniform(bits), bits.shape[1]
    return -np.log(numbers[:, :n] * numbers[:, n:])


class _Draws:
    """The random numbers of words, drawn when a word is first met and kept while
    there is room: the edited copy of a text asks for the same words again."""

    def __init__(self, samples: int) -> None:
        self.steps = np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.places: dict[str, int] = {}
        self.bits = np.empty((_KEPT_WORDS, samples), np.uint64)
        self.rate, self.cost, self.shift, self.once = np.empty((4, _KEPT_WORDS, samples), np.float32)

    def find(self, words: list[str]) -> np.ndarray:
        """Where the numbers of each word are, for at most ``_TERMS`` different words."""
        if len(self.places) + len(words) > _KEPT_WORDS:
            self.places.clear()
        new = [word for word in words if word not in self.places]
        if new:
            at = slice(len(self.places), len(self.places) + len(new))
            self.places.update(zip(new, range(at.start, at.stop), strict=True))
            hashed = np.fromiter((xxhash.xxh3_64_intdigest(word.encode()) for word in new), np.uint64, len(new))
            self.bits[at] = one = _mixed(hashed[:, None] + self.steps)
            two = one * np.uint64(0xD6E8FEB86659FD93)
            two ^= two >> np.uint64(32)
            self.rate[at], self.cost[at] = _gamma(one), np.log(_gamma(two))
            self.shift[at] = _uniform(_mixed(two[:, :(one.shape[1] + 1) // 2]))[:, :one.shape[1]]
            self.once[at] = self.cost[at] - self.rate[at] * (1 - self.shift[at])  # the cost of a word that occurs once
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


_draws = lru_cache(maxsize=1)(_Draws)


def signature(text: str | None, samples: int = SAMPLES) -> np.ndarray:
    """16 bits for each sample; an empty array for a text without words."""
    counts = Counter((text or "").lower().split())
    if not counts:
        return np.empty(0, np.uint16)
    draws, words, weights = _draws(samples), list(counts), np.log(np.fromiter(counts.values(), np.float32, len(counts)))
    least, picked = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    columns = np.arange(samples)
    for start in range(0, len(words), _TERMS):
        at, weight = draws.find(words[start:start + _TERMS]), weights[start:start + _TERMS]
        cost, level = draws.once[at], np.zeros((len(at), samples), np.float32)
        often = np.flatnonzero(weight)
        rate, shift = draws.rate[at[often]], draws.shift[at[often]]
        level[often] = np.floor(weight[often, None] / rate + shift)
        cost[often] = draws.cost[at[often]] - rate * (level[often] - shift + 1)
        rows = cost.argmin(0)
        lower = cost[rows, columns] < least
        least[lower] = cost[rows, columns][lower]
        picked[lower] = (draws.bits[at[rows], columns] + level[rows, columns].astype(np.int64).view(np.uint64))[lower]
    return (_mixed(picked) >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated similarity, 0 to 1; texts without words are like each other only."""
    if not one.size or not other.size:
        return float(one.size == other.size)
    return float((one == other).mean())


def _compared(identifier: object, text: str, own: np.ndarray, following: str, after: np.ndarray) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    changed = signature(edited)
    return (identifier, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.astype(">u2").tobytes().hex(),
            changed.astype(">u2").tobytes().hex(), likeness(own, changed), likeness(own, after))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, whose second half (rounded
    down) is replaced by as much of the beginning of the next document.
    Documents follow each other by descending id, the first after the last.

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the text to its edited copy and
    to the next text, ``near_edited`` and ``near_next``.  Null texts are empty,
    null ids come last, and rows with the same id follow each other by a hash
    of the text, so that many of them spread over several tasks.

    Texts are range-partitioned once and each partition is read in order.  The
    last row of a partition meets the first of the next in a second, small
    step: one row per partition."""
    kind = type_of(docs, id_column)
    digest = {id_column: kind, "n_chars": "bigint", "edited_sha256": "string", "fingerprint": "string", "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"}
    none = (None,) * len(digest)

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = None
        for part, identifier, text in rows:
            own = signature(text)
            if held is None:
                yield *none, "first", part, identifier, text
            else:
                yield *_compared(*held, text, own), None, part, None, None
            held = identifier, text, own
        if held is not None:
            yield *none, "last", part, held[0], held[1]

    def meet(rows: Iterator[tuple]) -> Iterator[tuple]:
        for identifier, text, following in rows:
            yield _compared(identifier, text, signature(text), following, signature(following))

    order = [F.col("id").desc_nulls_last(), F.xxhash64("text")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sorted_rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "id", "text")
    walked = stored(map_rows(sorted_rows, walk, digest | {"edge": "string", "part": "int", "edge_id": kind, "edge_text": "string"}), "walk")

    first = walked.where("edge = 'first'").select(F.col("part").alias("next"), F.col("edge_text").alias("following"))
    by_part = Window.orderBy("part")  # one small row per partition
    follows = first.select(F.col("next").alias("part")).select(
        "part", F.coalesce(F.lead("part").over(by_part), F.min("part").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("next"))
    met = walked.where("edge = 'last'").join(follows, "part").join(first, "next").select("edge_id", "edge_text", "following")
    return walked.where("edge is null").select(*digest).union(map_rows(met, meet, digest))
