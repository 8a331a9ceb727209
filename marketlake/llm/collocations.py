"""Phrases whose words belong together, counted with a HAT-trie.

Texts become blocks of word numbers.  Each block is counted in a trie of word
numbers: below a first word lies a hash container of the words that follow,
which bursts into one container per second word once it is large.  Subtrees are
spilled as sorted runs of four-word sequences.  A run goes to the partition of
its sequences' first three words, where all runs are merged into the counts of
two, three and four words.  Three words are followed by at most as many
different words as there are, so no partition is hot.

Words below the least count can't stand in a frequent phrase.  They are taken
out before the trie sees them; which words these are is counted over all texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.rows import ROW, map_rows, stored, with_row
from marketlake.operators.keys import dense_key

LONGEST = 4  # words of a phrase
BLOCK_WORDS = 1 << 20
_BITS = 21  # of a word's number within a block
_MASK = (1 << _BITS) - 1
_BURST, _MOST_ENTRIES, _STEP = 1 << 14, 1 << 20, 1 << 18
_BREAK = b"."
#: Small ASCII letters; a full stop for every sign that ends a piece, a space for tabs.
_PLAIN = bytes(byte + 32 if 65 <= byte < 91 else 46 if byte in b".,;:!?\n\v\f\r" else 32 if byte == 9 else byte for byte in range(256))


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, with a full stop at the end of each piece."""
    return (text or "").encode().translate(_PLAIN).replace(_BREAK, b" . ").split() + [_BREAK]


def _blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Texts of one language as word numbers: 0 ends a piece, others point into
    the block's own list of words.  Long texts are cut between pieces."""
    held: dict[str, tuple[defaultdict, list[np.ndarray]]] = {}
    sizes: dict[str, int] = {}

    def closed(lang: str) -> tuple:
        words, parts = held.pop(lang)
        codes = np.concatenate(parts)
        return lang, codes.tobytes(), b".".join(list(words)[1:]).decode(), np.bincount(codes, minlength=len(words))[1:].tolist()

    for lang, text in rows:
        found, start = tokens(text), 0
        while start < len(found):
            end = found.index(_BREAK, min(start + BLOCK_WORDS, len(found)) - 1) + 1
            if lang not in held:
                held[lang] = defaultdict(count(1).__next__, {_BREAK: 0}), []
                sizes[lang] = 0
            words, parts = held[lang]
            parts.append(np.fromiter(map(words.__getitem__, found[start:end]), np.int32, end - start))
            sizes[lang] += end - start
            if sizes[lang] >= BLOCK_WORDS:
                yield closed(lang)
            start = end
    for lang in list(held):
        yield closed(lang)


class _Node(dict):
    """A burst container: second word to the container of what follows it."""


class HatTrie:
    """Counts sequences of up to four word numbers.  The words after the first
    are packed into one number, 0 for none."""

    def __init__(self) -> None:
        self.root: dict[int, Counter | _Node] = {}

    def __len__(self) -> int:
        return sum(sum(map(len, child.values())) if isinstance(child, _Node) else len(child) for child in self.root.values())

    def add(self, first: np.ndarray, after: np.ndarray) -> None:
        if not len(first):
            return
        order = np.argsort(first, kind="stable")
        first, keys = first[order], after[order].tolist()
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        for word, start, end in zip(first[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(first)], strict=True):
            child = self.root.get(word)
            if child is None:
                child = self.root[word] = Counter()
            if isinstance(child, _Node):
                for key, n in Counter(keys[start:end]).items():
                    self._into(child, key, n)
                continue
            child.update(keys[start:end])
            if len(child) > _BURST:
                self.root[word] = node = _Node()
                for key, n in child.items():
                    self._into(node, key, n)

    @staticmethod
    def _into(node: _Node, key: int, n: int) -> None:
        second, rest = key >> 2 * _BITS, key & (1 << 2 * _BITS) - 1
        container = node.get(second)
        if container is None:
            container = node[second] = Counter()
        container[rest] += n

    def spill(self, share: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remove the largest subtrees, which hold ``share`` of all entries at
        least, and return their sequences and counts in order."""
        def size(word: int) -> int:
            child = self.root[word]
            return sum(map(len, child.values())) if isinstance(child, _Node) else len(child)

        left, containers = share * len(self), []
        for word in sorted(self.root, key=size, reverse=True) if share < 1 else list(self.root):
            if left <= 0:
                break
            left -= size(word)
            child = self.root.pop(word)
            containers += [(word, second << 2 * _BITS, part) for second, part in child.items()] if isinstance(child, _Node) else [(word, 0, child)]
        sizes = [len(part) for _, _, part in containers]
        first = np.repeat(np.array([word for word, _, _ in containers], np.int64), sizes)
        after = np.fromiter(chain.from_iterable(part for _, _, part in containers), np.int64, sum(sizes))
        after += np.repeat(np.array([base for _, base, _ in containers], np.int64), sizes)
        counts = np.fromiter(chain.from_iterable(part.values() for _, _, part in containers), np.int64, sum(sizes))
        order = np.lexsort((after, first))
        return first[order], after[order], counts[order]


def _sequences(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequences that begin at the first ``size`` words, as the trie takes
    them.  One ends with its piece, or at a rare word; single words are left out."""
    words = np.concatenate([words, np.zeros(size + LONGEST - 1 - len(words), np.int64)])
    ahead = [words[:size]]
    for step in range(1, LONGEST):
        ahead.append(np.where(ahead[-1] > 0, words[step:step + size], 0))
    used = ahead[1] > 0
    return ahead[0][used], (ahead[1] << 2 * _BITS | ahead[2] << _BITS | ahead[3])[used]


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of a sorted run in few bytes: steps instead of first words, and
    bytes of equal weight side by side."""
    columns = [np.diff(columns[0], prepend=0), *columns[1:]]
    return zstandard.compress(b"".join(np.ascontiguousarray(column.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes() for column in columns), 1)


def _unpacked(run: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(run), np.uint8).reshape(LONGEST + 1, 8, -1)
    found = columns.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    found[0] = np.cumsum(found[0])
    return found


def _sums(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, starts) if len(starts) else counts[:0]


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([column[1:] != column[:-1] for column in columns])]))


def _runs(names: np.ndarray, spilt: tuple[np.ndarray, np.ndarray, np.ndarray], parts: int) -> Iterator[tuple]:
    """A spilt subtree as runs of pairs and of longer sequences, in corpus-wide
    word numbers, one per partition."""
    first, after, counts = spilt
    second, third, fourth = after >> 2 * _BITS, after >> _BITS & _MASK, after & _MASK
    pairs, longer, none = _new(first, second), third > 0, np.zeros(len(first), np.int64)
    for columns in ([names[first[pairs]], names[second[pairs]], none[pairs], none[pairs], _sums(pairs, counts)],
                    [names[first[longer]], names[second[longer]], names[third[longer]], names[fourth[longer]], counts[longer]]):
        mixed = columns[0] * 0x9E3779B1 ^ columns[1] * 0x85EBCA77 ^ columns[2] * 0xC2B2AE3D
        part = (mixed ^ mixed >> 29) % parts
        order = np.argsort(part, kind="stable")
        starts = _new(part[order])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
            if end > start:
                yield int(part[order[start]]), _packed([column[order[start:end]] for column in columns])


def _merged(runs: list[np.ndarray], least: int) -> Iterator[tuple]:
    """The phrases of one partition with at least ``least`` occurrences."""
    columns = np.concatenate(runs, axis=1)
    one, two = columns[0] << 32 | columns[1], columns[2] << 32 | columns[3]
    order = np.lexsort((two, one))
    one, two, counts = one[order], two[order], columns[LONGEST][order]
    for length, shift in ((2, 64), (3, 32), (4, 0)):
        kept = two == 0 if length == 2 else two > 0 if length == 3 else (two & 0xFFFFFFFF) > 0
        a, b, n = one[kept], two[kept] >> min(shift, 63), counts[kept]
        starts = _new(a, b)
        totals = _sums(starts, n)
        often = totals >= least
        a, b, totals = a[starts][often], b[starts][often], totals[often]
        words = [a >> 32, a & 0xFFFFFFFF, *([b] if length == 3 else [b >> 32, b & 0xFFFFFFFF] if length == 4 else [])]
        yield from zip(np.stack(words, axis=1).tolist(), totals.tolist(), strict=True)


def frequent_phrases(docs: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least`` times in a language:
    ``(words, a)`` with word numbers, ``(word_id, lang, word)``, and
    ``(lang, n)`` with the number of all words."""
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    blocks = with_row(stored(map_rows(texts, _blocks, {"lang": "string", "codes": "binary", "words": "string", "counts": "array<int>"}), "blocks"))
    sizes = stored(blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (x, y) -> x + y)")).alias("n")), "words-by-language")
    listed = blocks.where("size(counts) > 0").select(ROW, "lang", F.posexplode(F.arrays_zip(F.split("words", "[.]").alias("word"), "counts")).alias("place", "w")).select(
        ROW, "lang", "place", F.col("w.word").alias("word"), F.col("w.counts").alias("n"))
    often = listed.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    words = stored(dense_key(often, ["lang", "word"], "word_id"), "word-numbers")
    numbers = listed.join(words, ["lang", "word"]).groupBy(ROW).agg(F.collect_list(F.expr("shiftleft(bigint(place) + 1, 32) | word_id")).alias("numbers"))
    parts = max(1, (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK_WORDS)

    def runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for codes, numbers in rows:
            codes, known = np.frombuffer(codes, np.int32), np.array(numbers, np.int64)
            known = known[np.argsort(known & 0xFFFFFFFF)]  # numbers within the block keep the corpus-wide order
            names, own = np.concatenate([[0], known & 0xFFFFFFFF]), np.zeros(max(codes.max(), (known >> 32).max()) + 1, np.int64)
            own[known >> 32] = np.arange(1, len(names))
            trie = HatTrie()
            for start in range(0, len(codes), _STEP):  # the words of a step and those that its last sequences reach
                trie.add(*_sequences(own[codes[start:start + _STEP + LONGEST - 1]], min(_STEP, len(codes) - start)))
                if len(trie) > _MOST_ENTRIES:
                    yield from _runs(names, trie.spill(0.5), parts)
            yield from _runs(names, trie.spill(), parts)

    def merge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            yield from _merged([_unpacked(run) for _, run in group], least)

    spilt = map_rows(blocks.select(ROW, "codes").join(numbers, ROW).select("codes", "numbers"), runs, {"part": "int", "run": "binary"})
    phrases = stored(map_rows(spilt.repartition("part").sortWithinPartitions("part"), merge, {"words": "array<int>", "a": "bigint"}), "phrases")
    return phrases.unionByName(words.select(F.array(F.col("word_id").cast("int")).alias("words"), "a")), words.select("word_id", "lang", "word"), sizes


def score_phrases(counted: DataFrame, cover: int = 80) -> DataFrame:
    """Score the phrases of two words and more: ``words``, ``a``, ``l``, ``r``
    and ``score``, two million times the share of the phrase in the occurrences
    of its two parts, at the cut where that is lowest.  Phrases are left out if a
    longer one around them has ``cover`` percent of their occurrences."""
    phrases = counted.where("size(words) > 1")
    within = phrases.where("size(words) > 2").select(F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), s -> slice(words, s, n))))")).alias("words"))
    covered = within.groupBy("words").agg(F.max("longer").alias("longer"))
    own = phrases.join(covered, "words", "left").where(f"longer is null or 100 * decimal(longer) < {cover} * decimal(a)").select("words", "a")
    cuts = own.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).selectExpr(
        "words", "a", "k", "slice(words, 1, k) as before", f"slice(words, k + 1, {LONGEST}) as after")
    parts = cuts.join(counted.selectExpr("words as before", "a as l"), "before").join(counted.selectExpr("words as after", "a as r"), "after")
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = parts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("words", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, least: int = 30, most: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``most`` phrases of two to four words of each language with the highest
    scores: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r`` (occurrences of
    the phrase and of its two parts), ``n`` (of all words) and ``score``.  Equal
    scores: the more frequent phrase, then the first by its bytes.

    Rows without a language are of language ``und``; null and empty texts have no
    words, and repeated rows count each."""
    counted, names, sizes = frequent_phrases(docs, least, text_column, lang_column)
    langs = names.select(F.col("word_id").cast("int").alias("first"), "lang")
    scored = score_phrases(counted).withColumn("first", F.col("words")[0]).join(langs, "first").drop("first")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ahead = stored(scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= most), "best-phrases")
    spelt = ahead.select("words", F.posexplode("words").alias("at", "word_id")).join(names.select("word_id", "word"), "word_id").groupBy("words").agg(
        F.expr("array_join(transform(array_sort(collect_list(struct(at, word))), x -> x.word), ' ')").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (ahead.join(spelt, "words").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
