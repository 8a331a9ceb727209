"""Toxicity scores that see through disguised spelling.

Words written with look-alike signs (``1d10t``), spread letters (``i d i o t``)
or stretched ones (``idiooot``) are read as the output of a noisy channel: each
sign may stand for several letters, a repeated letter or a separator for none.
The Viterbi algorithm finds the likeliest spelling under a model of letter
sequences, which is counted over all documents.  A logistic model then scores
the words of the restored text, by how often each occurs and by how dense it
is: some words mark a text at once, others only where they pile up.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import map_rows, small_batches, stored
from marketlake.session import ship_package

LETTERS, CONTEXT = 27, 3  # a to z and the border between words
#: Signs that look like letters.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SUBSTITUTE_COST, REPEAT_COST, DROP_COST = 1.0, 0.5, 3.0
SAMPLE_ROWS, MOST_WORDS, LEAST_DOCUMENTS = 12_000, 400, 5
#: Toxic documents are rare; each counts this often when the weights are fitted.
TOXIC_TIMES = 3.0
MOST_HITS, SHORT_TEXT = 3, 30  # a word counts at most so often; words added to a text's length, so that single hits in short texts aren't dense
BEGINNINGS = (5, 7)  # letters of a word's beginning that are looked at as well, for inflected forms
THRESHOLD = 0.7

_TOKEN = re.compile(r"[\w@$!|+]+")
_SPREAD = re.compile(r"(?<![\w@$!|+])(?:[\w@$!|+][ .*_-]){3,}[\w@$!|+](?![\w@$!|+])")
_STRETCHED = re.compile(r"(.)\1\1")
_LONG_RUN = re.compile(r"(.)\1{3,}")
_MARKS = re.compile("[\u0300-\u036f]+")
_LATIN = re.compile("[a-z]")
_OTHER_RUN = re.compile(r"([^\W\d_a-z])\1\1+")
_BETWEEN = re.compile(r"[\W\d_]+")
#: Signs that look like Cyrillic letters, where they stand between such letters.
_CYRILLIC = str.maketrans("0346@", "озчба")
_CYRILLIC_SIGN = re.compile("(?<=[а-я])[0346@]+(?=[а-я])")


def fold(text: str) -> str:
    """Small letters without accents, in every script."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", _MARKS.sub("", unicodedata.normalize("NFKD", text).casefold()))


def _letter_table() -> bytes:
    """Latin-1 bytes to 1 to 26, accents dropped; 32 for all others."""
    plain = (unicodedata.normalize("NFKD", chr(code))[0].lower() for code in range(256))
    return bytes(ord(c) - 96 if "a" <= c <= "z" else 32 for c in plain)


def letter_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log-probability of each letter after three others, over every text.  The
    table's size depends on the alphabet alone."""
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        table, total = _letter_table(), np.zeros(LETTERS ** (CONTEXT + 1), np.int64)
        for (text,) in rows:
            words = fold(text or "").encode("latin-1", "replace").translate(table).split(b" ")
            codes = np.frombuffer(b"\0\0\0" + b"\0\0\0".join(filter(None, words)) + b"\0", np.uint8).astype(np.int32)
            grams = ((codes[:-3] * LETTERS + codes[1:-2]) * LETTERS + codes[2:-1]) * LETTERS + codes[3:]
            np.add.at(total, grams, 1)
        seen = np.flatnonzero(total)
        yield from zip(seen.tolist(), total[seen].tolist(), strict=True)

    counts = np.zeros(LETTERS ** (CONTEXT + 1))
    for gram, n in map_rows(docs.select(text_column), count, {"gram": "int", "n": "bigint"}).groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    counts = counts.reshape((LETTERS,) * (CONTEXT + 1))
    likely = np.full(LETTERS, 1 / LETTERS)
    for known in range(CONTEXT + 1):  # longer contexts lean on shorter ones where they saw little
        part = counts.sum(axis=tuple(range(CONTEXT - known)))
        likely = (part + 5 * likely) / (part.sum(-1, keepdims=True) + 5)
    return np.log(likely).astype(np.float32)


def _readings(token: str) -> Iterator[list[tuple[int, float]]]:
    """For each character the letters it may stand for and what that costs; 0 is
    a border, -1 nothing.  A letter of another script stands for itself."""
    last = ""
    for char in token:
        plain = unicodedata.normalize("NFKD", char)[0]
        if "a" <= plain <= "z":
            options = [(ord(plain) - 96, 0.0)] + [(-1, REPEAT_COST)] * (char == last)
        elif char in LOOK_ALIKES:
            options = [(ord(c) - 96, SUBSTITUTE_COST) for c in LOOK_ALIKES[char]] + [(-1, DROP_COST)]
        elif char.isalpha():
            options = [(ord(char), 0.0)]
        else:
            options = [(-1, 0.0), (0, 0.0)]
        last = char if char not in " .*_-" else last
        yield options


def _restore_other(token: str) -> str:
    """``restore`` for tokens without Latin letters, whose sequences the model
    doesn't know: signs part words unless they part single letters."""
    parts = _BETWEEN.split(_CYRILLIC_SIGN.sub(lambda signs: signs[0].translate(_CYRILLIC), token))
    return ("" if max(map(len, parts)) == 1 else " ").join(parts).strip()


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised token, words parted by spaces.
    No word has a letter more than three times in a row, so longer runs are cut
    to that first: every further sign would cost each spelling the same."""
    token = _LONG_RUN.sub(r"\1\1\1", _OTHER_RUN.sub(r"\1", fold(token)))
    if not _LATIN.search(token) and not token.isascii():
        return _restore_other(token)
    costs, start = -model, (0,) * CONTEXT
    best: dict[tuple, tuple[float, tuple]] = {start: (0.0, ())}
    for options in _readings(token):
        after: dict[tuple, tuple[float, tuple]] = {}
        for context, (cost, spelt) in best.items():
            for letter, price in options:
                if letter < 0:
                    key, total, path = context, cost + price, spelt
                elif letter >= LETTERS:
                    key, total, path = start, cost + price, (spelt, letter)
                else:
                    key = (*context[1:], letter) if letter else start
                    total, path = cost + price + float(costs[(*context, letter)]), (spelt, letter)
                if key not in after or total < after[key][0]:
                    after[key] = total, path
        best = after
    _, path = min(((cost + float(costs[(*context, 0)]), spelt) for context, (cost, spelt) in best.items()), key=itemgetter(0))
    letters = []
    while path:
        path, letter = path
        letters.append(chr(letter if letter >= LETTERS else letter + 96) if letter else " ")
    return "".join(reversed(letters))


class _Spellings(dict):
    """Token to the words it stands for, worked out when first met."""

    def __init__(self, model: np.ndarray, known: set[str] | None) -> None:
        super().__init__()
        self.model, self.known = model, known

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) > 500_000:
            self.clear()
        disguised = (not token.isalpha() or _STRETCHED.search(token)) and any(map(str.isalpha, token))
        words = restore(token, self.model).split() if disguised else [token]
        self[token] = found = self._known(words)
        return found

    def _known(self, words: list[str]) -> tuple[str, ...]:
        forms = (form for word in words for form in (word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)))
        return tuple(form for form in forms if self.known is None or form in self.known)

    def words(self, text: str) -> Iterator[tuple[str, int, float]]:
        """The known words and beginnings of words in a text, disguised ones
        restored, with their number and their number per 100 words."""
        text = fold(text)
        tokens = _TOKEN.findall(text)
        found = Counter(word for token in tokens for word in self[token])
        for spread in _SPREAD.finditer(text):
            found.update(self._known(restore(spread[0], self.model).split()))
        for word, n in found.items():
            yield word, min(n, MOST_HITS), min(100 * n / (len(tokens) + SHORT_TEXT), MOST_HITS)


class Model(NamedTuple):
    letters: np.ndarray
    weights: dict[str, tuple[float, float]]  # for a word's number and for its density
    bias: float

    def scores(self, texts: Iterator[str | None]) -> Iterator[float]:
        spellings = _Spellings(self.letters, set(self.weights))
        for text in texts:
            total = self.bias
            for word, n, density in spellings.words(text or ""):
                by_number, by_density = self.weights[word]
                total += by_number * n + by_density * density
            yield float(1 / (1 + np.exp(-total)))


def held_out(id_column: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray, strength: float = 0.5) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton's method; row i counts ``times[i]`` times."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge, w = np.full(x.shape[1], strength), np.zeros(x.shape[1])
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (times * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), x.T @ (times * (y - p)) - ridge * w)
        w += step
        if abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Count the letter model over all of ``docs`` and fit the word weights on
    about ``sample_rows`` labelled documents outside the held-out third.  Labels
    that are null are ignored; of several for one id the highest counts.
    Without labels of both kinds, every text scores 0.

    The sample is the part of the labelled ids with the smallest hashes, so its
    size doesn't grow with the corpus, and it is broadcast.  The model knows the
    ``MOST_WORDS`` words that mark toxic documents of the sample most surely, out
    of those in at least ``LEAST_DOCUMENTS`` of them."""
    letters = letter_model(docs)
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    sample = marked.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) <= share)

    def words(rows: Iterator[tuple]) -> Iterator[tuple]:
        spellings = _Spellings(letters, None)
        for row, toxic, text in rows:
            for word, n, density in spellings.words(text or ""):
                yield row, toxic, word, n, density

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.monotonically_increasing_id().alias("row"), "toxic", "text")
    found = stored(map_rows(rows, words, {"row": "bigint", "toxic": "int", "word": "string", "n": "int", "density": "double"}), "words")
    sizes = dict(found.select("row", "toxic").distinct().groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return Model(letters, {}, -100.0)
    clean, toxic = float(sizes[0]), float(sizes[1])
    rates = found.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).where(f"bad >= {LEAST_DOCUMENTS}")
    odds = F.log((F.col("bad") + 0.5) / toxic / ((F.col("all") - F.col("bad") + 0.5) / clean))
    certain = odds / F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("all") - F.col("bad") + 0.5))
    chosen = [row[0] for row in rates.where(odds > 1).orderBy(certain.desc(), "word").limit(MOST_WORDS).select("word").collect()]
    place = {word: i for i, word in enumerate(chosen)}
    hits = found.where(F.col("word").isin(chosen)).groupBy("row", "toxic").agg(F.collect_list(F.struct("word", "n", "density"))).collect()
    # Documents without any chosen word are alike: the last two rows stand for all clean and all toxic ones.
    x, y = np.zeros((len(hits) + 2, 2 * len(chosen))), np.array([*(toxic for _, toxic, _ in hits), 0, 1], float)
    for i, (_, _, found_words) in enumerate(hits):
        for word, n, density in found_words:
            x[i, place[word]], x[i, len(chosen) + place[word]] = n, density
    times = np.ones(len(y))
    times[-2:] = clean - (y[:-2] == 0).sum(), toxic - (y[:-2] == 1).sum()
    weights, bias = _logistic(x, y, np.where(y == 1, TOXIC_TIMES, 1.0) * times)
    pairs = np.maximum(weights, 0).reshape(2, -1).T.tolist()
    return Model(letters, {word: (n, density) for word, (n, density) in zip(chosen, pairs, strict=True) if n or density}, bias)


def scorer(docs: DataFrame, model: Model) -> Callable[[str], Column]:
    """The model as a column function of a text column."""
    small_batches(docs)
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes: list[int] = []

        def texts() -> Iterator[str | None]:
            for part in parts:
                sizes.append(len(part))
                yield from part

        scores = model.scores(texts())
        for first in scores:
            yield pd.Series([first, *(next(scores) for _ in range(sizes[-1] - 1))])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the id, ``held_out``, ``score`` (0 to 1) and
    ``predicted``.  Null texts score as empty ones do."""
    score = scorer(docs, learn(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be toxic, columns unchanged."""
    return docs.where(scorer(docs, learn(docs, labels))("text") < THRESHOLD)
