"""Search for short license notices, small changes in wording allowed.

A notice that occurs with at most k edits keeps at least one of any k + 1
pieces it is cut into unchanged.  All pieces of all notices are therefore
searched at once as exact strings; around each hit the ``regex`` library
matches the notice with a bounded number of errors and gives its best span.
Texts are compared word by word: signs and spaces between words don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame

from marketlake.llm.rows import map_rows, type_of


class Notice(NamedTuple):
    label: str
    words: str  # small letters, one space between words

    @property
    def edits(self) -> int:
        """Changed letters that are allowed: one for every ten."""
        return len(self.words) // 10


#: Names of licenses; an unchanged occurrence is certain.
NAMES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))
#: Sentences and further names by which other notices are known.
SENTENCES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it"),
    Notice("lgpl", "lesser general public license"),
    Notice("agpl", "affero general public license"),
    Notice("mpl", "mozilla public license"),
    Notice("epl", "eclipse public license"),
    Notice("cc", "licensed under cc by"),
    Notice("cc", "creative commons attribution"),
    Notice("reserved", "all rights reserved"),
)

#: Bytes of UTF-8 text with small ASCII letters and a space for every sign between words.
_PLAIN = bytes(byte if byte >= 0x80 or 48 <= byte < 58 or 97 <= byte < 123 else byte + 32 if 65 <= byte < 91 else 32 for byte in range(256))
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


class Match(NamedTuple):
    start: int  # place in the plain text, which begins with a space
    end: int
    notice: int
    edits: int


def plain_words(text: str | None) -> list[bytes]:
    """Words of letters, digits and all signs beyond ASCII, A to Z made small."""
    return (text or "").encode().translate(_PLAIN).split()


def pieces(notice: Notice) -> Iterator[tuple[int, str]]:
    """The notice cut into one more piece than it may have edits, with their places."""
    cuts = [len(notice.words) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
    return ((start, notice.words[start:end]) for start, end in zip(cuts, cuts[1:]))


class Finder:
    """Finds every place at which one of ``notices`` stands."""

    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self.notices, seeds = notices, {}
        for i, notice in enumerate(notices):
            for at, piece in pieces(notice):
                seeds.setdefault(piece, []).append((i, at + len(piece) - 1))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, places)
        self.seeds.make_automaton()
        patterns = [regex.compile(f"(?b) (?:{notice.words}){{e<={notice.edits}}} ") for notice in notices]

        @lru_cache(100_000)
        def verified(i: int, window: str) -> tuple[int, int, int] | None:
            found = patterns[i].search(window)
            return found and (found.start(), found.end(), sum(found.fuzzy_counts))

        self.verified = verified

    def matches(self, plain: str) -> list[Match]:
        """All matches by place.  Of those of one notice that share words, the one
        with the fewest edits counts, then the first; unchanged ones always do."""
        found = set()
        for end, places in self.seeds.iter(plain):
            for i, ahead in places:
                notice, start = self.notices[i], end - ahead
                since = max(0, start - notice.edits - 1)
                if match := self.verified(i, plain[since:start + len(notice.words) + notice.edits + 1]):
                    found.add(Match(since + match[0], since + match[1], i, match[2]))
        kept: dict[int, list[Match]] = {}
        for match in sorted(found, key=lambda match: (match.notice, match.start, match.edits)):
            before = kept.setdefault(match.notice, [])
            if match.edits and before and match.start < before[-1].end - 1 and before[-1].edits <= match.edits:
                continue
            while before and before[-1].edits > match.edits and match.start < before[-1].end - 1:
                before.pop()
            before.append(match)
        return sorted(match for matches in kept.values() for match in matches)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + SENTENCES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words`` and ``notices``, an array
    of ``notice`` (its place in ``notices``), ``label``, ``word`` (the first
    word's number, from 0), ``start`` and ``end`` in code points of the text (end
    exclusive), ``edits`` and ``likeness`` (1 if unchanged).

    Null and empty texts have no words.  Rows that repeat are searched each."""
    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        finder = Finder(notices)
        for identifier, text in rows:
            words = plain_words(text)
            plain = f" {b' '.join(words).decode()} "
            matches = finder.matches(plain)
            spans = [word.span() for word in _WORD.finditer(text)] if matches else []
            listed, at, word = [], 0, 0
            for match in matches:
                word += plain.count(" ", at, match.start)
                at = match.start
                last = word + plain.count(" ", match.start + 1, match.end) - 1
                listed.append(f"{match.notice}:{word}:{spans[word][0]}:{spans[last][1]}:{match.edits}")
            yield identifier, len(words), ",".join(listed)

    found = map_rows(docs.select(id_column, text_column), search, {id_column: type_of(docs, id_column), "n_words": "bigint", "listed": "string"})
    labels = ", ".join(f"'{notice.label}'" for notice in notices)
    lengths = ", ".join(str(len(notice.words)) for notice in notices)
    part = "int(split_part(s, ':', {}))".format
    return found.selectExpr(f"`{id_column}`", "n_words", f"""transform(filter(split(listed, ','), s -> s <> ''), s -> named_struct(
        'notice', {part(1)}, 'label', array({labels})[{part(1)}], 'word', bigint({part(2)}), 'start', {part(3)}, 'end', {part(4)},
        'edits', {part(5)}, 'likeness', 1 - double({part(5)}) / array({lengths})[{part(1)}])) as notices""")
