"""Secrets in texts, found through a trigram index.

Each rule is a regular expression.  From its parse tree comes a Boolean query
over trigrams that every match must contain.  Texts are indexed in blocks: a
block's postings list, for the trigrams that some rule asks for, the texts
that hold them.  A rule's query intersects and unites postings, and only the
texts that remain are searched with the expression itself.  Rules without a
mandatory trigram, such as a run of hexadecimal digits, scan every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as parsed
from re import _parser as parser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from marketlake.llm.rows import map_rows, type_of

BLOCK_BYTES = 4 << 20
_MOST_STRINGS = 64


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0
    least: int = 0  # characters of the group; shorter matches are dropped
    flags: int = re.ASCII


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _strings(items: list) -> list[set[str] | None]:
    """The sequence as sets of strings, one of which stands there in a match;
    None where anything may stand."""
    out: list[set[str] | None] = []
    for op, value in items:
        if op is parsed.LITERAL:
            part: list[set[str] | None] = [{chr(value).lower()}]
        elif op is parsed.IN and all(kind is parsed.LITERAL for kind, _ in value):
            part = [{chr(code).lower() for _, code in value}]
        elif op is parsed.SUBPATTERN:
            part = _strings(value[-1])
        elif op is parsed.BRANCH:
            ways = [_joined(_strings(way)) for way in value[1]]
            part = [set().union(*(way[0] for way in ways))] if all(len(way) == 1 and way[0] for way in ways) else [None]
        elif op in (parsed.MAX_REPEAT, parsed.MIN_REPEAT):
            least, most, inner = value
            whole = _joined(_strings(inner))
            if (least, most) == (0, 1) and len(whole) == 1 and whole[0]:
                part = [whole[0] | {""}]
            else:
                part = whole * min(least, 3) + [None] * (most != least or least > 3)
        else:
            part = [None]
        out += part
    return out


def _joined(parts: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring sets as one set of longer strings, while there are few."""
    out: list[set[str] | None] = []
    for part in parts:
        if out and part and out[-1] and len(part) * len(out[-1]) <= _MOST_STRINGS:
            out[-1] = {a + b for a in out[-1] for b in part}
        else:
            out.append(part)
    return out


def trigram_query(pattern: str) -> list[list[set[bytes]]]:
    """Clauses that all hold for a text with a match; a clause holds if the text
    has every trigram of one of its sets.  No clause: any text may match."""
    clauses = []
    for strings in _joined(_strings(list(parser.parse(pattern)))):
        ways = [{raw[i:i + 3] for i in range(len(raw) - 2)} for raw in (text.encode() for text in strings or {""})]
        if all(ways):
            clauses.append([way for way in ways if not any(other < way for other in ways)])
    return clauses


def _postings(texts: list[str], wanted: np.ndarray) -> dict[bytes, set[int]]:
    """For each wanted trigram in the block, the texts that hold it (ASCII case folded)."""
    folded = [text.encode().lower() for text in texts]
    data = np.frombuffer(b"\0\0".join(folded), np.uint8)
    if len(data) < 3:
        return {}
    codes = data[:-2].astype(np.uint32) << 16
    codes |= data[1:-1].astype(np.uint32) << 8
    codes |= data[2:]
    places = np.flatnonzero(wanted[codes])
    starts = np.cumsum([0] + [len(raw) + 2 for raw in folded])
    found = np.unique(codes[places].astype(np.int64) << 32 | (np.searchsorted(starts, places, "right") - 1))
    postings: dict[bytes, set[int]] = {}
    for code, text in zip((found >> 32).tolist(), (found & 0xFFFFFFFF).tolist(), strict=True):
        postings.setdefault(code.to_bytes(3), set()).add(text)
    return postings


def _candidates(query: list[list[set[bytes]]], postings: dict[bytes, set[int]], n: int) -> set[int]:
    texts = set(range(n))
    for clause in query:
        texts &= set().union(*(set.intersection(*(postings.get(trigram, set()) for trigram in way)) for way in clause))
    return texts


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, an array of ``kind``,
    ``start`` and ``end`` in code points (end exclusive), by start and then by
    the order of the rules.  Matches of one rule are leftmost and don't
    overlap.  Null and empty texts have no spans."""
    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        tests = [(rule, re.compile(rule.pattern, rule.flags), trigram_query(rule.pattern)) for rule in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[[int.from_bytes(t) for _, _, query in tests for clause in query for way in clause for t in way]] = True

        def searched(block: list[tuple]) -> Iterator[tuple]:
            texts = [text for _, text in block]
            postings, spans = _postings(texts, wanted), [[] for _ in block]
            for order, (rule, expression, query) in enumerate(tests):
                for i in _candidates(query, postings, len(block)):
                    spans[i] += [(m.start(), order, m.end()) for m in expression.finditer(texts[i]) if len(m[rule.group]) >= rule.least]
            for (identifier, _), found in zip(block, spans, strict=True):
                yield identifier, ",".join(f"{rules[order].kind}:{start}:{end}" for start, order, end in sorted(found))

        block, size = [], 0
        for identifier, text in rows:
            block.append((identifier, text or ""))
            size += len(text or "")
            if size >= BLOCK_BYTES:
                yield from searched(block)
                block, size = [], 0
        yield from searched(block)

    found = map_rows(docs.select(id_column, text_column), search, {id_column: type_of(docs, id_column), "listed": "string"})
    parts = "transform(filter(split(listed, ','), s -> s <> ''), s -> named_struct('kind', split_part(s, ':', 1), 'start', int(split_part(s, ':', 2)), 'end', int(split_part(s, ':', 3))))"
    return found.selectExpr(f"`{id_column}`", f"{parts} as spans")
