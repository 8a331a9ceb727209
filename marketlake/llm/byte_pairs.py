"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

A token sequence is the BPE encoding of its bytes exactly when every two
neighbours are the encoding of their own bytes.  So the encoding of a prefix
is known from its last token, and a state needs only the positions at which a
token may still begin, each with the tokens that lead to it.  What all of them
share is final and is emitted at once; how far a state looks back is bounded
by the longest token.  States and transitions are made when a text first needs
them, and are then followed byte by byte.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import regex
from pyspark.sql import DataFrame

from marketlake.llm.rows import map_rows, type_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_MOVES, _MOST_PAIRS, _MOST_PIECES, _LONG = 300_000, 300_000, 300_000, 64
_KEPT_MOVES = 50_000  # by a codec between two tasks
_DECODED = 4096  # tokens at a time, where nobody waits for the first characters


def read_ranks(path: str) -> bytes:
    """The rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Transducer:
    """Encodes pieces of text given the tokens' ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.starts = {token[:n] for token in ranks for n in range(1, len(token))}
        self.fits: dict[tuple[bytes | None, bytes], bool] = {}
        self.ends: dict[bytes, tuple[list, list] | None] = {}
        self._forget()

    def _forget(self) -> None:
        # A state is its pending bytes, the token before them and its live
        # positions, each with the tokens between the last final one and itself.
        # It is held as a dictionary of its moves: byte to next state and ids.
        self.first = {None: (b"", None, ((0, ()),))}
        self.states, self.n_moves = {self.first[None]: self.first}, 0

    def _ends(self, token: bytes) -> tuple[list, list] | None:
        """Merge a token from its bytes, neighbours of lowest rank first, and note
        what its first and last part are in turn, each with the rank that made
        it.  None if its bytes are encoded otherwise."""
        if token not in self.ends:
            parts, missing = [token[i:i + 1] for i in range(len(token))], len(self.ranks)
            first, last = [(-1, parts[0])], [(-1, parts[-1])]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], missing), i) for i in range(len(parts) - 1))
                if rank == missing:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append((rank, parts[0]))
                if at == len(parts) - 1:
                    last.append((rank, parts[-1]))
            never = (missing + 1, b"")
            self.ends[token] = (first + [never], last + [never]) if len(parts) == 1 else None
        return self.ends[token]

    def _follows(self, before: bytes | None, token: bytes) -> bool:
        """Whether the two tokens are the encoding of their bytes: no merge across
        the border has a lower rank than the merges on either side of it."""
        key = (before, token)
        fits = self.fits.get(key)
        if fits is None:
            if len(self.fits) >= _MOST_PAIRS:
                self.fits.clear()
            one, two = self._ends(before) if before else None, self._ends(token)
            fits = two is not None
            if fits and before:
                left, right, i, j, get, missing = one[1], two[0], 0, 0, self.ranks.get, len(self.ranks)
                while i < len(left) - 1 and j < len(right) - 1:
                    across = get(left[i][1] + right[j][1], missing)
                    if across < missing and across < left[i + 1][0] and across <= right[j + 1][0]:
                        fits = False
                        break
                    if left[i + 1][0] <= right[j + 1][0]:
                        i += 1
                    else:
                        j += 1
            self.fits[key] = fits
        return fits

    def _move(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        pending, final, live = state[None]
        pending += bytes([byte])
        way, kept, ranks, starts = None, [], self.ranks, self.starts
        for position in live:
            at, tokens = position
            token = pending[at:]
            if way is None and token in ranks and self._follows(tokens[-1] if tokens else final, token):
                way = (*tokens, token)
            if token in starts:
                kept.append(position)
        if way is None:
            raise ValueError("the ranks don't define an encoding of every text")
        kept.append((len(pending), way))
        same, most = 0, min([len(tokens) for _, tokens in kept]) if kept[0][1] else 0
        while same < most and all([tokens[same] == way[same] for _, tokens in kept]):
            same += 1
        if same:
            final, cut = way[same - 1], sum(map(len, way[:same]))
            pending, kept = pending[cut:], [(at - cut, tokens[same:]) for at, tokens in kept]
        # The last final token matters only while a token may begin right after it.
        key = (pending, final if same == most else None, tuple(kept))
        self.n_moves += 1
        state[byte] = step = self.states.setdefault(key, {None: key}), tuple([self.ranks[token] for token in way[:same]])
        return step

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The ids of one piece.  Time grows with its length; besides the ids,
        memory holds a bounded number of moves."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        state, out = self.first, []
        for byte in piece:
            step = state.get(byte)
            if step is None:
                if self.n_moves >= _MOST_MOVES:  # go on from the same state in a new transducer
                    key = state[None]
                    self._forget()
                    state = self.states.setdefault(key, {None: key})
                step = self._move(state, byte)
            state, ids = step
            if ids:
                out += ids
        return (*out, *[self.ranks[token] for token in state[None][2][-1][1]])


class _Pieces(dict):
    """The ids of short pieces that texts repeat, as packed integers.  Once there
    are ``_MOST_PIECES``, they become the older half; those still in use move
    back when a text needs them, and the others go with the next change."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer, self.older = transducer, {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            found = array("i", self.transducer.encode(piece.encode())).tobytes()
            if len(piece) > _LONG:
                return found
        if len(self) >= _MOST_PIECES:
            self.older = self.copy()
            self.clear()
        self[piece] = found
        return found


class Codec:
    """Encodes texts as a tokenizer without special tokens does, and decodes ids."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.transducer, self.split = Transducer(ranks), regex.compile(pattern).findall
        self.known = _Pieces(self.transducer)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.split(text))), np.int32).tolist()

    def decode_stream(self, ids: Iterable[int], at_once: int = 1) -> Iterator[str]:
        """Text as soon as its characters are complete, looked at after every
        ``at_once`` tokens.  Bytes that are not UTF-8 give the replacement character."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for tokens in batched(map(self.tokens.__getitem__, ids), at_once):
            if text := utf8.decode(b"".join(tokens)):
                yield text
        if text := utf8.decode(b"", True):
            yield text

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_CODECS: dict[bytes, Codec] = {}


def codec_of(rank_file: bytes) -> Codec:
    """The codec that this process has for the ranks, so that tasks that follow
    each other in a Python worker share its states."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(rank_file)
    if _CODECS[key].transducer.n_moves > _KEPT_MOVES:
        _CODECS[key].transducer._forget()
    return _CODECS[key]


def encode_texts(docs: DataFrame, rank_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``ids``, the tokens of the whole text, for every row.  Null
    and empty texts have none.  ``rank_path`` defaults to the multilingual
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    ranks = read_ranks(rank_path or default_ranks())

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = codec_of(ranks)
        for identifier, text in rows:
            yield identifier, codec.encode(text or "")

    return map_rows(docs.select(id_column, text_column), encode, {id_column: type_of(docs, id_column), "ids": "array<int>"})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def round_trip(docs: DataFrame, rank_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.  Returns the id,
    ``n_tokens`` (0 for null and empty texts), ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8)."""
    ranks = read_ranks(rank_path or default_ranks())

    def both(rows: Iterator[tuple]) -> Iterator[tuple]:
        codec = codec_of(ranks)
        names = {rank: str(rank) for rank in codec.tokens}
        for identifier, text in rows:
            ids = codec.encode(text or "")
            decoded = hashlib.sha256()
            for part in codec.decode_stream(ids, _DECODED):
                decoded.update(part.encode())
            yield identifier, len(ids), hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()

    return map_rows(docs.select(id_column, text_column), both, {id_column: type_of(docs, id_column), "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"})
