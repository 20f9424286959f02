"""Byte-level byte-pair encoding of whole texts, and decoding.

Text is cut by the usual pattern for such vocabularies (contractions, runs of letters,
numbers or other marks with one leading space, white space), but without a regular
expression: code points become classes, classes become the symbols of a small automaton, and
the automaton runs over many stretches of text at once.  That works because the effect of a
stretch on any state is a function, and composing functions is associative: each stretch is
first reduced to its function, the functions are chained, and then every stretch is run from
its true first state.  The pieces are merged by rank, with a bounded cache of pieces.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from orderstar.llm.tables import in_slices

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 150_000
SHORT_PIECE = 64
STRETCH = 256
AT_ONCE = 1 << 19

_NO_PAIR = 1 << 40
_NO_TOKEN = 1 << 30

# Classes of code points.
OTHER, LETTER, NUMBER, WHITE, SPACE, APOSTROPHE = range(6)
# Symbols: classes with what follows taken into account.
(S_OTHER, S_LETTER, S_NUMBER, S_WHITE, S_LAST_WHITE, S_LAST_SPACE, S_SHORT, S_LONG, S_END) = range(9)
# States: what the piece that is open after a character may still take.
(CLOSED, LETTERS, NUMBERS, OTHERS, WHITES, JOINS_NEXT, ONE_MORE, TWO_MORE) = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins here), indexed by symbol * 8 + state."""
    after = {S_OTHER: OTHERS, S_LETTER: LETTERS, S_NUMBER: NUMBERS, S_WHITE: WHITES, S_LAST_WHITE: CLOSED,
             S_LAST_SPACE: JOINS_NEXT, S_SHORT: ONE_MORE, S_LONG: TWO_MORE, S_END: CLOSED}
    state, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for symbol, opened in after.items():
        for now in range(8):
            state[symbol, now] = opened
            joins = {S_LETTER: (LETTERS, JOINS_NEXT), S_NUMBER: (NUMBERS, JOINS_NEXT), S_OTHER: (OTHERS, JOINS_NEXT), S_WHITE: (WHITES,)}
            if symbol in (S_SHORT, S_LONG) and now in (OTHERS, JOINS_NEXT):
                state[symbol, now], begins[symbol, now] = OTHERS, False  # an apostrophe inside marks
            elif now in joins.get(symbol, ()):
                begins[symbol, now] = False
            elif now in (ONE_MORE, TWO_MORE) and symbol != S_END:
                state[symbol, now], begins[symbol, now] = (CLOSED if now == ONE_MORE else ONE_MORE), False
    return state.ravel(), begins.ravel()


_NEXT, _BEGINS = _transitions()


def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """The functions that stretches of symbols can have on the state, numbered from the
    identity: (number after one more symbol, indexed by symbol * count + number; functions)."""
    symbols = [tuple(f) for f in _NEXT.reshape(9, 8).tolist()]
    found = {tuple(range(8)): 0}
    after: list[list[int]] = []
    for f in (order := list(found)):
        reached = [tuple(g[x] for x in f) for g in symbols]
        for h in reached:
            if h not in found:
                found[h] = len(found)
                order.append(h)
        after.append([found[h] for h in reached])
    return np.array(after).T.ravel(), np.array(order, np.uint8)


_COMPOSED, _FUNCTIONS = _compositions()


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library itself sees letters, numbers
    and white space (Unicode versions differ between libraries)."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    table = np.zeros(0x110000, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        only = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        table[np.frombuffer(bytes(only.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    table[32], table[39] = SPACE, APOSTROPHE
    return table


def _symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Automaton symbols of code points; ``ends`` marks the separators after each text."""
    kind = code_point_classes()[codes]
    white = (kind == WHITE) | (kind == SPACE)
    white[ends] = True  # white space before the end of a text is one run
    following = np.append(white[1:], True)
    symbol = np.array([S_OTHER, S_LETTER, S_NUMBER, S_WHITE, S_WHITE, S_OTHER], np.uint8)[kind]
    last = white & ~following
    symbol[last] = np.where(kind[last] == SPACE, S_LAST_SPACE, S_LAST_WHITE)
    marks = np.flatnonzero(kind == APOSTROPHE)
    if len(marks):
        padded = np.append(codes, [0, 0]).astype(np.uint32)
        one, two = padded[marks + 1], padded[marks + 2]
        symbol[marks[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
        pairs = [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")]
        symbol[marks[np.isin(one.astype(np.int64) << 21 | two, pairs)]] = S_LONG
    symbol[ends] = S_END
    return symbol


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in a run of texts, each followed by a separator in ``ends``."""
    symbol = _symbols(codes, ends)
    lanes = -(-len(symbol) // STRETCH)
    steps = np.full(lanes * STRETCH, S_END, np.uint8)
    steps[: len(symbol)] = symbol
    steps = np.ascontiguousarray(steps.reshape(lanes, STRETCH).T)
    effect = np.zeros(lanes, np.intp)
    for step in steps:
        effect = _COMPOSED[step.astype(np.intp) * len(_FUNCTIONS) + effect]
    state = np.zeros(lanes, np.uint8)
    now = CLOSED
    for lane, f in enumerate(_FUNCTIONS[effect].tolist()):
        state[lane] = now
        now = f[now]
    begins = np.empty((STRETCH, lanes), bool)
    for i, step in enumerate(steps):
        step = step.astype(np.intp) * 8 + state
        begins[i], state = _BEGINS[step], _NEXT[step]
    return np.flatnonzero(begins.T.ravel()[: len(symbol)])


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank is joined until none is left.
    A heap of pairs keeps very long pieces near linear."""
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, len(piece) + 1))  # end of the token that begins at each place
    before = list(range(-1, len(piece) - 1))
    pairs = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, j = heapq.heappop(pairs)
        middle = end[i]
        if middle == 0 or middle >= len(piece) or end[middle] != j:
            continue  # one of the two tokens has changed since
        end[i], end[middle] = j, 0
        if j < len(piece):
            before[j] = i
            if (r := ranks.get(piece[i : end[j]])) is not None:
                heapq.heappush(pairs, (r, i, end[j]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:j])) is not None:
            heapq.heappush(pairs, (r, h, j))
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class BytePairCodec:
    """Encodes and decodes with one vocabulary of byte strings and their ranks."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines()) if t}
        self.tokens = np.empty(max(self.ranks.values()) + 1, object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t or b"") for t in self.tokens])
        joined = [
            (left << 32 | right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        self.pairs, self.pair_ranks = np.array(sorted(joined), np.int64).reshape(-1, 2).T.copy()
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.cache: dict[bytes, bytes] = {}
        self.long: list[bytes] = []

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens make together, or _NO_PAIR."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(piece, ids) of many pieces of similar length: in every round each piece joins its
        adjacent pair of lowest rank, until it has none."""
        width = max(map(len, pieces)) + 1
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        tokens = np.where(np.arange(width) < sizes[:, None], self.bytes[raw], _NO_TOKEN)
        pairs = self._rank(tokens[:, :-1], tokens[:, 1:])
        piece, place = np.arange(len(pieces)), np.arange(width)
        while len(piece):
            at = pairs.argmin(1)
            rows = np.arange(len(piece))
            lowest = pairs[rows, at]
            over = lowest == _NO_PAIR
            if over.any():
                for i, ids, n in zip(piece[over].tolist(), tokens[over].astype("<u4"), sizes[over].tolist()):
                    yield pieces[i], ids[:n].tobytes()
                piece, tokens, pairs, sizes, at, lowest = (x[~over] for x in (piece, tokens, pairs, sizes, at, lowest))
                rows = np.arange(len(piece))
            tokens[rows, at] = lowest
            tokens = np.take_along_axis(tokens, np.minimum(place + (place > at[:, None]), width - 1), 1)
            pairs = np.take_along_axis(pairs, np.minimum(place[:-1] + (place[:-1] >= at[:, None]), width - 2), 1)
            sizes = sizes - 1
            pairs[rows, at] = self._rank(lowest, tokens[rows, at + 1])
            inner = np.flatnonzero(at)
            pairs[inner, at[inner] - 1] = self._rank(tokens[inner, at[inner] - 1], lowest[inner])

    def _learn(self, pieces: set[bytes]) -> None:
        """Put the ids of all these pieces into the cache; long ones stay for one call only."""
        for p in self.long:
            self.cache.pop(p, None)
        new = sorted((p for p in pieces if p not in self.cache), key=len)
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = sorted(pieces, key=len)
        short = [p for p in new if len(p) <= SHORT_PIECE]
        for i in range(0, len(short), 4096):
            self.cache.update(self.merge(short[i : i + 4096]))
        self.long = new[len(short) :]
        for p in self.long:
            self.cache[p] = np.array(merge_long(p, self.ranks), "<u4").tobytes()

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append((text or b"").decode("utf-8", "replace"))
            size += len(group[-1])
            if size >= AT_ONCE:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(codes, ends)
        places = np.cumsum(1 + (codes > 0x7F).view(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF))
        places = np.concatenate(([0], places))[starts].tolist()
        whole = ("\0".join(texts) + "\0").encode()
        pieces = [whole[a:b] for a, b in zip(places, places[1:])]
        self._learn(set(pieces))
        at = 0
        for last in np.searchsorted(starts, ends).tolist():  # the piece that is the separator
            yield b"".join(map(self.cache.__getitem__, pieces[at:last]))
            at = last + 1

    def offsets(self, ids: bytes) -> np.ndarray:
        """For each token the byte of the text at which it begins, and the text's length."""
        return np.concatenate(([0], np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> BytePairCodec:
    """One codec per worker process, so its cache of pieces outlives a task."""
    return BytePairCodec(vocabulary)


class Tokenizer:
    """Column functions for one vocabulary file, read once and sent to the workers.

    A vocabulary has a fixed size that no input changes."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        with open(path, "rb") as file:
            self.vocabulary = spark.sparkContext.broadcast(file.read())

    def _udf(self, work: Callable[[BytePairCodec, list], pa.Array], kind: DataType):
        vocabulary = self.vocabulary
        empty = pa.array([], to_arrow_type(kind))

        @F.arrow_udf(kind)
        def run(column: pa.Array) -> pa.Array:
            codec = _codec(vocabulary.value)
            return pa.concat_arrays([empty, *(work(codec, part) for part in in_slices(column))])

        return run

    def encode(self, text: Column) -> Column:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers; null texts
        count as empty."""
        return self._udf(lambda codec, texts: pa.array(codec.encode(texts), pa.binary()), BinaryType())(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes of packed token ids."""
        return self._udf(lambda codec, rows: pa.array([codec.decode(r or b"") for r in rows], pa.binary()), BinaryType())(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the token ids of a text and the bytes that these ids decode to, from one
        call, so that no text is encoded twice."""

        def both(codec: BytePairCodec, texts: list) -> pa.Array:
            ids = list(codec.encode(texts))
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())], ["ids", "decoded"])

        return self._udf(both, StructType([StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))(text.cast("binary"))
