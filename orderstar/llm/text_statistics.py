"""Counts over whole texts that the quality operations build on."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderstar.llm.tables import in_slices

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_letters", "n_capitals", "n_marks",
]
REPEAT_WINDOW = 5
_WHITE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_MARKS = b"!?;:=+_~^@\\/{}[]()"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside runs of ``window`` words that occur at least twice, first ones included."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(count, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    # Equal hashes only nominate runs; the words themselves decide.
    nominated = order[np.append(same, False) | np.append(False, same)].tolist()
    runs = Counter(tuple(words[i : i + window]) for i in nominated)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.array([i for i in nominated if runs[tuple(words[i : i + window])] > 1], np.int64)
    covered[starts] += 1
    np.subtract.at(covered, starts + window, 1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    capitals = without(_CAPITALS)
    return (
        len(words),
        len(text.translate(None, _WHITE).decode("utf-8", "replace")),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        len(lines),
        capitals + without(_SMALL),
        capitals,
        without(_MARKS),
    )


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def counts(texts: pa.Array) -> pa.Array:
    """``text_counts`` of a binary column, as a struct."""
    rows = np.array([text_counts(t) for part in in_slices(texts) for t in part], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], COUNTS)
