"""Terms of texts, and counts over packed lists of term numbers.

A term is a maximal run of ASCII letters, ASCII digits and any characters beyond ASCII, with
only A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWERED = bytes(range(256)).lower()
_SPACED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in _LOWERED)


def terms(text: bytes | None) -> list[bytes]:
    """The terms of one UTF-8 text in order; a null text has none."""
    return (text or b"").translate(_SPACED).split()


def text_portions(texts: pa.Array, bytes_at_once: int = 1 << 20) -> Iterator[list[bytes | None]]:
    """The texts of a binary column in lists of about ``bytes_at_once``, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    portion = np.cumsum(sizes) // bytes_at_once
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a).to_pylist() for a, b in zip(cuts, cuts[1:]) if b > a)


def unpacked(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """(all numbers of a binary column of packed numbers without nulls, start of each row)."""
    packed = packed.cast(pa.binary())
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
    data = packed.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return np.frombuffer(values.tobytes(), dtype), (offsets - offsets[0]) // dtype.itemsize


def occurrences(df: DataFrame, packed: str, dtype: np.dtype, size: int) -> np.ndarray:
    """How often each number below ``size`` occurs in the column of packed numbers.

    Every task counts its own rows first, so at most ``size`` rows a task are shuffled and
    ``size`` rows reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(unpacked(batch.column(0), dtype)[0], minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["number", "times"])

    counted = df.select(packed).mapInArrow(count, "number long, times long").groupBy("number").agg(F.sum("times").alias("times"))
    result = np.zeros(size, np.int64)
    for row in counted.collect():
        result[row.number] = row.times
    return result
