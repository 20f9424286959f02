"""Near-duplicate vectors by cosine, with randomised-rotation binary codes.

Vectors that point the same way agree in most signs after a random rotation.  Slices of such
signs from several rotations are bucket keys; their number is set so that a pair exactly at
the threshold shares no bucket with a probability of at most ``MISSED``, and closer pairs with a
far smaller one; a probability of 0 compares every vector with every other.  Inside a bucket the
signs of one vector and its stored factor (the inner product of the vector and its code) give
an unbiased estimate of the inner product with any other vector, with a confidence bound
(RaBitQ, Gao and Long, 2024).  Only pairs that the bound leaves open are computed exactly, in
double precision, so no pair below the threshold is ever linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from orderstar.llm.components import components
from orderstar.llm.tables import block_pairs, pairs_to_compare, per_whole_groups, roots, stored

THRESHOLD = 0.95
MISSED = 1e-6
BUCKET_ROWS = 32
CONFIDENCE = 5.0  # standard widths of the estimate's error
_SEED = 2024


def rotation(dimension: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same arguments."""
    q, r = np.linalg.qr(np.random.default_rng([_SEED, dimension, number]).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def key_layout(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """(bits per key, number of keys) for this many vectors.  To miss nothing, all vectors share
    one key of no bits."""
    if missed <= 0:
        return 0, 1
    bits = min(30, max(8, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-shared))


def _unit(lists: pa.Array, dimension: int) -> np.ndarray:
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _keys(vector: Column, bits: int, count: int) -> Column:
    @F.arrow_udf(ArrayType(IntegerType()))
    def keys(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        out = np.zeros((len(lists), count), np.int32)
        for d in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == d)
            unit = _unit(lists.take(pa.array(rows)), d)
            signs = np.hstack([unit @ rotation(d, 1 + i).T > 0 for i in range(max(1, -(-bits * count // d)))])
            out[rows] = signs[:, : bits * count].reshape(len(rows), count, bits) @ (1 << np.arange(bits))
        return pa.array(list(out), pa.list_(pa.int32()))

    return keys(vector)


def links_among(unit: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]], threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows of ``unit`` with an inner product of ``threshold`` or more."""
    dimension = unit.shape[1]
    turned = (unit @ rotation(dimension, 0).T).astype(np.float32)
    code = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(dimension))
    factor = np.einsum("ij,ij->i", code, turned)
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, dimension - 1)) + 1e-5
    for a, b in pairs:
        estimate = np.einsum("ij,ij->i", code[a], turned[b]) / factor[a]
        open_ = estimate + error[a] >= threshold
        a, b = a[open_], b[open_]
        linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        yield a[linked], b[linked]


def _linked(threshold: float):
    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        """Per vector the links first met in this bucket, and the smallest vector they lead to."""
        column = lambda name: table[name].combine_chunks()
        ids, sizes, place = (column(c).to_numpy() for c in ("vec_id", "dimension", "place"))
        keys = column("keys").flatten().to_numpy().reshape(len(ids), -1)
        found = []
        for d in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == d)  # sorted by dimension first, so one run
            begin, vectors = rows[0], column("vector").slice(rows[0], len(rows))
            inside = starts[(starts >= begin) & (starts <= rows[-1])] - begin
            pairs = pairs_to_compare(table.slice(begin, len(rows)), inside, max(1, (1 << 23) // d))
            for a, b in links_among(_unit(vectors, d), pairs, threshold):
                a, b = a + begin, b + begin
                # A pair counts in the first place where its keys agree, and nowhere else.
                first = (keys[a] == keys[b]).argmax(1) == place[a]
                found.append((a[first], b[first]))
        a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in (0, 1))
        count = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
        linked = np.flatnonzero(count)
        return pa.table({"vec_id": ids[linked], "links": count[linked], "leads_to": ids[roots(len(ids), a, b)[linked]]})

    return work


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD, block_rows: int = 2048,
    missed: float = MISSED,
) -> DataFrame:
    """One row per vec_id: n_links (other vectors at ``threshold`` or more), component_id (the
    smallest vec_id reachable over links, itself included) and kept (is it that one).

    Null, empty and zero vectors, and those with a null or non-finite component, link with
    nothing, and so do vectors of different lengths and a null vec_id.  Of rows that repeat a
    vec_id the smallest vector counts.  Crowded buckets are compared in blocks, not cut.  With
    ``missed`` 0 every link is found for certain, at a cost that grows with the square of the rows."""
    every = stored(vectors.groupBy(F.col(vec_id).alias("vec_id")).agg(F.min(vector).alias("vector")), "vectors")
    number = F.col("vector")
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = every.where(F.col("vec_id").isNotNull() & ~odd & F.exists(number, lambda x: x != 0))
    bits, count = key_layout(usable.count(), threshold, missed)
    keyed = stored(usable.select("vec_id", "vector", F.size("vector").alias("dimension"), _keys(number, bits, count).alias("keys")), "vector-keys")
    placed = keyed.select("*", F.posexplode("keys").alias("place", "key"))
    dealt = block_pairs(placed, ["dimension", "place", "key"], F.xxhash64("vec_id"), block_rows)
    links = stored(
        per_whole_groups(dealt, ["dimension", "place", "key", "low", "high"], _linked(threshold), "vec_id bigint, links bigint, leads_to bigint"),
        "vector-links",
    )
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    reached = components(links, "vec_id", "leads_to").withColumnRenamed("node", "vec_id")
    out = every.select("vec_id").join(counts, "vec_id", "left").join(reached, "vec_id", "left")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
