"""Draw documents so that their word runs resemble those of a target collection.

Features are runs of consecutive terms joined by one space, hashed by CRC-32 into buckets.
Each document is scanned once: the running CRC at every term boundary is kept, and the CRC of
any run follows from the two running values at its ends, because a prefix's share in a CRC is
that prefix's own CRC advanced over as many zero bytes as follow it (a linear map over GF(2)).

A bucket's gain is the logarithm of how much more frequent it is in the target than in the
documents.  A document's weight is the mean gain of its features; the documents with the
highest weight plus Gumbel noise are a draw without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from orderstar.llm.tables import stored
from orderstar.llm.terms import occurrences, terms, text_portions, unpacked


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of CRC values, given as its results for each byte at each place."""
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _zero_byte_maps() -> list[np.ndarray]:
    """Maps that advance a CRC-32 over 1, 2, 4, ... zero bytes."""
    crc = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        crc = crc >> 1 ^ np.where(crc & 1, np.uint32(0xEDB88320), np.uint32(0))
    maps = [crc]
    while len(maps) < 40:
        maps.append(_through(maps[-1], maps[-1]))
    return maps


_ZERO_BYTES = _zero_byte_maps()


def advanced(crc: np.ndarray, zero_bytes: np.ndarray) -> np.ndarray:
    """Each CRC advanced over its number of zero bytes."""
    crc = crc.copy()
    for power in range(int(zero_bytes.max(initial=0)).bit_length()):
        rows = np.flatnonzero(zero_bytes >> power & 1)
        crc[rows] = _through(_ZERO_BYTES[power], crc[rows])
    return crc


def run_crcs(documents: list[list[bytes]], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(CRC-32, document number) of every run of 1 to ``longest`` terms, by length."""
    words = list(chain.from_iterable(documents))
    document = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    # One running CRC over the terms, each after a space; runs never span two documents.
    after = np.fromiter(accumulate([b" " + w for w in words], lambda crc, w: crc32(w, crc), initial=0), np.uint32, len(words) + 1)
    before = _through(_ZERO_BYTES[0], after[:-1]) ^ np.uint32(crc32(b" "))
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    start = np.append(0, end[:-1]) + 1 if len(words) else end
    crcs, owners = [], []
    for n in range(1, longest + 1):
        whole = np.flatnonzero(document[: max(len(words) - n + 1, 0)] == document[n - 1 :])
        last = whole + n - 1
        crcs.append(after[last + 1] ^ advanced(before[whole], end[last] - start[whole]))
        owners.append(document[whole])
    return np.concatenate(crcs), np.concatenate(owners)


def _bucketed(longest: int, buckets: int):
    dtype = np.min_scalar_type(buckets - 1)

    @F.arrow_udf(StructType([StructField("n_terms", LongType()), StructField("features", BinaryType())]))
    def bucketed(texts: pa.Array) -> pa.Array:
        n_terms, features = [], []
        for portion in text_portions(texts):
            documents = [terms(t) for t in portion]
            crc, owner = run_crcs(documents, longest)
            bucket = (crc % np.uint32(buckets)).astype(dtype)[np.argsort(owner, kind="stable")]
            ends = np.cumsum(np.bincount(owner, minlength=len(documents)))
            n_terms += map(len, documents)
            features += [bucket[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)]
        return pa.StructArray.from_arrays([pa.array(n_terms, pa.int64()), pa.array(features, pa.binary())], ["n_terms", "features"])

    return bucketed, dtype


def bucket_gains(in_documents: np.ndarray, in_target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down; one is added to every count."""
    size = len(in_documents)
    documents, target = float(in_documents.sum() + size), float(in_target.sum() + size)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * documents / ((s + 1.0) * target))) for s, t in zip(in_documents.tolist(), in_target.tolist())],
        np.int64,
    )


def _noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` (1, 2, 3, ...) in the given order, sorting in many tasks.

    A range-partitioned sort numbers the rows of each part; the sizes of the parts, one number
    each, give the first rank of every part."""
    place = stored(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "sorted-by-score")
    part = F.shiftright("place", 33)
    sizes = sorted((r.part, r.rows) for r in place.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).collect())
    first = dict(zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=1)))
    starts = F.create_map(*[F.lit(x) for pair in first.items() for x in pair]) if first else F.create_map(F.lit(0), F.lit(1))
    return place.withColumn("rank", (starts[part] + F.col("place").bitwiseAND((1 << 33) - 1)).cast("long")).drop("place")


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10000,
    least_terms: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the ``documents`` (doc_id, text) that have ``least_terms`` terms or
    more, towards the texts of ``target`` (text).

    Returns every document's doc_id, n_features, weight, score and rank; rank is null for those
    not drawn.  A null text has no features and weight 0.  Repeated rows are documents of their
    own.  Null ids share one noise value and come last among equal scores.  Other columns are
    ignored."""
    bucketed, dtype = _bucketed(longest, buckets)
    made = documents.select("doc_id", bucketed(F.col("text").cast("binary")).alias("made"))
    featured = stored(made.select("doc_id", "made.*"), "text-features")
    wanted = target.select(bucketed(F.col("text").cast("binary")).alias("made")).select("made.features")
    gains = bucket_gains(occurrences(featured, "features", dtype, buckets), occurrences(wanted, "features", dtype, buckets))

    @F.arrow_udf(LongType())
    def mean_gain(features: pa.Array) -> pa.Array:
        bucket, starts = unpacked(features, dtype)
        total = np.diff(np.append(0, np.cumsum(gains[bucket]))[starts])
        return pa.array(total // np.maximum(np.diff(starts), 1))

    scored = featured.select(
        "doc_id",
        "n_terms",
        (F.octet_length("features") / dtype.itemsize).cast("long").alias("n_features"),
        mean_gain("features").alias("weight"),
    )
    scored = stored(scored.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)), "document-scores")
    eligible = F.col("n_terms") >= least_terms
    drawn = scored.where(eligible).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    # The row's place in the stored table spreads rows that are equal in score and id.
    candidates = scored.where(eligible).select(*columns, F.monotonically_increasing_id().alias("row"))
    ranked = _ranked(candidates, [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]).drop("row")
    rest = scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
