"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; two documents link when theirs differ in at most three.  Cut
into four segments laid in a ring, such a pair has a segment from which every run of 1, 2,
3 and 4 consecutive segments differs in at most 3/4 of a bit per segment, that is in at most
0, 1, 2 and 3 bits (the pigeonring principle, Qin and Xiao, 2018).  So fingerprints meet
by one equal segment, and pairs that break the budget of a longer run are dropped before
the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderstar.llm.components import components
from orderstar.llm.tables import block_pairs, in_slices, pairs_to_compare, per_whole_groups, roots, stored

SHINGLE_WORDS = 3
MAX_DIFFERENT_BITS = 3
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
HASH_SEED = 42
_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit by bit the majority over the hashes of its word shingles.

    A text of fewer words is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    ends = ends[-count:]
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _AT_ONCE):
        spans = zip(begins[i : min(i + _AT_ONCE, count)].tolist(), ends[i : i + _AT_ONCE].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t) for part in in_slices(texts) for t in part], np.uint64).view(np.int64))


def _linked_fingerprints(table: pa.Table, starts: np.ndarray) -> pa.Table:
    """A spanning set of the links in each group of fingerprints that share a segment."""
    # Turned so that the shared segment comes first and its successors on the ring follow.
    turned = table["turned"].to_numpy().view(np.uint64)
    budgets = [(np.uint64((1 << SEGMENT_BITS * run) - 1), run * MAX_DIFFERENT_BITS // SEGMENTS) for run in range(2, SEGMENTS + 1)]
    kept_a, kept_b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for a, b in pairs_to_compare(table, starts):
        different = turned[a] ^ turned[b]
        for chain, budget in budgets:
            near = np.bitwise_count(different & chain) <= budget
            a, b, different = a[near], b[near], different[near]
        kept_a, kept_b = np.concatenate((kept_a, a)), np.concatenate((kept_b, b))
        root = roots(len(turned), kept_a, kept_b)
        kept_a = np.flatnonzero(root != np.arange(len(turned)))
        kept_b = root[kept_a]
    own = table["bits"].to_numpy()
    return pa.table({"a": own[kept_a], "b": own[kept_b]})


def link_fingerprints(fingerprints: DataFrame, block_rows: int = 4096) -> DataFrame:
    """(node, component) for every fingerprint in column ``bits`` within the bit limit of
    another one.  Segments shared by many fingerprints are compared in blocks."""
    places = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))
    low = F.expr(f"shiftrightunsigned(bits, place * {SEGMENT_BITS})")
    high = F.when(F.col("place") == 0, F.lit(0).cast("long")).otherwise(
        F.expr(f"shiftleft(bits, 64 - place * {SEGMENT_BITS})")
    )
    turned = (
        fingerprints.select("bits").distinct().withColumn("place", places)
        .withColumn("turned", low.bitwiseOR(high))
        .withColumn("segment", F.col("turned").bitwiseAND((1 << SEGMENT_BITS) - 1).cast("int"))
    )
    dealt = block_pairs(turned, ["place", "segment"], F.xxhash64("bits"), block_rows)
    links = per_whole_groups(dealt, ["place", "segment", "low", "high"], _linked_fingerprints, "a bigint, b bigint")
    return components(links, "a", "b")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the smallest doc_id reachable over links between fingerprints.

    Texts without words, null ones included, share fingerprint zero and link like any other.
    Repeated rows are each returned; a null doc_id counts as larger than any other.  Other
    columns are not read."""
    prints = stored(
        documents.select(F.col(doc_id).alias("doc_id"), _fingerprints(F.col(text).cast("binary")).alias("bits")),
        "fingerprints",
    )
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    member = distinct.join(link_fingerprints(distinct).withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    member = stored(member, "fingerprint-classes")
    first = stored(member.groupBy("component").agg(F.min("first_id").alias("component_id")), "class-ids")
    classes = stored(member.join(first, "component").select("bits", "component_id"), "fingerprint-ids")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
