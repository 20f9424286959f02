"""The best documents for each of many queries, by weighted term frequency, exactly.

A document's score is a sum over the query's terms, in whole numbers.  Every task builds a
hierarchy over its documents whose nodes hold, per term, the largest share that any document
below them can add, and the queries have a hierarchy whose nodes hold the terms of all queries
below them.  A pair of nodes is skipped when even the sum of the largest shares stays below the
weakest k-th score of its queries; all else is refined down to documents and queries.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappush, heappushpop
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from orderstar.llm.tables import stored
from orderstar.llm.terms import occurrences, terms, text_portions, unpacked

TERMS_AT_ONCE = 1 << 15
_ENTRY = np.dtype(np.int32)
_FANOUT = 8
_LEAF_ROWS = 64


@dataclass(frozen=True)
class Queries:
    """A block of queries: per query its distinct term numbers, and a hierarchy over them."""

    ids: list[int | None]
    terms: list[np.ndarray]

    def tree(self) -> Node:
        """Queries with the same frequent terms lie side by side."""
        order = sorted(range(len(self.ids)), key=lambda q: self.terms[q][:4].tolist())
        nodes = [Node(np.array([q]), self.terms[q], []) for q in order]
        while len(nodes) > 1:
            groups = [nodes[i : i + _FANOUT] for i in range(0, len(nodes), _FANOUT)]
            nodes = [Node(np.concatenate([n.members for n in g]), np.unique(np.concatenate([n.terms for n in g])), g) for g in groups]
        return nodes[0]


@dataclass(frozen=True)
class Node:
    """Queries below a node and all terms that any of them has."""

    members: np.ndarray
    terms: np.ndarray
    children: list[Node]


class DocumentTree:
    """Documents in leaves of a few rows, and per node the largest share of every term."""

    def __init__(self, term: np.ndarray, share: np.ndarray, starts: np.ndarray, n_terms: int):
        rows = len(starts) - 1
        sizes = np.diff(starts)
        # Documents whose most valuable term is the same lie side by side.
        row = np.repeat(np.arange(rows), sizes)
        by_value = np.lexsort((share, row))
        best = np.full(rows, -1)
        best[sizes > 0] = term[by_value[starts[1:][sizes > 0] - 1]]
        self.order = np.argsort(best, kind="stable")
        place = np.empty(rows, np.int64)
        place[self.order] = np.arange(rows)
        entries = np.argsort(place[row], kind="stable")
        self.row, self.term, self.share = place[row][entries], term[entries], share[entries]
        leaves = -(-rows // _LEAF_ROWS)
        self.leaf_starts = np.searchsorted(self.row, np.arange(leaves + 1) * _LEAF_ROWS)
        largest = np.zeros((leaves, n_terms), np.int64)
        np.maximum.at(largest, (self.row // _LEAF_ROWS, self.term), self.share)
        self.levels = [largest]  # from the leaves to the root
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), _FANOUT)))

    def leaf(self, i: int, has: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents of leaf ``i`` with any score, their scores) for the query with the terms ``has``."""
        at = slice(self.leaf_starts[i], self.leaf_starts[i + 1])
        hit = has[self.term[at]]
        first = i * _LEAF_ROWS
        # Sums of whole numbers below 2^53 are exact in doubles.
        total = np.bincount(self.row[at][hit] - first, self.share[at][hit]).astype(np.int64)
        scored = np.flatnonzero(total)
        return self.order[first + scored], total[scored]


class Search:
    """The ``k`` best documents of each query among those shown so far."""

    def __init__(self, queries: Queries, n_terms: int, k: int):
        self.k, self.root = k, queries.tree()
        self.best: list[list[tuple]] = [[] for _ in queries.ids]
        self.weakest = np.ones(len(queries.ids), np.int64)  # a score below this can't enter
        self.has = np.zeros((len(queries.ids), n_terms), bool)
        for q, t in enumerate(queries.terms):
            self.has[q, t] = True

    def add(self, ids: list[int | None], tree: DocumentTree) -> None:
        """Search one tree; of equal scores the smaller id wins, null ids last."""
        pairs = [(self.root, len(tree.levels) - 1, 0)]
        while pairs:
            node, level, i = pairs.pop()
            if tree.levels[level][i, node.terms].sum() < self.weakest[node.members].min():
                continue
            if level:
                below = range(i * _FANOUT, min((i + 1) * _FANOUT, len(tree.levels[level - 1])))
                bounds = tree.levels[level - 1][below.start : below.stop][:, node.terms].sum(1)
                # The most promising part comes last and is taken first, which raises the weakest scores early.
                pairs += [(node, level - 1, below[j]) for j in np.argsort(bounds, kind="stable")]
            elif node.children:
                pairs += [(child, level, i) for child in node.children]
            else:
                query = int(node.members[0])
                self._enter(query, ids, *tree.leaf(i, self.has[query]))

    def _enter(self, q: int, ids: list[int | None], documents: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.weakest[q]
        best = self.best[q]
        for document, score in zip(documents[able].tolist(), scores[able].tolist()):
            own = ids[document]
            entry = (score, own is not None, -(own or 0))
            if len(best) < self.k:
                heappush(best, entry)
            else:
                heappushpop(best, entry)
        if len(best) == self.k:
            self.weakest[q] = max(best[0][0], 1)


def _term_counts(number: dict[bytes, int]):
    """Number of terms of a text, and the known terms in it with their counts, packed."""

    @F.arrow_udf(StructType([StructField("n_terms", LongType()), StructField("terms", BinaryType()), StructField("counts", BinaryType())]))
    def counted(texts: pa.Array) -> pa.Array:
        sizes, found, times = [], [], []
        for portion in text_portions(texts):
            for text in portion:
                words = terms(text)
                known = [(number[t], n) for t, n in Counter(words).items() if t in number]
                packed = np.array(known, _ENTRY).reshape(-1, 2)
                sizes.append(len(words))
                found.append(packed[:, 0].tobytes())
                times.append(packed[:, 1].tobytes())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())], ["n_terms", "terms", "counts"])

    return counted


def _blocks(queries: DataFrame) -> Iterator[list]:
    """The queries (item_id, terms) in lists of about ``TERMS_AT_ONCE`` terms."""

    @F.arrow_udf(ArrayType(BinaryType()))
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(terms(t))) for portion in text_portions(texts) for t in portion], pa.list_(pa.binary()))

    split = queries.select("item_id", F.explode(distinct_terms(F.col("text").cast("binary"))).alias("term"))
    whole = stored(split.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "query-terms")
    total = whole.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // TERMS_AT_ONCE)
    for b in range(blocks):
        block = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        if block:
            yield block


def _search_block(documents: DataFrame, block: list, k: int, length_percent: int, saturation: int) -> DataFrame:
    frequency = Counter(t for row in block for t in row.terms)
    number = {bytes(t): i for i, t in enumerate(sorted(frequency, key=lambda t: (-frequency[t], t)))}
    size = len(number)
    queries = Queries([r.item_id for r in block], [np.sort([number[bytes(t)] for t in r.terms]) for r in block])

    made = documents.select("doc_id", _term_counts(number)(F.col("text").cast("binary")).alias("made"))
    counted = stored(made.select("doc_id", "made.*").where("n_terms > 0"), "document-terms")
    n_documents, n_all = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = occurrences(counted, "terms", _ENTRY, size)
    weight = np.array([floor(1000 * log((2.0 * n_documents + 2) / (2.0 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(queries, size, k)
        for batch in batches:
            n_terms = batch.column("n_terms").to_numpy()
            term, starts = unpacked(batch.column("terms"), _ENTRY)
            times = unpacked(batch.column("counts"), _ENTRY)[0].astype(np.int64)
            length = 100 - length_percent + length_percent * n_terms * n_documents // n_all
            share = weight[term] * (1_000_000_000 * times // (1000 * times + saturation * np.repeat(length, np.diff(starts))))
            found.add(batch.column("doc_id").to_pylist(), DocumentTree(term, share, starts, size))
        rows = [(queries.ids[q], -own if known else None, score) for q, best in enumerate(found.best) for score, known, own in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def search(
    documents: DataFrame, queries: DataFrame, k: int = 50, length_percent: int = 50, saturation: int = 20
) -> DataFrame:
    """The ``k`` best ``documents`` (doc_id, text) for each of the ``queries`` (item_id, text):
    item_id, rank (from 1), doc_id, score.

    ``length_percent`` is how far a document's length counts, and ``saturation`` how often, in
    tenths, a term must occur in a document of mean length to reach half its largest share.
    Documents that share no term with a query are never returned for it.  Null texts have no terms.  Query rows with one item_id, null
    included, are one query of all their terms; repeated documents are ranked each.  Other columns
    are ignored."""
    found = [_search_block(documents, block, k, length_percent, saturation) for block in _blocks(queries)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    candidates = stored(reduce(DataFrame.union, found), "search-candidates")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
