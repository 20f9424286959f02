"""Toxicity of texts by logistic regression, trained with FTRL-proximal updates.

A text's features are its distinct terms, pairs of neighbouring terms and pairs with one term
between them, each hashed to 32 bits.  Every feature has its own learning rate, which falls
with the gradients it has seen, and an L1 penalty keeps features at exactly zero until their
evidence outweighs it.  What remains is a short list of weights that every task can hold.

Training runs side by side: each task learns from chunks of its labelled texts, and the model
is the mean of the chunks' models, weighted by their texts.  Memory is bounded by the chunk,
so the number of labelled texts isn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderstar.llm.terms import terms, text_portions

TOXIC_FROM = 0.5
CHUNK_ROWS = 8192
CHUNK_BYTES = 32 << 20
LEAST_TEXTS = 3  # a feature of fewer texts in a chunk would only learn these by heart
MOST_WEIGHTS = 1 << 18
_BIAS = 0  # the feature that every text has


def hashed_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text number) of every term, neighbouring pair and pair around one term, with
    repeats, and of the bias."""
    split = [terms(t) for t in texts]
    owner = np.repeat(np.arange(len(split)), [len(s) for s in split])
    word = np.fromiter(map(crc32, chain.from_iterable(split)), np.uint64, len(owner))
    features, owners = [np.full(len(split), _BIAS, np.uint32), word.astype(np.uint32)], [np.arange(len(split)), owner]
    for apart in (1, 2):
        first = np.flatnonzero(owner[: max(len(word) - apart, 0)] == owner[apart:])
        pair = (word[first] << np.uint64(32) | word[first + apart]) + np.uint64(apart)
        mixed = (pair ^ pair >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        features.append((mixed >> np.uint64(32)).astype(np.uint32))
        owners.append(owner[first])
    return np.concatenate(features), np.concatenate(owners)


@dataclass(frozen=True)
class FtrlProximal:
    """Settings of the updates: learning rate ``alpha``, its offset ``beta``, and penalties."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 4

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
        """Weights of features 0 to ``size`` - 1.  Example i holds the distinct features from
        ``starts[i]`` to ``starts[i + 1]``."""
        z, n = np.zeros(size), np.zeros(size)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            over = np.maximum(np.abs(z[at]) - self.l1, 0.0)
            return -np.sign(z[at]) * over / ((self.beta + np.sqrt(n[at])) / self.alpha + self.l2)

        for _ in range(self.passes):
            for i, label in enumerate(labels):
                at = features[starts[i] : starts[i + 1]]
                w = weights(at)
                gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                seen = n[at]
                n[at] = seen + gradient * gradient
                z[at] += gradient - (np.sqrt(n[at]) - np.sqrt(seen)) / self.alpha * w
        return weights(slice(None))


@dataclass(frozen=True)
class ToxicityModel:
    """Features in ascending order and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        feature, owner = hashed_features(texts)
        near = np.zeros(1 << 16, bool)  # most features have no weight: rule them out by 16 bits first
        near[self.features & 0xFFFF] = True
        maybe = np.flatnonzero(near[feature & 0xFFFF])
        feature, owner = feature[maybe], owner[maybe]
        place = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[place] == feature
        owner, place = np.divmod(_distinct(owner[known] * len(self.features) + place[known]), len(self.features))
        total = np.bincount(owner, self.weights[place], len(texts))
        return 1.0 / (1.0 + np.exp(-np.clip(total, -700, 700)))

    def score(self, text: Column) -> Column:
        """The score of a text column; null and empty texts get the score of no terms."""

        @F.arrow_udf(DoubleType())
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.zeros(0), *map(self.scores, text_portions(texts))]))

        return scored(text.cast("binary"))


def _distinct(values: np.ndarray) -> np.ndarray:
    """The values in ascending order, each once."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _chunk_model(texts: list[bytes | None], labels: list[int], learner: FtrlProximal) -> pa.RecordBatch:
    keys, before = [], 0
    for part in text_portions(pa.array(texts, pa.binary())):
        feature, owner = hashed_features(part)
        keys.append(_distinct((owner + before).astype(np.uint64) << np.uint64(32) | feature))
        before += len(part)
    key = np.concatenate(keys)
    own = key.astype(np.uint32)
    each = np.sort(own)
    first = np.flatnonzero(np.append(True, each[1:] != each[:-1]))
    common = (np.diff(np.append(first, len(each))) >= LEAST_TEXTS) | (each[first] == _BIAS)
    feature = each[first[common]]
    local = np.minimum(np.searchsorted(feature, own), len(feature) - 1)
    known = feature[local] == own
    key, local = key[known], local[known]
    starts = np.searchsorted(key >> np.uint64(32), np.arange(len(texts) + 1))
    weights = learner.fit(local, starts, np.array(labels, float), len(feature))
    kept = np.flatnonzero((weights != 0) | (feature == _BIAS))
    share = pa.array(np.full(len(kept), len(texts)))
    return pa.RecordBatch.from_arrays([pa.array(feature[kept].astype(np.int64)), pa.array(weights[kept]), share], ["feature", "weight", "texts"])


def train(examples: DataFrame, learner: FtrlProximal = FtrlProximal()) -> ToxicityModel:
    """Fit on ``examples`` (doc_id, text, label).  Rows whose label isn't 0 or 1 are left out;
    a null text has no terms; repeated rows count each time.  Without any example every score
    is 0.5.  At most ``MOST_WEIGHTS`` weights are kept, the largest."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels, held = [], [], 0
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                texts.append(text.as_py())
                labels.append(label)
                held += len(texts[-1] or b"")
                if len(texts) >= CHUNK_ROWS or held >= CHUNK_BYTES:
                    yield _chunk_model(texts, labels, learner)
                    texts, labels, held = [], [], 0
        if texts:
            yield _chunk_model(texts, labels, learner)

    known = examples.where(F.col("label").isin(0, 1))
    tasks = max(1, -(-known.count() // CHUNK_ROWS))
    # A fixed order of the texts makes repeated runs agree.
    row = F.xxhash64("doc_id", "text")
    dealt = known.select(F.col("text").cast("binary").alias("text"), "label", row.alias("row")).repartition(tasks, "row")
    parts = dealt.sortWithinPartitions("row").drop("row").mapInArrow(learn, "feature long, weight double, texts long")
    sums = parts.groupBy("feature").agg(F.sum(F.col("weight") * F.col("texts")).alias("weight"), F.sum("texts").alias("texts"))
    largest = sums.orderBy(F.col("feature") != _BIAS, F.desc(F.abs("weight")), "feature").limit(MOST_WEIGHTS).collect()
    if not largest:
        return ToxicityModel(np.zeros(1, np.uint32), np.zeros(1))
    learnt = sorted((r.feature, r.weight / largest[0].texts) for r in largest)
    return ToxicityModel(np.array([f for f, _ in learnt], np.uint32), np.array([w for _, w in learnt]))


def train_on_labels(documents: DataFrame, labels: DataFrame, label: str = "toxic", most_examples: int = 1 << 16) -> ToxicityModel:
    """Fit on the ``documents`` (doc_id, text) that ``labels`` (doc_id and ``label``) covers.

    Of more than ``most_examples`` labels a sample by hashed id is used, so the list of ids is
    small enough for every task and only the texts learnt from are shuffled."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    known = known.where(F.col("labelled_id").isNotNull() & F.col("label").isin(0, 1))
    total = known.count()
    if total > most_examples:  # aim a tenth lower, so that the limit, which cuts at random, isn't reached
        known = known.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 30)) < int(0.9 * most_examples / total * (1 << 30)))
    sample = F.broadcast(known.limit(most_examples))
    return train(documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled_id")))
