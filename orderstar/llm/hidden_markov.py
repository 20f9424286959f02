"""A hidden Markov language model over words, trained by Baum-Welch on all training texts.

Latent states emit word classes: each frequent word is a class of its own, and the other words
share classes by their ending.  Inside a class a word has its smoothed share of the class's
training count, unseen words included, so every text has a probability, and the model grows
with the vocabulary of the corpus while the part that states share has a fixed size.

Counts of words are joined to texts in two ways: the most frequent ones, a fixed number, are
sent to every task, and only the rest is shuffled.  So no word is frequent in the shuffle.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import stored

STATES = 8
ROUNDS = 4
OWN_CLASSES = 16384
ENDINGS = 1024
SENT_SHARE = 1 << 20  # words that make up at least this part of all tokens; there can't be more of them
WINDOW = 1024  # training sees texts in windows of this many words; scores see whole texts
TRAINED_AT_ONCE = 1 << 19  # tokens whose state weights are held
SCORED_AT_ONCE = 1 << 22
END = ""


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts in lower case, A-Z only; number of words of each text)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at an end leaves empty words
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return words.filter(pa.array(real)), np.bincount(text[real], minlength=len(lists))


def _parts(batches: Iterable[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def count_tokens(texts: DataFrame, text: str) -> DataFrame:
    """(token, count) over all rows, summed per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, ends = [], 0

        def summed() -> pa.Table:
            table = pa.concat_tables(seen).group_by("token").aggregate([("count", "sum")])
            return table.rename_columns(["token", "count"])

        for part in _parts(batches):
            found = pc.value_counts(split_words(part.column(0))[0])
            seen.append(pa.table({"token": found.field("values"), "count": found.field("counts")}))
            ends += part.num_rows
            if sum(t.num_rows for t in seen) > 2_000_000:
                seen = [summed()]
            if seen[0].num_rows > 1_000_000:
                yield from summed().to_batches()
                seen = []
        seen.append(pa.table({"token": [END], "count": [ends]}))
        yield from summed().to_batches()

    rows = texts.select(text).mapInArrow(run, "token string, count bigint")
    return rows.where("count > 0").groupBy("token").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The frequent words with their counts, and the totals of the classes by ending."""

    words: pa.Array  # the frequent words; the next two arrays follow their order
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int
    ending_sizes: np.ndarray  # log10 of words plus kinds of words plus one, per ending

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(classes, counts, whether the count was sent) of each word."""
        places = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        sent = places >= 0
        classes, counts = np.append(self.classes, np.int32(0))[places], np.append(self.counts, 0)[places]
        classes[~sent] = ending_classes(words.filter(pa.array(~sent)))
        return classes, counts, sent


def ending_classes(words: pa.Array) -> np.ndarray:
    """The classes that words without one of their own share with words of the same ending."""
    endings = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    classes = [OWN_CLASSES + zlib.crc32(e.encode()) % ENDINGS for e in endings.dictionary.to_pylist()]
    return np.array(classes + [0], np.int32)[endings.indices.to_numpy()]


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gathers the frequent words, at most ``SENT_SHARE``, and ``ENDINGS`` totals from the stored counts."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where((F.col("count") * SENT_SHARE >= total) | (F.col("token") == END)).collect()
    frequent.sort(key=lambda r: (-r[1], r[0]))
    words = pa.array([r[0] for r in frequent], pa.string())
    classes = np.arange(len(words), dtype=np.int32)
    classes[OWN_CLASSES - 1 :] = ending_classes(words[OWN_CLASSES - 1 :])
    classes[pc.equal(words, END).to_numpy(zero_copy_only=False)] = OWN_CLASSES - 1
    vocabulary = Vocabulary(words, np.array([r[1] for r in frequent], np.int64), classes, total, distinct, np.zeros(ENDINGS))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.zeros(ENDINGS, np.int64)
        for batch in batches:
            of = vocabulary.look_up(batch["token"])[0]
            shared = of >= OWN_CLASSES
            np.add.at(size, of[shared] - OWN_CLASSES, batch["count"].to_numpy()[shared] + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDINGS)), pa.array(size)], ["ending", "size"])

    ending = np.ones(ENDINGS)
    for r in counts.mapInArrow(sizes, "ending bigint, size bigint").groupBy("ending").agg(F.sum("size")).collect():
        ending[r[0]] += r[1]
    vocabulary.ending_sizes = np.log10(ending)
    return vocabulary


def encode(texts: DataFrame, text: str, vocabulary: Vocabulary) -> DataFrame:
    """``texts`` without the text, with its word classes and the sums that need no shuffle.

    Adds n_tokens; classes; n_sent and log_sent (tokens whose count was sent, and the sum of
    log10(count + 1)); log_inside (the same over words in shared classes, less the class
    sizes); and rare, the words whose counts are still to be joined."""
    kept = [c for c in texts.columns if c != text]
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    made = "n_tokens bigint, classes array<int>, n_sent bigint, log_sent double, log_inside double, rare array<string>"
    names = [*kept, *(c.split()[0] for c in made.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        (end,), (end_count,), (end_sent,) = v.look_up(pa.array([END]))
        for part in _parts(batches):
            words, sizes = split_words(part[text])
            classes, counts, sent = v.look_up(words)
            ends = np.cumsum(sizes)
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            per_text = lambda values, plus: np.bincount(text_of, values, len(sizes)) + plus
            logs, inside = np.log10(counts + 1.0), classes >= OWN_CLASSES
            log_inside = np.where(inside, logs - v.ending_sizes[np.where(inside, classes - OWN_CLASSES, 0)], 0.0)
            rare_to = np.concatenate(([0], np.cumsum(~sent)))[np.concatenate(([0], ends))]
            with_ends = pa.array(np.insert(classes, ends, end))
            yield pa.RecordBatch.from_arrays([
                *(part[c] for c in kept),
                pa.array(sizes + 1),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends + np.arange(1, len(ends) + 1))), pa.int32()), with_ends),
                pa.array(per_text(sent, int(end_sent)).astype(np.int64)),
                pa.array(per_text(logs, math.log10(end_count + 1))),
                pa.array(per_text(log_inside, 0.0)),
                pa.ListArray.from_arrays(pa.array(rare_to, pa.int32()), words.filter(pa.array(~sent))),
            ], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != text)
    return texts.mapInArrow(run, f"{schema}, {made}")


@dataclass
class Packed:
    """Sequences, longest first, laid out so that the tokens of one time step are adjacent."""

    classes: np.ndarray
    begins: np.ndarray  # of each time step
    going: np.ndarray  # sequences that reach it
    order: np.ndarray  # the row of each sequence
    first: np.ndarray  # does the sequence begin a text


@dataclass
class HiddenMarkov:
    """Start, step and emission probabilities; ``emit`` has a column per class."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    def likelihoods(self, packed: Packed) -> np.ndarray:
        """Natural log likelihood of each sequence, by the scaled forward recursion over many
        sequences side by side."""
        likelihood = np.zeros(len(packed.order))
        state = np.repeat(self.start[:, None], len(likelihood), 1)
        for t, (begin, going) in enumerate(zip(packed.begins.tolist(), packed.going.tolist())):
            state = (self.step.T @ state[:, :going] if t else state) * self.emit[:, packed.classes[begin : begin + going]]
            scale = state.sum(0)
            state /= scale
            likelihood[:going] += np.log(scale)
        return likelihood

    def expected(self, packed: Packed) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, steps and emissions (Baum-Welch).

        A sequence that goes on from an earlier window may begin in any state, as often as
        texts are in it."""
        emitted = np.stack([e[packed.classes] for e in self.emit])
        ahead, later, behind = np.empty_like(emitted), np.zeros_like(emitted), np.ones_like(emitted)
        state = np.where(packed.first, self.start[:, None], self.usual_share()[:, None])
        for t, (begin, going) in enumerate(zip(packed.begins.tolist(), packed.going.tolist())):
            now = slice(begin, begin + going)
            state = (self.step.T @ state[:, :going] if t else state) * emitted[:, now]
            scale = state.sum(0)
            state /= scale
            ahead[:, now] = state
            emitted[:, now] /= scale
        for t in range(len(packed.going) - 2, -1, -1):
            going, begin, following = packed.going[t + 1], packed.begins[t], packed.begins[t + 1]
            after = behind[:, following : following + going] * emitted[:, following : following + going]
            later[:, begin : begin + going] = after  # emission and backward weight of the next token
            behind[:, begin : begin + going] = self.step @ after
        states = ahead * behind
        emissions = np.stack([np.bincount(packed.classes, s, self.emit.shape[1]) for s in states])
        return states[:, : len(packed.first)][:, packed.first].sum(1), self.step * (ahead @ later.T), emissions

    def usual_share(self) -> np.ndarray:
        """How often each state is in use in the long run."""
        return np.linalg.matrix_power(self.step, 1 << 12).mean(0)


def _batches(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            held.append(part)
            size += len(part["classes"].flatten())
            if size >= most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _packed(table: pa.Table, window: int | None = None) -> Packed:
    """The rows' class sequences, or their windows, packed."""
    column = table["classes"].combine_chunks()
    classes, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    first = np.ones(len(lengths), bool)
    if window:
        parts = -(-lengths // window)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begins, lengths = np.repeat(begins, parts) + number * window, np.minimum(np.repeat(lengths, parts) - number * window, window)
        first = number == 0
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    going = len(lengths) - np.cumsum(np.bincount(lengths))[:-1] if len(lengths) else np.zeros(0, np.int64)
    at = np.cumsum(going) - going
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    time = np.arange(len(sequence)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    packed = np.empty(len(sequence), np.int32)
    packed[at[time] + sequence] = classes[begins[sequence] + time]
    return Packed(packed, at, going, order, first[order])


def train(encoded: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkov:
    """Baum-Welch over the ``classes`` of all rows; each round sums expected counts by class
    over all tasks and gathers one row per class.  Without rows all classes are alike."""
    size = OWN_CLASSES + ENDINGS
    spark = encoded.sparkSession
    # Texts lean on the states by chance at first, those with the same words alike.
    emit = np.random.default_rng(7).uniform(0.5, 1.5, (size, states))
    step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = HiddenMarkov(np.full(states, 1 / states), step, (emit / emit.sum(0)).T.copy())
    names = [f"state_{k}" for k in range(states)]
    for _ in range(rounds):
        # Single precision is enough for counts; scores use double.
        light = HiddenMarkov(*(x.astype(np.float32) for x in (model.start, model.step, model.emit)))
        shared = spark.sparkContext.broadcast(light)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # Classes first, then one row per state for the steps, then one for the starts.
            counts = np.zeros((size + states + 1, states))
            for table in _batches(batches, TRAINED_AT_ONCE):
                starts, steps, emissions = shared.value.expected(_packed(table, WINDOW))
                counts += np.vstack((emissions.T, steps, starts))
            seen = np.flatnonzero(counts.sum(1))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in counts[seen].T)], ["row", *names])

        summed = np.zeros((size + states + 1, states))
        schema = "row bigint, " + ", ".join(f"{n} double" for n in names)
        for r in encoded.select("classes").mapInArrow(expect, schema).groupBy("row").agg(*[F.sum(n) for n in names]).collect():
            summed[r[0]] = r[1:]
        # A class keeps a little of its overall share in every state.
        emissions, steps, starts = np.split(summed, [size, size + states])
        overall = (emissions.sum(1) + 0.5) / (emissions.sum() + 0.5 * size)
        emissions = emissions + 100.0 * overall[:, None]
        model = HiddenMarkov(
            (starts[0] + 1) / (starts[0] + 1).sum(), (steps + 1) / (steps + 1).sum(1, keepdims=True), (emissions / emissions.sum(0)).T.copy()
        )
    return model


def class_scores(encoded: DataFrame, model: HiddenMarkov) -> DataFrame:
    """(row, log_classes): log10 of the probability of each row's whole class sequence."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _batches(batches, SCORED_AT_ONCE):
            packed = _packed(table)
            score = np.empty(table.num_rows)
            score[packed.order] = shared.value.likelihoods(packed) / math.log(10)
            yield pa.RecordBatch.from_arrays([table["row"].combine_chunks(), pa.array(score)], ["row", "log_classes"])

    return encoded.select("row", "classes").mapInArrow(run, "row bigint, log_classes double")


def score(documents: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.

    Rows where column ``held_out`` is false train the model.  ``base_score`` is the log10
    probability under smoothed word frequencies, ``score`` that under the hidden Markov model.
    Null texts count as empty: they have the end mark alone.  Repeated rows are separate
    documents; a table without training rows scores every word as unseen."""
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(held_out), F.lit(True)).alias("held_out"), F.col(text).alias("text"))
    counts = stored(count_tokens(docs.where("not held_out"), "text"), "token-counts")
    vocabulary = learn_vocabulary(counts)
    encoded = stored(encode(docs, "text", vocabulary).withColumn("row", F.monotonically_increasing_id()), "word-classes")
    model = train(encoded.where("not held_out"))
    rare = encoded.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
    seen = F.coalesce("count", F.lit(0))
    rare = rare.groupBy("row").agg(F.sum(F.log10(seen + 1.0)).alias("log_rare"), F.sum((seen > 0).cast("long")).alias("n_rare"))
    total = math.log10(vocabulary.total + vocabulary.distinct + 1)
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return encoded.drop("classes", "rare").join(rare, "row", "left").join(class_scores(encoded, model), "row").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_sent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("log_sent") + log_rare - F.col("n_tokens") * total).alias("base_score"),
        (F.col("log_classes") + F.col("log_inside") + log_rare).alias("score"),
    )
