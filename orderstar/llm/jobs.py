"""The operations of this package applied to a folder of tables.

Every job takes the session and the folder, reads whole tables and returns one row per input
row, with short digests in place of long outputs where the output itself is not the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import (
    hidden_markov, importance_sampling, quality_classifier, quality_rules, ranked_search, simhash, source_mix, toxicity, vector_links, warc,
)
from orderstar.llm.byte_bpe import Tokenizer
from orderstar.llm.tables import stored
from orderstar.sources import fs
from orderstar.workspace import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold per document, from its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document by a 1.5-epoch mix of sources weighted 3, 1, 2."""
    return source_mix.mix(_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of their decoding."""
    coded = _table(spark, folder, "documents").select("doc_id", Tokenizer(spark).round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    measured = quality_rules.measured(_table(spark, folder, "documents"))
    measured = stored(measured.withColumn("document", F.struct("document.doc_id")), "text-counts")  # texts are counted once
    judged = quality_rules.judged(measured, _table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("document.doc_id").alias("doc_id"), *[f"count.{c}" for c in counts], "base_failed", "kept")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    measures, names = quality_classifier.measured(_table(spark, folder, "documents"))
    measures = stored(measures.withColumn("held_out", _fold(F.col("doc_id"), 5) == 0), "text-features")
    model = quality_classifier.fit_on_labels(measures.where("not held_out"), names, _table(spark, folder, "labels"))
    scored = measures.select("doc_id", "held_out", model.score([F.col(n) for n in names]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.ACCEPT_FROM).cast("int"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads once, and report what they hold."""
    pages = _table(spark, folder, "pages").select("page_id", F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    name = lambda i: F.concat(F.lit("urn:x-page:"), i.cast("string"))
    records = warc.refer_repeats(pages, "page_id", "payload").select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:x-page:")).alias("record_id"), "uri", "payload",
        name(F.col("response_id")).alias("refers_to"),
    )
    archives = warc.write_archives(records, fs.qualify(spark, new_run_folder(spark, "archives")))
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return warc.read_archives(archives, keep_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "intact",
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and representatives of embeddings with a cosine of 0.95 or more."""
    return vector_links.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under a hidden Markov
    model, both learnt from six sevenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return hidden_markov.score(docs.withColumn("held_out", _fold(F.col("doc_id"), 7) == 2), "held_out")


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents of 20 terms or more, towards the terms of the benchmark."""
    return importance_sampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"))
    model = toxicity.train_on_labels(docs.where("not held_out"), _table(spark, folder, "labels"))
    scored = docs.select("doc_id", "held_out", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
