"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the ``labels`` table, and
returns a DataFrame that ``run`` writes to the shared checkpoint folder and reads again for
the next stage.  All but the last return the columns of the documents.

Document ids may be null or repeated: stages that choose documents know each by its whole row.
Lists of documents grow with the corpus, so they are never broadcast: those joins are merge
joins at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import quality_classifier, quality_rules, simhash, source_mix
from orderstar.llm.byte_bpe import Tokenizer
from orderstar.llm.tables import stored
from orderstar.llm.text_statistics import counts


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def _row_key(docs: DataFrame) -> Column:
    """A key that only equal rows share, sorted by document id with null last."""
    hashable = [c for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    values = [x for c in hashable for x in (F.col(c).isNull(), F.col(c))]
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*values).alias("hash"), F.xxhash64(F.lit(1), *values).alias("second_hash")
    )


def accept_by_score(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on their labels, rejects."""
    measures, names = quality_classifier.measured(docs)
    model = quality_classifier.fit_on_labels(measures, names, _labels(spark, folder))
    score = model.score(quality_classifier.features(counts(F.col("text").cast("binary"))))
    return docs.where(score >= quality_classifier.ACCEPT_FROM)


def accept_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.judged(quality_rules.measured(docs), _labels(spark, folder)).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; null ids come last."""
    keyed = docs.select(_row_key(docs).alias("key"), F.struct("*").alias("document"))
    groups = simhash.near_duplicates(keyed.select("key", "document.text"), "key")
    first = stored(groups.select(F.col("component_id").alias("first_key")).distinct(), "group-firsts")
    kept = keyed.join(first.hint("merge"), F.col("key") == F.col("first_key"), "left_semi")
    return kept.groupBy("key").agg(F.first("document").alias("document")).select("document.*")  # one of equal rows


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources meet their target weights, and put
    them in the order of the mix, which holds the sources near their shares throughout."""
    keyed = docs.select(_row_key(docs).alias("key"), F.struct("*").alias("document"))
    mixed = source_mix.mix(keyed.select("key", "document.text", "document.source"), "key")
    starts = stored(mixed.select(F.col("doc_id").alias("taken_key"), F.inline("begins")), "document-starts")
    texts = keyed.groupBy("key").agg(F.first("document").alias("document"))  # equal rows share their starts
    chosen = texts.join(starts.hint("merge"), F.col("key") == F.col("taken_key"))
    # Slots hold equal word counts, so equal ranges of slots make equal partitions.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = (starts.agg(F.max("slot")).first()[0] or 0) + 1
    dealt = chosen.repartitionById(parts, F.expr(f"cast(slot * {parts} div {slots} as int)"))
    return dealt.sortWithinPartitions("slot", "place").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = docs.select("doc_id", "source", Tokenizer(spark).encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", accept_by_score),
    ("quality rules", accept_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
