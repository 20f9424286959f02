"""Spellings of places and words of reviews, from the free text of the exports."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderstar.operators.ranking import first_per_key, review_ranking
from orderstar.sources.store import TableStore

_EDGE_WHITE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
_WORD = r"\p{L}[\p{L}\p{M}]*"


@F.arrow_udf(StringType())
def _decomposed(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else unicodedata.normalize("NFD", t) for t in texts.to_pylist()], pa.string())


def plain_name(name: Column) -> Column:
    """A name without accents, with single spaces between its words."""
    without_accents = F.regexp_replace(_decomposed(name), r"\p{M}+", "")
    single_spaces = F.regexp_replace(without_accents, r"\p{IsWhite_Space}+", " ")
    return F.regexp_replace(single_spaces, "^ | $", "")


def conform_cities(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One standard spelling per place: state, spelling, city, customers, sellers.

    Spellings name one place if they have the same state and differ in accents and white space
    only.  The spelling with the most customers and sellers becomes the standard; of equal ones
    the greatest by code point, which favours accents.  Rows without a city or state are left
    out.  Names are compared once per spelling, not per row."""

    def counted(rows: DataFrame, kind: str, other: str) -> DataFrame:
        state, city = f"{kind}_state", f"{kind}_city"
        known = rows.where(F.col(state).isNotNull() & F.col(city).isNotNull())
        spelled = known.groupBy(F.regexp_replace(state, _EDGE_WHITE, "").alias("state"), F.col(city).alias("spelling"))
        return spelled.agg(F.count_distinct(f"{kind}_id").alias(f"{kind}s")).withColumn(f"{other}s", F.lit(0))

    both = counted(customers, "customer", "seller").unionByName(counted(sellers, "seller", "customer"))
    spellings = both.groupBy("state", "spelling").agg(F.sum("customers").alias("customers"), F.sum("sellers").alias("sellers"))
    place = Window.partitionBy("state", "place")
    most = F.max(F.struct((F.col("customers") + F.col("sellers")).alias("uses"), "spelling")).over(place)
    named = spellings.withColumn("place", plain_name(F.col("spelling")))
    return named.select("state", "spelling", most["spelling"].alias("city"), "customers", "sellers")


def review_words(text: Column) -> Column:
    """The words of a text in lower case: runs of letters and combining marks."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0)), F.lower)


def complaint_words(reviews: DataFrame, store: TableStore) -> DataFrame:
    """How strongly each word marks bad reviews: word, reviews, low_reviews, low_share, lift.

    ``reviews`` are cleaned rows; the current one of each review id counts if it has a score,
    and is low with a score of 1 or 2.  A word counts once per review.  ``lift`` compares a
    word's share of low reviews with that of all reviews that have words.  The counts are kept
    in ``store``, so the reviews are read once."""
    current = first_per_key(reviews, "review_id", review_ranking()).where(F.col("review_score").isNotNull())
    words = F.array_distinct(F.concat(review_words(F.col("review_comment_title")), review_words(F.col("review_comment_message"))))
    low = F.col("review_score").isin(1, 2).cast("long")
    # A NULL word stands for every review that has words.
    found = current.select(words.alias("words"), low.alias("low")).where(F.size("words") > 0)
    rows = found.select(F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"), "low")
    counts = store.write("word_counts", rows.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews")))
    every = counts.where(F.col("word").isNull()).first()
    low_share = F.col("low_reviews") / F.col("reviews")
    usual = every.low_reviews / every.reviews if every and every.low_reviews else None
    return counts.where(F.col("word").isNotNull()).select(
        "word", "reviews", "low_reviews", low_share.alias("low_share"), (low_share / F.lit(usual).cast("double")).alias("lift")
    )
