"""Histories that are protected from incomplete extracts.

A complete extract closes the version of every record that it lacks.  If a transfer broke off,
that would end the history of records which still exist.  So an extract that lacks too many of
the open records is held back: it changes nothing and is stored as it came, for review.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.entities import EXTRACT_TIME
from orderstar.operators.clean import clean
from orderstar.operators.history import OPEN, record_extract
from orderstar.plans.dimensions import DIMENSION_ENTITIES, check_columns, natural_key
from orderstar.sources.store import TableStore

MOST_MISSING_PERCENT = 20
OFFERS = (
    "entity string, extracted_at timestamp_ntz, record_count bigint, open_count bigint, missing_count bigint, "
    "missing_share double, accepted boolean"
)


def _compare(open_versions: DataFrame | None, extract: DataFrame, key: str) -> tuple[int, int, int]:
    """How many records the extract has, how many are open, and how many of these it lacks."""
    records = extract.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("offered"), F.lit(False).alias("open"))
    if open_versions is not None:
        records = records.unionByName(open_versions.select(key, F.lit(False).alias("offered"), F.lit(True).alias("open")))
    each = records.groupBy(key).agg(F.bool_or("offered").alias("offered"), F.bool_or("open").alias("open"))
    return tuple(each.agg(F.count_if("offered"), F.count_if("open"), F.count_if(F.col("open") & ~F.col("offered"))).first())


def offer_extracts(
    store: TableStore, entity: str, extracts: Iterable[tuple[dt.datetime, DataFrame]], most_missing: int = MOST_MISSING_PERCENT
) -> DataFrame:
    """Offer extracts of products or sellers, in time order, to ``history_<entity>`` in ``store``.

    Each extract that lacks at most ``most_missing`` percent of the open records is applied.  The
    others are kept in ``held_back_<entity>``, with their time.  Returns one row per extract."""
    rules, history, offers = DIMENSION_ENTITIES[entity], f"history_{entity}", []
    key = natural_key(rules)
    for time, extract in extracts:
        cleaned = clean(extract, rules)
        records, known, missing = _compare(store.read_or_none(history, [OPEN]), cleaned, key)
        accepted = 100 * missing <= most_missing * known
        if accepted:
            record_extract(store, history, cleaned, key, check_columns(rules), time)
        else:
            name = f"{time:%Y%m%dT%H%M%S%f}"
            whole = extract.withColumn(EXTRACT_TIME, F.lit(time).cast("timestamp_ntz"))
            store.write_parts(f"held_back_{entity}", whole, F.lit(name), replace=[name])
        offers.append((entity.removesuffix("s"), time, records, known, missing, missing / known if known else None, accepted))
    return store.spark.createDataFrame(offers, OFFERS)
