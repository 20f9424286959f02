"""Type-2 history (slowly changing dimension) from successive full extracts.

A history table holds one row per version: the entity columns plus ``valid_from`` and
``valid_to`` (NULL while open).  Applying a complete extract taken at time ``t``:

=====================  ==================  ========================================
open version of key    key in the extract  result
=====================  ==================  ========================================
no                     yes                 insert [t, NULL)
yes                    yes, values equal   unchanged (NULL equals NULL)
yes                    yes, values differ  close at t, insert [t, NULL)
yes                    no                  close at t (no tombstone row)
=====================  ==================  ========================================

Only open versions meet the extract, in one full outer join on the key; closed history
passes through untouched.  The extract is first reduced to one row per key by an aggregate
that also detects keys with two different rows, so the join side is already partitioned by
the key and neither side can be skewed (each key appears at most once on each side).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.keys import packed_text, unpacked_text
from orderstar.operators.repeats import split_by_hashes
from orderstar.sources.store import TableStore, month_part

VALID_FROM, VALID_TO = "valid_from", "valid_to"
OPEN = "open"


def version_part() -> Column:
    """The part that stores a version: the open ones together, the others by closing month."""
    return month_part(VALID_TO, OPEN)


def latest_change(history: DataFrame) -> dt.datetime | None:
    """The latest valid_from or valid_to in a history (a single scalar aggregate)."""
    row = history.agg(
        F.max(F.greatest(F.col(VALID_FROM), F.coalesce(F.col(VALID_TO), F.col(VALID_FROM))))
    ).first()
    return None if row is None else row[0]


def one_row_per_key(extract: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Extract rows with a non-NULL key, one per key; two different rows for a key fail."""
    values = F.struct(*[F.col(c) for c in columns])
    grouped = (
        extract.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    )
    checked = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"extract holds two different rows for {key} "), F.col(key))),
    ).otherwise(F.col("_hi"))
    return grouped.select(key, checked.alias("_x"))


def apply_extract(
    history: DataFrame | None,
    extract: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_time: dt.datetime,
    check_time: bool = True,
    records: DataFrame | None = None,
) -> DataFrame:
    """The history after applying one complete extract taken at ``run_time``.

    ``extract`` holds cleaned rows with ``key`` and ``check_cols``.  With ``check_time`` the
    run time must be later than every change already in the history.  ``records`` is the extract
    after ``one_row_per_key``, if that is known.
    """
    cols = list(check_cols)
    t = F.lit(run_time).cast("timestamp_ntz")
    x = one_row_per_key(extract, key, cols) if records is None else records
    out_fields = [key, *cols, VALID_FROM, VALID_TO]
    if history is None:
        return x.select(
            key, *[F.col(f"_x.{c}").alias(c) for c in cols],
            t.alias(VALID_FROM), F.lit(None).cast("timestamp_ntz").alias(VALID_TO),
        )
    if check_time:
        last = latest_change(history)
        if last is not None and run_time <= last:
            raise ValueError(f"run time {run_time} is not later than the history's latest change {last}")
    history = history.select(*out_fields)
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_ = history.where(F.col(VALID_TO).isNull()).select(
        packed_text(F.col(key)).alias(key), F.struct(*[F.col(c) for c in cols]).alias("_h"), VALID_FROM
    )
    j = open_.join(x.withColumn(key, packed_text(F.col(key))), key, "full_outer").withColumn(key, unpacked_text(F.col(key)))
    has_open = F.col(VALID_FROM).isNotNull()
    has_row = F.col("_x").isNotNull()
    same = F.col("_h").eqNullSafe(F.col("_x"))

    def version(values: Column, start: Column, end: Column) -> Column:
        return F.struct(
            *[values.getField(c).alias(c) for c in cols],
            start.alias(VALID_FROM),
            end.alias(VALID_TO),
        )

    null_ts = F.lit(None).cast("timestamp_ntz")
    keep = F.when(has_open & has_row & same, version(F.col("_h"), F.col(VALID_FROM), null_ts))
    close = F.when(has_open & ~(has_row & same), version(F.col("_h"), F.col(VALID_FROM), t))
    start = F.when(has_row & ~(has_open & same), version(F.col("_x"), t, null_ts))
    rows = F.filter(F.array(keep, close, start), lambda v: v.isNotNull())
    changed = j.select(key, F.inline(rows)).select(*out_fields)
    return closed.unionByName(changed)


def record_extract(
    store: TableStore, table: str, extract: DataFrame, key: str, check_cols: Sequence[str], run_time: dt.datetime,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Apply an extract, later than all before it, to a stored history and return the history.

    Only open versions are read and rewritten; closed ones are added beside the earlier ones.  With the
    ``repeated`` hashes of its keys, only rows of these keys are shuffled to be compared; store the extract then."""
    open_versions, records = store.read_or_none(table, [OPEN]), None
    if repeated is not None:
        alone, others = split_by_hashes(repeated, extract.where(F.col(key).isNotNull()), [key])
        records = alone.select(key, F.struct(*check_cols).alias("_x")).unionByName(one_row_per_key(others, key, check_cols))
    versions = apply_extract(open_versions, extract, key, check_cols, run_time, check_time=False, records=records)
    # All versions written are open or close in one month.
    return store.write_parts(table, versions, version_part(), replace=[OPEN], rebalance=False)


def extract_times(extracts: DataFrame, time_col: str) -> list[dt.datetime]:
    """The distinct extract times, in order (one small aggregate)."""
    return [r[0] for r in extracts.select(time_col).distinct().orderBy(time_col).collect()]


def hard_deletes(history: DataFrame, key: str) -> DataFrame:
    """Versions closed because their key vanished from the extract at their end time.

    A change closes a version and opens the next at the same instant; a deletion only
    closes.  So a closed version whose key has no version starting at its end was deleted.
    """
    ends = history.where(F.col(VALID_TO).isNotNull()).select(key, VALID_FROM, VALID_TO)
    starts = history.select(key, F.col(VALID_FROM).alias(VALID_TO))
    return ends.join(starts, [key, VALID_TO], "left_anti")
