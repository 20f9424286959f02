"""Keyed upsert (merge) of a source into a target table.

Replace target rows whose key is in the source, insert the other source rows, never
delete.  The source is first reduced to one row per key by an aggregate that fails the job
when a key occurs twice; that aggregate hash-partitions the source by the key, which the
anti join then reuses.  For a stored table the same check groups the keys alone, so that whole
rows are not shuffled for it.  NULL keys in the source never match and are not inserted.

A stored table is kept in parts, such as months.  Its merge first finds the source rows that
are new or differ from the stored ones, and then rewrites only the parts these rows enter or
leave.  Rows are shuffled with packed ids, and the stored ones only as keys and MD5 digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.keys import pack_ids, unpack_ids
from orderstar.sources.store import TableStore


# Keys of so many changed rows are sent to every executor (some 100 MB); with more, stored rows are shuffled.
MOST_CHANGES = 1_000_000


def _has_key(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _key_text(keys: Sequence[str]) -> Column:
    return F.concat_ws("-", *[F.col(k).cast("string") for k in keys])


def _digest(columns: Sequence[str]) -> Column:
    """MD5 of a row's values, as 16 bytes."""
    return F.unhex(F.md5(F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in columns]))))


def keyed_rows(source: DataFrame, keys: Sequence[str], what: str = "source") -> DataFrame:
    """Source rows with a non-NULL key, after a pass over the keys that fails when one occurs twice.

    Equal keys have equal hashes, so the keys themselves are only grouped if a hash occurs twice."""
    rows = source.where(_has_key(keys))
    hashes = rows.groupBy(F.xxhash64(*keys)).count()
    if hashes.agg(F.max("count")).first()[0] in (None, 1):
        return rows
    repeated = rows.groupBy(*keys).count().where(F.col("count") > 1).agg(F.min(_key_text(keys))).first()[0]
    if repeated is not None:
        raise ValueError(f"{what} holds two rows with key {repeated}")
    return rows


def unique_by_key(source: DataFrame, key: str | Sequence[str], what: str = "source") -> DataFrame:
    """Source rows with a non-NULL key; a key held by two rows fails the job."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in source.columns if c not in keys]
    grouped = (
        source.where(_has_key(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*[F.col(f"`{c}`") for c in payload])).alias("_row"))
    )
    row = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit(f"{what} holds two rows with key "), _key_text(keys))),
    ).otherwise(F.col("_row"))
    return grouped.select(*keys, row.alias("_row")).select(
        *keys, *[F.col(f"_row.`{c}`").alias(c) for c in payload]
    ).select(*source.columns)


def merge_by_key(target: DataFrame | None, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """The target after the upsert; a missing target is created from the source."""
    keys = [key] if isinstance(key, str) else list(key)
    src = unique_by_key(source, keys)
    if target is None:
        return src
    src = src.select(*target.columns)
    kept = target.join(src.select(*keys), keys, "left_anti")
    return kept.unionByName(src)


def upsert_table(
    store: TableStore, table: str, source: DataFrame, key: str | Sequence[str], part: Column | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Merge ``source`` into the stored ``table`` by key and return the table.

    ``part`` names the part of a row from its columns; without it the table is one part.  The source
    is read twice, so store one that is costly to compute; ``rebalance`` is for creating the
    table (see ``write_parts``).  A missing table is created from the source, and a source that changes nothing writes no new
    version.  The previous version stays readable until the new one is committed."""
    keys = [key] if isinstance(key, str) else list(key)
    part = F.lit("all") if part is None else part
    source = keyed_rows(source, keys)
    target = store.read_or_none(table)
    if target is None:
        return store.write_parts(table, source, part, rebalance=rebalance)
    columns = [F.col(f"`{c}`") for c in target.columns]
    old = pack_ids(target.select(*keys, part.alias("old_part"), _digest(target.columns).alias("old_row")))
    new = pack_ids(source.select(*columns, part.alias("new_part")))
    found = unpack_ids(new.join(old, keys, "left"))
    changed = found.where(~_digest(target.columns).eqNullSafe(F.col("old_row")))
    changes = store.write(f"{table}_changes", changed.select(*columns, "new_part", "old_part"))
    # As many names as the table has parts.
    touched = {name for r in changes.select("new_part", "old_part").distinct().collect() for name in r if name is not None}
    if not touched:
        return target
    stored, rows = store.read(table, touched), changes.select(*columns)
    if changes.count() <= MOST_CHANGES:  # unique keys, as the source has
        merged = stored.join(F.broadcast(rows.select(*keys)), keys, "left_anti").unionByName(rows)
    else:
        merged = unpack_ids(merge_by_key(pack_ids(stored, but=keys), pack_ids(rows, but=keys), keys))
    return store.write_parts(table, merged.select(*columns), part, replace=touched, rebalance=False)
