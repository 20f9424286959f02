"""Set apart the few rows that occur again, so that only these are shuffled to be compared.

Equal rows have equal hashes.  A first pass therefore counts hashes of eight bytes.  Rows whose
hash occurs once are unique; the others may be repeated and still have to be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.sources.store import TableStore

# So many hashes are sent to every executor (some 50 MB); with more, all rows are compared.
MOST_HASHES = 1_000_000


def split_repeated(store: TableStore, name: str, rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their values in ``columns``, and all rows that may not be.

    ``rows`` is read three times.  The repeated hashes are stored as ``repeated_<name>``; they also hold for
    rows that were since changed in other columns or left out (see ``split_by_hashes``)."""
    hashed = rows.withColumn("row_hash", F.xxhash64(*columns))
    counts = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("row_count"))
    repeated = store.write(f"repeated_{name}", counts.where(F.col("row_count") > 1).select("row_hash"))
    return split_by_hashes(repeated, rows, columns)


def split_by_hashes(repeated: DataFrame, rows: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their values in ``columns``, and all rows that may not be, by stored hashes."""
    hashed = rows.withColumn("row_hash", F.xxhash64(*columns))
    if repeated.count() > MOST_HASHES:
        return rows.limit(0), rows
    hashes = F.broadcast(repeated)
    return tuple(hashed.join(hashes, "row_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))


def distinct_rows(store: TableStore, name: str, rows: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows (NULL equals NULL).

    Equal rows have equal keys, so with a ``key`` only its hashes are counted; these can serve again
    wherever rows with one key must be found."""
    alone, others = split_repeated(store, name, rows, key or rows.columns)
    return alone.unionByName(others.distinct())
