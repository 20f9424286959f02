"""Intermediate tables and bucketed comparisons shared by the operations of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.workspace import new_run_folder

# Text is split into words at the six ASCII white-space characters, as bytes.split() does.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Cuts the lineage, so lost executors cost no earlier step, and gives later joins a plain
    scan on that side, which adaptive execution can split at frequent keys."""
    spark = df.sparkSession
    folder = new_run_folder(spark, step)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def in_slices(column: pa.Array, rows: int = 256) -> Iterator[list]:
    """The values of a column as Python lists of a few rows each, so that a batch of long texts
    is not held twice."""
    return (column.slice(i, rows).to_pylist() for i in range(0, len(column), rows))


def block_pairs(df: DataFrame, bucket: list[str], row_hash: Column, block_rows: int) -> DataFrame:
    """Spread buckets of any size over comparisons of at most about ``block_rows`` x
    ``block_rows`` rows.

    A bucket is dealt into blocks by ``row_hash``; each row goes to every pair of blocks that
    holds its own, so any two rows of a bucket meet in at least one pair.  Adds ``block`` (the
    row's own), ``low`` and ``high`` (the pair)."""
    crowded = stored(
        df.groupBy(*bucket).agg(F.count(F.lit(1)).alias("bucket_rows")).where(F.col("bucket_rows") > block_rows),
        "crowded-buckets",
    )
    blocks = F.coalesce(F.ceil(F.col("bucket_rows") / F.lit(block_rows)), F.lit(1)).cast("int")
    dealt = df.join(crowded, bucket, "left").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(row_hash, F.col("blocks")).cast("int")
    )
    other = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(
        *df.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )


def per_whole_groups(
    df: DataFrame,
    keys: list[str],
    work: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    rows_at_once: int = 65536,
    bytes_at_once: int = 64 << 20,
) -> DataFrame:
    """Apply ``work`` to runs of whole groups of ``df``.

    Rows are dealt out by ``keys`` and sorted, and ``work`` gets a table of complete groups
    with the start of each group in it, so thousands of small groups share one call."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def starts(table: pa.Table) -> np.ndarray:
            new = np.zeros(table.num_rows, dtype=bool)
            new[:1] = True
            for k in keys:
                col = table[k].to_numpy()
                new[1:] |= col[1:] != col[:-1]
            return np.flatnonzero(new)

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows < rows_at_once and sum(b.nbytes for b in held) < bytes_at_once:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            first = starts(table)
            if len(first) > 1:  # the last group may go on in the next batch
                yield from work(table.slice(0, first[-1]), first[:-1]).to_batches()
                table = table.slice(first[-1])
            held, rows = table.to_batches(), table.num_rows
        if rows:
            table = pa.Table.from_batches(held).combine_chunks()
            yield from work(table, starts(table)).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def pairs_in_groups(starts: np.ndarray, rows: int, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (a < b) of rows in the same group, in bounded portions."""
    sizes = np.diff(np.append(starts, rows))
    later = np.repeat(starts + sizes, sizes) - np.arange(rows) - 1  # rows after this one in its group
    first = np.flatnonzero(later)
    portion = (np.cumsum(later[first]) - 1) // at_once
    for a in np.split(first, np.flatnonzero(np.diff(portion)) + 1):
        n = later[a]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(a, n), np.repeat(a, n) + 1 + step


def pairs_to_compare(table: pa.Table, starts: np.ndarray, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of a table dealt by ``block_pairs``, each pair of a bucket in one place only:
    inside a block, or between the two blocks that meet here."""
    block = table["block"].to_numpy()
    across = table["low"].to_numpy() != table["high"].to_numpy()
    for a, b in pairs_in_groups(starts, len(block), at_once):
        met = ~across[a] | (block[a] != block[b])
        yield a[met], b[met]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that the links (a, b) lead to."""
    root = np.arange(n)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, root[root]):
            root = root[root]
