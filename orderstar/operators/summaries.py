"""Frequent values in one pass, and how often labels occur together."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, support: float, tracked: int = 10_000) -> DataFrame:
    """Values of ``column`` holding about ``support`` of all rows or more (NULLs count as rows).

    Returns item, approx_count and approx_share.  A frequent-items sketch of ``tracked`` values
    counts with an error of at most 5/``tracked`` of all rows.  Every value with a share of at
    least ``support`` is returned, and none whose true share is below it by twice that error."""
    if not 0 < support < 1:
        raise ValueError("support must lie in (0, 1)")
    error = 5 / tracked
    if error >= support / 2:
        raise ValueError(f"{tracked} tracked values are too few for a support of {support}")
    # No more than this many values can reach the threshold; one more for NULL.
    most = ceil(1 / (support - 2 * error)) + 1
    sketch = df.agg(
        F.expr(f"approx_top_k(cast(`{column}` as string), {most}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    found = sketch.select("n", F.inline("top")).where(F.col("item").isNotNull())
    return found.where(F.col("count") >= (support - error) * F.col("n")).select(
        "item", F.col("count").alias("approx_count"), (F.col("count") / F.col("n")).alias("approx_share")
    )


def cooccurrence(df: DataFrame, group: str, label: str) -> DataFrame:
    """For each unordered pair of different labels (label_a < label_b), the number of groups
    holding both, with the number of groups that hold any label (``groups``).

    Repeated labels of a group are removed first, and pairs are counted within each task before
    they are shuffled, so the shuffle holds at most one row per pair and task."""
    sets = df.where(F.col(label).isNotNull()).groupBy(group).agg(F.sort_array(F.collect_set(label)).alias("labels"))
    first = sets.select("labels", F.posexplode("labels").alias("position", "label_a"))
    rest = F.expr("slice(labels, position + 2, size(labels))")
    pairs = first.select("label_a", F.explode(rest).alias("label_b"))
    counted = pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("orders"))
    return counted.withColumn("groups", sets.agg(F.count(F.lit(1))).scalar())
