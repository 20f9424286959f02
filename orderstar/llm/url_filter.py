"""URL filters as they stood when a page was fetched.

A filter list is a log of dated changes: from a day on, an entry is blocked, allowed or
removed.  Each change is valid until the next one of the same entry, and a capture is
judged by the changes whose interval holds its fetch time.  Entries are hosts, which cover
their subdomains, or hosts with a path, which cover what lies below; the most specific
active entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.tables import stored

_URL = r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)(?::[0-9]*)?([^?#]*)"


def validity(changes: DataFrame) -> DataFrame:
    """(entry, action, valid_from, valid_to) from rows of entry, action and listed_at.

    ``action`` is block, allow or remove; of changes to an entry at one time, block goes
    before allow and allow before remove.  Rows with a null are left out."""
    order = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 0)
    last = changes.withColumn("order", order).dropna(subset=["entry", "listed_at", "order"])
    last = last.groupBy(F.lower(F.rtrim(F.col("entry"), F.lit("/"))).alias("entry"), "listed_at").agg(F.max_by("action", "order").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("entry").orderBy("listed_at"))
    return last.select("entry", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to")).where("action != 'remove'")


def covering_entries(url: Column) -> Column:
    """Every entry that would cover a URL: its host, parent domains, and the host with each
    leading part of the path.  An unreadable or null URL is covered by none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _URL, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, _URL, 2)), "/"), lambda s: s != "")
    below = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.concat_ws("/", host, F.slice(steps, 1, i)))
    entries = F.array_distinct(F.concat(domains, F.transform(below, lambda e: F.rtrim(e, F.lit("/")))))
    return F.when(host != "", entries).otherwise(F.array().cast("array<string>"))


def judge(captures: DataFrame, changes: DataFrame, capture_id: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """One row per capture: its id, url and fetched_at, ``blocked``, and the ``entry`` and
    ``listed_at`` that decided, or nulls.

    Case is ignored.  A capture without a fetch time meets no entry.  Repeated captures are
    each judged.  Frequent hosts are split over tasks, as both sides of the join are stored
    tables."""
    rows = stored(
        captures.select(
            F.monotonically_increasing_id().alias("capture"), F.col(capture_id).alias(capture_id),
            F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at"),
        ),
        "captures",
    )
    active = stored(validity(changes), "filter-intervals")
    covered = rows.select("capture", "fetched_at", F.explode(covering_entries(F.col("url"))).alias("entry"))
    met = covered.join(active, "entry").where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    # A longer entry is more specific; a path is longer than the host it belongs to.
    verdict = met.groupBy("capture").agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "action", "valid_from")).alias("verdict"))
    return rows.join(verdict, "capture", "left").select(
        capture_id, "url", "fetched_at", F.coalesce(F.col("verdict.action") == "block", F.lit(False)).alias("blocked"),
        F.col("verdict.entry").alias("entry"), F.col("verdict.valid_from").alias("listed_at"),
    )
