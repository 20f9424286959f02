"""The warehouse: exports to processed tables, histories, dimensions, facts and checks.

A warehouse lives under one root and is loaded again whenever new exports arrive.  A load is
named by its exports and its run time.  It consists of named steps, each with the steps it
needs; a step writes new committed versions of its tables (see ``TableStore``) and then a
marker for this load.  So

* a restarted load goes on where it stopped, and a repeated one changes nothing;
* a later load extends the histories, updates the dimensions and merges into the facts that
  earlier loads stored;
* reading one table runs only the steps that this table needs.

Snapshots also leave a marker per run time, which names what was applied.  The same snapshot is
not applied twice; another one of the same run time, or one older than the latest change, is
refused.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.entities import ENTITIES, EXTRACT_TABLES, EXTRACT_TIME, RAW_TABLES
from orderstar.operators.clean import typed
from orderstar.operators.history import extract_times, latest_change, record_extract
from orderstar.operators.merge import keyed_rows, upsert_table
from orderstar.operators.ranking import conflicting_rows, without_conflicts
from orderstar.operators.repeats import distinct_rows, split_by_hashes
from orderstar.plans import calendar, dimensions, facts
from orderstar.sources import fs
from orderstar.sources.exports import is_csv, read_raw, read_table, table_path
from orderstar.sources.store import TableStore, month_part
from orderstar.workspace import input_fingerprint

# The customer export is a single current snapshot; the first one counts as taken at this time.
CUSTOMER_SNAPSHOT_TIME = dt.datetime(2019, 11, 1)

STORED_TABLES = [
    "dim_customers", "dim_products", "dim_sellers", "dim_category_translation", "dim_dates",
    "fact_order_items", "fact_order_payments", "fact_order_reviews", "fact_rejects",
]

# Keys that may have only one row in an export (orders and reviews have rules of their own).
CONFLICT_KEYS = {
    "customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
}

# Candidate rows of a fact are stored by month, as the fact is, and those kept out of it here.
REJECTED = "rejected"

# Steps without needs run side by side at the start of a build.
SIDE_BY_SIDE = 4


class BuildStepError(RuntimeError):
    """A build step failed; the message names the step."""


@dataclass
class WarehouseConfig:
    # None: CUSTOMER_SNAPSHOT_TIME for the first load, then the time when the export was last modified (UTC).
    customer_snapshot_time: dt.datetime | None = None
    calendar_start: dt.date = calendar.CALENDAR_START
    calendar_end: dt.date = calendar.CALENDAR_END
    # Of different rows for one key, load the greatest and set the others aside, instead of stopping.
    tolerate_conflicts: bool = False


@dataclass(frozen=True)
class Step:
    needs: tuple[str, ...]
    run: Callable[[], None]


@dataclass
class Warehouse:
    """The star schema stored under ``root``, and one load of it from ``exports``: a folder,
    or the path of each table."""

    spark: SparkSession
    exports: str | Mapping[str, str]
    root: str
    config: WarehouseConfig = field(default_factory=WarehouseConfig)

    def __post_init__(self):
        self.store = TableStore(self.spark, self.root)
        paths = [table_path(self.exports, t) for t in (*RAW_TABLES.values(), *EXTRACT_TABLES.values())]
        self.load_id = input_fingerprint(self.spark, paths, self.config)
        self.timings: dict[str, float] = {}
        self._tables: dict[str, DataFrame] = {}
        self._finished: set[str] = set()
        self._steps = self.steps()

    # -- tables --------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A stored table as of this load, after running the steps it needs."""
        step = name.replace("processed_", "clean_").replace("history_", "snapshot_").replace("candidates_", "fact_")
        self.ensure(step)
        if name not in self._tables:
            self._tables[name] = self.store.read(name)
        return self._tables[name]

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        self._tables[name] = self.store.write(name, df)
        return self._tables[name]

    def processed(self, entity: str) -> DataFrame:
        return self.table(f"processed_{entity}")

    def history(self, entity: str) -> DataFrame:
        return self.table(f"history_{entity}")

    # -- steps ---------------------------------------------------------------------
    def steps(self) -> dict[str, Step]:
        """All steps of a load in build order."""
        out = {f"clean_{e}": Step((), lambda e=e: self._clean(e)) for e in ENTITIES}
        out["dim_dates"] = Step((), self._dates)
        out["snapshot_customers"] = Step(("clean_customers",), self._snapshot_customers)
        for entity in ("products", "sellers"):
            out[f"snapshot_{entity}"] = Step((), lambda e=entity: self._snapshot_extracts(e))
        for entity in dimensions.DIMENSION_ENTITIES:
            out[f"dim_{entity}"] = Step((f"snapshot_{entity}",), lambda e=entity: self._dimension(e))
        out["dim_category_translation"] = Step(("clean_product_category_name_translation",), self._translation)
        out["order_header"] = Step(("clean_orders", "dim_customers"), self._order_header)
        shared = ("order_header", "dim_customers", "dim_dates")
        for fact in facts.FACT_KEYS:
            own = ("dim_products", "dim_sellers") if fact == "order_items" else ()
            out[f"fact_{fact}"] = Step((f"clean_{fact}", *shared, *own), lambda f=fact: self._fact(f))
        out["fact_rejects"] = Step(tuple(f"fact_{f}" for f in facts.FACT_KEYS), self._rejects)
        out["quality_report"] = Step(tuple(f"clean_{e}" for e in ENTITIES), self._quality)
        return out

    def _marker(self, step: str) -> str:
        return f"{self.root}/_loads/{self.load_id}/{step}.done"

    def done(self, step: str) -> bool:
        if step not in self._finished and fs.exists(self.spark, self._marker(step)):
            self._finished.add(step)
        return step in self._finished

    def ensure(self, name: str) -> None:
        """Run a step of this load, and first those it needs, unless they are done."""
        if self.done(name):
            return
        step = self._steps[name]
        for need in step.needs:
            self.ensure(need)
        started = time.monotonic()
        try:
            step.run()
        except Exception as exc:
            raise BuildStepError(f"warehouse build step '{name}' failed: {exc}") from exc
        self.timings[name] = time.monotonic() - started
        fs.write_text(self.spark, self._marker(name), f"{dt.datetime.now().isoformat()}\n")
        self._finished.add(name)

    def build(self, until: str | None = None) -> DataFrame | None:
        """Run every step of this load not yet done (up to and including ``until``).

        Returns the row counts of the stored tables once the load is complete."""
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            list(pool.map(self.ensure, [n for n, s in self._steps.items() if not s.needs and n.startswith(("clean_", "dim_"))]))
        for name in self._steps:
            self.ensure(name)
            if name == until:
                return None
        return self.row_counts()

    def publish(self) -> list[str]:
        """Give this load's tables and the staging views ``stg_<entity>`` their catalog names, and
        return these.

        Only a complete load can be published.  Until each name is switched, readers see the
        load published before."""
        missing = [name for name in self._steps if not self.done(name)]
        if missing:
            raise RuntimeError(f"this load isn't complete; open steps: {', '.join(missing)}")
        for name in STORED_TABLES:
            self.store.publish(name, name)
        for name, entity in ENTITIES.items():
            self.store.publish(f"processed_{name}", f"stg_{name}", entity.column_names)
        return [*STORED_TABLES, *(f"stg_{name}" for name in ENTITIES)]

    def row_counts(self) -> DataFrame:
        parts = [
            self.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in STORED_TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- step bodies ---------------------------------------------------------------
    def _clean(self, entity: str) -> None:
        raw, rules = read_raw(self.spark, self.exports, entity), ENTITIES[entity]
        rows = typed(raw, rules)
        if is_csv(table_path(self.exports, RAW_TABLES[entity])):  # parse the text once
            rows = self.store.write(f"typed_{entity}", rows)
        rows = distinct_rows(self.store, f"keys_{entity}", rows, rules.key)
        if self.config.tolerate_conflicts and entity in CONFLICT_KEYS:
            rows = self._set_conflicts_aside(entity, rows, CONFLICT_KEYS[entity], self.load_id, self.repeated_keys(entity))
        self._write(f"processed_{entity}", rows)

    def repeated_keys(self, entity: str) -> DataFrame | None:
        """Hashes of the keys that several rows of the cleaned export may hold."""
        return self.store.read_or_none(f"repeated_keys_{entity}")

    def _set_conflicts_aside(self, entity: str, rows: DataFrame, key: Sequence[str], delivery: str, repeated: DataFrame) -> DataFrame:
        """One row per key; the others go to ``set_aside_<entity>``, under the name of the delivery."""
        alone, others = split_by_hashes(repeated, rows, key)
        others = self.store.write(f"cleaned_{entity}", others)
        kept = self.store.write(f"unique_{entity}", without_conflicts(others, key))
        aside = conflicting_rows(others, kept, key).select(
            F.lit(entity).alias("source"), F.concat_ws("-", *key).alias("source_key"), F.struct(*others.columns).alias("record")
        )
        self.store.write_parts(f"set_aside_{entity}", aside, F.lit(delivery), replace=[delivery])
        return alone.unionByName(kept)

    def _order_header(self) -> None:
        # Stored with the customer keys, so that the facts join one plain table and frequent orders can be split.
        self._tables["order_header"] = facts.stored_header(
            self.store, self.processed("orders"), self.table("dim_customers"), self.repeated_keys("orders")
        )

    def _apply(self, entity: str, extract: DataFrame, t: dt.datetime, repeated: DataFrame | None) -> None:
        rows, total = extract.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*extract.columns).cast("decimal(20,0)"))).first()
        content = f"rows {rows} {total}"
        marker = f"{self.root}/_snapshots/{entity}/{t:%Y%m%dT%H%M%S%f}.done"
        applied = fs.read_text(self.spark, marker)
        if applied is not None:
            if applied == content or not applied.startswith("rows "):  # older markers don't say what was applied
                return
            raise ValueError(f"other {entity} of {t} are already in the history; changed ones need a later time")
        name, ent = f"history_{entity}", dimensions.DIMENSION_ENTITIES[entity]
        history = self.store.read_or_none(name)
        last = None if history is None else latest_change(history)
        if last is not None and last > t:
            raise ValueError(f"the {entity} of {t} are older than the latest change in the history, {last}")
        if last != t:  # else the history was written, but the process stopped before the marker
            key, columns = dimensions.natural_key(ent), dimensions.check_columns(ent)
            self._tables[name] = record_extract(self.store, name, extract, key, columns, t, repeated=repeated)
        fs.write_text(self.spark, marker, content)

    def _snapshot_customers(self) -> None:
        export = table_path(self.exports, RAW_TABLES["customers"])
        t = self.config.customer_snapshot_time
        if t is None:
            first = self.store.read_or_none("history_customers") is None
            t = CUSTOMER_SNAPSHOT_TIME if first else fs.last_modified(self.spark, export)
        self._apply("customers", self.processed("customers"), t, self.repeated_keys("customers"))

    def _snapshot_extracts(self, entity: str) -> None:
        table = EXTRACT_TABLES[entity]
        extracts = read_table(self.spark, self.exports, table)
        if is_csv(table_path(self.exports, table)):  # parse the text once, not once per extract
            extracts = self._write(f"landed_{table}", extracts)
        for t in extract_times(extracts, EXTRACT_TIME):
            one = extracts.where(F.col(EXTRACT_TIME) == F.lit(t).cast("timestamp_ntz"))
            rules = dimensions.DIMENSION_ENTITIES[entity]
            rows = distinct_rows(self.store, f"extract_keys_{entity}", typed(one, rules), rules.key)
            repeated = self.store.read(f"repeated_extract_keys_{entity}")
            if self.config.tolerate_conflicts:
                rows = self._set_conflicts_aside(entity, rows, rules.key, f"{t:%Y%m%dT%H%M%S%f}", repeated)
            rows = self.store.write(f"cleaned_extract_{entity}", rows)  # read twice
            self._apply(entity, rows, t, repeated)

    def _dimension(self, entity: str) -> None:
        name = f"dim_{entity}"
        self._tables[name] = dimensions.update_dimension(self.store, name, self.history(entity), entity)

    def _translation(self) -> None:
        self._write(
            "dim_category_translation",
            dimensions.dim_category_translation(self.processed("product_category_name_translation")),
        )

    def _dates(self) -> None:
        self._write(
            "dim_dates", calendar.dim_dates(self.spark, self.config.calendar_start, self.config.calendar_end)
        )

    def candidates(self, fact: str) -> DataFrame:
        source, header = self.processed(fact), self.table("order_header")
        customers, dates = self.table("dim_customers"), self.table("dim_dates")
        if fact == "order_items":
            return facts.order_item_candidates(
                source, header, customers, self.table("dim_products"), self.table("dim_sellers"), dates
            )
        if fact == "order_payments":
            return facts.order_payment_candidates(source, header, customers, dates)
        joined = self.store.write("reviews_with_orders", facts.reviews_with_orders(source, header, customers))
        repeated = self.repeated_keys(fact)
        contested = joined if repeated is None else split_by_hashes(repeated, joined, ["review_id"])[1]
        winners = self.store.write("winning_reviews", facts.winning_reviews(contested, source.columns))
        return facts.order_review_candidates(joined, winners, dates)

    def _fact(self, fact: str) -> None:
        # The candidate rows are computed once and stored, so the fact merge and the
        # rejects table read them instead of repeating the joins.
        # A row's key in its source is its key in the fact.
        name, staged_name, key = f"fact_{fact}", f"candidates_{fact}", facts.FACT_KEYS[fact]
        month = month_part(facts.PURCHASE_DATE, "none")
        part = F.when(F.col("reason").isNull(), month).otherwise(REJECTED)
        staged = self.store.write_parts(staged_name, self.candidates(fact).drop("source_key"), part, replace=None, rebalance=False)
        self._tables[staged_name] = staged
        kept = facts.kept(staged, fact)
        if self.store.exists(name):
            self._tables[name] = upsert_table(self.store, name, kept, key, month)
        else:  # the first load's fact is made of the files just written
            keyed_rows(kept, [key])
            self._tables[name] = self.store.share_parts(name, staged_name, kept.columns, but=[REJECTED])

    def _rejects(self) -> None:
        parts = [facts.rejected(self.table(f"candidates_{f}").withColumn("source_key", F.col(key))) for f, key in facts.FACT_KEYS.items()]
        self._write("fact_rejects", parts[0].unionByName(parts[1]).unionByName(parts[2]))

    def _quality(self) -> None:
        from orderstar.plans import quality

        report = quality.quality_report(self.spark, self.exports, self.processed, self.repeated_keys)
        run_time = F.lit(dt.datetime.now()).cast("timestamp_ntz")
        self._write("quality_report", report.withColumn("run_time", run_time))
