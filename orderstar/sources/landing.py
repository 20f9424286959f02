"""Ingestion: raw exports to processed tables, and processed tables to landing tables.

``load_exports`` routes each export file to its entity's rules, lands the raw rows with
their source file name, writes the cleaned processed table and reports row counts.
``land_tables`` publishes processed tables as catalog tables ``lnd_<entity>``: each table
points at a committed version folder and is repointed only after the new version is
written, so a failed load leaves the previous landing table readable and unchanged.
Staging views with the fixed column lists sit on top of the landing tables; they are catalog
views, so every session sees them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.entities import ENTITIES
from orderstar.operators.clean import clean
from orderstar.sources.exports import read_export, route
from orderstar.sources.store import TableStore

# Exports of different entities are loaded side by side.
SIDE_BY_SIDE = 4


def load_exports(spark: SparkSession, export_paths: list[str], store: TableStore) -> DataFrame:
    """Land, clean and store each export; one row per entity with rows read and kept.

    Every path is routed before anything is written, so an unknown entity fails the run
    without a partial load."""
    of_entity: dict[str, list[str]] = {}
    for path in export_paths:
        of_entity.setdefault(route(path).name, []).append(path)

    def load(name: str) -> list[DataFrame]:
        # A table has one writer: several exports of one entity are loaded in turn.
        return [_load_export(spark, path, name, store) for path in of_entity[name]]

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        counts = [c for loaded in pool.map(load, of_entity) for c in loaded]
    return reduce(DataFrame.unionByName, counts)


def _load_export(spark: SparkSession, path: str, name: str, store: TableStore) -> DataFrame:
    """Land, clean and store one export; its row counts, which Parquet keeps in its footers."""
    raw = read_export(spark, path, ENTITIES[name], file_column="source_file")
    landed = store.write(f"raw_{name}", raw)
    processed = store.write(f"processed_{name}", clean(landed.drop("source_file"), ENTITIES[name]))
    both = landed.select(F.lit(1).alias("r"), F.lit(0).alias("p")).unionByName(
        processed.select(F.lit(0).alias("r"), F.lit(1).alias("p"))
    )
    counts = both.agg(F.coalesce(F.sum("r"), F.lit(0)).alias("raw_rows"), F.coalesce(F.sum("p"), F.lit(0)).alias("processed_rows"))
    return counts.select(F.lit(name).alias("entity"), "raw_rows", "processed_rows")


def _point_table(spark: SparkSession, table: str, location: str) -> None:
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")


def land_tables(spark: SparkSession, store: TableStore, prefix: str = "lnd_") -> DataFrame:
    """Point ``lnd_<entity>`` at the current processed table of each entity and expose
    ``stg_<entity>`` views; one row per landing table with its row count."""
    parts = []
    for name, entity in ENTITIES.items():
        location = store.current_path(f"processed_{name}")
        if location is None:
            raise FileNotFoundError(f"processed table for {name} is missing")
        table = f"{prefix}{name}".lower()
        _point_table(spark, table, location)
        cols = ", ".join(entity.column_names)
        spark.sql(f"CREATE OR REPLACE VIEW stg_{name} AS SELECT {cols} FROM {table}")
        parts.append(
            spark.table(table).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
