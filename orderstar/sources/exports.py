"""Export files: listing, routing to entity rules, and reading.

Exports arrive one file or folder per entity, named ``<entity>.<ext>`` (Parquet tables here
are named ``raw_<entity>.parquet``).  The router matches the base name up to the first dot,
case-sensitively, and refuses names without a rule set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.entities import ENTITIES, ENTITY_ALIASES, EXTRACT_TABLES, EXTRACT_TIME, RAW_TABLES, TIMESTAMP, Column, Entity
from orderstar.sources import fs
from orderstar.sources.csv import read_csv_export


class CsvExports(dict[str, str]):
    """The path of each table's CSV export, and the character between fields."""

    def __init__(self, paths: Mapping[str, str], delimiter: str = ","):
        super().__init__(paths)
        self.delimiter = delimiter


def csv_exports(spark: SparkSession, folder: str, delimiter: str = ",") -> CsvExports:
    """The tables of a folder of CSV exports, each a file or folder named ``<entity>.csv``, and
    ``<table>.csv`` for successive extracts.  An unknown name, a second export of one table or a
    missing table is an error."""
    paths: dict[str, str] = {}
    for name, *_ in fs.list_dir(spark, folder):
        if name.startswith((".", "_")):
            continue
        if not name.endswith(".csv"):
            raise ValueError(f"{name} is no CSV export")
        base = name.split(".", 1)[0]
        table = base if base in EXTRACT_TABLES.values() else RAW_TABLES[route(name).name]
        if table in paths:
            raise ValueError(f"{name} is a second export of {table}")
        paths[table] = f"{folder.rstrip('/')}/{name}"
    missing = sorted({*RAW_TABLES.values(), *EXTRACT_TABLES.values()} - paths.keys())
    if missing:
        raise FileNotFoundError(f"no exports of {', '.join(missing)} in {folder}")
    return CsvExports(paths, delimiter)


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def table_path(folder: str | Mapping[str, str], table: str) -> str:
    """Path of a table in a folder of exports, or in a map that names each table's path."""
    if isinstance(folder, Mapping):
        return folder[table]
    return f"{folder.rstrip('/')}/{table}.parquet"


def table_entity(table: str) -> Entity:
    """The columns of a table of exports; successive extracts also have their time."""
    for entity, name in RAW_TABLES.items():
        if name == table:
            return ENTITIES[entity]
    extract = ENTITIES[next(entity for entity, name in EXTRACT_TABLES.items() if name == table)]
    return replace(extract, columns=(Column(EXTRACT_TIME, TIMESTAMP), *extract.columns))


def read_table(spark: SparkSession, folder: str | Mapping[str, str], table: str) -> DataFrame:
    """A table of a folder of Parquet exports, or of its own path, CSV or Parquet."""
    delimiter = folder.delimiter if isinstance(folder, CsvExports) else ","
    return read_export(spark, table_path(folder, table), table_entity(table), delimiter=delimiter)


def read_raw(spark: SparkSession, folder: str | Mapping[str, str], entity: str) -> DataFrame:
    """The raw export of ``entity``."""
    return read_table(spark, folder, RAW_TABLES[entity])


def read_export(
    spark: SparkSession, path: str, entity: Entity, file_column: str | None = None, delimiter: str = ","
) -> DataFrame:
    """One export: CSV if its path ends in ``.csv``, else Parquet; with each row's file name in
    ``file_column`` if that is given."""
    if is_csv(path):
        return read_csv_export(spark, path, entity, delimiter, file_column)
    raw = spark.read.parquet(path)
    return raw.select("*", F.col("_metadata.file_name").alias(file_column)) if file_column else raw


def entity_name(file_name: str) -> str:
    """Entity name of an export file: base name before the first dot, ``raw_`` removed."""
    base = file_name.split("/")[-1].split(".", 1)[0]
    if base.startswith("raw_"):
        base = base[len("raw_"):]
    return ENTITY_ALIASES.get(base, base)


def route(file_name: str) -> Entity:
    """The rule set for an export file; an unknown entity name is an error."""
    name = entity_name(file_name)
    if name not in ENTITIES:
        raise ValueError(f"no cleaning rules for entity '{name}' (file {file_name})")
    return ENTITIES[name]


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The data files directly inside ``folder``: file_name, entity, size_bytes.

    Uses the binary-file source with only path and length selected, so no content is read.
    Hidden files (leading '.' or '_') are skipped by Spark's file listing; files in
    subfolders are dropped by comparing each file's parent with the folder itself.
    """
    base = fs.qualify(spark, folder).rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )
    name = F.substring_index(F.col("path"), "/", -1)
    parent = F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)")
    return (
        files.where(parent == F.lit(base))
        .where(~name.startswith(".") & ~name.startswith("_"))
        .select(
            name.alias("file_name"),
            F.substring_index(name, ".", 1).alias("entity"),
            F.col("length").cast("bigint").alias("size_bytes"),
        )
    )
