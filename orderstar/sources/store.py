"""Versioned table storage on plain Parquet.

Plain Parquet folders have no transactions, and overwriting a folder from a plan that reads
it destroys the data.  Each write therefore goes to a new version folder
``<root>/<table>/v<NNNNNNNNN>``; Spark's job commit writes ``_SUCCESS`` last, and readers
take the newest version that has it.  A write that fails part-way leaves a folder without
the marker, which readers skip, so the previous version stays readable and unchanged.  The
convention assumes one writer per table.  Older versions are kept for the operator's own
retention policy; this module never deletes them.  Files are compressed with zstd, which halves
the hexadecimal ids and keys that fill most tables.

Large tables that change in few places are kept in *parts*, for example one per month.  A
version of such a table holds only the parts that changed; its ``_SUCCESS`` marker lists the
folders of all parts, those of earlier versions included.  A table can also begin with parts of
another one, whose rows are then not written twice.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstar.functions.keys import pack_ids, unpack_ids
from orderstar.sources import fs

_VERSION = re.compile(r"^v(\d{9})$")
_PART = "stored_part"
_COMPRESSION = "zstd"


def month_part(date: str, missing: str) -> Column:
    """The month of a date column as the name of a part; ``missing`` where it is NULL."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(missing))


class TableStore:
    """Tables under one root folder, each a sequence of committed Parquet versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> list[tuple[int, bool]]:
        out = []
        for name, is_dir, _, _ in fs.list_dir(self.spark, self.path(table)):
            m = _VERSION.match(name)
            if is_dir and m:
                committed = fs.exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS")
                out.append((int(m.group(1)), committed))
        return sorted(out)

    def current_path(self, table: str) -> str | None:
        committed = [v for v, ok in self._versions(table) if ok]
        if not committed:
            return None
        return f"{self.path(table)}/v{committed[-1]:09d}"

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """The newest version of a table, or only the named parts of it."""
        df = self.read_or_none(table, parts)
        if df is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        return df

    def read_or_none(self, table: str, parts: Collection[str] | None = None) -> DataFrame | None:
        path = self.current_path(table)
        if path is None:
            return None
        listed = self._listed(path)
        if listed is None:
            if parts is not None:
                raise ValueError(f"table {table} is not kept in parts")
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(listed["schema"])
        folders = [f"{self.root}/{f}" for f in self._folders(table, listed, parts)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def publish(self, table: str, view: str, columns: Collection[str] | None = None) -> None:
        """Let the catalog view ``view`` show the newest version of ``table`` to every session.

        Readers keep the view they opened and see the new one from their next query on."""
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has no committed version under {self.root}")
        listed = self._listed(path)
        folders = [path.removeprefix(f"{self.root}/")] if listed is None else self._folders(table, listed)
        if folders:
            if listed is not None and not columns:  # files of another table can have more columns
                columns = StructType.fromJson(listed["schema"]).names
            names = ", ".join(f"`{c}`" for c in columns) if columns else "*"
            common = folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
            query = f"SELECT {names} FROM parquet.`{self.root}/{common}`"
        else:
            fields = [f for f in StructType.fromJson(listed["schema"]).fields if not columns or f.name in columns]
            query = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in fields)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _listed(self, version: str) -> dict | None:
        """Schema and part folders of a version; None for a table that has no parts."""
        text = fs.read_text(self.spark, f"{version}/_SUCCESS")
        return json.loads(text) if text else None

    def _folders(self, table: str, listed: dict, parts: Collection[str] | None = None) -> list[str]:
        """Folders of a version's parts, below the root.  Those of another table are listed as ``../<table>/...``."""
        held = [f for part, folders in listed["parts"].items() if parts is None or part in parts for f in folders]
        return [f.removeprefix("../") if f.startswith("../") else f"{table}/{f}" for f in held]

    def _next(self, table: str) -> str:
        versions = self._versions(table)
        return f"v{(versions[-1][0] + 1) if versions else 1:09d}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and return the committed table."""
        target = f"{self.path(table)}/{self._next(table)}"
        df.write.mode("errorifexists").parquet(target, compression=_COMPRESSION)
        return self.spark.read.parquet(target)

    def write_parts(self, table: str, df: DataFrame, part: Column, replace: Collection[str] | None = (), rebalance: bool = True) -> DataFrame:
        """Add the rows of ``df`` to the parts that ``part`` names, and return the committed table.

        Parts in ``replace`` (None: all parts) lose their earlier rows; all other files stay as they are.
        Names of parts are short texts of letters, digits and hyphens, never NULL.

        Rebalancing gives a small part one file and splits a large one over tasks, but shuffles all
        rows.  It isn't needed for rows of one or two parts, or read from a table stored in the same parts.
        Without it each task writes a file for each of its parts."""
        current = self.current_path(table)
        listed = self._listed(current) if current else {"parts": {}}
        if listed is None:
            raise ValueError(f"table {table} is not kept in parts")
        version = self._next(table)
        rows = df.withColumn(_PART, part)
        if rebalance:
            rows = unpack_ids(pack_ids(rows).hint("rebalance", F.col(_PART)))
        rows.write.mode("errorifexists").partitionBy(_PART).parquet(f"{self.path(table)}/{version}/rows", compression=_COMPRESSION)
        folders = {} if replace is None else {p: held for p, held in listed["parts"].items() if p not in replace}
        for name, is_dir, _, _ in fs.list_dir(self.spark, f"{self.path(table)}/{version}/rows"):
            if is_dir and name.startswith(f"{_PART}="):
                folders.setdefault(name.partition("=")[2], []).append(f"{version}/rows/{name}")
        return self._commit(table, version, df.schema, folders)

    def share_parts(self, table: str, source: str, columns: Collection[str], but: Collection[str] = ()) -> DataFrame:
        """Let ``table`` be these columns of the parts that ``source`` has now, except those in ``but``.

        No rows are written.  Later versions of either table don't change the other."""
        listed = self._listed(self.current_path(source))
        schema = StructType([StructType.fromJson(listed["schema"])[c] for c in columns])
        folders = {p: [f"../{f}" for f in self._folders(source, listed, [p])] for p in listed["parts"] if p not in but}
        return self._commit(table, self._next(table), schema, folders)

    def _commit(self, table: str, version: str, schema: StructType, folders: dict[str, list[str]]) -> DataFrame:
        commit = {"schema": schema.jsonValue(), "parts": folders}
        fs.write_text(self.spark, f"{self.path(table)}/{version}/_SUCCESS", json.dumps(commit))
        return self.read(table)
