"""CSV exports with a fixed schema, bound by header name.

Spark's CSV reader binds columns by position and takes the header of the first file for
all files, so files whose columns come in another order would be misread.  The reader
therefore groups the files by their header line (one small read per file on the driver,
like a file listing), reads each group with its own header, selects the columns by name,
converts them strictly and unions the groups.

Quoted fields may hold line breaks (LF or CR LF, kept as they are), doubled quotes and
leading or trailing spaces.  Records end in LF or CR LF, as the header line does.  An empty
unquoted field is NULL; a quoted empty field ("") is empty text.  A record with the wrong
number of fields or a value that does not convert fails the read; so does a number or time of
spaces or quoted empty text.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.entities import Entity
from orderstar.operators.clean import resolve_column
from orderstar.functions.casts import strict_cast
from orderstar.sources import fs

# A NUL character never occurs in an export, so no field reads as NULL by its text; only
# empty unquoted fields do.
_NO_NULL_TEXT = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": _NO_NULL_TEXT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """Non-empty, non-hidden files under ``path``."""
    return [
        p for p, size, _ in fs.files_under(spark, path)
        if size > 0 and not p.rsplit("/", 1)[-1].startswith((".", "_"))
    ]


def read_csv_export(
    spark: SparkSession, path: str, entity: Entity, delimiter: str = ",", file_column: str | None = None
) -> DataFrame:
    """All CSV files under ``path`` as ``entity``'s typed columns (not cleaned further), and each
    row's file name in ``file_column`` if that is given."""
    groups: dict[str, list[str]] = defaultdict(list)
    for f in csv_files(spark, path):
        groups[fs.first_line(spark, f).lstrip("\ufeff")].append(f)
    if not groups:
        raise FileNotFoundError(f"no CSV files under {path}")
    parts = []
    for header, files in groups.items():
        # With the record end named, line breaks inside quotes stay as they are.
        record_end = "\r\n" if header.endswith("\r\n") else "\n"
        raw = spark.read.options(**CSV_OPTIONS, sep=delimiter, lineSep=record_end).csv(files)
        fields = {f.name: f.dataType for f in raw.schema.fields}
        cols = []
        for c in entity.columns:
            src = resolve_column(raw, c.name, c.aliases)
            cols.append(strict_cast(raw[f"`{src}`"], fields[src], c.spark_type, c.name, blank_is_null=False).alias(c.name))
        if file_column:
            cols.append(F.col("_metadata.file_name").alias(file_column))
        parts.append(raw.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
