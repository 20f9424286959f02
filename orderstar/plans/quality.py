"""Data-quality checks over the raw exports and the processed tables.

Each check returns its findings as a DataFrame; the quality report turns them into one
pass/fail row per check and subject.  Every check is an aggregate over one table or an anti
join between two, so each scans its inputs once, in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.entities import ENTITIES, EXTRACT_TABLES, EXTRACT_TIME, RAW_TABLES
from orderstar.functions.keys import composite_key, pack_ids, packed_text, unpack_ids
from orderstar.operators.clean import clean
from orderstar.operators.repeats import split_by_hashes
from orderstar.sources.exports import read_raw, read_table

# Links of the order model: (child entity, child column, parent entity, parent column).
RELATIONSHIPS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "product_category_name_translation", "product_category_name"),
]

MOST_PARENTS = 1_000_000  # sent to every executor (some 50 MB)

ALL_RAW_TABLES = [*RAW_TABLES.values(), *EXTRACT_TABLES.values()]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_tables(spark: SparkSession, raw_folder: str) -> Callable[[str], DataFrame]:
    return lambda entity: clean(read_raw(spark, raw_folder, entity), ENTITIES[entity])


def raw_tables(spark: SparkSession, raw_folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, raw_folder, t) for t in ALL_RAW_TABLES}


def check_unique_keys(processed: Callable[[str], DataFrame], repeated: Callable[[str], DataFrame | None] = lambda entity: None) -> DataFrame:
    """Key values held by more than one cleaned row, per entity (NULL key parts ignored).

    ``repeated`` gives the hashes of the keys that may be repeated, if they were counted before; the
    other keys are then not shuffled."""
    parts = []
    for name, entity in ENTITIES.items():
        df, hashes = processed(name), repeated(name)
        if hashes is not None:
            df = split_by_hashes(hashes, df, entity.key)[1]
        keys = [F.col(k) for k in entity.key]
        cond = None
        for k in keys:
            cond = k.isNotNull() if cond is None else cond & k.isNotNull()
        counts = pack_ids(df.where(cond).select(*entity.key)).groupBy(*entity.key).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            unpack_ids(counts.where(F.col("row_count") > 1)).select(
                F.lit(name).alias("entity"),
                composite_key(*[F.col(k) for k in entity.key]).alias("key_value"),
                F.col("row_count").cast("bigint"),
            )
        )
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every table, in one aggregate per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.inline(
                F.array(*[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("null_rows"))
                    for i, c in enumerate(cols)
                ])
            ),
            F.col("_total").cast("bigint").alias("total_rows"),
        )
        parts.append(stacked.select("table_name", "column_name", "null_rows", "total_rows"))
    return _union(parts)


def check_relationships(processed: Callable[[str], DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, per link (exact text match).

    Up to a million parents are sent to every executor, so that their child rows aren't shuffled."""
    parts = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        keys = processed(parent).select(packed_text(F.col(pcol)).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        if processed(parent).count() <= MOST_PARENTS:
            keys = F.broadcast(keys)
        orphans = (
            processed(child)
            .select(packed_text(F.col(ccol)).alias("_k"))
            .where(F.col("_k").isNotNull())
            .join(keys, "_k", "left_anti")
        )
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
                F.count_distinct("_k").cast("bigint").alias("orphan_keys"),
            ).select(
                F.lit(f"{child}.{ccol}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    return _union(parts)


def expected_schema(table: str) -> list[tuple[str, str, tuple[str, ...]]]:
    """(name, type, accepted other spellings) of the columns a raw table should have."""
    entity_name = next((e for e, t in RAW_TABLES.items() if t == table), None)
    extra: list[tuple[str, str, tuple[str, ...]]] = []
    if entity_name is None:
        entity_name = next(e for e, t in EXTRACT_TABLES.items() if t == table)
        extra = [(EXTRACT_TIME, "timestamp_ntz", ())]
    entity = ENTITIES[entity_name]
    return extra + [(c.name, c.spark_type, c.aliases) for c in entity.columns]


def _lossy(c, source: T.DataType, target: str):
    """True for a non-NULL value that does not convert to ``target`` without loss."""
    if source.simpleString() == target or (target == "string"):
        return F.lit(False)
    if isinstance(source, T.StringType):
        text = F.trim(c)
        if target == "int":
            d = text.try_cast("double")
            return c.isNotNull() & (text != "") & (d.isNull() | (d != F.floor(d)) | ~d.between(-(2**31), 2**31 - 1))
        return c.isNotNull() & (text != "") & text.try_cast(target).isNull()
    if target == "int" and isinstance(source, T.NumericType):
        d = c.cast("double")
        return c.isNotNull() & ((d != F.floor(d)) | ~d.between(-(2**31), 2**31 - 1))
    if target == "double" and isinstance(source, T.NumericType):
        return F.lit(False)
    if target == "timestamp_ntz" and isinstance(source, (T.TimestampType, T.DateType)):
        return F.lit(False)
    return c.isNotNull()


def check_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing and extra columns, and values that do not convert, per raw table."""
    parts = []
    for name, df in tables.items():
        present = {f.name: f.dataType for f in df.schema.fields}
        expected = expected_schema(name)
        accepted: set[str] = set()
        missing, checks = [], []
        for col, typ, aliases in expected:
            found = next((a for a in (col, *aliases) if a in present), None)
            accepted.update((col, *aliases))
            if found is None:
                missing.append(col)
            else:
                checks.append(F.count_if(_lossy(F.col(f"`{found}`"), present[found], typ)))
        extra = sorted(c for c in present if c not in accepted)
        total = None
        for c in checks:
            total = c if total is None else total + c
        total = F.lit(0) if total is None else total
        as_array = lambda xs: F.array(*[F.lit(x) for x in sorted(xs)]).cast("array<string>")
        parts.append(
            df.agg(total.cast("bigint").alias("uncastable_values")).select(
                F.lit(name).alias("table_name"),
                as_array(missing).alias("missing_columns"),
                as_array(extra).alias("extra_columns"),
                "uncastable_values",
            )
        )
    return _union(parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of every table.

    Each value is counted once per column before columns are summed up, so a table is read
    once and frequent values shrink before they are shuffled.  Ids are shuffled as bytes."""
    parts = []
    for name, df in tables.items():
        named = []
        for f in df.schema.fields:
            value = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.DoubleType):
                value = value + F.lit(0.0)  # -0.0 equals 0.0
            named.append(F.struct(F.lit(f.name).alias("column_name"), packed_text(value.cast("string")).alias("value")))
        cells = df.select(F.explode(F.array(*named)).alias("cell"))
        no_rows = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value binary, rows long")
        values = cells.select("cell.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(values.unionByName(no_rows).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts).groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table that repeat another row exactly (NULL equal to NULL)."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union(parts)


def quality_report(
    spark: SparkSession,
    raw_folder: str,
    processed: Callable[[str], DataFrame] | None = None,
    repeated: Callable[[str], DataFrame | None] = lambda entity: None,
) -> DataFrame:
    """One row per check and subject: check_name, subject, violations, passed."""
    processed = processed or cleaned_tables(spark, raw_folder)
    raws = raw_tables(spark, raw_folder)
    unique = (
        check_unique_keys(processed, repeated)
        .groupBy("entity")
        .agg(F.count(F.lit(1)).alias("v"))
    )
    # Every entity appears, with 0 when it has no repeated key.
    entities = spark.createDataFrame([(e,) for e in ENTITIES], "entity string")
    unique_rows = entities.join(unique, "entity", "left").select(
        F.lit("unique").alias("check_name"),
        F.col("entity").alias("subject"),
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations"),
    )
    null_parts = []
    for name, entity in ENTITIES.items():
        # One scan per entity counts the NULLs of all its key columns.
        counts = processed(name).agg(
            *[F.count_if(F.col(k).isNull()).cast("bigint").alias(f"_n{i}") for i, k in enumerate(entity.key)]
        )
        null_parts.append(
            counts.select(
                F.inline(F.array(*[
                    F.struct(
                        F.lit("not_null").alias("check_name"),
                        F.lit(f"{name}.{k}").alias("subject"),
                        F.col(f"_n{i}").alias("violations"),
                    )
                    for i, k in enumerate(entity.key)
                ]))
            )
        )
    rel = check_relationships(processed).select(
        F.lit("relationships").alias("check_name"),
        F.concat(F.col("child"), F.lit("->"), F.col("parent")).alias("subject"),
        F.col("orphan_rows").alias("violations"),
    )
    schema = check_schema(raws).select(
        F.lit("schema").alias("check_name"),
        F.col("table_name").alias("subject"),
        (F.size("missing_columns") + F.size("extra_columns") + F.col("uncastable_values")).cast("bigint").alias("violations"),
    )
    report = _union([unique_rows, *null_parts, rel, schema])
    return report.withColumn("passed", F.col("violations") == 0)
