"""Strict casts for cleaning.

Exports can arrive typed (Parquet) or as text (CSV).  A value that does not convert without
loss stops the job with an error naming the column; the check is an expression, so it runs
inside the scan's tasks instead of in an extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _fail(name: str, raw: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"cannot cast column {name} value '"), raw.cast("string"), F.lit("'"))
    )


def strict_cast(c: Column, source: T.DataType, target: str, name: str, blank_is_null: bool = True) -> Column:
    """Cast ``c`` of type ``source`` to ``target``; fail the job on a lossy conversion.

    Text numbers go through double so that '40.0' becomes 40.  Empty or blank text is NULL, or
    fails like any other text when ``blank_is_null`` is off.
    """
    if target == "string":
        return c if isinstance(source, T.StringType) else c.cast("string")
    if isinstance(source, T.StringType):
        text = F.trim(c)
        blank = (text == F.lit("")) if blank_is_null else F.lit(False)
        if target in ("int", "bigint"):
            d = text.try_cast("double")
            ok = d.isNotNull() & (d == F.floor(d))
            if target == "int":
                ok = ok & d.between(_INT_MIN, _INT_MAX)
            parsed = d.cast(target)
        elif target == "double":
            parsed = text.try_cast("double")
            ok = parsed.isNotNull()
        elif target == "timestamp_ntz":
            parsed = text.try_cast("timestamp_ntz")
            ok = parsed.isNotNull()
        else:
            raise ValueError(f"unsupported target type {target}")
        return (
            F.when(c.isNull() | blank, F.lit(None).cast(target))
            .when(~ok, _fail(name, c))
            .otherwise(parsed)
        )
    if target == "int":
        if isinstance(source, (T.IntegerType, T.ShortType, T.ByteType)):
            return c.cast("int")
        if isinstance(source, T.LongType):
            ok = c.between(_INT_MIN, _INT_MAX)
            return F.when(c.isNull() | ok, c.cast("int")).otherwise(_fail(name, c))
        if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
            d = c.cast("double")
            ok = (d == F.floor(d)) & d.between(_INT_MIN, _INT_MAX)
            return F.when(c.isNull() | ok, d.cast("int")).otherwise(_fail(name, c))
    if target == "double":
        if isinstance(source, (T.NumericType,)):
            return c.cast("double")
    if target == "timestamp_ntz":
        if isinstance(source, T.TimestampNTZType):
            return c
        if isinstance(source, (T.TimestampType, T.DateType)):
            return c.cast("timestamp_ntz")
    raise TypeError(f"column {name}: cannot convert {source.simpleString()} to {target}")
