"""Key expressions: composite business keys, surrogate keys and sort helpers."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text form of a version start time inside a surrogate key.
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def composite_key(*parts: Column) -> Column:
    """Parts joined by '-', integers in decimal; NULL when any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)


def surrogate_key(natural_key: Column, valid_from: Column) -> Column:
    """Lower-case hex MD5 of '<key>-<valid_from as yyyy-MM-dd HH:mm:ss.SSSSSS>'."""
    return F.md5(
        F.concat(natural_key, F.lit("-"), F.date_format(valid_from, VERSION_TIME_FORMAT))
    )


def descending_text(c: Column) -> Column:
    """A text whose ascending order is the descending order of ``c``, NULL greatest.

    Used inside ``max(struct(...))`` rankings that need one text field in ascending order:
    the UTF-8 bytes are written in hex with each digit complemented, and a 'Z' terminator
    makes a proper prefix sort after its extensions.  NULL maps to 'ZZ', above every
    encoded value, so a NULL input ranks lowest in ``c``'s own order.
    """
    flipped = F.translate(F.hex(F.encode(c, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.when(c.isNull(), F.lit("ZZ")).otherwise(F.concat(flipped, F.lit("Z")))


def packed_text(c: Column) -> Column:
    """The text as bytes, where 32 leading lower-case hex digits take 16 bytes; other text stays whole."""
    digits, head = F.substring(c, 1, 32), F.unhex(F.substring(c, 1, 32))
    is_hex = (F.length(head) == 16) & (F.lower(F.hex(head)) == digits)
    short = F.concat(F.lit(b"\x01"), head, F.substr(c, F.lit(33)).cast("binary"))
    return F.when(is_hex, short).otherwise(F.concat(F.lit(b"\x00"), c.cast("binary")))


def unpacked_text(c: Column) -> Column:
    """The text that ``packed_text`` was given."""
    short = F.concat(F.lower(F.hex(F.substring(c, 2, 16))), F.substr(c, F.lit(18)).cast("string"))
    return F.when(F.substring(c, 1, 1) == F.lit(b"\x01"), short).otherwise(F.substr(c, F.lit(2)).cast("string"))


_ID_ENDINGS = ("_id", "_key", "_pk", "_fk")


def _change_ids(df: DataFrame, data_type: str, change: Callable[[Column], Column], but: Collection[str] = ()) -> DataFrame:
    ids = {n for n, t in df.dtypes if t == data_type and n.endswith(_ID_ENDINGS) and n not in but}
    return df.select(*[change(F.col(f"`{n}`")).alias(n) if n in ids else F.col(f"`{n}`") for n in df.columns])


def pack_ids(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Rows with their text ids and keys packed, except the columns in ``but``.  Equal ids stay equal, so
    packed rows can be joined; a shuffle of them moves about half as much."""
    return _change_ids(df, "string", packed_text, but)


def unpack_ids(df: DataFrame) -> DataFrame:
    """Rows as they were before ``pack_ids``."""
    return _change_ids(df, "binary", unpacked_text)
