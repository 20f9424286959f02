"""Text normalisation.

Spark's ``trim`` removes only ASCII spaces, while exports carry no-break and other Unicode
space separators.  ``trim_spaces`` strips every character of the Unicode category Zs at both
ends and keeps tabs and line breaks, which are not space separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode space separators (category Zs).
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def trim_spaces(c: Column) -> Column:
    """Strip Unicode space separators at both ends; NULL stays NULL, blank becomes ''."""
    return F.regexp_replace(c, _EDGE_SPACES, "")


def lower_text(c: Column) -> Column:
    """Trim, then apply the Unicode lower-case mapping."""
    return F.lower(trim_spaces(c))


def upper_text(c: Column) -> Column:
    """Trim, then apply the Unicode upper-case mapping."""
    return F.upper(trim_spaces(c))
