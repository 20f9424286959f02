"""Money arithmetic.

Amounts are stored as doubles, as exported, but summed as decimal(18,2) so that totals are
exact to the cent and do not depend on row order or partitioning.  Totals are returned as
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column) -> Column:
    """A money amount as an exact decimal, NULL counted as 0."""
    return F.coalesce(c, F.lit(0.0)).cast(MONEY)


def money_sum(c: Column) -> Column:
    """Exact sum to the cent (decimal); cast to double where the result leaves a measure."""
    return F.sum(money(c))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
