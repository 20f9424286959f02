"""Column expressions shared by the cleaning rules, keys and measures."""

from orderstar.functions.keys import composite_key, descending_text, surrogate_key
from orderstar.functions.money import money, money_sum, ratio
from orderstar.functions.text import lower_text, trim_spaces, upper_text
from orderstar.functions.casts import strict_cast

__all__ = [
    "composite_key",
    "descending_text",
    "surrogate_key",
    "money",
    "money_sum",
    "ratio",
    "lower_text",
    "trim_spaces",
    "upper_text",
    "strict_cast",
]
