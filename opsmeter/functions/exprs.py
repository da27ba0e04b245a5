"""Small expression helpers used in measure and dimension definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_rate(pricing: str = "pricing") -> Column:
    """Effective list price of a price row, falling back to the default price."""
    return F.coalesce(F.col(f"{pricing}.effective_list.default"),
                      F.col(f"{pricing}.default"))


def qualified_name(a: Column | str, b: Column | str) -> Column:
    """``a.b``; NULL when either part is NULL (unlike ``concat_ws``)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.concat(a, F.lit("."), b)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
