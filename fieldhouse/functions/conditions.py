"""Conditional columns built from ordered (condition, value) pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(pairs, otherwise: Column | None = None) -> Column:
    """The value of the first pair whose condition holds, else ``otherwise``.

    ``pairs`` is a non-empty sequence of (condition Column, value); values
    that are not Columns become literals. Without ``otherwise`` the result
    is null when no condition holds.
    """
    expr = None
    for cond, value in pairs:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        raise ValueError("first_match needs at least one pair")
    return expr if otherwise is None else expr.otherwise(otherwise)
