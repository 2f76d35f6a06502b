"""Pick values from the first (or last) row of a group under a total order.

``min``/``max`` of a struct compare field by field, so one aggregate returns a
whole row: the ordering columns come first, each preceded by an is-NULL flag
so that NULLs sort last.  It is an ordinary aggregate with map-side partial
aggregation; no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_struct(order_cols: list[str], value_cols: list[str]) -> Column:
    fields = []
    for i, c in enumerate(order_cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"k{i}"))
    fields.extend(F.col(c).alias(f"v_{c}") for c in value_cols)
    return F.struct(*fields)


def first_row(order_cols: list[str], value_cols: list[str], alias: str) -> Column:
    """Aggregate: struct of ``value_cols`` (as ``v_<name>``) from the first row, NULLs last."""
    return F.min(ordered_struct(order_cols, value_cols)).alias(alias)


def last_row(order_cols: list[str], value_cols: list[str], alias: str) -> Column:
    """Aggregate: struct of ``value_cols`` from the last row in the same order."""
    return F.max(ordered_struct(order_cols, value_cols)).alias(alias)


def picked(alias: str, col: str) -> Column:
    return F.col(f"{alias}.v_{col}")
