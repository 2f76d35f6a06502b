"""Per-group top-k by rank or dense rank, safe under skewed groups.

A window partitioned by the group key sends a whole group to one task; a
single paper view may hold a tenth of all answers.  Here the ranking is done
on the *distinct values* of the ordering column instead: rows are first
aggregated to (group, value, rows) with map-side combining, the rank of each
value is computed on that small table (at most one row per distinct value per
group), and the rows holding a kept value are selected by an equi-join on
(group, value), which spreads a hot group over all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_N = "__rows"


def _order(col: str, ascending: bool, nulls_first: bool):
    c = F.col(col)
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def value_ranks(df: DataFrame, group_cols: list[str], value_col: str, k: int, method: str = "rank",
                ascending: bool = False, nulls_first: bool = False, rank_col: str = "rk", copies: str | None = None) -> DataFrame:
    """(group, value, rank) for each distinct value whose rank is at most ``k``.

    ``method='rank'``: 1 + rows of the group ordered strictly before the value
    (ties share a rank, the next rank skips).  ``method='dense_rank'``: number of
    distinct values (NULL counts as one) at or before the value.  A row counts as
    often as its column ``copies`` says, if one is named.
    """
    levels = df.groupBy(*group_cols, value_col).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias(_N))
    w = Window.partitionBy(*group_cols).orderBy(_order(value_col, ascending, nulls_first))
    if method == "dense_rank":
        rank = F.row_number().over(w)
    elif method == "rank":
        before = F.sum(_N).over(w.rowsBetween(Window.unboundedPreceding, -1))
        rank = F.coalesce(before, F.lit(0)) + 1
    else:
        raise ValueError(f"unknown ranking method {method!r}")
    return (levels.select(*group_cols, value_col, rank.cast("bigint").alias(rank_col))
            .where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k_rows(df: DataFrame, group_cols: list[str], value_col: str, k: int, method: str = "rank",
               ascending: bool = False, nulls_first: bool = False, rank_col: str = "rk",
               among: DataFrame | None = None, copies: str | None = None) -> DataFrame:
    """Rows of ``df`` whose value ranks at most ``k`` in its group, with the rank.

    ``among`` has the rows that are ranked, ``df`` if None; ``copies`` as in ``value_ranks``.
    The kept values (at most ``k`` per group) are joined back to the rows on (group,
    value): where they are few, Spark sends them to the rows instead of shuffling those.
    """
    ranks = value_ranks(df if among is None else among, group_cols, value_col, k, method, ascending, nulls_first, rank_col, copies)
    r = ranks.alias("r")
    d = df.alias("d")
    cond = [F.col(f"d.{c}") == F.col(f"r.{c}") for c in group_cols]
    cond.append(F.col(f"d.{value_col}").eqNullSafe(F.col(f"r.{value_col}")))
    return d.join(r, cond, "inner").select("d.*", F.col(f"r.{rank_col}"))


def row_number_top_k(df: DataFrame, group_cols: list[str], order: list, k: int,
                     rank_col: str = "rownum") -> DataFrame:
    """First ``k`` rows per group by a total order (row_number, ties broken by ``order``).

    The literal bound lets Spark insert a map-side group limit, so each task
    ships at most ``k`` rows per group to the final window.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
