"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__one"


def with_scalars(df: DataFrame, one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate or a top-1) to every row.

    The one-row side is broadcast on a constant key, so the big side is never
    shuffled.  Its size is at most one row by construction.  ``how='left'``
    keeps the rows when the one-row side is empty.
    """
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(one_row.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY, how).drop(_KEY)


def join_null_safe(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join on equally named columns where NULL matches NULL; the key columns come from the left."""
    keys = {c: f"__right_{c}" for c in on}
    right = right.withColumnsRenamed(keys)
    match = [left[c].eqNullSafe(right[r]) for c, r in keys.items()]
    return left.join(right, match, how).drop(*keys.values())


def share_window() -> Window:
    """Window over the whole frame, for shares of small aggregated tables only."""
    return Window.partitionBy()


def top_n(df: DataFrame, n: int, order, rank_col: str = "rank_no") -> DataFrame:
    """Top n rows of a frame by a total order, numbered 1..n.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top n, so only n rows per task travel to the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, group_cols, n: int, order, rank_col: str = "rank_no") -> DataFrame:
    """Top n rows within each group by a total order.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot group ships at most n rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= n)
