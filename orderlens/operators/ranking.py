"""Exact order statistics and quantile scores without a global window.

A window with ``orderBy`` and no partition runs in a single task; an exact
``percentile`` merges every distinct value in one buffer.  Both break at
scale.  Quantile scores only need to know, for each row, how many of a few
boundary keys it exceeds, and a boundary is just the key at a known position
of the sorted data.  :class:`SortedKeys` finds those keys exactly:

1. collapse equal keys with their multiplicity (a hot value becomes one row;
   partial aggregation removes the skew before the shuffle);
2. range-partition the distinct keys (balanced, since keys are distinct) and
   checkpoint, so every later pass sees the same partitions;
3. sum the multiplicities per partition (one number per partition);
4. only the partitions holding a wanted position are sorted, and the key
   covering that position is read off.

Scoring is then a projection with a few comparisons against literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage, materialize


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


class SortedKeys:
    """The distinct keys of ``df`` by ``cols``, range-partitioned and counted.

    ``n`` is the row count; :meth:`at` returns the key at 0-based positions
    of the rows sorted ascending by ``cols`` (NULLs first), where equal keys
    occupy consecutive positions.
    """

    def __init__(self, df: DataFrame, cols: list[str]):
        self.cols = list(cols)
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w"))
        order = [F.col(c).asc_nulls_first() for c in cols]
        self.ranged = cut_lineage(
            counted.repartitionByRange(_partitions(df), *order).withColumn("_pid", F.spark_partition_id())
        )
        totals = sorted(
            (r["_pid"], r["_n"]) for r in self.ranged.groupBy("_pid").agg(F.sum("_w").alias("_n")).collect()
        )
        self.offsets, start = {}, 0
        for pid, n in totals:
            self.offsets[pid] = (start, start + n)
            start += n
        self.n = start

    def at(self, positions: list[int]) -> dict[int, tuple | None]:
        result: dict[int, tuple | None] = {}
        wanted: dict[int, list[tuple[int, int]]] = {}
        for p in positions:
            result[p] = None
            for pid, (lo, hi) in self.offsets.items():
                if lo <= p < hi:
                    wanted.setdefault(pid, []).append((p, p - lo))
                    break
        if not wanted:
            return result
        order = [F.col(c).asc_nulls_first() for c in self.cols]
        w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        within = self.ranged.filter(F.col("_pid").isin(list(wanted))).withColumn("_end", F.sum("_w").over(w))
        within = within.withColumn("_start", F.col("_end") - F.col("_w"))
        cond = None
        for pid, items in wanted.items():
            for _, local in items:
                c = (F.col("_pid") == pid) & (F.col("_start") <= local) & (F.col("_end") > local)
                cond = c if cond is None else cond | c
        hits = within.filter(cond).select("_pid", "_start", "_end", *self.cols).collect()
        for pid, items in wanted.items():
            for p, local in items:
                for h in hits:
                    if h["_pid"] == pid and h["_start"] <= local < h["_end"]:
                        result[p] = tuple(h[c] for c in self.cols)
        return result


def _literal_key(df: DataFrame, cols: list[str], values: tuple) -> Column:
    types = dict(df.dtypes)
    return F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(cols, values)])


def key_greater(df: DataFrame, cols: list[str], values: tuple) -> Column:
    """Row key > given key, comparing left to right with NULL as the smallest value."""
    if len(cols) == 1:
        c, v = F.col(cols[0]), values[0]
        if v is None:
            return c.isNotNull()
        return F.coalesce(c > F.lit(v).cast(dict(df.dtypes)[cols[0]]), F.lit(False))
    return F.struct(*[F.col(c) for c in cols]) > _literal_key(df, cols, values)


def quintile_positions(n: int, q: int = 5) -> list[int]:
    """Positions whose keys bound the quantile scores 1..q for n rows."""
    if n <= 1:
        return []
    return sorted({math.floor(s * (n - 1) / q) for s in range(1, q)})


def quantile_score(df: DataFrame, cols: list[str], q: int = 5, name: str = "score") -> DataFrame:
    """Add ``score = max(1, ceil(q (rank - 1) / (n - 1)))`` for the ascending key ``cols``.

    ``rank`` is 1 + the number of rows with a smaller key, so equal keys share
    a score; with a unique key this is the row position.  One row scores 1.
    Equivalently, score = 1 + #{s in 1..q-1 : key > key at position floor(s (n-1) / q)}.
    """
    keys = SortedKeys(df, cols)
    bounds = keys.at(quintile_positions(keys.n, q)) if keys.n > 1 else {}
    score = F.lit(1)
    if keys.n > 1:
        for s in range(1, q):
            bound = bounds.get(math.floor(s * (keys.n - 1) / q))
            if bound is not None:
                score = score + F.when(key_greater(df, cols, bound), 1).otherwise(0)
    return df.withColumn(name, score.cast("int"))


def approx_quantile_score(df: DataFrame, col: str, q: int = 5, name: str = "score", accuracy: int = 100000) -> DataFrame:
    """Like :func:`quantile_score` for one numeric column, with boundaries from one
    ``percentile_approx`` pass (a mergeable sketch; no sort, no range shuffle)."""
    stats = df.agg(F.count(F.lit(1)).alias("n")).collect()[0]
    n = stats["n"]
    if n <= 1:
        return df.withColumn(name, F.lit(1).cast("int"))
    fracs = [(math.floor(s * (n - 1) / q) + 0.5) / n for s in range(1, q)]
    bounds = df.agg(F.percentile_approx(col, fracs, accuracy).alias("b")).collect()[0]["b"]
    score = F.lit(1)
    for b in bounds:
        if b is not None:
            score = score + F.when(F.col(col) > F.lit(b), 1).otherwise(0)
    return df.withColumn(name, score.cast("int"))


def with_positions(df: DataFrame, order: list[Column], running: str | None = None) -> DataFrame:
    """Add each row's ``position`` (1, 2, ...) in the whole frame by ``order``, which must have no ties.

    With ``running``, also ``before``: the sum of that decimal column over all earlier rows. Rows are split into
    sorted ranges; what is added to a range is the number and sum of rows in earlier ranges.
    """
    rows = materialize(df.repartitionByRange(_partitions(df), *order).withColumn("_range", F.spark_partition_id()), "sorted-ranges")
    amount = F.col(running) if running else F.lit(0)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    offsets = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(amount).cast("decimal(28,4)").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order)
    so_far = F.coalesce(F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = rows.join(F.broadcast(offsets), "_range").withColumn("position", F.col("_rows") + F.row_number().over(within))
    if running:
        out = out.withColumn("before", (F.col("_before") + so_far).cast("decimal(28,4)"))
    return out.drop("_range", "_rows", "_before")
