"""What changed: between years, and between two versions of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(22,4)"


def sales_change_drivers(fact: DataFrame) -> DataFrame:
    """Each year's change in sales against the year before, by orders and by customers gained, kept and lost.

    Customers are first reduced to one row for each of their years, so a customer with a large part of
    all lines is a few rows.
    """
    lines = fact.select(F.year("order_date").alias("yr"), "order_id", "customer_id", "sales")
    # One row for each calendar year, so small windows and broadcasts.
    in_time = Window.orderBy("yr")
    years = lines.groupBy("yr").agg(F.sum("sales").cast(AMOUNT).alias("s"), F.countDistinct("order_id").alias("o")).select(
        "yr", "s", "o", F.lag("yr").over(in_time).alias("p"), F.lead("yr").over(in_time).alias("following"),
        F.lag("s").over(in_time).alias("s_p"), F.lag("o").over(in_time).alias("o_p"))
    own = Window.partitionBy("customer_id").orderBy("yr")
    bought = lines.groupBy("customer_id", "yr").agg(F.sum("sales").cast(AMOUNT).alias("sales")).select(
        "customer_id", "yr", "sales", F.lag("yr").over(own).alias("last_yr"), F.lag("sales").over(own).alias("last_sales"), F.lead("yr").over(own).alias("next_yr"))
    bought = bought.join(F.broadcast(years.select("yr", "p", "following")), "yr")
    zero = F.lit(0).cast(AMOUNT)
    kinds = {
        "new_customers": F.when(F.col("last_yr").isNull(), F.col("sales")),
        "returning_customers": F.when(F.col("last_yr") < F.col("p"), F.col("sales")),
        "retained_customers": F.when(F.col("last_yr") == F.col("p"), F.col("sales") - F.col("last_sales")),
    }
    gained = bought.groupBy("yr").agg(*[F.coalesce(F.sum(c), zero).cast(AMOUNT).alias(name) for name, c in kinds.items()])
    lost = bought.where(F.col("following").isNotNull() & ~F.col("next_yr").eqNullSafe(F.col("following"))).groupBy(
        F.col("following").alias("yr")).agg((-F.sum("sales")).cast(AMOUNT).alias("lost_customers"))
    change = F.col("s") - F.col("s_p")
    by_count = (F.col("o") - F.col("o_p")).cast("double") * F.col("s_p").cast("double") / F.col("o_p")
    return years.where("p is not null").join(gained, "yr").join(lost, "yr", "left").select(
        "yr", change.cast(AMOUNT).alias("sales_change"), by_count.alias("order_count_effect"), (change.cast("double") - by_count).alias("order_value_effect"),
        "new_customers", "returning_customers", F.coalesce("lost_customers", zero).alias("lost_customers"), "retained_customers")


def changed_rows(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` that ``current`` lacks or holds with another value: ``key``, ``old`` and ``new`` as structs.

    NULL equals NULL. ``old`` is NULL for a row that is added.
    """
    columns = current.columns
    pack = lambda df, name: df.select(key, F.struct(*columns).alias(name))
    both = pack(incoming, "new").join(pack(current, "old"), key, "left")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(key, "old", "new")


def restatement(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly figures of the fact before and after ``changes`` (see :func:`changed_rows`) are merged into it.

    What a merge adds and takes away is added to the figures before it, so unchanged rows are read once.
    """
    def measures(row: str, sign: int) -> list:
        return [F.trunc(f"{row}.order_date", "month").alias("order_month"), F.lit(sign).alias("n"),
                (F.col(f"{row}.sales") * sign).cast(AMOUNT).alias("sales"), (F.col(f"{row}.is_delayed") * sign).alias("delayed")]

    new = changes.select(*measures("new", 1), F.col("old").isNull().cast("int").alias("added"), F.col("old").isNotNull().cast("int").alias("changed"))
    gone = changes.where("old is not null").select(*measures("old", -1), F.lit(0).alias("added"), F.lit(0).alias("changed"))
    delta = new.unionByName(gone).groupBy("order_month").agg(*[F.sum(c).alias(f"d_{c}") for c in ("n", "sales", "delayed", "added", "changed")])
    before = current.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sales").alias("sales"), F.sum("is_delayed").alias("delayed"))
    of = lambda name, kind="long": F.coalesce(F.col(name), F.lit(0)).cast(kind)
    was, now = of("sales", AMOUNT), (of("sales", AMOUNT) + of("d_sales", AMOUNT)).cast(AMOUNT)
    change = ((now - was) * 100).cast("decimal(26,4)")
    return before.join(delta, "order_month", "full").select(
        "order_month", of("n").alias("lines_before"), (of("n") + of("d_n")).alias("lines_after"), of("d_added").alias("lines_added"),
        of("d_changed").alias("lines_changed"), was.alias("sales_before"), now.alias("sales_after"), of("delayed").alias("delayed_before"),
        (of("delayed") + of("d_delayed")).alias("delayed_after"), F.round(F.try_divide(change, F.nullif(was, F.lit(0).cast(AMOUNT))), 2).cast("double").alias("sales_change_pct"))
