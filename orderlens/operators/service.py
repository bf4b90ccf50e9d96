"""Deliveries later than is usual for their ship mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import delivery_days, pct_of_counts
from orderlens.operators.common import join_null_safe
from orderlens.session import materialize

#: The usual maximum covers at least this share of a mode's lines, in percent.
USUAL = 90


def promise_breaches(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts for each month, region and ship mode, and the breaching lines with their ``days_over``.

    Lines are counted by value once; the exact limits come from those counts.
    """
    shipped = lines.where("ship_date is not null").withColumn("delivery_days", delivery_days())
    counts = materialize(shipped.groupBy(F.trunc("order_date", "month").alias("order_month"), "region", "ship_mode", "delivery_days").agg(
        F.count(F.lit(1)).alias("n")), "delivery-counts")
    by_days = counts.groupBy("ship_mode", "delivery_days").agg(F.sum("n").alias("n"))
    mode = Window.partitionBy("ship_mode")
    limits = by_days.select("ship_mode", "delivery_days", F.sum("n").over(mode.orderBy("delivery_days")).alias("within"), F.sum("n").over(mode).alias("all")).where(
        F.col("within") * 100 >= F.col("all") * USUAL).groupBy("ship_mode").agg(F.min("delivery_days").cast("int").alias("limit_days"))
    late = F.col("delivery_days") > F.col("limit_days")
    report = join_null_safe(counts, limits, ["ship_mode"]).groupBy("order_month", "region", "ship_mode", "limit_days").agg(
        F.sum("n").alias("lines"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("breaches"))
    breaching = join_null_safe(shipped, limits, ["ship_mode"]).where(late).withColumn("days_over", F.col("delivery_days") - F.col("limit_days"))
    return report.select("order_month", "region", "ship_mode", "limit_days", "lines", "breaches", pct_of_counts("breaches", "lines").alias("breach_rate_pct")), breaching
