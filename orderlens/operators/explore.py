"""Exploratory aggregates over clean order lines (the tables behind the charts).

These read the address written on each line (its ``region``), not the
customer's home region from the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    growth_pct,
    mean_rounded,
    pct_of_amounts,
    pct_of_counts,
    revenue_band,
    round_to,
)
from orderlens.operators.cleanse import with_delivery
from orderlens.operators.common import share_window, top_n, with_scalars


def dataset_summary(lines: DataFrame) -> DataFrame:
    """One row: size, date range, distinct entities, revenue, mean line and delay rate."""
    d = with_delivery(lines)
    agg = d.agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("product_id").alias("products"),
        F.sum("sales").alias("_revenue"),
        F.sum("is_delayed").alias("_delayed"),
    )
    return agg.select(
        F.col("lines").cast("long"),
        "first_date",
        "last_date",
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        F.col("products").cast("long"),
        round_to("_revenue", 2, "decimal(22,2)").alias("revenue"),
        mean_rounded("_revenue", "lines", 2, "decimal(16,2)").alias("mean_line"),
        pct_of_counts("_delayed", "lines").alias("delay_rate_pct"),
    )


def annual_summary(lines: DataFrame) -> DataFrame:
    """By order year: orders, whole-dollar sales, customers and growth of the rounded sales."""
    yearly = lines.groupBy(F.year("order_date").cast("int").alias("year")).agg(
        F.countDistinct("order_id").alias("orders"),
        round_to(F.sum("sales"), 0, "decimal(22,0)").alias("sales"),
        F.countDistinct("customer_id").alias("customers"),
    )
    prev = F.lag("sales").over(Window.orderBy(F.col("year").asc_nulls_last()))
    return yearly.select(
        "year",
        F.col("orders").cast("long"),
        "sales",
        F.col("customers").cast("long"),
        growth_pct("sales", prev).alias("yoy_pct"),
    )


def monthly_sales_peak(lines: DataFrame, year: int = 2018) -> DataFrame:
    """Sales by month of one year, flagging the peak month (earliest on a tie)."""
    start, end = f"{year}-01-01", f"{year + 1}-01-01"
    in_year = lines.filter((F.col("order_date") >= F.lit(start).cast("date")) & (F.col("order_date") < F.lit(end).cast("date")))
    monthly = in_year.groupBy(F.month("order_date").cast("int").alias("month")).agg(
        F.sum("sales").cast("decimal(22,4)").alias("sales")
    )
    best = F.row_number().over(Window.orderBy(F.col("sales").desc(), F.col("month").asc()))
    return monthly.select("month", "sales", (best == 1).alias("is_peak"))


def sales_by(lines: DataFrame, by: str) -> DataFrame:
    """Unrounded sales per value of one column (NULL forms its own group)."""
    return lines.groupBy(by).agg(F.sum("sales").cast("decimal(22,4)").alias("sales"))


def category_share(lines: DataFrame) -> DataFrame:
    """Sales and percentage share of the total per category."""
    by_cat = sales_by(lines, "category")
    total = F.sum("sales").over(share_window())
    return by_cat.select("category", "sales", pct_of_amounts("sales", total).alias("share_pct"))


def top_sub_categories(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n sub-categories with the highest sales (ties by name), numbered from 1."""
    by_sub = sales_by(lines.filter(F.col("sub_category").isNotNull()), "sub_category")
    ranked = top_n(by_sub, n, [F.col("sales").desc(), F.col("sub_category").asc()])
    return ranked.select("rank_no", "sub_category", "sales")


def delivery_histogram(lines: DataFrame, bins: int = 8) -> DataFrame:
    """Counts of delivery days in equal-width bins from min to max, empty bins kept.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum.
    When all values are equal the range is widened by 0.5 on each side.
    """
    spark = lines.sparkSession
    days = with_delivery(lines).select(F.col("delivery_days").cast("double").alias("d")).filter(F.col("d").isNotNull())
    bounds = days.agg(F.min("d").alias("_lo0"), F.max("d").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = with_scalars(days, bounds).select(
        F.least(F.floor((F.col("d") - F.col("_lo")) / width) + 1, F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("lines"))
    spine = with_scalars(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), bounds)
    edges = spine.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_end"),
    )
    out = edges.join(counts, "bin", "left")
    return out.select(
        "bin", "bin_start", "bin_end", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def delay_overview(lines: DataFrame) -> DataFrame:
    """One row: total, delayed and on-time lines and the delay rate (unknown = on time)."""
    d = with_delivery(lines)
    agg = d.agg(F.count(F.lit(1)).alias("total_lines"), F.sum("is_delayed").alias("delayed_lines"))
    return agg.select(
        F.col("total_lines").cast("long"),
        F.coalesce(F.col("delayed_lines"), F.lit(0)).cast("long").alias("delayed_lines"),
        (F.col("total_lines") - F.coalesce(F.col("delayed_lines"), F.lit(0))).cast("long").alias("on_time_lines"),
        pct_of_counts("delayed_lines", "total_lines").alias("delay_rate_pct"),
    )


def delay_rate_by(lines: DataFrame, by: str) -> DataFrame:
    """Delayed lines, total lines and delay rate per value of one line attribute."""
    d = with_delivery(lines)
    agg = d.groupBy(by).agg(F.sum("is_delayed").alias("delayed"), F.count(F.lit(1)).alias("total"))
    return agg.select(
        by,
        F.col("delayed").cast("long"),
        F.col("total").cast("long"),
        pct_of_counts("delayed", "total").alias("rate_pct"),
    )


def revenue_band_mix(lines: DataFrame) -> DataFrame:
    """Lines and sales per (order year, revenue band), with the band's share of the year's lines."""
    banded = lines.select(
        F.year("order_date").cast("int").alias("order_year"), revenue_band("sales").alias("revenue_band"), "sales"
    )
    agg = banded.groupBy("order_year", "revenue_band").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(22,4)").alias("sales")
    )
    year_lines = F.sum("lines").over(Window.partitionBy("order_year"))
    return agg.select(
        "order_year",
        "revenue_band",
        F.col("lines").cast("long"),
        "sales",
        pct_of_counts("lines", year_lines).alias("pct_of_year_lines"),
    )


def ship_mode_region_delay_trend(lines: DataFrame) -> DataFrame:
    """Delayed lines, lines and delay rate per ship mode, line region and order month
    (lines with a known ship date), to see where and when late shipments concentrate."""
    d = with_delivery(lines.filter(F.col("ship_date").isNotNull()))
    agg = d.groupBy("ship_mode", "region", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.sum("is_delayed").alias("delayed"), F.count(F.lit(1)).alias("total")
    )
    return agg.select(
        "ship_mode", "region", "month", F.col("delayed").cast("long"), F.col("total").cast("long"),
        pct_of_counts("delayed", "total").alias("rate_pct"),
    )
