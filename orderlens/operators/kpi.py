"""KPI reports over the loaded star schema (fact_orders, dim_customers, dim_products).

Joins are inner equi-joins on the dimension key; fact rows without a match
drop out.  Where a report groups by a dimension attribute, the fact is first
reduced to one row per (dimension key, order) or per dimension key, so the
join carries far fewer rows than there are lines; distinct-order counts stay
exact because the order id survives the pre-aggregation.  A customer holding
a large share of lines becomes one hot join key: adaptive execution splits
that partition (skew join) or broadcasts the dimension when it is small.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    growth_pct,
    int_mean_rounded,
    mean_rounded,
    pct_of_amounts,
    pct_of_counts,
    round_to,
)
from orderlens.operators.common import top_n_per_group, with_scalars

# Churn rule: days since the last order above these limits.
CHURN_RISK_DAYS = 365
AT_RISK_DAYS = 180


def _measures(df: DataFrame, keys) -> DataFrame:
    """Additive line measures per key: lines, sales, delivery-day sum and delayed lines."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("sales").alias("_sales"),
        F.sum("delivery_days").alias("_days"),
        F.sum("is_delayed").alias("_delayed"),
    )


def _year(c: str = "order_date") -> Column:
    return F.year(c).cast("int")


def _as_of_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(str(as_of)).cast("date")


def churn_status(days_idle: Column) -> Column:
    return (
        F.when(days_idle > CHURN_RISK_DAYS, "Churn Risk")
        .when(days_idle > AT_RISK_DAYS, "At Risk")
        .otherwise("Active")
    )


def annual_kpis(fact: DataFrame) -> DataFrame:
    """By year: distinct orders, sales (2 dp), active customers, growth of the rounded sales."""
    yearly = fact.groupBy(_year().alias("yr")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        round_to(F.sum("sales"), 2, "decimal(22,2)").alias("total_sales"),
        F.countDistinct("customer_id").alias("active_customers"),
    )
    # A missing year is not "before" any real year, so it sorts last.
    prev = F.lag("total_sales").over(Window.orderBy(F.col("yr").asc_nulls_last()))
    return yearly.select(
        "yr",
        F.col("total_orders").cast("long"),
        "total_sales",
        F.col("active_customers").cast("long"),
        growth_pct("total_sales", prev).alias("yoy_growth_pct"),
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """By month: orders, sales, mean line and year-to-date sales (sum of unrounded months)."""
    monthly = fact.groupBy(
        _year().alias("_yr"), F.date_format("order_date", "yyyy-MM").alias("month")
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("sales").alias("_sales"),
        F.count(F.lit(1)).alias("_lines"),
    )
    ytd = F.sum("_sales").over(
        Window.partitionBy("_yr").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "month",
        F.col("orders").cast("long"),
        round_to("_sales", 2, "decimal(22,2)").alias("monthly_sales"),
        mean_rounded("_sales", "_lines", 2, "decimal(16,2)").alias("avg_order_line"),
        round_to(ytd, 2, "decimal(22,2)").alias("ytd_sales"),
    )


def _by_customer_attr(fact: DataFrame, cust: DataFrame, attrs, extra_keys=()) -> DataFrame:
    """Fact measures per (customer, order, extra keys), joined to customer attributes."""
    per_order = _measures(fact, ["customer_id", "order_id", *extra_keys])
    dims = cust.select("customer_id", *attrs)
    return per_order.join(dims, "customer_id", "inner")


def regional_performance(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """By the customer's home region: orders, customers, sales, revenue share, order value,
    delivery days and delay rate."""
    j = _by_customer_attr(fact, cust, ["region"])
    reg = j.groupBy("region").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_sales").alias("_sales"),
        F.sum("_days").alias("_days"),
        F.sum("_lines").alias("_lines"),
        F.sum("_delayed").alias("_delayed"),
    )
    total = F.sum("_sales").over(Window.partitionBy())
    return reg.select(
        "region",
        F.col("total_orders").cast("long"),
        F.col("customers").cast("long"),
        round_to("_sales", 0, "decimal(22,0)").alias("total_sales"),
        pct_of_amounts("_sales", total).alias("pct_of_revenue"),
        mean_rounded("_sales", "total_orders", 2, "decimal(22,2)").alias("avg_order_value"),
        int_mean_rounded("_days", "_lines").alias("avg_delivery_days"),
        pct_of_counts("_delayed", "_lines").alias("delay_rate_pct"),
    )


def category_breakdown(fact: DataFrame, prod: DataFrame) -> DataFrame:
    """By (category, sub-category): lines, sales, mean line and share within the category."""
    per_product = _measures(fact, ["product_id"])
    j = per_product.join(prod.select("product_id", "category", "sub_category"), "product_id", "inner")
    sub = j.groupBy("category", "sub_category").agg(
        F.sum("_lines").alias("_lines"), F.sum("_sales").alias("_sales")
    )
    cat_total = F.sum("_sales").over(Window.partitionBy("category"))
    return sub.select(
        "category",
        "sub_category",
        F.col("_lines").cast("long").alias("line_items"),
        round_to("_sales", 0, "decimal(22,0)").alias("total_sales"),
        mean_rounded("_sales", "_lines", 0, "decimal(16,0)").alias("avg_sale"),
        pct_of_amounts("_sales", cat_total).alias("pct_within_category"),
    )


def customer_lifetime(fact: DataFrame, cust: DataFrame, as_of=None) -> DataFrame:
    """Per customer with fact rows: lifetime value, order history and churn status as of a date."""
    per_customer = fact.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.sum("sales").alias("_sales"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    j = per_customer.join(cust.select("customer_id", "customer_name", "segment", "region"), "customer_id", "inner")
    idle = F.datediff(_as_of_date(as_of), F.col("last_order")).cast("int")
    return j.select(
        "customer_id",
        "customer_name",
        "segment",
        "region",
        F.col("order_count").cast("long"),
        round_to("_sales", 2, "decimal(22,2)").alias("lifetime_value"),
        mean_rounded("_sales", "_lines", 2, "decimal(16,2)").alias("avg_order_line"),
        "first_order",
        "last_order",
        idle.alias("days_since_last"),
        churn_status(idle).alias("churn_status"),
    )


def top_customers(fact: DataFrame, cust: DataFrame, as_of=None, n: int = 10) -> DataFrame:
    """The n customers with the highest lifetime value (ties by customer id)."""
    life = customer_lifetime(fact, cust, as_of)
    best = life.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()).limit(n)
    return best.select(
        "customer_id", "customer_name", "segment", "region", "order_count", "lifetime_value",
        "avg_order_line", "first_order", "last_order", "churn_status",
    )


def customer_lifetime_churn(fact: DataFrame, cust: DataFrame, as_of=None) -> DataFrame:
    life = customer_lifetime(fact, cust, as_of)
    return life.select(
        "customer_id", "customer_name", "segment", "region", "order_count", "lifetime_value",
        "first_order", "last_order", "days_since_last", "churn_status",
    )


def segment_analysis(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """By customer segment: customers, orders, sales, mean line and order value."""
    j = _by_customer_attr(fact, cust, ["segment"])
    seg = j.groupBy("segment").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("_sales").alias("_sales"),
        F.sum("_lines").alias("_lines"),
    )
    return seg.select(
        "segment",
        F.col("customers").cast("long"),
        F.col("orders").cast("long"),
        round_to("_sales", 0, "decimal(22,0)").alias("total_sales"),
        mean_rounded("_sales", "_lines", 2, "decimal(16,2)").alias("avg_order_line"),
        mean_rounded("_sales", "orders", 2, "decimal(22,2)").alias("avg_order_value"),
    )


def ship_mode_performance(fact: DataFrame) -> DataFrame:
    """By ship mode: lines, delivery days (mean, min, max), delayed lines and delay rate."""
    agg = fact.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("delivery_days").alias("_days"),
        F.min("delivery_days").alias("min_days"),
        F.max("delivery_days").alias("max_days"),
        F.sum("is_delayed").alias("_delayed"),
    )
    return agg.select(
        "ship_mode",
        F.col("_lines").cast("long").alias("total_rows"),
        int_mean_rounded("_days", "_lines").alias("avg_delivery_days"),
        F.col("min_days").cast("int"),
        F.col("max_days").cast("int"),
        F.col("_delayed").cast("long").alias("delayed_count"),
        pct_of_counts("_delayed", "_lines").alias("delay_rate_pct"),
    )


def state_sales(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """By the customer's (state, region): orders, customers, sales, delivery days, delay rate."""
    j = _by_customer_attr(fact, cust, ["state", "region"])
    agg = j.groupBy("state", "region").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_sales").alias("_sales"),
        F.sum("_days").alias("_days"),
        F.sum("_lines").alias("_lines"),
        F.sum("_delayed").alias("_delayed"),
    )
    return agg.select(
        "state",
        "region",
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        round_to("_sales", 0, "decimal(22,0)").alias("total_sales"),
        int_mean_rounded("_days", "_lines").alias("avg_delivery_days"),
        pct_of_counts("_delayed", "_lines").alias("delay_rate_pct"),
    )


def _customer_years(fact: DataFrame) -> DataFrame:
    """Distinct (customer, year) pairs with the customer's first year."""
    cy = fact.select("customer_id", _year().alias("yr")).distinct()
    first = F.min("yr").over(Window.partitionBy("customer_id"))
    return cy.withColumn("first_yr", first)


def new_vs_returning(fact: DataFrame) -> DataFrame:
    """Per year: customers buying for the first time and customers who bought in an earlier year."""
    cy = _customer_years(fact)
    agg = cy.groupBy("yr").agg(
        F.sum(F.when(F.col("yr") == F.col("first_yr"), 1).otherwise(0)).alias("new_customers"),
        F.sum(F.when(F.col("yr") > F.col("first_yr"), 1).otherwise(0)).alias("returning_customers"),
    )
    return agg.select("yr", F.col("new_customers").cast("long"), F.col("returning_customers").cast("long"))


def yearly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Cohorts by first purchase year and the share of each cohort active in each later year."""
    cy = _customer_years(fact)
    agg = cy.groupBy(F.col("first_yr").alias("cohort_year"), "yr").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("yr") == F.col("cohort_year"), F.col("active"))).over(Window.partitionBy("cohort_year"))
    out = agg.withColumn("cohort_size", size)
    return out.select(
        F.col("cohort_year").cast("int"),
        F.col("yr").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("active").cast("long"),
        pct_of_counts("active", "cohort_size").alias("retention_pct"),
    )


def ship_mode_by_segment(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """By (segment, ship mode): lines, sales and share of the segment's lines."""
    per_cust = fact.groupBy("customer_id", "ship_mode").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales").alias("_sales")
    )
    j = per_cust.join(cust.select("customer_id", "segment"), "customer_id", "inner")
    agg = j.groupBy("segment", "ship_mode").agg(F.sum("_lines").alias("_lines"), F.sum("_sales").alias("_sales"))
    seg_lines = F.sum("_lines").over(Window.partitionBy("segment"))
    return agg.select(
        "segment",
        "ship_mode",
        F.col("_lines").cast("long").alias("orders"),
        round_to("_sales", 0, "decimal(22,0)").alias("sales"),
        pct_of_counts("_lines", seg_lines).alias("pct_of_segment"),
    )


def _product_totals(fact: DataFrame, prod: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("sales").alias("_sales"))
    return per_product.join(prod.select("product_id", "product_name", "category", "sub_category"), "product_id", "inner")


def top_products(fact: DataFrame, prod: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest rounded sales (ties by product id)."""
    totals = _product_totals(fact, prod).select(
        "product_id",
        "product_name",
        "category",
        "sub_category",
        F.col("_lines").cast("long").alias("times_ordered"),
        round_to("_sales", 0, "decimal(22,0)").alias("total_sales"),
        mean_rounded("_sales", "_lines", 0, "decimal(16,0)").alias("avg_unit_sale"),
    )
    return totals.orderBy(F.col("total_sales").desc(), F.col("product_id").asc()).limit(n)


def top_products_per_category(fact: DataFrame, prod: DataFrame, n: int = 5) -> DataFrame:
    """The n best-selling products within each category (ties by product id)."""
    totals = _product_totals(fact, prod).select(
        "category", "product_id", "product_name",
        F.col("_sales").cast("decimal(22,4)").alias("sales"), F.col("_lines").cast("long").alias("lines"),
    )
    ranked = top_n_per_group(totals, ["category"], n, [F.col("sales").desc(), F.col("product_id").asc()])
    return ranked.select("category", "rank_no", "product_id", "product_name", "sales", "lines")


def quarterly_heatmap(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """By the customer's region, year and quarter: sales, orders and delay rate (long form)."""
    keyed = fact.withColumns({"_yr": _year(), "_qtr": F.quarter("order_date").cast("int")})
    j = _by_customer_attr(keyed, cust, ["region"], extra_keys=["_yr", "_qtr"])
    agg = j.groupBy("region", "_yr", "_qtr").agg(
        F.sum("_sales").alias("_sales"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("_lines").alias("_lines"),
        F.sum("_delayed").alias("_delayed"),
    )
    return agg.select(
        "region",
        F.col("_yr").alias("yr"),
        F.col("_qtr").alias("qtr"),
        round_to("_sales", 0, "decimal(22,0)").alias("sales"),
        F.col("orders").cast("long"),
        pct_of_counts("_delayed", "_lines").alias("delay_pct"),
    )


def monthly_region_yoy(fact: DataFrame, cust: DataFrame) -> DataFrame:
    """By the customer's region and month: sales, orders and growth on the same month a year earlier."""
    keyed = fact.withColumn("_month", F.trunc("order_date", "month"))
    j = _by_customer_attr(keyed, cust, ["region"], extra_keys=["_month"])
    agg = j.groupBy("region", "_month").agg(
        round_to(F.sum("_sales"), 2, "decimal(22,2)").alias("sales"),
        F.countDistinct("order_id").alias("orders"),
    )
    prior = agg.select(
        "region",
        F.add_months("_month", 12).alias("_month"),
        F.col("sales").alias("_prior"),
    )
    out = agg.join(prior, ["region", "_month"], "left")
    return out.select(
        "region",
        F.date_format("_month", "yyyy-MM").alias("month"),
        "sales",
        F.col("orders").cast("long"),
        growth_pct("sales", "_prior").alias("yoy_pct"),
    )


def sales_rollup(fact: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Sales, orders and lines rolled up over (region, category, year) with subtotals and a total."""
    j = (
        fact.select("customer_id", "product_id", "order_id", "sales", _year().alias("yr"))
        .join(cust.select("customer_id", "region"), "customer_id", "inner")
        .join(prod.select("product_id", "category"), "product_id", "inner")
    )
    rolled = j.rollup("region", "category", "yr").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("level"),
        F.sum("sales").cast("decimal(22,4)").alias("sales"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    return rolled.select("region", "category", F.col("yr").cast("int"), "level", "sales", "orders", "lines")


def executive_summary(fact: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """One row: totals, order value, delay rate, date range and the best region, customer and
    sub-category.  Each 'best' is a top-1 over a small aggregate; the pieces are one-row
    frames attached with a broadcast on a constant key, so the result always has one row."""
    totals = fact.agg(
        F.sum("sales").alias("_sales"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("is_delayed").alias("_delayed"),
        F.min("order_date").alias("data_from"),
        F.max("order_date").alias("data_to"),
    ).select(
        round_to("_sales", 0, "decimal(22,0)").alias("total_revenue"),
        F.col("total_orders").cast("long"),
        F.col("total_customers").cast("long"),
        mean_rounded("_sales", "total_orders", 2, "decimal(22,2)").alias("avg_order_value"),
        pct_of_counts("_delayed", "_lines").alias("overall_delay_rate_pct"),
        "data_from",
        "data_to",
    )
    per_cust = fact.groupBy("customer_id").agg(F.sum("sales").alias("_sales"))
    region = (
        per_cust.join(cust.select("customer_id", "region"), "customer_id", "inner")
        .groupBy("region").agg(round_to(F.sum("_sales"), 0, "decimal(22,0)").alias("best_region_sales"))
        .orderBy(F.col("best_region_sales").desc(), F.col("region").asc()).limit(1)
        .select(F.col("region").alias("best_region"), "best_region_sales")
    )
    customer = (
        per_cust.select("customer_id", round_to("_sales", 2, "decimal(22,2)").alias("best_customer_ltv"))
        .join(cust.select("customer_id", "customer_name"), "customer_id", "inner")
        .orderBy(F.col("best_customer_ltv").desc(), F.col("customer_id").asc()).limit(1)
        .select(F.col("customer_name").alias("best_customer_name"), "best_customer_ltv")
    )
    per_prod = fact.groupBy("product_id").agg(F.sum("sales").alias("_sales"))
    sub = (
        per_prod.join(prod.select("product_id", "sub_category"), "product_id", "inner")
        .groupBy("sub_category").agg(round_to(F.sum("_sales"), 0, "decimal(22,0)").alias("best_sub_category_sales"))
        .orderBy(F.col("best_sub_category_sales").desc(), F.col("sub_category").asc()).limit(1)
        .select(F.col("sub_category").alias("best_sub_category"), "best_sub_category_sales")
    )
    out = with_scalars(with_scalars(with_scalars(totals, region, "left"), customer, "left"), sub, "left")
    return out.select(
        "total_revenue", "total_orders", "total_customers", "avg_order_value", "overall_delay_rate_pct",
        "data_from", "data_to", "best_region", "best_region_sales", "best_customer_name", "best_customer_ltv",
        "best_sub_category", "best_sub_category_sales",
    )


__all__ = [
    "annual_kpis", "category_breakdown", "customer_lifetime", "customer_lifetime_churn", "customer_order_gaps",
    "executive_summary", "monthly_region_yoy", "monthly_trend", "new_vs_returning", "quarterly_heatmap",
    "regional_performance", "sales_rollup", "segment_analysis", "ship_mode_by_segment", "ship_mode_performance",
    "state_sales", "top_customers", "top_products", "top_products_per_category", "yearly_cohort_retention",
]


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    """Per customer: orders, order days, and the median and longest gap in days between
    consecutive order dates, for churn thresholds grounded in each customer's own rhythm.

    The fact is first reduced to distinct (customer, order date) pairs, so a
    customer's window partition holds at most one row per calendar day no matter
    how many lines that customer has; the median is exact over those few rows.
    """
    days = fact.groupBy("customer_id", "order_date").agg(F.countDistinct("order_id").alias("_orders"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("order_days"),
        F.percentile(F.col("_gap"), 0.5).alias("median_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    orders = fact.groupBy("customer_id").agg(F.countDistinct("order_id").cast("long").alias("orders"))
    return agg.join(orders, "customer_id", "inner").select(
        "customer_id", "orders", "order_days", F.col("median_gap_days").cast("double"), "max_gap_days",
        "first_order", "last_order",
    )
