"""Exploratory jobs: each reads the raw extract of a table folder, cleanses it
and returns one chart table.  Reference SQL for each sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import approx
from orderlens.operators import explore as ex
from orderlens.operators.service import promise_breaches
from orderlens.plans.layers import clean_extract
from orderlens.plans.sqltext import growth_int, pct_int, ratio_sql, with_clean
from orderlens.plans.warehouse import output_folder
from orderlens.sources.sinks import publish_table
from orderlens.sources.tables import table_path


def load_clean_lines(spark: SparkSession, base: str) -> DataFrame:
    """Clean lines of a table folder's extract (the shared materialised layer)."""
    return clean_extract(spark, base)


CHART_TABLES = (
    "annual_summary", "monthly_sales_peak", "sales_by_line_region", "category_share", "top_sub_categories",
    "delivery_histogram", "delay_overview", "delay_rate_by_ship_mode", "delay_rate_by_region",
    "delay_rate_by_category",
)


def eda_dataset_summary(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Size, date range, distinct entities, revenue, mean line and delay rate of the clean lines.

    Also writes the exploratory chart tables to ``out``/charts.
    """
    folder = output_folder(spark, base, out).rstrip("/")
    for name in CHART_TABLES:
        publish_table(globals()[name](spark, base), table_path(f"{folder}/charts", name))
    return ex.dataset_summary(load_clean_lines(spark, base))


EDA_DATASET_SUMMARY_SQL = with_clean(f"""
SELECT count(*)::BIGINT AS lines, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT product_id)::BIGINT AS products,
       round(sum(sales), 2)::DECIMAL(22,2) AS revenue,
       {ratio_sql('sum(sales)', 'count(*)', 2, 4)}::DECIMAL(16,2) AS mean_line,
       {pct_int('sum(is_delayed)', 'count(*)')} AS delay_rate_pct
FROM lines
""")


def annual_summary(spark: SparkSession, base: str) -> DataFrame:
    """Yearly orders, whole-dollar sales, customers and growth, from the clean lines."""
    return ex.annual_summary(load_clean_lines(spark, base))


ANNUAL_SUMMARY_SQL = with_clean(f"""
SELECT year, orders, sales, customers,
       {growth_int('sales', 'lag(sales) OVER (ORDER BY year)')} AS yoy_pct
FROM yearly
""", """
yearly AS (
  SELECT year(order_date)::INT AS year, count(DISTINCT order_id)::BIGINT AS orders,
         round(sum(sales), 0)::DECIMAL(22,0) AS sales, count(DISTINCT customer_id)::BIGINT AS customers
  FROM clean_lines GROUP BY 1
)""")


def monthly_sales_peak(spark: SparkSession, base: str, year: int = 2018) -> DataFrame:
    """Sales by month of one year, with the peak month flagged."""
    return ex.monthly_sales_peak(load_clean_lines(spark, base), year)


MONTHLY_SALES_PEAK_SQL = with_clean("""
SELECT month, sales,
       row_number() OVER (ORDER BY sales DESC, month ASC) = 1 AS is_peak
FROM monthly
""", """
monthly AS (
  SELECT month(order_date)::INT AS month, sum(sales)::DECIMAL(22,4) AS sales
  FROM clean_lines WHERE year(order_date) = 2018 GROUP BY 1
)""")


def sales_by_line_region(spark: SparkSession, base: str) -> DataFrame:
    """Sales per region written on the lines."""
    return ex.sales_by(load_clean_lines(spark, base), "region")


SALES_BY_LINE_REGION_SQL = with_clean("""
SELECT region, sum(sales)::DECIMAL(22,4) AS sales FROM clean_lines GROUP BY region
""")


def category_share(spark: SparkSession, base: str) -> DataFrame:
    """Sales and share of total sales per product category."""
    return ex.category_share(load_clean_lines(spark, base))


CATEGORY_SHARE_SQL = with_clean("""
SELECT category, sales, round(100 * sales / sum(sales) OVER (), 1)::DOUBLE AS share_pct
FROM (SELECT category, sum(sales)::DECIMAL(22,4) AS sales FROM clean_lines GROUP BY category)
""")


def top_sub_categories(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ten sub-categories with the highest sales."""
    return ex.top_sub_categories(load_clean_lines(spark, base), n)


TOP_SUB_CATEGORIES_SQL = with_clean("""
SELECT row_number() OVER (ORDER BY sales DESC, sub_category)::INT AS rank_no, sub_category, sales
FROM (SELECT sub_category, sum(sales)::DECIMAL(22,4) AS sales FROM clean_lines
      WHERE sub_category IS NOT NULL GROUP BY sub_category)
ORDER BY sales DESC, sub_category LIMIT 10
""")


def delivery_histogram(spark: SparkSession, base: str, bins: int = 8) -> DataFrame:
    """Delivery days in equal-width bins from the minimum to the maximum, empty bins kept."""
    return ex.delivery_histogram(load_clean_lines(spark, base), bins)


DELIVERY_HISTOGRAM_SQL = with_clean("""
SELECT b.bin::INT AS bin, lo + (b.bin - 1) * (hi - lo) / 8.0 AS bin_start, lo + b.bin * (hi - lo) / 8.0 AS bin_end,
       coalesce(c.lines, 0)::BIGINT AS lines
FROM (SELECT range AS bin FROM range(1, 9)) b
CROSS JOIN bounds
LEFT JOIN (
  SELECT least(floor((d - lo) / ((hi - lo) / 8.0)) + 1, 8)::INT AS bin, count(*) AS lines
  FROM days CROSS JOIN bounds GROUP BY 1
) c ON c.bin = b.bin
""", """
days AS (SELECT delivery_days::DOUBLE AS d FROM lines WHERE delivery_days IS NOT NULL)""", """
bounds AS (
  SELECT CASE WHEN min(d) = max(d) THEN min(d) - 0.5 ELSE min(d) END AS lo,
         CASE WHEN min(d) = max(d) THEN max(d) + 0.5 ELSE max(d) END AS hi
  FROM days
)""")


def delay_overview(spark: SparkSession, base: str) -> DataFrame:
    """Total, delayed and on-time lines and the delay rate."""
    return ex.delay_overview(load_clean_lines(spark, base))


DELAY_OVERVIEW_SQL = with_clean(f"""
SELECT count(*)::BIGINT AS total_lines, sum(is_delayed)::BIGINT AS delayed_lines,
       (count(*) - sum(is_delayed))::BIGINT AS on_time_lines,
       {pct_int('sum(is_delayed)', 'count(*)')} AS delay_rate_pct
FROM lines
""")


def _delay_rate_sql(col: str) -> str:
    return with_clean(f"""
SELECT {col}, sum(is_delayed)::BIGINT AS delayed, count(*)::BIGINT AS total,
       {pct_int('sum(is_delayed)', 'count(*)')} AS rate_pct
FROM lines GROUP BY {col}
""")


def delay_rate_by_ship_mode(spark: SparkSession, base: str) -> DataFrame:
    """Delayed lines, lines and delay rate per ship mode."""
    return ex.delay_rate_by(load_clean_lines(spark, base), "ship_mode")


DELAY_RATE_BY_SHIP_MODE_SQL = _delay_rate_sql("ship_mode")


def delay_rate_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Delayed lines, lines and delay rate per line region."""
    return ex.delay_rate_by(load_clean_lines(spark, base), "region")


DELAY_RATE_BY_REGION_SQL = _delay_rate_sql("region")


def delay_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Delayed lines, lines and delay rate per product category."""
    return ex.delay_rate_by(load_clean_lines(spark, base), "category")


DELAY_RATE_BY_CATEGORY_SQL = _delay_rate_sql("category")


def revenue_band_mix(spark: SparkSession, base: str) -> DataFrame:
    """Lines and sales per revenue band and year, with the band's share of the year's lines."""
    return ex.revenue_band_mix(load_clean_lines(spark, base))


REVENUE_BAND_MIX_SQL = with_clean(f"""
SELECT order_year, revenue_band, lines, sales,
       {pct_int('lines', 'sum(lines) OVER (PARTITION BY order_year)')} AS pct_of_year_lines
FROM (
  SELECT year(order_date)::INT AS order_year,
         CASE WHEN sales >= 1000 THEN 'High (>$1K)' WHEN sales >= 200 THEN 'Medium ($200-$1K)'
              ELSE 'Low (<$200)' END AS revenue_band,
         count(*)::BIGINT AS lines, sum(sales)::DECIMAL(22,4) AS sales
  FROM clean_lines GROUP BY 1, 2
)
""")


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customers and orders per line region and order year, exact line counts."""
    return approx.approx_distinct_customers(load_clean_lines(spark, base))


def approx_delivery_days_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per ship mode."""
    return approx.approx_delivery_quantiles(load_clean_lines(spark, base))


def ship_mode_region_delay_trend(spark: SparkSession, base: str) -> DataFrame:
    """Delay rate per ship mode, line region and order month."""
    return ex.ship_mode_region_delay_trend(load_clean_lines(spark, base))


SHIP_MODE_REGION_DELAY_TREND_SQL = with_clean(f"""
SELECT ship_mode, region, strftime(order_date, '%Y-%m') AS month, sum(is_delayed)::BIGINT AS delayed,
       count(*)::BIGINT AS total, {pct_int('sum(is_delayed)', 'count(*)')} AS rate_pct
FROM lines WHERE ship_date IS NOT NULL GROUP BY 1, 2, 3
""")


def delivery_promise_breaches(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Lines delivered later than is usual for their ship mode, per month and line region.

    The breaching lines are written to ``out`` with their days over the limit.
    """
    report, breaching = promise_breaches(clean_extract(spark, base))
    publish_table(breaching, table_path(output_folder(spark, base, out), "late_lines"))
    return report


DELIVERY_PROMISE_BREACHES_SQL = with_clean(f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, region, lines.ship_mode, limit_days::INT AS limit_days, count(*)::BIGINT AS lines,
       sum((delivery_days > limit_days)::INT)::BIGINT AS breaches, {pct_int('sum((delivery_days > limit_days)::INT)', 'count(*)')} AS breach_rate_pct
FROM lines JOIN limits ON lines.ship_mode IS NOT DISTINCT FROM limits.ship_mode
WHERE ship_date IS NOT NULL GROUP BY 1, 2, 3, 4
""", """
limits AS (SELECT ship_mode, quantile_disc(delivery_days, 0.9) AS limit_days FROM lines WHERE ship_date IS NOT NULL GROUP BY 1)""")
