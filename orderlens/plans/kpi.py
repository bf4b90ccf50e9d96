"""KPI jobs over the loaded warehouse tables of a table folder, each with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import kpi
from orderlens.plans.sqltext import growth_int, pct_int, pct_money_sql, ratio_sql
from orderlens.sources.tables import read_table

# Reporting date of the churn reports unless the caller passes another one.
DEFAULT_AS_OF = "2019-01-01"


def _fact(spark, base):
    return read_table(spark, base, "fact_orders")


def _cust(spark, base):
    return read_table(spark, base, "dim_customers")


def _prod(spark, base):
    return read_table(spark, base, "dim_products")


def annual_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Yearly orders, sales, active customers and growth of the rounded sales, from the fact table."""
    return kpi.annual_kpis(_fact(spark, base))


ANNUAL_KPIS_SQL = f"""
WITH y AS (
  SELECT year(order_date)::INT AS yr, count(DISTINCT order_id)::BIGINT AS total_orders,
         round(sum(sales), 2)::DECIMAL(22,2) AS total_sales, count(DISTINCT customer_id)::BIGINT AS active_customers
  FROM fact_orders GROUP BY 1
)
SELECT yr, total_orders, total_sales, active_customers,
       {growth_int('total_sales', 'lag(total_sales) OVER (ORDER BY yr)', 2)} AS yoy_growth_pct
FROM y
"""


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly orders, sales, mean line and year-to-date sales from the fact table."""
    return kpi.monthly_trend(_fact(spark, base))


MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT year(order_date) AS yr, strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id)::BIGINT AS orders,
         sum(sales) AS s, count(*) AS n
  FROM fact_orders GROUP BY 1, 2
)
SELECT month, orders, round(s, 2)::DECIMAL(22,2) AS monthly_sales,
       {ratio_sql('s', 'n', 2, 4)}::DECIMAL(16,2) AS avg_order_line,
       round(sum(s) OVER (PARTITION BY yr ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DECIMAL(22,2) AS ytd_sales
FROM m
"""

_JOIN_CUST = "fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id"
_JOIN_PROD = "fact_orders f JOIN dim_products p ON f.product_id = p.product_id"


def regional_performance(spark: SparkSession, base: str) -> DataFrame:
    """Orders, customers, sales, revenue share, order value, delivery days and delay rate per home region."""
    return kpi.regional_performance(_fact(spark, base), _cust(spark, base))


REGIONAL_PERFORMANCE_SQL = f"""
WITH r AS (
  SELECT c.region, count(DISTINCT f.order_id) AS o, count(DISTINCT f.customer_id) AS cu, sum(f.sales) AS s,
         sum(f.delivery_days) AS d, count(*) AS n, sum(f.is_delayed) AS dl
  FROM {_JOIN_CUST} GROUP BY c.region
)
SELECT region, o::BIGINT AS total_orders, cu::BIGINT AS customers, round(s, 0)::DECIMAL(22,0) AS total_sales,
       {pct_money_sql('s', 'sum(s) OVER ()')} AS pct_of_revenue,
       {ratio_sql('s', 'o', 2, 4)}::DECIMAL(22,2) AS avg_order_value,
       {ratio_sql('d', 'n', 1)} AS avg_delivery_days,
       {pct_int('dl', 'n')} AS delay_rate_pct
FROM r
"""


def category_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Lines, sales, mean line and share within category per category and sub-category."""
    return kpi.category_breakdown(_fact(spark, base), _prod(spark, base))


CATEGORY_BREAKDOWN_SQL = f"""
WITH s AS (
  SELECT p.category, p.sub_category, count(*) AS n, sum(f.sales) AS s
  FROM {_JOIN_PROD} GROUP BY 1, 2
)
SELECT category, sub_category, n::BIGINT AS line_items, round(s, 0)::DECIMAL(22,0) AS total_sales,
       {ratio_sql('s', 'n', 0, 4)}::DECIMAL(16,0) AS avg_sale,
       {pct_money_sql('s', 'sum(s) OVER (PARTITION BY category)')} AS pct_within_category
FROM s
"""


def top_customers_churn(spark: SparkSession, base: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """The ten customers with the highest lifetime value, with churn status."""
    return kpi.top_customers(_fact(spark, base), _cust(spark, base), as_of)


_LIFETIME_CTE = f"""
WITH pc AS (
  SELECT customer_id, count(DISTINCT order_id) AS oc, sum(sales) AS s, count(*) AS n,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM fact_orders GROUP BY 1
), life AS (
  SELECT pc.customer_id, c.customer_name, c.segment, c.region, oc::BIGINT AS order_count,
         round(s, 2)::DECIMAL(22,2) AS lifetime_value, {ratio_sql('s', 'n', 2, 4)}::DECIMAL(16,2) AS avg_order_line,
         first_order, last_order, (DATE '{DEFAULT_AS_OF}' - last_order)::INT AS days_since_last,
         CASE WHEN (DATE '{DEFAULT_AS_OF}' - last_order) > 365 THEN 'Churn Risk'
              WHEN (DATE '{DEFAULT_AS_OF}' - last_order) > 180 THEN 'At Risk' ELSE 'Active' END AS churn_status
  FROM pc JOIN dim_customers c ON pc.customer_id = c.customer_id
)"""

TOP_CUSTOMERS_CHURN_SQL = _LIFETIME_CTE + """
SELECT customer_id, customer_name, segment, region, order_count, lifetime_value, avg_order_line,
       first_order, last_order, churn_status
FROM life ORDER BY lifetime_value DESC, customer_id LIMIT 10
"""


def customer_lifetime_churn(spark: SparkSession, base: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime value, order history and churn status of every customer as of a date."""
    return kpi.customer_lifetime_churn(_fact(spark, base), _cust(spark, base), as_of)


CUSTOMER_LIFETIME_CHURN_SQL = _LIFETIME_CTE + """
SELECT customer_id, customer_name, segment, region, order_count, lifetime_value, first_order, last_order,
       days_since_last, churn_status
FROM life
"""


def segment_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Customers, orders, sales, mean line and order value per customer segment."""
    return kpi.segment_analysis(_fact(spark, base), _cust(spark, base))


SEGMENT_ANALYSIS_SQL = f"""
WITH g AS (
  SELECT c.segment, count(DISTINCT f.customer_id) AS cu, count(DISTINCT f.order_id) AS o, sum(f.sales) AS s, count(*) AS n
  FROM {_JOIN_CUST} GROUP BY 1
)
SELECT segment, cu::BIGINT AS customers, o::BIGINT AS orders, round(s, 0)::DECIMAL(22,0) AS total_sales,
       {ratio_sql('s', 'n', 2, 4)}::DECIMAL(16,2) AS avg_order_line,
       {ratio_sql('s', 'o', 2, 4)}::DECIMAL(22,2) AS avg_order_value
FROM g
"""


def ship_mode_performance(spark: SparkSession, base: str) -> DataFrame:
    """Lines, delivery days, delayed lines and delay rate per ship mode."""
    return kpi.ship_mode_performance(_fact(spark, base))


SHIP_MODE_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT ship_mode, count(*) AS n, sum(delivery_days) AS d, min(delivery_days) AS mn, max(delivery_days) AS mx,
         sum(is_delayed) AS dl
  FROM fact_orders GROUP BY 1
)
SELECT ship_mode, n::BIGINT AS total_rows, {ratio_sql('d', 'n', 1)} AS avg_delivery_days, mn::INT AS min_days,
       mx::INT AS max_days, dl::BIGINT AS delayed_count, {pct_int('dl', 'n')} AS delay_rate_pct
FROM g
"""


def state_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, customers, sales, delivery days and delay rate per home state and region."""
    return kpi.state_sales(_fact(spark, base), _cust(spark, base))


STATE_SALES_SQL = f"""
WITH g AS (
  SELECT c.state, c.region, count(DISTINCT f.order_id) AS o, count(DISTINCT f.customer_id) AS cu, sum(f.sales) AS s,
         sum(f.delivery_days) AS d, count(*) AS n, sum(f.is_delayed) AS dl
  FROM {_JOIN_CUST} GROUP BY 1, 2
)
SELECT state, region, o::BIGINT AS orders, cu::BIGINT AS customers, round(s, 0)::DECIMAL(22,0) AS total_sales,
       {ratio_sql('d', 'n', 1)} AS avg_delivery_days, {pct_int('dl', 'n')} AS delay_rate_pct
FROM g
"""


def new_vs_returning(spark: SparkSession, base: str) -> DataFrame:
    """First-time and returning customers per year."""
    return kpi.new_vs_returning(_fact(spark, base))


NEW_VS_RETURNING_SQL = """
WITH cy AS (SELECT DISTINCT customer_id, year(order_date)::INT AS yr FROM fact_orders),
fy AS (SELECT customer_id, min(yr) AS first_yr FROM cy GROUP BY 1)
SELECT yr, count(*) FILTER (WHERE yr = first_yr)::BIGINT AS new_customers,
       count(*) FILTER (WHERE yr > first_yr)::BIGINT AS returning_customers
FROM cy JOIN fy USING (customer_id) GROUP BY yr
"""


def yearly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-purchase-year cohort buying again in each later year."""
    return kpi.yearly_cohort_retention(_fact(spark, base))


YEARLY_COHORT_RETENTION_SQL = f"""
WITH cy AS (SELECT DISTINCT customer_id, year(order_date)::INT AS yr FROM fact_orders),
fy AS (SELECT customer_id, min(yr) AS cohort_year FROM cy GROUP BY 1),
g AS (SELECT cohort_year, yr, count(*) AS active FROM cy JOIN fy USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_year, active AS cohort_size FROM g WHERE yr = cohort_year)
SELECT g.cohort_year::INT AS cohort_year, g.yr::INT AS yr, s.cohort_size::BIGINT AS cohort_size, g.active::BIGINT AS active,
       {pct_int('g.active', 's.cohort_size')} AS retention_pct
FROM g JOIN s USING (cohort_year)
"""


def ship_mode_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Lines, sales and share of the segment's lines per segment and ship mode."""
    return kpi.ship_mode_by_segment(_fact(spark, base), _cust(spark, base))


SHIP_MODE_BY_SEGMENT_SQL = f"""
WITH g AS (
  SELECT c.segment, f.ship_mode, count(*) AS n, sum(f.sales) AS s FROM {_JOIN_CUST} GROUP BY 1, 2
)
SELECT segment, ship_mode, n::BIGINT AS orders, round(s, 0)::DECIMAL(22,0) AS sales,
       {pct_int('n', 'sum(n) OVER (PARTITION BY segment)')} AS pct_of_segment
FROM g
"""


def top_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten products with the highest sales."""
    return kpi.top_products(_fact(spark, base), _prod(spark, base))


TOP_PRODUCTS_SQL = f"""
WITH g AS (
  SELECT p.product_id, p.product_name, p.category, p.sub_category, count(*) AS n, sum(f.sales) AS s
  FROM {_JOIN_PROD} GROUP BY 1, 2, 3, 4
)
SELECT product_id, product_name, category, sub_category, n::BIGINT AS times_ordered,
       round(s, 0)::DECIMAL(22,0) AS total_sales, {ratio_sql('s', 'n', 0, 4)}::DECIMAL(16,0) AS avg_unit_sale
FROM g ORDER BY total_sales DESC, product_id LIMIT 10
"""


def top_products_per_category(spark: SparkSession, base: str) -> DataFrame:
    """The five best-selling products within each category."""
    return kpi.top_products_per_category(_fact(spark, base), _prod(spark, base))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH g AS (
  SELECT p.category, p.product_id, p.product_name, sum(f.sales)::DECIMAL(22,4) AS sales, count(*)::BIGINT AS lines
  FROM {_JOIN_PROD} GROUP BY 1, 2, 3
)
SELECT category, rank_no, product_id, product_name, sales, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY sales DESC, product_id)::INT AS rank_no FROM g
) WHERE rank_no <= 5
"""


def quarterly_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Sales, orders and delay rate per home region, year and quarter."""
    return kpi.quarterly_heatmap(_fact(spark, base), _cust(spark, base))


QUARTERLY_HEATMAP_SQL = f"""
WITH g AS (
  SELECT c.region, year(f.order_date)::INT AS yr, quarter(f.order_date)::INT AS qtr, sum(f.sales) AS s,
         count(DISTINCT f.order_id) AS o, count(*) AS n, sum(f.is_delayed) AS dl
  FROM {_JOIN_CUST} GROUP BY 1, 2, 3
)
SELECT region, yr, qtr, round(s, 0)::DECIMAL(22,0) AS sales, o::BIGINT AS orders, {pct_int('dl', 'n')} AS delay_pct
FROM g
"""


def monthly_region_yoy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales and orders per home region with growth on the same month a year earlier."""
    return kpi.monthly_region_yoy(_fact(spark, base), _cust(spark, base))


MONTHLY_REGION_YOY_SQL = f"""
WITH g AS (
  SELECT c.region, date_trunc('month', f.order_date)::DATE AS m, round(sum(f.sales), 2)::DECIMAL(22,2) AS sales,
         count(DISTINCT f.order_id)::BIGINT AS orders
  FROM {_JOIN_CUST} GROUP BY 1, 2
)
SELECT a.region, strftime(a.m, '%Y-%m') AS month, a.sales, a.orders, {growth_int('a.sales', 'b.sales', 2)} AS yoy_pct
FROM g a LEFT JOIN g b ON a.region = b.region AND b.m = (a.m - INTERVAL 12 MONTH)::DATE
"""


def sales_rollup_region_category_year(spark: SparkSession, base: str) -> DataFrame:
    """Sales, orders and lines rolled up over home region, category and year."""
    return kpi.sales_rollup(_fact(spark, base), _cust(spark, base), _prod(spark, base))


SALES_ROLLUP_REGION_CATEGORY_YEAR_SQL = """
WITH j AS (
  SELECT c.region, p.category, year(f.order_date)::INT AS yr, f.order_id, f.sales
  FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
  JOIN dim_products p ON f.product_id = p.product_id
)
SELECT region, category, yr, (3 - (region IS NOT NULL)::INT - (category IS NOT NULL)::INT - (yr IS NOT NULL)::INT)::INT AS level,
       sum(sales)::DECIMAL(22,4) AS sales, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines
FROM j GROUP BY ROLLUP (region, category, yr)
"""


def executive_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the warehouse: totals, order value, delay rate, dates and best performers."""
    return kpi.executive_summary(_fact(spark, base), _cust(spark, base), _prod(spark, base))


EXECUTIVE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT sum(sales) AS s, count(DISTINCT order_id) AS o, count(DISTINCT customer_id) AS cu, count(*) AS n,
         sum(is_delayed) AS dl, min(order_date) AS data_from, max(order_date) AS data_to
  FROM fact_orders
), br AS (
  SELECT c.region AS best_region, round(sum(f.sales), 0)::DECIMAL(22,0) AS best_region_sales
  FROM {_JOIN_CUST} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), bc AS (
  SELECT c.customer_name AS best_customer_name, round(sum(f.sales), 2)::DECIMAL(22,2) AS best_customer_ltv
  FROM {_JOIN_CUST} GROUP BY f.customer_id, c.customer_name ORDER BY 2 DESC, f.customer_id LIMIT 1
), bs AS (
  SELECT p.sub_category AS best_sub_category, round(sum(f.sales), 0)::DECIMAL(22,0) AS best_sub_category_sales
  FROM {_JOIN_PROD} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT round(s, 0)::DECIMAL(22,0) AS total_revenue, o::BIGINT AS total_orders, cu::BIGINT AS total_customers,
       {ratio_sql('s', 'o', 2, 4)}::DECIMAL(22,2) AS avg_order_value, {pct_int('dl', 'n')} AS overall_delay_rate_pct,
       data_from, data_to, best_region, best_region_sales, best_customer_name, best_customer_ltv,
       best_sub_category, best_sub_category_sales
FROM t LEFT JOIN br ON TRUE LEFT JOIN bc ON TRUE LEFT JOIN bs ON TRUE
"""


def customer_order_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Median and longest gap between consecutive order dates per customer."""
    return kpi.customer_order_gaps(_fact(spark, base))


CUSTOMER_ORDER_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM fact_orders),
g AS (SELECT customer_id, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d),
o AS (SELECT customer_id, count(DISTINCT order_id)::BIGINT AS orders FROM fact_orders GROUP BY 1)
SELECT g.customer_id, o.orders, count(*)::BIGINT AS order_days, quantile_cont(gap, 0.5)::DOUBLE AS median_gap_days,
       max(gap)::INT AS max_gap_days, min(order_date) AS first_order, max(order_date) AS last_order
FROM g JOIN o USING (customer_id) GROUP BY g.customer_id, o.orders
"""
