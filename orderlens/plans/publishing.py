"""Publish warehouse tables by name or in versions, and report what a merge restates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import changes
from orderlens.operators import warehouse as wh
from orderlens.operators.cleanse import enrich, with_postal_default
from orderlens.plans.layers import clean_extract
from orderlens.plans.sqltext import with_clean
from orderlens.plans.warehouse import FACT_ORDERS_UPSERT_SQL, fact_orders_upsert, output_folder
from orderlens.schema import FACT_COLUMNS
from orderlens.session import materialize, work_dir
from orderlens.sources.catalog import create_database, publish_to_catalog
from orderlens.sources.sinks import publish_table
from orderlens.sources.tables import read_table, table_path
from orderlens.sources.versions import publish_version, published_versions, read_version


def publish_warehouse_catalog(spark: SparkSession, base: str, database: str = "order_warehouse") -> DataFrame:
    """Star tables, enriched lines and both marts in a named database; returns the rows of each, read back by name.

    The database is created if it is absent, and tables of an earlier run are replaced.
    """
    create_database(spark, database)
    lines = clean_extract(spark, base)
    published = {name: publish_to_catalog(df, database, name) for name, df in {
        "fact_orders": wh.build_fact_orders(lines), "dim_customers": wh.build_dim_customers(lines),
        "dim_products": wh.build_dim_products(lines), "order_lines": enrich(with_postal_default(lines))}.items()}
    published["kpi_regional"] = publish_to_catalog(wh.kpi_regional(published["order_lines"]), database, "kpi_regional")
    published["kpi_category"] = publish_to_catalog(wh.kpi_category(published["order_lines"]), database, "kpi_category")
    return wh.table_counts(published)


PUBLISH_WAREHOUSE_CATALOG_SQL = with_clean("""
SELECT 'fact_orders' AS tbl, count(*)::BIGINT AS cnt FROM clean_lines WHERE ship_date IS NOT NULL
UNION ALL SELECT 'dim_customers', count(DISTINCT customer_id) FROM clean_lines
UNION ALL SELECT 'dim_products', count(DISTINCT product_id) FROM clean_lines
UNION ALL SELECT 'order_lines', count(*) FROM clean_lines
UNION ALL SELECT 'kpi_regional', count(*) FROM (SELECT DISTINCT region, year(order_date), quarter(order_date) FROM clean_lines)
UNION ALL SELECT 'kpi_category', count(*) FROM (SELECT DISTINCT category, sub_category, year(order_date) FROM clean_lines)
""")


def publish_pointer(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish the loaded fact, then the merged one, as two versions of a table that readers find through one small file.

    ``out`` is the table's folder; by default a new one in the work folder.
    """
    table = out or work_dir(spark, "versioned", uuid.uuid4().hex, "fact_orders")
    publish_version(read_table(spark, base, "fact_orders").select(*FACT_COLUMNS), table)
    publish_version(fact_orders_upsert(spark, base), table)
    current = read_version(spark, table).inputFiles()
    result = None
    for number, version in enumerate(published_versions(spark, table), 1):
        rows = read_version(spark, table, version)
        one = rows.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,4)").alias("sales")).select(
            F.lit(number).alias("version"), "lines", "sales", F.lit(sorted(rows.inputFiles()) == sorted(current)).alias("is_current"))
        result = one if result is None else result.unionByName(one)
    return result


PUBLISH_POINTER_SQL = f"""
SELECT 1::INT AS version, count(*)::BIGINT AS lines, coalesce(sum(sales), 0)::DECIMAL(22,4) AS sales, false AS is_current FROM fact_orders
UNION ALL
SELECT 2::INT, count(*)::BIGINT, coalesce(sum(sales), 0)::DECIMAL(22,4), true FROM ({FACT_ORDERS_UPSERT_SQL})
"""


def sales_restatement_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How merging the extract changes each month's lines, sales and delays.

    Every changed or added line is written to ``out`` with its old and new values.
    """
    current = read_table(spark, base, "fact_orders").select(*FACT_COLUMNS)
    found = materialize(changes.changed_rows(current, wh.build_fact_orders(clean_extract(spark, base)), "row_id"), "changed-lines")
    publish_table(found, table_path(output_folder(spark, base, out), "restated_lines"))
    return changes.restatement(current, found)


_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in FACT_COLUMNS if c != "row_id")
SALES_RESTATEMENT_REPORT_SQL = f"""
WITH after_merge AS ({FACT_ORDERS_UPSERT_SQL}),
b AS (SELECT date_trunc('month', order_date)::DATE AS m, count(*) AS n, sum(sales) AS s, sum(is_delayed) AS d FROM fact_orders GROUP BY 1),
a AS (SELECT date_trunc('month', a.order_date)::DATE AS m, count(*) AS n, sum(a.sales) AS s, sum(a.is_delayed) AS d,
             sum(CASE WHEN b.row_id IS NULL THEN 1 ELSE 0 END) AS added,
             sum(CASE WHEN b.row_id IS NOT NULL AND ({_DIFFERS}) THEN 1 ELSE 0 END) AS changed
      FROM after_merge a LEFT JOIN fact_orders b ON a.row_id = b.row_id GROUP BY 1)
SELECT coalesce(a.m, b.m) AS order_month, coalesce(b.n, 0)::BIGINT AS lines_before, coalesce(a.n, 0)::BIGINT AS lines_after,
       coalesce(added, 0)::BIGINT AS lines_added, coalesce(changed, 0)::BIGINT AS lines_changed,
       coalesce(b.s, 0)::DECIMAL(22,4) AS sales_before, coalesce(a.s, 0)::DECIMAL(22,4) AS sales_after,
       coalesce(b.d, 0)::BIGINT AS delayed_before, coalesce(a.d, 0)::BIGINT AS delayed_after,
       CASE WHEN coalesce(b.s, 0) <> 0 THEN round((100 * (coalesce(a.s, 0) - b.s)::DOUBLE) / b.s::DOUBLE, 2) END AS sales_change_pct
FROM a FULL JOIN b ON a.m = b.m
"""
