"""Ingest, daily refresh, star-schema load, merges, validation and exports.

Jobs read the extract (and, for merges, the current warehouse tables) from
a table folder ``base`` and write their outputs to ``out``; by default
``out`` is a folder below the cluster's shared checkpoint root, so a
registered run never writes into its input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import warehouse as wh
from orderlens.operators.cleanse import enrich, ingest_report, quarantine, with_postal_default
from orderlens.operators.delay import with_delay_probability
from orderlens.operators.quality import (
    build_order_headers as _order_headers,
    customer_attribute_conflicts as _customer_conflicts,
    duplicate_line_report as _duplicates,
    extract_quality_report as _quality,
    product_attribute_conflicts as _product_conflicts,
)
from orderlens.plans.layers import clean_extract
from orderlens.plans.sqltext import ratio_sql, with_clean
from orderlens.schema import CUSTOMER_COLUMNS, EXTRACT_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS
from orderlens.session import cut_lineage, work_dir
from orderlens.sources.sinks import (
    export_csv,
    path_exists,
    publish_table,
    read_csv_export,
    read_jdbc_count,
    standing_path,
    write_jdbc_table,
)
from orderlens.sources.tables import read_extract, read_orders_csv, read_table, table_path

# Embedded in-memory database used when no JDBC target is given.
DEFAULT_JDBC_URL = "jdbc:derby:memory:orderlens;create=true"
DEFAULT_JDBC_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def default_out(spark: SparkSession, base: str) -> str:
    """Default output folder of a table folder's jobs, below the shared checkpoint root."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "outputs", tag)


def output_folder(spark: SparkSession, base: str, out: str | None) -> str:
    """``out`` when given, else the default output folder of ``base``."""
    return out or default_out(spark, base)


def _clean(spark, base):
    return clean_extract(spark, base)


def _enriched(spark, base):
    return enrich(with_postal_default(_clean(spark, base)))


def ingest_order_extract(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Typed clean lines (postal code defaulted); quarantine and counts are written to ``out``."""
    out = output_folder(spark, base, out)
    raw = read_extract(spark, base)
    clean = with_postal_default(clean_extract(spark, base))
    dropped = quarantine(raw)
    publish_table(dropped, table_path(out, "quarantine"))
    publish_table(ingest_report(raw, clean, read_table(spark, out, "quarantine")), table_path(out, "ingest_report"))
    return clean.select(*EXTRACT_COLUMNS)


INGEST_ORDER_EXTRACT_SQL = with_clean("""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
       state, CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code,
       region, product_id, category, sub_category, product_name, sales
FROM clean_lines
""")


def load_csv_extract(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load the delivered CSV file (or folder of files) ``base`` as the table ``order_extract`` of the folder ``out``.

    All other jobs read that table.  The number of loaded rows is printed.
    """
    publish_table(read_orders_csv(spark, base), table_path(out, "order_extract"))
    loaded = read_extract(spark, out)
    print(f"order_extract: {loaded.count()} rows loaded")
    return loaded


def etl_daily_refresh(spark: SparkSession, base: str, out: str | None = None, delay_risk: bool = False) -> DataFrame:
    """Full refresh: cleanse, enrich, and replace order_lines, kpi_regional, kpi_category
    (Parquet and CSV) and the quarantine.  Returns the enriched lines as written.

    The written lines feed the marts and exports, so the extract is deduplicated once; a rerun after a stop
    rewrites the same outputs.  With ``delay_risk``, order_lines also has each line's
    probability of a late delivery.
    """
    out = output_folder(spark, base, out)
    raw = read_extract(spark, base)
    enriched = enrich(with_postal_default(clean_extract(spark, base)))
    if delay_risk:
        enriched = with_delay_probability(enriched)
    publish_table(quarantine(raw), table_path(out, "quarantine"))
    publish_table(enriched, table_path(out, "order_lines"), partition_by=["order_year"])
    lines = read_table(spark, out, "order_lines").select(*enriched.columns)
    publish_table(wh.kpi_regional(lines), table_path(out, "kpi_regional"))
    publish_table(wh.kpi_category(lines), table_path(out, "kpi_category"))
    for name in ("order_lines", "kpi_regional", "kpi_category"):
        df = lines if name == "order_lines" else read_table(spark, out, name)
        export_csv(df, f"{out.rstrip('/')}/csv/{name}")
    return lines


ETL_DAILY_REFRESH_SQL = with_clean("""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city,
       state, CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code,
       region, product_id, category, sub_category, product_name, sales, delivery_days, is_delayed,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       'Q' || quarter(order_date) AS order_quarter,
       CASE WHEN sales >= 1000 THEN 'High (>$1K)' WHEN sales >= 200 THEN 'Medium ($200-$1K)' ELSE 'Low (<$200)' END AS revenue_band
FROM lines
""")


def kpi_regional_mart(spark: SparkSession, base: str) -> DataFrame:
    """Regional mart: sales, orders, delivery days and delayed lines per line region, year and quarter."""
    return wh.kpi_regional(_enriched(spark, base))


KPI_REGIONAL_MART_SQL = with_clean("""
SELECT region, year(order_date)::INT AS order_year, 'Q' || quarter(order_date) AS order_quarter,
       sum(sales)::DECIMAL(22,4) AS total_sales, count(DISTINCT order_id)::BIGINT AS order_count,
       avg(delivery_days)::DOUBLE AS avg_delivery_days, sum(is_delayed)::BIGINT AS delayed_count
FROM lines GROUP BY 1, 2, 3
""")


def kpi_category_mart(spark: SparkSession, base: str) -> DataFrame:
    """Category mart: sales, lines and mean line per category, sub-category and year."""
    return wh.kpi_category(_enriched(spark, base))


KPI_CATEGORY_MART_SQL = with_clean(f"""
SELECT category, sub_category, order_year, s::DECIMAL(22,4) AS total_sales, n::BIGINT AS line_items,
       {ratio_sql('s', 'n', 8, 4)}::DECIMAL(16,8) AS avg_sale
FROM (SELECT category, sub_category, year(order_date)::INT AS order_year, sum(sales) AS s, count(*) AS n
      FROM clean_lines GROUP BY 1, 2, 3)
""")


def star_schema_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build and replace dim_customers, dim_products and fact_orders (partitioned by order year);
    write the table counts and the load sanity row.  Returns the fact as written."""
    out = output_folder(spark, base, out)
    lines = _clean(spark, base)
    publish_table(wh.build_dim_customers(lines), table_path(out, "dim_customers"))
    publish_table(wh.build_dim_products(lines), table_path(out, "dim_products"))
    fact = wh.build_fact_orders(lines).withColumn("order_year", F.year("order_date"))
    publish_table(fact, table_path(out, "fact_orders"), partition_by=["order_year"])
    star = {
        "fact_orders": read_table(spark, out, "fact_orders").select(*FACT_COLUMNS),
        "dim_customers": read_table(spark, out, "dim_customers"),
        "dim_products": read_table(spark, out, "dim_products"),
    }
    publish_table(wh.table_counts(star), table_path(out, "load_counts"))
    publish_table(wh.load_sanity(star["fact_orders"]), table_path(out, "load_sanity"))
    return star["fact_orders"]


STAR_SCHEMA_LOAD_SQL = with_clean("""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, delivery_days, is_delayed
FROM lines WHERE ship_date IS NOT NULL
""")


def last_merged(spark: SparkSession, base: str, out: str | None, name: str) -> DataFrame:
    """The table that a merge starts from: that of ``out`` if it is there, else that of ``base``.

    So daily merges into one warehouse folder build on each other.  Without ``out``, a merge always
    starts from ``base``, as its result goes to the work folder only.
    """
    merged = out and path_exists(spark, standing_path(spark, table_path(out, name)))
    return read_table(spark, out if merged else base, name)


def _merge_dim(spark, base, out, name, key, builder, columns):
    existing = last_merged(spark, base, out, name).select(*columns)
    out = output_folder(spark, base, out)
    merged = wh.merge_insert_ignore(existing, builder(_clean(spark, base)), key)
    publish_table(merged, table_path(out, name))
    return read_table(spark, out, name).select(*columns)


def dim_customers_insert_ignore(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Existing customers unchanged plus customers of the extract the dimension lacks."""
    return _merge_dim(spark, base, out, "dim_customers", "customer_id", wh.build_dim_customers, CUSTOMER_COLUMNS)


def _first_line_sql(key: str, cols: list[str], postal: bool) -> str:
    sel = ", ".join(
        "CASE WHEN postal_code IS NULL OR postal_code = '' THEN '00000' ELSE postal_code END AS postal_code"
        if (c == "postal_code" and postal) else c for c in cols
    )
    return f"""
SELECT {sel} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY row_id) AS rn FROM clean_lines
) WHERE rn = 1"""


DIM_CUSTOMERS_INSERT_IGNORE_SQL = with_clean(f"""
SELECT {", ".join(CUSTOMER_COLUMNS)} FROM dim_customers
UNION ALL
SELECT * FROM ({_first_line_sql("customer_id", CUSTOMER_COLUMNS, True)}) n
WHERE n.customer_id NOT IN (SELECT customer_id FROM dim_customers)
""")


def dim_products_insert_ignore(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Existing products unchanged plus products of the extract the dimension lacks."""
    return _merge_dim(spark, base, out, "dim_products", "product_id", wh.build_dim_products, PRODUCT_COLUMNS)


DIM_PRODUCTS_INSERT_IGNORE_SQL = with_clean(f"""
SELECT {", ".join(PRODUCT_COLUMNS)} FROM dim_products
UNION ALL
SELECT * FROM ({_first_line_sql("product_id", PRODUCT_COLUMNS, False)}) n
WHERE n.product_id NOT IN (SELECT product_id FROM dim_products)
""")


def fact_orders_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the day's clean lines into fact_orders by row_id (corrections replace, new lines add).

    New customers and products are merged into the dimensions first; lines
    without a ship date are quarantined.  Each table is replaced in one step.
    """
    current = last_merged(spark, base, out, "fact_orders").select(*FACT_COLUMNS)
    _merge_dim(spark, base, out, "dim_customers", "customer_id", wh.build_dim_customers, CUSTOMER_COLUMNS)
    _merge_dim(spark, base, out, "dim_products", "product_id", wh.build_dim_products, PRODUCT_COLUMNS)
    out = output_folder(spark, base, out)
    lines = _clean(spark, base)
    left_out = lines.filter(F.col("ship_date").isNull()).withColumn(
        "reason", F.lit("ship_date is null or unreadable")
    )
    publish_table(left_out, table_path(out, "fact_quarantine"))
    merged = wh.upsert_by_key(current, wh.build_fact_orders(lines), "row_id")
    publish_table(merged.withColumn("order_year", F.year("order_date")), table_path(out, "fact_orders"),
                  partition_by=["order_year"])
    return read_table(spark, out, "fact_orders").select(*FACT_COLUMNS)


FACT_ORDERS_UPSERT_SQL = with_clean("""
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, delivery_days, is_delayed
FROM lines WHERE ship_date IS NOT NULL
UNION ALL
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, delivery_days, is_delayed
FROM fact_orders f
WHERE f.row_id NOT IN (SELECT row_id FROM lines WHERE ship_date IS NOT NULL)
""")


def check_star_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the warehouse rules (nulls, lengths, duplicate keys, orphan keys) per table and rule."""
    return wh.check_constraints(
        read_table(spark, base, "fact_orders"), read_table(spark, base, "dim_customers"),
        read_table(spark, base, "dim_products"),
    )


def export_csv_outputs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export order_lines, kpi_regional and kpi_category as CSV; rows counted from the files."""
    out = output_folder(spark, base, out)
    enriched = cut_lineage(_enriched(spark, base))
    datasets = {
        "order_lines": enriched,
        "kpi_regional": wh.kpi_regional(enriched),
        "kpi_category": wh.kpi_category(enriched),
    }
    result = None
    for name, df in datasets.items():
        path = f"{out.rstrip('/')}/csv/{name}"
        export_csv(df, path)
        back = read_csv_export(spark, path, df.schema).agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
        one = back.select(F.lit(name).alias("dataset"), "rows_written")
        result = one if result is None else result.unionByName(one)
    return result


def write_marts_to_database(spark: SparkSession, base: str, url: str | None = None,
                            properties: dict | None = None) -> DataFrame:
    """Drop, recreate and fill order_lines, kpi_regional and kpi_category in a JDBC database.

    Without a URL the embedded in-memory database of the Spark driver is used.
    """
    url = url or DEFAULT_JDBC_URL
    properties = dict(properties or DEFAULT_JDBC_PROPERTIES)
    enriched = cut_lineage(_enriched(spark, base))
    datasets = {
        "order_lines": enriched,
        "kpi_regional": wh.kpi_regional(enriched),
        "kpi_category": wh.kpi_category(enriched),
    }
    result = None
    for name, df in datasets.items():
        write_jdbc_table(df, url, name, properties)
        counted = read_jdbc_count(spark, url, name, properties)
        one = counted.select(F.lit(name).alias("table_name"), F.col("rows").alias("rows_written"))
        result = one if result is None else result.unionByName(one)
    return result


def customer_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose lines disagree on name, segment or address."""
    return _customer_conflicts(_clean(spark, base))


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = with_clean("""
SELECT customer_id, names::BIGINT AS names, segments::BIGINT AS segments, addresses::BIGINT AS addresses,
       regions::BIGINT AS regions, lines::BIGINT AS lines
FROM (
  SELECT customer_id, count(DISTINCT row(customer_name)) AS names, count(DISTINCT row(segment)) AS segments,
         count(DISTINCT row(city, state, postal_code, region)) AS addresses, count(DISTINCT row(region)) AS regions,
         count(*) AS lines
  FROM clean_lines GROUP BY customer_id
) WHERE names > 1 OR segments > 1 OR addresses > 1 OR regions > 1
""")


def product_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Products whose lines disagree on name or category."""
    return _product_conflicts(_clean(spark, base))


PRODUCT_ATTRIBUTE_CONFLICTS_SQL = with_clean("""
SELECT product_id, names::BIGINT AS names, categories::BIGINT AS categories, lines::BIGINT AS lines, first_name
FROM (
  SELECT product_id, count(DISTINCT row(product_name)) AS names, count(DISTINCT row(category, sub_category)) AS categories,
         count(*) AS lines, min(product_name) AS first_name
  FROM clean_lines GROUP BY product_id
) WHERE names > 1 OR categories > 1
""")


def extract_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, blanks, untrimmed text, unreadable dates and over-long values per raw column."""
    return _quality(read_extract(spark, base))


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Row ids that arrive more than once, with distinct raw and cleansed versions."""
    return _duplicates(read_extract(spark, base))


def build_order_headers(spark: SparkSession, base: str) -> DataFrame:
    """One header row per order built from its clean lines."""
    return _order_headers(_clean(spark, base))


BUILD_ORDER_HEADERS_SQL = with_clean("""
SELECT order_id, first(customer_id ORDER BY row_id) AS customer_id, first(order_date ORDER BY row_id) AS order_date,
       first(ship_mode ORDER BY row_id) AS ship_mode, count(*)::BIGINT AS lines, count(DISTINCT product_id)::BIGINT AS products,
       sum(sales)::DECIMAL(22,4) AS sales, max(delivery_days)::INT AS max_delivery_days,
       count(DISTINCT row(customer_id, order_date, ship_mode)) = 1 AS consistent
FROM lines GROUP BY order_id
""")


def _quality_sql() -> str:
    from orderlens.schema import DATE_COLUMNS, EXTRACT_LENGTH_LIMITS, TEXT_COLUMNS

    rows = []
    for c in EXTRACT_COLUMNS:
        nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
        if c in TEXT_COLUMNS:
            blank = f"regexp_full_match({c}, '[ \\t]*')"
            blanks = f"count(*) FILTER (WHERE {c} IS NOT NULL AND {blank})"
            untrimmed = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND regexp_matches({c}, '^[ \\t]|[ \\t]$'))"
            limit = EXTRACT_LENGTH_LIMITS.get(c)
            too_long = f"count(*) FILTER (WHERE length({c}) > {limit})" if limit else "0"
            if c in DATE_COLUMNS:
                ok = f"(regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({c}, '%d/%m/%Y') IS NOT NULL)"
                unreadable = f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {ok})"
            else:
                unreadable = "0"
        else:
            blanks = untrimmed = unreadable = too_long = "0"
        rows.append(
            f"SELECT '{c}' AS column_name, ({nulls})::BIGINT AS nulls, ({blanks})::BIGINT AS blanks, "
            f"({untrimmed})::BIGINT AS untrimmed, ({unreadable})::BIGINT AS unreadable, ({too_long})::BIGINT AS too_long "
            f"FROM order_extract"
        )
    return "\nUNION ALL\n".join(rows)


EXTRACT_QUALITY_REPORT_SQL = _quality_sql()


def _duplicates_sql() -> str:
    from orderlens.plans.sqltext import title_sql, trim_sql
    from orderlens.schema import TEXT_COLUMNS

    cleaned = []
    for c in EXTRACT_COLUMNS:
        if c == "segment":
            cleaned.append(title_sql(c))
        elif c in TEXT_COLUMNS:
            cleaned.append(trim_sql(c))
        else:
            cleaned.append(c)
    return f"""
SELECT row_id, count(*)::BIGINT AS copies, count(DISTINCT row({", ".join(EXTRACT_COLUMNS)}))::BIGINT AS raw_versions,
       count(DISTINCT row({", ".join(cleaned)}))::BIGINT AS clean_versions
FROM order_extract WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
"""


DUPLICATE_LINE_REPORT_SQL = _duplicates_sql()


def _constraints_sql() -> str:
    from orderlens.schema import STAR_LENGTH_LIMITS

    parts = []
    tables = (
        ("fact_orders", FACT_COLUMNS, "row_id", ()),
        ("dim_customers", CUSTOMER_COLUMNS, "customer_id", ("postal_code",)),
        ("dim_products", PRODUCT_COLUMNS, "product_id", ()),
    )
    text_fact = {"order_id", "ship_mode", "customer_id", "product_id"}
    for table, cols, key, nullable in tables:
        for c in cols:
            if c not in nullable:
                parts.append(f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, "
                             f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {table}")
        for c in cols:
            is_text = c in text_fact if table == "fact_orders" else True
            if c in STAR_LENGTH_LIMITS and is_text:
                parts.append(f"SELECT '{table}', 'max_length:{c}', "
                             f"count(*) FILTER (WHERE length({c}) > {STAR_LENGTH_LIMITS[c]})::BIGINT FROM {table}")
        parts.append(f"SELECT '{table}', 'duplicate_key', coalesce(sum(n), 0)::BIGINT FROM "
                     f"(SELECT count(*) AS n FROM {table} GROUP BY {key} HAVING count(*) > 1)")
    for key, dim in (("customer_id", "dim_customers"), ("product_id", "dim_products")):
        parts.append(f"SELECT 'fact_orders', 'orphan:{key}', count(*)::BIGINT FROM fact_orders f "
                     f"WHERE f.{key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})")
    return "\nUNION ALL\n".join(parts)


CHECK_STAR_CONSTRAINTS_SQL = _constraints_sql()

_OUTPUT_COUNTS = """
SELECT '{label}' AS {name_col}, count(*)::BIGINT AS rows_written FROM clean_lines
UNION ALL
SELECT 'kpi_regional', count(*)::BIGINT FROM (SELECT DISTINCT region, year(order_date), quarter(order_date) FROM clean_lines)
UNION ALL
SELECT 'kpi_category', count(*)::BIGINT FROM (SELECT DISTINCT category, sub_category, year(order_date) FROM clean_lines)
"""

EXPORT_CSV_OUTPUTS_SQL = with_clean(_OUTPUT_COUNTS.format(label="order_lines", name_col="dataset"))
WRITE_MARTS_TO_DATABASE_SQL = with_clean(_OUTPUT_COUNTS.format(label="order_lines", name_col="table_name"))
