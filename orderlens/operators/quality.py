"""Data-quality reports over the raw extract and the clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import day_first_date, title_case, trim_blank
from orderlens.operators.cleanse import split_copies, with_delivery
from orderlens.schema import DATE_COLUMNS, EXTRACT_COLUMNS, EXTRACT_LENGTH_LIMITS, TEXT_COLUMNS


def _distinct_with_nulls(*cols: str):
    """Distinct values of one or more columns, a NULL counting as a value."""
    return F.countDistinct(F.struct(*cols))


def customer_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Customers whose lines disagree on name, segment or address (e.g. moved between regions)."""
    agg = lines.groupBy("customer_id").agg(
        _distinct_with_nulls("customer_name").alias("names"),
        _distinct_with_nulls("segment").alias("segments"),
        _distinct_with_nulls("city", "state", "postal_code", "region").alias("addresses"),
        _distinct_with_nulls("region").alias("regions"),
        F.count(F.lit(1)).alias("lines"),
    )
    counts = ["names", "segments", "addresses", "regions"]
    cond = None
    for c in counts:
        cond = (F.col(c) > 1) if cond is None else cond | (F.col(c) > 1)
    return agg.filter(cond).select("customer_id", *[F.col(c).cast("long") for c in counts + ["lines"]])


def product_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Products whose lines disagree on name or (category, sub-category)."""
    agg = lines.groupBy("product_id").agg(
        _distinct_with_nulls("product_name").alias("names"),
        _distinct_with_nulls("category", "sub_category").alias("categories"),
        F.count(F.lit(1)).alias("lines"),
        F.min("product_name").alias("first_name"),
    )
    return agg.filter((F.col("names") > 1) | (F.col("categories") > 1)).select(
        "product_id", F.col("names").cast("long"), F.col("categories").cast("long"),
        F.col("lines").cast("long"), "first_name",
    )


def extract_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column: nulls, blanks, untrimmed text, unreadable dates and over-long values.

    One scan computes all 18 x 5 counters; ``stack`` turns them into one row per column.
    """
    aggs = []
    for c in EXTRACT_COLUMNS:
        col = F.col(c)
        aggs.append(F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"))
        if c in TEXT_COLUMNS:
            stripped = trim_blank(col)
            blank = col.isNotNull() & (stripped == "")
            untrimmed = col.isNotNull() & (stripped != "") & (stripped != col)
            aggs.append(F.sum(F.when(blank, 1).otherwise(0)).alias(f"{c}__blanks"))
            aggs.append(F.sum(F.when(untrimmed, 1).otherwise(0)).alias(f"{c}__untrimmed"))
            limit = EXTRACT_LENGTH_LIMITS.get(c)
            if limit is not None:
                aggs.append(F.sum(F.when(F.length(col) > limit, 1).otherwise(0)).alias(f"{c}__too_long"))
            if c in DATE_COLUMNS:
                bad = col.isNotNull() & day_first_date(col).isNull()
                aggs.append(F.sum(F.when(bad, 1).otherwise(0)).alias(f"{c}__unreadable"))
    wide = raw.agg(*aggs)
    present = set(wide.columns)
    pieces = []
    for c in EXTRACT_COLUMNS:
        vals = []
        for m in ("nulls", "blanks", "untrimmed", "unreadable", "too_long"):
            name = f"{c}__{m}"
            vals.append(f"coalesce(cast(`{name}` as bigint), 0L)" if name in present else "0L")
        pieces.append(f"'{c}', " + ", ".join(vals))
    expr = f"stack({len(EXTRACT_COLUMNS)}, {', '.join(pieces)}) as (column_name, nulls, blanks, untrimmed, unreadable, too_long)"
    return wide.selectExpr(expr)


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Row ids arriving more than once: copies, distinct raw versions, distinct cleansed versions."""
    cleaned = []
    for c in EXTRACT_COLUMNS:
        col = F.col(c)
        if c in TEXT_COLUMNS:
            col = trim_blank(col)
        if c == "segment":
            col = title_case(col)
        cleaned.append(col.alias(f"_c_{c}"))
    _, repeated = split_copies(raw)  # only their versions are compared
    keyed = repeated.filter(F.col("row_id").isNotNull()).select(*EXTRACT_COLUMNS, *cleaned)
    agg = keyed.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(*EXTRACT_COLUMNS)).alias("raw_versions"),
        F.countDistinct(F.struct(*[f"_c_{c}" for c in EXTRACT_COLUMNS])).alias("clean_versions"),
    )
    return agg.filter(F.col("copies") > 1).select(
        "row_id", F.col("copies").cast("long"), F.col("raw_versions").cast("long"), F.col("clean_versions").cast("long")
    )


def build_order_headers(lines: DataFrame) -> DataFrame:
    """One header per order: attributes of its lowest-row_id line, counts, sales and delivery."""
    d = with_delivery(lines)
    agg = d.groupBy("order_id").agg(
        F.min(F.struct("row_id", "customer_id", "order_date", "ship_mode")).alias("_first"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("product_id").alias("products"),
        F.sum("sales").alias("sales"),
        F.max("delivery_days").alias("max_delivery_days"),
        F.countDistinct(F.struct("customer_id", "order_date", "ship_mode")).alias("_versions"),
    )
    return agg.select(
        "order_id",
        F.col("_first.customer_id").alias("customer_id"),
        F.col("_first.order_date").alias("order_date"),
        F.col("_first.ship_mode").alias("ship_mode"),
        F.col("lines").cast("long"),
        F.col("products").cast("long"),
        F.col("sales").cast("decimal(22,4)"),
        F.col("max_delivery_days").cast("int"),
        (F.col("_versions") == 1).alias("consistent"),
    )
