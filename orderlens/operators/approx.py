"""Approximate aggregates for dashboards over very large line tables.

Both use mergeable sketches that Spark combines map-side, so a hot group
(one account holding a third of the lines) costs no more than any other:
HyperLogLog sketches (Apache DataSketches, ``hll_sketch_agg``; exact while a
group's distinct count is small) for distinct counts, and the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleanse import with_delivery

# log2 of the HLL sketch size: 2^14 buckets, relative standard error about 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (line region, order year): estimated distinct customers and orders, exact line count."""
    agg = lines.groupBy("region", F.year("order_date").cast("int").alias("order_year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        "region", "order_year", F.col("customers").cast("long"), F.col("orders").cast("long"),
        F.col("lines").cast("long"),
    )


def approx_delivery_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ship mode: exact line count and approximate median, 90th and 99th percentile of delivery days."""
    d = with_delivery(lines).filter(F.col("delivery_days").isNotNull())
    agg = d.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "ship_mode", F.col("lines").cast("long"),
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
