"""Which products bring the sales, and which are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.common import with_scalars
from orderlens.operators.ranking import with_positions

#: Products of one order that a task pairs with all others of that order.
PIECE_PRODUCTS = 500


def abc_classes(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product with its sales, rank, cumulative share and class: A up to 80% of all sales, B up to 95%, then C."""
    sold = fact.groupBy("product_id").agg(F.sum("sales").alias("_sold"))
    listed = products.select("product_id", "category", "sub_category").join(sold, "product_id", "left").withColumn(
        "sales", F.coalesce("_sold", F.lit(0)).cast("decimal(22,4)")).drop("_sold")
    ranked = with_positions(listed, [F.col("sales").desc(), F.col("product_id").asc()], running="sales")
    placed = with_scalars(ranked, listed.agg(F.sum("sales").cast("decimal(28,4)").alias("_total")))
    share = 100 * (F.col("before") + F.col("sales")).cast("double") / F.nullif(F.col("_total").cast("double"), F.lit(0.0))
    below = lambda pct: F.col("before") * 100 < F.col("_total") * pct
    return placed.select(
        "product_id", "category", "sub_category", "sales", F.col("position").cast("long").alias("sales_rank"), share.alias("cumulative_pct"),
        F.when(below(80), "A").when(below(95), "B").otherwise("C").alias("abc_class"))


def bought_together(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, with confidence both ways and lift.

    Products in fewer orders are left out before pairs are made. An order with very many products is
    dealt out: each part of its products meets all of them in a task of its own.
    """
    held = fact.select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    often = held.join(orders.where(F.col("orders") >= min_orders).select("product_id"), "product_id")
    sizes = often.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / PIECE_PRODUCTS).cast("int").alias("pieces"))
    sized = often.join(sizes, "order_id")
    one = sized.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "pieces").cast("int").alias("piece"))
    other = sized.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    pairs = one.join(other, ["order_id", "piece"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_both")).where(F.col("orders_both") >= min_orders)
    named = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    found = with_scalars(pairs.join(named("a"), "product_a").join(named("b"), "product_b"), fact.agg(F.countDistinct("order_id").alias("_n")))
    both = F.col("orders_both").cast("double")
    return found.select(
        "product_a", "product_b", "orders_a", "orders_b", "orders_both", (both / F.col("orders_a")).alias("confidence_ab"),
        (both / F.col("orders_b")).alias("confidence_ba"), (both * F.col("_n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
