"""Estimates stay within their error bounds; forecast reports agree with the forecast."""

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from orderlens.operators import approx
from orderlens.operators.cleanse import with_delivery
from orderlens.plans import forecast


def test_distinct_counts_are_within_five_percent(spark):
    n = F.col("id")
    lines = spark.range(150_000).select(
        F.when(n % 3 > 0, "West").alias("region"), F.date_add(F.lit(dt.date(2017, 12, 1)), (n % 60).cast("int")).alias("order_date"),
        F.format_string("C%d", n % 40_009).alias("customer_id"), F.format_string("O%d", F.floor(n / 2)).alias("order_id"))
    exact = {(r.region, r.y): r for r in lines.groupBy("region", F.year("order_date").alias("y")).agg(
        F.countDistinct("customer_id").alias("customers"), F.countDistinct("order_id").alias("orders"), F.count("*").alias("lines")).collect()}
    found = approx.approx_distinct_customers(lines).collect()
    assert len(found) == len(exact) == 4
    for r in found:
        e = exact[r.region, r.order_year]
        assert r.lines == e.lines
        assert abs(r.customers - e.customers) <= 0.05 * e.customers and abs(r.orders - e.orders) <= 0.05 * e.orders


def test_delivery_quantiles_are_within_one_percent_of_their_rank(spark):
    n = F.col("id")
    lines = spark.range(60_000).select(
        F.when(n % 2 == 0, "Same Day").alias("ship_mode"), F.lit(dt.date(2017, 1, 1)).alias("order_date"),
        F.when(n % 7 > 0, F.date_add(F.lit(dt.date(2017, 1, 1)), F.pmod(F.xxhash64(n), F.lit(900)).cast("int"))).alias("ship_date"))
    days: dict = {}
    for r in with_delivery(lines).where("delivery_days is not null").select("ship_mode", "delivery_days").collect():
        days.setdefault(r.ship_mode, []).append(r.delivery_days)
    found = approx.approx_delivery_quantiles(lines).collect()
    assert {r.ship_mode for r in found} == set(days)
    for r in found:
        group = days[r.ship_mode]
        assert r.lines == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(d <= v for d in group) >= (q - 0.01) * len(group) and sum(d < v for d in group) <= (q + 0.01) * len(group)


def test_forecast_reports_agree(spark, tmp_path):
    base = data_dir("sf0.001")
    ahead = forecast.forward_forecast(spark, base).collect()
    assert tuple(forecast.forecast_six_month_total(spark, base).first()) == (sum(r.forecast for r in ahead), 6)
    trend = {r.ds: r.trend for r in forecast.sales_forecast(spark, base, str(tmp_path)).collect()}
    observed = forecast.forecast_trend_component(spark, base).collect()
    assert observed and all(trend[r.ds] == r.trend for r in observed)
