"""Planted-signal forecasts, streaming restarts in any arrival order, sinks and warehouse rules."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from orderlens.operators import forecast as fc
from orderlens.operators import rfm
from orderlens.operators.cleanse import clean_lines, enrich
from orderlens.schema import EXTRACT_SCHEMA
from orderlens.sources.sinks import export_csv, publish_table, read_csv_export, write_jdbc_table
from orderlens.sources.tables import read_extract
from orderlens.streaming import jobs


def _planted_series(spark, keys=("K1", "K2", "K3")):
    rows = []
    for j, key in enumerate(keys):
        for i in range(48):
            ds = dt.date(2015 + i // 12, i % 12 + 1, 1)
            y = 1000 + 40 * i * (j + 1) + 300 * math.sin(2 * math.pi * (i % 12) / 12)
            rows.append((key, ds, Decimal(f"{y:.4f}")))
    return spark.createDataFrame(rows, "sk string, ds date, y decimal(22,4)")


def test_forecast_recovers_trend_and_season_for_many_keys(spark):
    series = _planted_series(spark)
    rows, models = fc.forecast(series, ["sk"])
    rows = rows.cache()
    counts = {r["sk"]: r["count"] for r in rows.groupBy("sk").count().collect()}
    assert counts == {"K1": 54, "K2": 54, "K3": 54}
    assert {r["n_train"] for r in models.collect()} == {44}
    bad = rows.filter((F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat") > F.col("yhat_upper"))).count()
    assert bad == 0
    acc = {r["sk"]: r for r in fc.accuracy(rows, series, ["sk"]).collect()}
    for r in acc.values():
        assert r["months_used"] == 4 and r["mape"] < 5.0
    fwd = fc.forward(rows, series, ["sk"], 6).collect()
    assert len(fwd) == 18 and {r["label"] for r in fwd if r["sk"] == "K1"} >= {"Jan 2019", "Jun 2019"}


def test_seasonal_naive_is_not_better_on_the_sample(spark):
    lines = clean_lines(read_extract(spark, data_dir("sf0.001")))
    series, keys = fc.keyed(fc.monthly_series(lines))
    rows, _ = fc.forecast(series, keys)
    mape = fc.accuracy(rows, series, keys).collect()[0]["mape"]
    held = fc.split_holdout(series, keys).filter("is_holdout").select("ds", "y").collect()
    byds = {r["ds"]: float(r["y"]) for r in series.collect()}
    naive = []
    for r in held:
        prev = byds.get(dt.date(r["ds"].year - 1, r["ds"].month, 1))
        if prev is not None and float(r["y"]) != 0:
            naive.append(abs(float(r["y"]) - prev) / abs(float(r["y"])))
    assert mape <= 100.0 * sum(naive) / len(naive) * 1.5


def test_short_series_are_skipped(spark):
    s = spark.createDataFrame([("A", dt.date(2018, 1, 1), Decimal("5"))], "sk string, ds date, y decimal(22,4)")
    assert fc.fit_models(s, ["sk"]).count() == 0
    assert fc.skipped_series(s, ["sk"]).count() == 1


def _landing_files(spark, tmp_path, parts=4, seed=3):
    """The extract split into several files, written in a shuffled order."""
    raw = read_extract(spark, data_dir("odd"))
    landing = tmp_path / "landing"
    pieces = raw.withColumn("_p", F.pmod(F.xxhash64("row_id", "order_id", "customer_name"), F.lit(parts)))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    return raw, pieces, order, str(landing)


def test_delayed_alerts_emit_each_row_once(spark, tmp_path):
    raw, pieces, order, landing = _landing_files(spark, tmp_path, parts=3)
    root = str(tmp_path / "alerts")
    for n, p in enumerate(order):
        pieces.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(
            os.path.join(landing, f"order_extract_{n}.parquet"))
        out = jobs.streaming_delayed_lines(spark, landing, root=root)
    ids = [r["row_id"] for r in out.select("row_id").collect()]
    assert len(ids) == len(set(ids))
    assert all(r["delivery_days"] > 5 for r in out.collect())
    exact = enrich(clean_lines(raw)).filter(F.col("is_delayed") == 1).select(
        "row_id", "order_id", "customer_id", "ship_mode", "region", "order_date", "ship_date", "delivery_days")
    assert_same_rows(rows_of_spark(out), rows_of_spark(exact))
    alerts = spark.read.parquet(os.path.join(root, "alerts"))
    alert_ids = [r["row_id"] for r in alerts.select("row_id").collect()]
    assert len(alert_ids) == len(set(alert_ids)) and set(ids) <= set(alert_ids)


def test_alerts_for_losing_copies_and_replaced_files(spark, tmp_path):
    """Made-up lines: an alert needs a line that counts, and outlives both corrections and replaced files."""
    landing, root = str(tmp_path / "landing"), str(tmp_path / "store")

    def deliver(name, *lines):
        rows = [(i, order, "1/3/2018", ship, "c", "p", Decimal(1)) for i, order, ship in lines]
        given = spark.createDataFrame(
            rows, "row_id long, order_id string, order_date string, ship_date string, customer_id string, "
            "product_id string, sales decimal(12,4)")
        columns = [F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA]
        given.select(*columns).coalesce(1).write.mode("overwrite").parquet(f"{landing}/order_extract_{name}.parquet")
        out = jobs.streaming_delayed_lines(spark, landing, root=root)
        alerts = jobs.line_store(spark, landing, root).read_alerts(spark)
        return [sorted((r.row_id, r.delivery_days) for r in t.collect()) for t in (out, alerts)]

    assert deliver("a", (1, "A", "2/3/2018"), (2, "B", "9/3/2018")) == [[(2, 8)], [(2, 8)]]
    # Line 1 also comes late, but that copy loses; line 2 is replaced by a punctual copy.
    assert deliver("b", (1, "B", "9/3/2018"), (2, "A", "2/3/2018")) == [[], [(2, 8)]]
    assert deliver("c", (2, "0", "8/3/2018"), (3, "A", "9/3/2018")) == [[(2, 7), (3, 8)], [(2, 8), (3, 8)]]
    # Replacing a file starts the stream again.
    assert deliver("a", (2, "B", "9/3/2018"), (4, "A", "9/3/2018")) == [[(1, 8), (2, 7), (3, 8), (4, 8)], [(1, 8), (2, 8), (3, 8), (4, 8)]]


def test_csv_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, ' lead and trail ', 'say "hi", ok', None, Decimal("1.5000")), (2, "", "line\nbreak", "x", None)],
        "id int, a string, b string, c string, s decimal(12,4)",
    )
    path = str(tmp_path / "out")
    export_csv(df, path)
    export_csv(df, path)
    back = read_csv_export(spark, path, df.schema)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0] == (1, " lead and trail ", 'say "hi", ok', None, Decimal("1.5000"))
    assert got[1][2] == "line\nbreak"
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "id,a,b,c,s"


def test_publish_table_replaces_in_one_step(spark, tmp_path):
    target = str(tmp_path / "t.parquet")
    publish_table(spark.range(5), target)
    merged = spark.read.parquet(target).union(spark.range(5, 8))
    publish_table(merged, target)
    assert spark.read.parquet(target).count() == 8
    assert sorted(os.listdir(tmp_path)) == ["t.parquet"]


def test_jdbc_write_round_trip(spark):
    url = "jdbc:derby:memory:orderlens_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(1, "Zoë"), (2, "Ana")], "id int, name string")
    write_jdbc_table(df, url, "people", props)
    write_jdbc_table(df.limit(1), url, "people", props)
    back = spark.read.jdbc(url, "people", properties=props).collect()
    assert [tuple(r) for r in back] == [(1, "Zoë")]


def test_approximate_rfm_scores_stay_close(spark):
    lines = clean_lines(read_extract(spark, data_dir("sf0.01")))
    metrics = rfm.rfm_metrics(lines).cache()
    exact = {(r["customer_id"], r["customer_name"]): r for r in rfm.rfm_scores(metrics).collect()}
    approx = {(r["customer_id"], r["customer_name"]): r for r in rfm.rfm_scores_approx(metrics).collect()}
    assert exact.keys() == approx.keys()
    same = 0
    for k, e in exact.items():
        a = approx[k]
        diffs = [abs(e[c] - a[c]) for c in ("r_score", "f_score", "m_score")]
        assert max(diffs) <= 1
        same += max(diffs) == 0
    assert same >= 0.98 * len(exact)


def test_extract_schema_is_fixed():
    assert [f.name for f in EXTRACT_SCHEMA.fields][0] == "row_id" and len(EXTRACT_SCHEMA.fields) == 18


def test_later_smaller_version_retracts_the_earlier_line(spark, tmp_path):
    # Two made-up versions of one line: the later file holds the smaller (winning) version.
    base_row = [5, "O-9", "3/1/2017", "8/1/2017", "Standard Class", "C-9", "Zed", "Consumer", "US", "Reno",
                "Nevada", "89501", "West", "P-9", "Technology", "Phones", "Desk phone", Decimal("10.0000")]
    later = list(base_row)
    later[6] = "Amy"
    later[12] = "East"
    landing = tmp_path / "landing"
    root = str(tmp_path / "store")
    for n, row in enumerate([base_row, later]):
        spark.createDataFrame([tuple(row)], EXTRACT_SCHEMA).coalesce(1).write.parquet(
            str(landing / f"order_extract_{n}.parquet"))
        out = jobs.streaming_regional_kpis(spark, str(landing), root=root)
    got = [(r["region"], r["total_sales"]) for r in out.collect()]
    assert got == [("East", Decimal("10.0000"))]
    changes = jobs.line_store(spark, str(landing), root).read_changes(spark)
    signs = sorted((r["batch_id"], r["sign"], r["customer_name"]) for r in changes.collect())
    assert signs == [(0, 1, "Zed"), (1, -1, "Zed"), (1, 1, "Amy")]


def _failing_frame(spark, n=50):
    """A frame whose computation fails on one row, to stop a write midway."""
    return spark.range(n).select(F.when(F.col("id") == n - 1, F.raise_error(F.lit("stopped"))).otherwise(
        F.col("id")).alias("id"))


def test_failed_publish_keeps_the_old_table(spark, tmp_path):
    target = str(tmp_path / "t.parquet")
    publish_table(spark.range(3), target)
    with pytest.raises(Exception):
        publish_table(_failing_frame(spark), target)
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [0, 1, 2]
    assert sorted(os.listdir(tmp_path)) == ["t.parquet"]


def test_failed_database_write_keeps_the_old_table(spark):
    url = "jdbc:derby:memory:orderlens_fail;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc_table(spark.range(3), url, "kept", props)
    with pytest.raises(Exception):
        write_jdbc_table(_failing_frame(spark), url, "kept", props)
    assert spark.read.jdbc(url, "kept", properties=props).count() == 3
