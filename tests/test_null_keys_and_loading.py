"""Series with NULL keys, delivered CSV files, the delay-risk option and streams that begin with invalid lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from orderlens.operators import delay, forecast
from orderlens.plans import forecast as forecast_jobs
from orderlens.plans import warehouse
from orderlens.plans.delay import delay_risk_scoring_etl
from orderlens.schema import CSV_HEADERS, EXTRACT_COLUMNS
from orderlens.sources.sinks import export_csv, read_csv_export
from orderlens.sources.tables import read_extract, read_orders_csv, read_table
from orderlens.streaming import jobs


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="orderlens-case-"), name)


def test_series_with_null_keys_are_forecast(spark):
    out = fresh("out")
    rows = forecast_jobs.keyed_sales_forecast(spark, data_dir("odd"), out)
    got = {(r.region, r.category) for r in rows.select("region", "category").distinct().collect()}
    series = forecast_jobs.monthly_series_by_key(spark, data_dir("odd")).select("region", "category").distinct()
    skipped = {(r.region, r.category) for r in read_table(spark, out, "forecast_skipped").collect()}
    assert got | skipped == {(r.region, r.category) for r in series.collect()} and any(None in k for k in got)
    assert read_table(spark, out, "forecast_accuracy_by_series").where("region is null or category is null").count()


def test_exact_fits_are_reported(spark):
    models = spark.createDataFrame([("a", 12, forecast.NOISE_FLOOR), ("b", 12, 0.1)], "k string, n_train int, sigma double")
    assert [tuple(r) for r in forecast.exact_fits(models, ["k"]).collect()] == [("a", 12)]


def test_codes_have_no_upper_bound(spark):
    rows = spark.range(12_000).select(F.format_string("v%05d", "id").alias("category"), *[F.lit(None).cast("string").alias(c) for c in delay.CODED[1:]])
    codes = delay.encode(rows).agg(F.max("category_code"), F.countDistinct("category_code"), F.max("region_code")).first()
    assert tuple(codes) == (11_999, 12_000, 0)


def test_training_rows_are_aggregated_in_parallel(spark):
    rows = spark.range(100).select(*[F.lit(1).alias(c) for c in delay.FEATURE_COLS], (F.col("id") % 2).alias(delay.LABEL))
    assert "Coalesce" not in delay.collapse(rows)._jdf.queryExecution().executedPlan().toString()


def delivered(spark, header, names):
    """A CSV file made from the extract, as the source system would deliver it."""
    path = fresh("orders.csv")
    raw = read_extract(spark, data_dir("odd"))
    columns = [F.col(EXTRACT_COLUMNS[CSV_HEADERS.index(n)]).alias(h) for n, h in zip(names, header)]
    raw.select(columns).write.options(header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, emptyValue="").csv(path)
    return path, raw


def test_csv_columns_are_matched_by_name(spark):
    names = CSV_HEADERS[::-1]
    path, raw = delivered(spark, names, names)
    loaded = warehouse.load_csv_extract(spark, path, fresh("tables"))
    want = raw.select([F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in EXTRACT_COLUMNS])
    assert loaded.columns == want.columns and loaded.exceptAll(want).isEmpty() and want.exceptAll(loaded).isEmpty()


def test_wrong_csv_header_fails(spark):
    path, _ = delivered(spark, ["Town" if n == "City" else n for n in CSV_HEADERS], CSV_HEADERS)
    with pytest.raises(ValueError, match="header"):
        read_orders_csv(spark, path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("product, parts", [('"Pad 8"", ruled"', True), ('"Pad\n8"", ruled"', False)])
def test_large_csv_file_is_read_in_parts_unless_records_span_lines(spark, tmp_path, ending, product, parts):
    # Made-up order lines.
    line = f"O-1,3/1/2017,,Same Day,C-1, Ada ,Consumer,US,Reno,Nevada,01234,West,P-1,Technology,Phones,{product},10"
    text = ending.join([",".join(CSV_HEADERS), *[f"{i},{line}" for i in range(2000)], "", ""])
    (tmp_path / "orders.csv").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_orders_csv(spark, str(tmp_path / "orders.csv"))
        assert (rows.rdd.getNumPartitions() > 1) == parts
        got = rows.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.row_id for r in got) == list(range(2000))
    name = 'Pad 8", ruled' if parts else 'Pad\n8", ruled'
    assert {(r.customer_name, r.ship_date, r.postal_code, r.product_name, r.sales) for r in got} == {(" Ada ", None, "01234", name, 10)}


def test_csv_export_keeps_empty_text_and_null(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b", c\nd')], "i int, t string")
    back = read_csv_export(spark, export_csv(df, fresh("csv")), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_delay_risk_leaves_other_columns_alone(spark):
    base, plain, scored = data_dir("sf0.001"), fresh("plain"), fresh("scored")
    before = warehouse.etl_daily_refresh(spark, base, plain)
    delay_risk_scoring_etl(spark, base, scored)
    after = read_table(spark, scored, "order_lines")
    assert after.where("delay_probability between 0 and 1").count() == before.count()
    assert after.select(*before.columns).exceptAll(before).isEmpty() and set(after.columns) - set(before.columns) == {"delay_probability"}


def test_stream_recovers_from_a_first_batch_without_valid_lines(spark):
    base, root = fresh("tables"), fresh("store")
    raw = read_extract(spark, data_dir("sf0.001")).limit(200)
    raw.withColumn("row_id", F.lit(None).cast("long")).write.parquet(f"{base}/order_extract.parquet")
    assert jobs.streaming_regional_kpis(spark, base, root).count() == 0
    raw.write.parquet(f"{base}/order_extract_2.parquet")
    assert jobs.streaming_regional_kpis(spark, base, root).count() > 0
