"""Named tables, versions behind a small file, restated lines, and backtests."""

import datetime
import random

import pytest
from conftest import assert_same_rows, data_dir, rows_of_spark

from orderlens.operators import forecast as fc
from orderlens.plans import forecast, publishing, warehouse
from orderlens.schema import FACT_COLUMNS
from orderlens.sources import versions
from orderlens.sources.sinks import publish_table
from orderlens.sources.tables import read_extract, read_table, table_path


def test_published_tables_are_queried_by_name_and_replaced(spark, tmp_path):
    small = str(tmp_path / "small")
    publish_table(read_extract(spark, data_dir("sf0.001")).where("region = 'West'"), table_path(small, "order_extract"))
    for base in (data_dir("sf0.001"), small, small):
        counts = {r.tbl: r.cnt for r in publishing.publish_warehouse_catalog(spark, base, "tested_warehouse").collect()}
        fact = warehouse.star_schema_load(spark, base, str(tmp_path / "out"))
        named = spark.sql("SELECT * FROM `tested_warehouse`.fact_orders")
        assert named.dtypes == fact.dtypes and counts["fact_orders"] == fact.count() > 0
        assert_same_rows(rows_of_spark(named), rows_of_spark(fact))
        joined = spark.sql("SELECT count(*) FROM `tested_warehouse`.fact_orders JOIN `tested_warehouse`.dim_customers USING (customer_id) "
                           "JOIN `tested_warehouse`.dim_products USING (product_id)").first()[0]
        assert joined == counts["fact_orders"]
    assert {r.region for r in spark.sql("SELECT region FROM `tested_warehouse`.kpi_regional").collect()} == {"West"}
    publish_table(read_extract(spark, small).limit(0), table_path(small, "order_extract"))
    assert [r.cnt for r in publishing.publish_warehouse_catalog(spark, small, "tested_warehouse").collect()] == [0] * 6


class StoppedError(BaseException):
    """Stands for a killed process."""


@pytest.mark.parametrize("written", [False, True])
def test_readers_find_a_whole_version_after_a_stop(spark, tmp_path, monkeypatch, written):
    """The run stops while it writes the second version, or just before the small file names it."""
    table = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, table)
    first = versions.publish_version(spark.range(5), table)
    reader = versions.read_version(spark, table)

    def stop(spark, table, names):
        if not written:
            (tmp_path / "numbers" / names[-1] / "_SUCCESS").unlink()
        raise StoppedError

    with monkeypatch.context() as m:
        m.setattr(versions, "_point_to", stop)
        with pytest.raises(StoppedError):
            versions.publish_version(spark.range(9), table)
    assert versions.read_version(spark, table).count() == 5
    second = versions.publish_version(versions.read_version(spark, table).union(spark.range(5, 7)), table)
    assert versions.read_version(spark, table).count() == 7 and reader.count() == 5
    assert versions.published_versions(spark, table) == [first, second]
    assert versions.read_version(spark, table, first).count() == 5


def test_restated_lines_have_old_and_new_values(spark, tmp_path):
    base, out = data_dir("odd"), str(tmp_path)
    report = publishing.sales_restatement_report(spark, base, out).collect()
    lines = read_table(spark, out, "restated_lines").collect()
    before = {r.row_id: r for r in read_table(spark, base, "fact_orders").select(*FACT_COLUMNS).collect()}
    assert sum(r.lines_changed for r in report) == sum(r.old is not None for r in lines) > 0
    assert sum(r.lines_added for r in report) == sum(r.old is None for r in lines) == sum(r.lines_after - r.lines_before for r in report)
    assert all(r.new != r.old and (r.old is None) == (r.row_id not in before) for r in lines)
    assert all(r.old == before[r.row_id] for r in lines if r.old)


def test_backtest_forecasts_use_earlier_months_only(spark):
    """A series of 40 months, one of 9 with a gap, and one under NULL keys; later amounts are then changed."""
    rng = random.Random(7)
    month = lambda i: datetime.date(2015 + i // 12, i % 12 + 1, 1)
    rows = [("West", "A", month(i), 100.0 + i + 20 * (i % 12 == 11) + rng.random()) for i in range(40)]
    rows += [("East", None, month(i), 50.0 + i) for i in range(10) if i != 3] + [(None, None, month(i), 5.0) for i in range(5)]
    run = lambda data: fc.backtest(fc.rolling_folds(spark.createDataFrame(data, "region string, category string, ds date, y double"), ["region", "category"]), ["region", "category"]).collect()
    got = {(r.region, r.fold, r.ds): r for r in run(rows)}
    west = sorted({(f, d) for region, f, d in got if region == "West"})
    assert west == sorted((f, month(40 - 4 * f + j)) for f in range(1, 7) for j in range(4))
    assert sorted({f for region, f, _ in got if region == "East"}) == [1] and not any(region is None for region, *_ in got)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in got.values())
    y = {(r[0], r[2]): r[3] for r in rows}
    for (region, fold, ds), r in got.items():
        year_before = ds.replace(year=ds.year - 1)
        assert r.naive == (y.get((region, year_before)) if year_before < min(d for g, f, d in got if (g, f) == (region, fold)) else None)
    changed = [(a, b, d, v * (3 if d >= month(32) else 1)) for a, b, d, v in rows]
    again = {(r.region, r.fold, r.ds): r.yhat for r in run(changed)}
    assert all(again[k] == r.yhat for k, r in got.items() if k[1] >= 2)


def test_backtest_job_writes_errors_and_skipped_folds(spark, tmp_path):
    out = str(tmp_path)
    tested = forecast.forecast_backtest(spark, data_dir("odd"), out)
    errors = read_table(spark, out, "backtest_errors").collect()
    assert {(r.region, r.category) for r in errors} == {(r.region, r.category) for r in tested.select("region", "category").distinct().collect()}
    assert all(r.months_model >= r.months_naive for r in errors) and any(r.mae_naive is not None for r in errors)
    assert read_table(spark, out, "backtest_skipped").where("train_months >= 2").count() == 0
