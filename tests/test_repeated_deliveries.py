"""Deliveries that follow each other: merges build on the last one, streams notice replaced files."""

import pytest
from conftest import data_dir

from orderlens.operators.cleanse import clean_lines
from orderlens.plans.warehouse import dim_customers_insert_ignore, dim_products_insert_ignore, fact_orders_upsert
from orderlens.sources.sinks import publish_table
from orderlens.sources.tables import read_extract, read_table, table_path


@pytest.mark.parametrize(("job", "key"), [
    (dim_customers_insert_ignore, "customer_id"), (dim_products_insert_ignore, "product_id"), (fact_orders_upsert, "row_id")])
def test_merges_build_on_the_last_merge(spark, tmp_path, job, key):
    raw = read_extract(spark, data_dir("sf0.001"))

    def merged_keys(name, lines, out):
        base = str(tmp_path / name)
        publish_table(lines, table_path(base, "order_extract"))
        for table in ("fact_orders", "dim_customers", "dim_products"):
            publish_table(read_table(spark, data_dir("sf0.001"), table).limit(0), table_path(base, table))
        return sorted(r[0] for r in job(spark, base, str(tmp_path / out)).select(key).collect())

    first = merged_keys("monday", raw.where("row_id % 20 = 0"), "warehouse")
    both = merged_keys("tuesday", raw.where("row_id % 20 > 0"), "warehouse")
    assert both == merged_keys("all", raw, "elsewhere") and len(first) < len(both)
