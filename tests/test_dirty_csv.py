"""Hand-made edge cases: a dirty raw CSV through ingest, cleansing, the star build and the KPIs.

The rows below are invented for this test (names, places and amounts are made up).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import kpi, rfm
from orderlens.operators.cleanse import clean_lines, enrich, quarantine, with_postal_default
from conftest import data_dir
from orderlens.plans import warehouse as jobs
from orderlens.schema import EXTRACT_SCHEMA
from orderlens.sources.tables import read_orders_csv, read_table

DIRTY_CSV = """Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,O-1,03/01/2017,08/01/2017,Standard Class,C-1,Ada North,Consumer,US,Reno,Nevada,89501,West,P-1,Technology,Phones,Desk phone,1000
2,O-1,03/01/2017,08/01/2017,Standard Class,C-1,Ada North,Consumer,US,Reno,Nevada,89501,West,P-2,Office Supplies,Paper,"Pad 8"", ruled",199.99
3,O-2,28/12/2017,3/1/2018,Standard Class,C-2, Bo East ,home office,US,Barre,Vermont,,East,P-3,Furniture,Chairs,Stool,200
3,O-2,28/12/2017,3/1/2018,Standard Class,C-2, Bo East ,home office,US,Barre,Vermont,,East,P-3,Furniture,Chairs,Stool,200
4,O-3,1/4/2018,1/4/2018,Same Day,C-1,Ada North,Consumer,US,Boston,Massachusetts,02108,East,P-1,Technology,Phones,Desk phone v2,999.99
5,O-4,30/06/2018,02/07/2018,First Class,C-3,Cy South,CORPORATE,US,Mobile,Alabama,36602,South,P-2,Office Supplies,Paper,"Pad 8"", ruled",0.125
6,O-5,23/12/2018,30/12/2018,Standard Class,C-2,Bo East,Home Office,US,Barre,Vermont,,East,P-3,Furniture,Chairs,Stool,50
"""


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "orders.csv"
    path.write_text(DIRTY_CSV, encoding="utf-8")
    raw = read_orders_csv(spark, str(path))
    return raw, clean_lines(raw).cache()


def test_derived_fields(lines):
    _, clean = lines
    rows = enrich(with_postal_default(clean)).orderBy("row_id").collect()
    assert [r["delivery_days"] for r in rows] == [5, 5, 6, 0, 2, 7]
    assert [r["is_delayed"] for r in rows] == [0, 0, 1, 0, 0, 1]
    assert [r["revenue_band"] for r in rows] == [
        "High (>$1K)", "Low (<$200)", "Medium ($200-$1K)", "Medium ($200-$1K)", "Low (<$200)", "Low (<$200)",
    ]
    assert [r["postal_code"] for r in rows][2:4] == ["00000", "02108"]
    assert rows[5]["postal_code"] == "00000"
    assert rows[2]["customer_name"] == "Bo East" and rows[2]["segment"] == "Home Office"
    assert rows[4]["segment"] == "Corporate"
    assert rows[1]["product_name"] == 'Pad 8", ruled'


def test_rfm_metrics(lines):
    _, clean = lines
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in rfm.rfm_metrics(clean).collect()}
    assert got["C-1"] == (267, 2, Decimal("2199.9800"))
    assert got["C-2"] == (1, 2, Decimal("250.0000"))
    assert got["C-3"] == (177, 1, Decimal("0.1250"))


def test_unreadable_date_and_short_row_fail_the_read(spark, tmp_path):
    bad_date = DIRTY_CSV.replace("03/01/2017,08/01/2017", "31/02/2017,08/01/2017", 1)
    p = tmp_path / "bad.csv"
    p.write_text(bad_date, encoding="utf-8")
    clean = clean_lines(read_orders_csv(spark, str(p)))
    assert 1 not in [r["row_id"] for r in clean.collect()]
    short = DIRTY_CSV + "7,O-6,1/1/2018\n"
    p2 = tmp_path / "short.csv"
    p2.write_text(short, encoding="utf-8")
    with pytest.raises(Exception):
        read_orders_csv(spark, str(p2)).collect()


def test_churn_thresholds(spark):
    as_of = dt.date(2019, 1, 1)
    rows = []
    for i, idle in enumerate([180, 181, 365, 366]):
        last = as_of - dt.timedelta(days=idle)
        rows.append((i, f"O-{i}", last, last, "Same Day", f"C-{i}", "P-1", Decimal("1.0000"), 0, 0))
    fact = spark.createDataFrame(
        rows,
        "row_id long, order_id string, order_date date, ship_date date, ship_mode string, customer_id string, "
        "product_id string, sales decimal(12,4), delivery_days int, is_delayed int",
    )
    cust = spark.createDataFrame(
        [(f"C-{i}", f"Name {i}", "Consumer", "West") for i in range(4)],
        "customer_id string, customer_name string, segment string, region string",
    )
    got = {r["customer_id"]: r["churn_status"] for r in kpi.customer_lifetime_churn(fact, cust, as_of).collect()}
    assert got == {"C-0": "Active", "C-1": "At Risk", "C-2": "At Risk", "C-3": "Churn Risk"}


def test_growth_after_missing_and_zero_year(spark):
    rows = [
        (1, "A", dt.date(2015, 1, 1), Decimal("100")),
        (2, "B", dt.date(2017, 1, 1), Decimal("0")),
        (3, "C", dt.date(2018, 1, 1), Decimal("50")),
    ]
    fact = spark.createDataFrame(rows, "row_id long, order_id string, order_date date, sales decimal(12,4)")
    fact = fact.withColumn("customer_id", F.lit("C"))
    got = [(r["yr"], r["yoy_growth_pct"]) for r in kpi.annual_kpis(fact).orderBy("yr").collect()]
    assert got == [(2015, None), (2017, -100.0), (2018, None)]


def test_hot_group_of_copies_is_counted_not_repeated(spark):
    # Made-up extract in which one row_id is repeated many times, plus a differing copy.
    base = ("1", "O-1", "3/1/2017", "8/1/2017", "Same Day", "C-1", "Ada", "Consumer", "US", "Reno", "Nevada",
            "89501", "West", "P-1", "Technology", "Phones", "Desk phone", "10")
    rows = [base] * 500 + [base[:6] + ("Ada ",) + base[7:]] * 3 + [("2",) + base[1:]]
    schema = "row_id string, " + ", ".join(f"c{i} string" for i in range(1, 17)) + ", sales string"
    raw = spark.createDataFrame(rows, schema)
    raw = raw.select(*[raw[i].cast(f.dataType).alias(f.name) for i, f in enumerate(EXTRACT_SCHEMA.fields)])
    q = quarantine(raw)
    assert q.count() == 2
    assert q.agg(F.sum("copies")).collect()[0][0] == 502
    assert clean_lines(raw).count() == 2


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_read_row_is_kept_or_quarantined(spark, tmp_path, sf):
    out = str(tmp_path / "out")
    jobs.ingest_order_extract(spark, data_dir(sf), out=out).count()
    report = {r["stage"]: r["rows"] for r in read_table(spark, out, "ingest_report").collect()}
    assert report["read"] == report["kept"] + report["quarantined"]
    assert report["quarantined"] == read_table(spark, out, "quarantine").agg(F.sum("copies")).collect()[0][0]
