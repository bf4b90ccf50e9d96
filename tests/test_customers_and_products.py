"""Recommendations, pairs, classes and churn on planted data; all customers and orders are made up."""

import datetime
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from orderlens.operators import products
from orderlens.operators.churn import churn_probability
from orderlens.sources.sinks import publish_table

FACT = "row_id long, customer_id string, order_id string, order_date date, product_id string, sales decimal(12,4)"


def test_large_orders_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(products, "PIECE_PRODUCTS", 4)
    rng = random.Random(3)
    orders = {o: set(rng.sample(range(40), 30 if o == 0 else rng.randrange(1, 6))) for o in range(60)}
    rows = [(o * 100 + p, "c", f"o{o}", datetime.date(2020, 1, 1), f"p{p:02}", Decimal(1)) for o, held in orders.items() for p in held] * 2
    got = {(r.product_a, r.product_b): r.orders_both for r in products.bought_together(spark.createDataFrame(rows, FACT), 3).collect()}
    pairs = Counter((f"p{a:02}", f"p{b:02}") for held in orders.values() for a, b in itertools.combinations(sorted(held), 2))
    assert got == {pair: n for pair, n in pairs.items() if n >= 3}


@pytest.mark.parametrize(("sales", "classes"), [
    ([5, 5, 5, 5], "AAAA"), ([80, 15, 5], "ABC"), ([0, 0], "CC"), ([10, -10], "CC"), ([79, 2, 14, 5], "AABC")])
def test_abc_classes(spark, sales, classes):
    """Ties, exact borders, and totals of 0. Lines of unlisted products don't count."""
    day = datetime.date(2020, 1, 1)
    fact = spark.createDataFrame([(i, "c", "o", day, f"p{i}", Decimal(s)) for i, s in enumerate(sales) if s] + [(99, "c", "o", day, "gone", Decimal(900))], FACT)
    listed = spark.createDataFrame([(f"p{i}", "x", "y") for i in range(len(sales))], "product_id string, category string, sub_category string")
    got = {r.product_id: r for r in products.abc_classes(fact, listed).collect()}
    ranked = sorted(range(len(sales)), key=lambda i: (-sales[i], f"p{i}"))
    assert [got[f"p{i}"].sales_rank for i in ranked] == list(range(1, len(sales) + 1))
    assert "".join(got[f"p{i}"].abc_class for i in ranked) == "".join(classes)
    assert all((r.cumulative_pct is None) == (sum(sales) == 0) for r in got.values())


def habits(until=1500):
    """Half of the customers buy every 30 days; the others stop at some time."""
    rng = random.Random(5)
    rows = []
    for c in range(240):
        end = 1500 if c % 2 else rng.randrange(200, 1400)
        rows += [(len(rows) + i, f"c{c}", f"o{c}-{d}", datetime.date(2015, 1, 1) + datetime.timedelta(days=d), "p", Decimal(10))
                 for i, d in enumerate(range(rng.randrange(30), min(end, until), 30))]
    return rows


def test_churn_rests_on_earlier_rows_only(spark):
    as_of = datetime.date(2015, 1, 1) + datetime.timedelta(days=1200)
    first = {r.customer_id: r for r in churn_probability(spark.createDataFrame(habits(), FACT), as_of).collect()}
    later = [r for r in habits() if r[3] <= as_of] + [(10**6, "c0", "new", as_of + datetime.timedelta(days=1), "p", Decimal(9)), (10**6 + 1, "late", "x", as_of + datetime.timedelta(days=5), "p", Decimal(9))]
    again = {r.customer_id: r for r in churn_probability(spark.createDataFrame(later, FACT), as_of).collect()}
    assert set(first) == set(again) and all(first[c].churn_probability == pytest.approx(again[c].churn_probability, abs=2e-6) for c in first)
    gone = [r.churn_probability for r in first.values() if not r.came_back]
    stayed = [r.churn_probability for r in first.values() if r.came_back]
    assert sum(g > s for g in gone for s in stayed) > 0.9 * len(gone) * len(stayed)
