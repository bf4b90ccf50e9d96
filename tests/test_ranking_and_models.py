"""Exact quantile scores against brute force, and the delay split, metrics and models."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens.operators import delay as dm
from orderlens.operators.ranking import SortedKeys, quantile_score
from orderlens.plans.delay import delay_risk_scoring_etl


def brute_score(values, q=5):
    """score = max(1, ceil(q (rank - 1) / (n - 1))) with rank = 1 + count of smaller values."""
    n = len(values)
    out = []
    for v in values:
        rank = 1 + sum(1 for w in values if w < v)
        out.append(1 if n <= 1 else max(1, math.ceil(q * (rank - 1) / (n - 1))))
    return out


@pytest.mark.parametrize(
    "values",
    [
        list(range(1, 794)),
        [7] * 40,
        [3],
        [random.Random(1).choice([1, 2, 2, 3, 9, 9, 9, 15]) for _ in range(211)],
        [random.Random(2).randint(-5, 500) for _ in range(997)],
    ],
    ids=["1..793", "all-equal", "one-row", "heavy-ties", "random"],
)
def test_quantile_score_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r["id"]: r["score"] for r in quantile_score(df, ["v"]).collect()}
    assert [got[i] for i in range(len(values))] == brute_score(values)


def test_quintiles_of_793_values_match_qcut_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 794)], "v long")
    sizes = sorted(quantile_score(df, ["v"]).groupBy("score").count().collect())
    assert [r["count"] for r in sizes] == [159, 158, 159, 158, 159]
    ref = pd.qcut(pd.Series(range(1, 794)), 5, labels=[1, 2, 3, 4, 5]).value_counts().sort_index().tolist()
    assert [r["count"] for r in sizes] == ref


def test_composite_key_positions(spark):
    rows = [(f % 3, f"id{f:04d}", None if f % 7 == 0 else f"n{f}") for f in range(300)]
    df = spark.createDataFrame(rows, "freq long, cid string, name string")
    keys = SortedKeys(df, ["freq", "cid", "name"])
    ordered = sorted(rows, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or "")))
    got = keys.at([0, 99, 150, 299])
    assert keys.n == 300
    assert [got[p] for p in (0, 99, 150, 299)] == [ordered[p] for p in (0, 99, 150, 299)]


def test_test_sizes_largest_remainder():
    assert dm.test_sizes({0: 8015, 1: 1785}) == {0: 1603, 1: 357}
    assert sum(dm.test_sizes({0: 3, 1: 3}).values()) == 2
    assert dm.test_sizes({0: 2, 1: 2}) == {0: 0, 1: 1}


def test_split_and_folds_exact_and_disjoint(spark):
    rows = [(i, 1 if i % 5 == 0 else 0) for i in range(1, 9801)]
    df = spark.createDataFrame(rows, "row_id long, is_delayed int")
    s = dm.stratified_split(df).cache()
    counts = {(r["split"], r["is_delayed"]): r["count"] for r in s.groupBy("split", "is_delayed").count().collect()}
    assert counts[("test", 1)] + counts[("test", 0)] == 1960
    assert counts[("test", 1)] == 392
    folds = {(r["fold"], r["is_delayed"]): r["count"] for r in s.groupBy("fold", "is_delayed").count().collect()}
    for label, n_c in ((1, 1960), (0, 7840)):
        sizes = [folds[(k, label)] for k in range(5)]
        assert sum(sizes) == n_c and max(sizes) - min(sizes) <= 1
    again = dm.stratified_split(df.repartition(7))
    a = {r["row_id"]: r["split"] for r in s.collect()}
    b = {r["row_id"]: r["split"] for r in again.collect()}
    assert a == b


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "is_delayed int, probability double")
    roc = dm.roc_points(df)
    assert dm.auc_of(roc).collect()[0]["auc"] == pytest.approx(0.875)
    pts = sorted((r["fpr"], r["tpr"]) for r in roc.collect())
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)


def test_classification_report_against_counts(spark):
    data = [(1, 0.9), (1, 0.2), (0, 0.7), (0, 0.1), (0, 0.3)]
    df = spark.createDataFrame(data, "is_delayed int, probability double")
    rep = {r["label"]: r for r in dm.classification_report(df).collect()}
    assert rep["Delayed"]["precision"] == pytest.approx(0.5) and rep["Delayed"]["recall"] == pytest.approx(0.5)
    assert rep["On Time"]["precision"] == pytest.approx(2 / 3) and rep["On Time"]["recall"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["support"] == 5
    assert rep["weighted avg"]["recall"] == pytest.approx(0.6)


def _planted_rows(spark, n=3000):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        mode = rng.choice(["Standard Class", "First Class", "Second Class", "Same Day"])
        month = rng.randint(1, 12)
        late = 1 if mode == "Standard Class" and rng.random() < 0.6 else 0
        rows.append((i, rng.choice(["A", "B"]), rng.choice(["a1", "a2", "b1"]), "Consumer", mode,
                     rng.choice(["East", "West"]), month, (month - 1) // 3 + 1, late))
    schema = ("row_id long, category string, sub_category string, segment string, ship_mode string, "
              "region string, order_month int, order_quarter int, is_delayed int")
    return spark.createDataFrame(rows, schema)


def test_models_recover_planted_signal(spark):
    rows = dm.stratified_split(dm.encode(_planted_rows(spark))).cache()
    train = dm.collapse(rows.filter("split = 'train'"))
    test = rows.filter("split = 'test'")
    for model in (dm.fit_logistic(train), dm.fit_gbt(train, n_trees=20)):
        auc = dm.auc_of(dm.roc_points(dm.score(model, test))).collect()[0]["auc"]
        assert auc > 0.75
    imp = dm.feature_importances(dm.fit_gbt(train, n_trees=20), spark).collect()
    assert imp[0]["feature"] == "ship_mode" and sum(r["importance"] for r in imp) == pytest.approx(1.0)


def test_weighted_fit_equals_fit_on_every_line(spark):
    rows = dm.encode(_planted_rows(spark, 800))
    collapsed = dm.collapse(rows)
    full = VectorAssembler(inputCols=dm.FEATURE_COLS, outputCol="features").transform(rows).select(
        "features", F.col("is_delayed").cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    a = dm.fit_logistic(collapsed)
    b = dm.fit_logistic(full)
    assert list(a.coefficients) == pytest.approx(list(b.coefficients), rel=1e-3, abs=1e-4)


def test_etl_risk_scores_rank_delayed_lines_first(spark, tmp_path):
    scored = delay_risk_scoring_etl(spark, data_dir("sf0.001"), out=str(tmp_path / "out"))
    auc = dm.auc_of(dm.roc_points(scored.withColumnRenamed("delay_probability", "probability"))).collect()[0]["auc"]
    assert auc > 0.6
    same = scored.groupBy("ship_mode", "region", "category", "order_month").agg(
        F.countDistinct("delay_probability").alias("n"))
    assert same.filter("n > 1").count() == 0
