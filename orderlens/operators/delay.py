"""Delivery-delay classifiers on MLlib.

Model rows are clean lines with a known ship date; the label is
``is_delayed``.  The seven features are discrete (five category codes,
month and quarter), so a training set collapses to its distinct
(features, label) combinations with the line count as instance weight.
A weighted fit on the collapsed rows optimises exactly the same objective
as a fit on every line, and its size is bounded by the number of feature
combinations, not by the data, so 200 boosting rounds cost the same at any
scale.  Only scoring touches every line, and it is a narrow projection.

Split and folds are exact and reproducible: within each class, rows are
ordered by a seeded hash of row_id and cut at exact positions found by
:class:`orderlens.operators.ranking.SortedKeys` among the few rows near
them; no single-task window, and no sort of all rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleanse import with_delivery
from orderlens.operators.common import join_null_safe
from orderlens.operators.ranking import SortedKeys, key_greater
from orderlens.session import cut_lineage, materialize

CODED = ["category", "sub_category", "segment", "ship_mode", "region"]
FEATURES = ["category", "sub_category", "segment", "ship_mode", "region", "order_month", "order_quarter"]
FEATURE_COLS = [f"{c}_code" for c in CODED] + ["order_month", "order_quarter"]
LABEL = "is_delayed"

LOGISTIC = "logistic_regression"
BOOSTED = "gradient_boosting"


def model_rows(lines: DataFrame) -> DataFrame:
    """Clean lines with a known ship date, their delay label, month and quarter."""
    shipped = with_delivery(lines.filter(F.col("ship_date").isNotNull()))
    return shipped.withColumns(
        {
            "order_month": F.month("order_date").cast("int"),
            "order_quarter": F.quarter("order_date").cast("int"),
        }
    )


def code_table(rows: DataFrame) -> DataFrame:
    """(name, value, code) of all coded columns: a value's code is the number of distinct smaller values; NULL comes last.

    Found in one pass, and written so that the planner knows the table's size before it joins.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in CODED])
    values = rows.select(*CODED).distinct().select(F.inline(pairs)).distinct()
    order = Window.partitionBy("name").orderBy(F.asc_nulls_last("value"))
    return materialize(values.withColumn("code", (F.row_number().over(order) - 1).cast("int")), "codes")


def encode(rows: DataFrame) -> DataFrame:
    """Add ``<col>_code`` for the coded columns (codes fitted on all model rows)."""
    codes = code_table(rows)
    for c in CODED:
        own = codes.filter(F.col("name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        rows = join_null_safe(rows, own, [c], "left")
    return rows


def _hash_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("row_id"))


def test_sizes(class_counts: dict[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Exact test rows per class: t = ceil(test_size n) shared by largest remainder (label 1 first on a tie)."""
    n = sum(class_counts.values())
    frac = Fraction(str(test_size))
    t = -((-n * frac.numerator) // frac.denominator)
    base = {c: (t * k) // n for c, k in class_counts.items()} if n else {}
    left = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n) if n else 0, -c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42, folds: int = 5) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``fold`` (0..folds-1, stratified over all rows).

    Within each class rows are ordered by (xxhash64(seed, row_id), row_id):
    the first t_c rows are the test set, and consecutive blocks of that order
    are the folds.  The result does not depend on partitioning.
    """
    keyed = rows.withColumn("_h", _hash_key(seed))
    span = F.shiftright("_h", 52)  # 4,096 spans of hash values, in their order
    spans = sorted(tuple(r) for r in keyed.groupBy(LABEL, span).agg(F.count(F.lit(1))).collect())
    counts: dict[int, int] = {}
    for label, _, n in spans:
        counts[label] = counts.get(label, 0) + n
    sizes = test_sizes(counts, test_size)
    starts = {label: [k * n // folds for k in range(1, folds) if 0 < k * n // folds < n] for label, n in counts.items()}

    # Only the spans that hold a boundary are sorted: where does each boundary lie among their rows?
    places, near, sorted_rows, before = {}, F.lit(False), 0, dict.fromkeys(counts, 0)
    for label, number, n in spans:
        first, before[label] = before[label], before[label] + n
        held = [b for b in {sizes[label], *starts[label]} if first < b <= first + n]
        if held:
            places |= {(label, b): sorted_rows + b - 1 - first for b in held}
            near, sorted_rows = near | (F.col(LABEL) == label) & (span == number), sorted_rows + n
    at = SortedKeys(keyed.filter(near), [LABEL, "_h", "row_id"]).at(list(places.values())) if places else {}

    def after(label: int, boundary: int) -> Column:
        return (F.col(LABEL) == label) & key_greater(keyed, ["_h", "row_id"], at[places[label, boundary]][1:])

    split, fold = F.lit("train"), F.lit(0)
    for label in counts:
        if sizes[label]:
            split = F.when((F.col(LABEL) == label) & ~after(label, sizes[label]), "test").otherwise(split)
        for start in starts[label]:
            fold = fold + after(label, start).cast("int")
    return keyed.withColumns({"split": split, "fold": fold.cast("int")}).drop("_h")


def collapse(rows: DataFrame, feature_cols=FEATURE_COLS, partitions: int = 4) -> DataFrame:
    """Distinct (features, label) with the line count as ``weight``: the training set of a weighted fit."""
    agg = rows.groupBy(*feature_cols, LABEL).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(agg)
    return vec.select("features", F.col(LABEL).cast("double").alias("label"), "weight").repartition(partitions)


def balance_weights(train: DataFrame) -> DataFrame:
    """Scale weights to n / (2 x class size) per line, as class-balanced training does."""
    w = Window.partitionBy("label")
    total = F.sum("weight").over(Window.partitionBy())
    return train.withColumn("weight", F.col("weight") * total / (F.lit(2.0) * F.sum("weight").over(w)))


def fit_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 500):
    """Class-balanced L2 logistic regression with inverse strength C on unscaled features.

    MLlib minimises mean weighted loss + regParam/2 |b|^2; with balanced
    weights the weights sum to n, so regParam = 1 / (C n) matches summed loss + |b|^2 / (2C).
    """
    balanced = cut_lineage(balance_weights(train))
    n = balanced.agg(F.sum("weight")).collect()[0][0] or 1.0
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
        regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-8,
    )
    return lr.fit(balanced)


def fit_gbt(train: DataFrame, n_trees: int = 200, depth: int = 4, rate: float = 0.05, seed: int = 42,
            min_bins: int = 64):
    """Gradient-boosted trees on ordered numeric codes, no class weights (line counts as weights).

    The collapsed training set is small, so one partition avoids per-task
    overhead in each of the many boosting jobs; the boosting state is
    checkpointed every 50 rounds so a lost executor never replays them all.
    There is a bin for every code, so no split point is lost.
    """
    data = cut_lineage(train.repartition(1))
    largest = data.agg(F.max(F.array_max(vector_to_array("features")))).first()[0] or 0
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=n_trees, maxDepth=depth,
        stepSize=rate, seed=seed, maxBins=max(min_bins, int(largest) + 2), subsamplingRate=1.0, cacheNodeIds=False,
        checkpointInterval=50,
    )
    return gbt.fit(data)


def score(model, rows: DataFrame, feature_cols=FEATURE_COLS, name: str = "probability") -> DataFrame:
    """Delay probability of every row (rows with equal features get equal probability)."""
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="_features").transform(rows)
    m = model.copy()
    m.setFeaturesCol("_features")
    m.setPredictionCol("_prediction")
    m.setProbabilityCol("_probability")
    m.setRawPredictionCol("_raw")
    out = m.transform(vec)
    return out.withColumn(name, vector_to_array("_probability")[1]).drop("_features", "_prediction", "_probability", "_raw")


def roc_points(scored: DataFrame, score_col: str = "probability", label_col: str = LABEL) -> DataFrame:
    """ROC points: one per distinct score (predict delayed when score >= s) plus the origin.

    Scores are grouped first; the distinct-score table is bounded by the
    number of feature combinations, so its running sums are cheap.
    """
    g = scored.groupBy(F.col(score_col).alias("threshold")).agg(
        F.sum(F.col(label_col)).cast("long").alias("_pos"),
        F.sum(1 - F.col(label_col)).cast("long").alias("_neg"),
    )
    w = Window.orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy()
    cum = g.select(
        "threshold",
        F.sum("_pos").over(w).alias("_tp"),
        F.sum("_neg").over(w).alias("_fp"),
        F.sum("_pos").over(tot).alias("_P"),
        F.sum("_neg").over(tot).alias("_N"),
    )
    rates = cum.select(
        F.col("threshold").cast("double"),
        F.when(F.col("_N") > 0, F.col("_fp") / F.col("_N")).otherwise(0.0).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).otherwise(0.0).alias("tpr"),
    )
    origin = rates.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(rates)


def auc_of(roc: DataFrame) -> DataFrame:
    """Trapezoid area under ROC points, one row with column ``auc``."""
    w = Window.orderBy(F.col("fpr"), F.col("tpr"))
    seg = roc.select(
        "fpr", "tpr",
        F.lag("fpr").over(w).alias("_f0"),
        F.lag("tpr").over(w).alias("_t0"),
    )
    area = (F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2.0
    return seg.agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("auc"))


def classification_report(scored: DataFrame, score_col: str = "probability", cutoff: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    pred = (F.col(score_col) >= cutoff).cast("int")
    y = F.col(LABEL)
    c = scored.agg(
        F.sum(F.when((y == 1) & (pred == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (pred == 1), 1).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & (pred == 0), 1).otherwise(0)).alias("fn"),
        F.sum(F.when((y == 0) & (pred == 0), 1).otherwise(0)).alias("tn"),
    ).select(*[F.coalesce(F.col(k), F.lit(0)).cast("double").alias(k) for k in ("tp", "fp", "fn", "tn")])

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(k) for k in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        ratio(tp + tn, n).alias("acc"), n.alias("n"),
    )

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def entry(label, p, r, f, sup):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.alias("support"))

    col = F.col
    rows = m.select(
        F.explode(
            F.array(
                entry("On Time", col("p0"), col("r0"), col("f0"), col("s0")),
                entry("Delayed", col("p1"), col("r1"), col("f1"), col("s1")),
                entry("accuracy", col("acc"), col("acc"), col("acc"), col("n")),
                entry("macro avg", (col("p0") + col("p1")) / 2, (col("r0") + col("r1")) / 2,
                      (col("f0") + col("f1")) / 2, col("n")),
                entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), col("n")),
            )
        ).alias("r")
    )
    return rows.select(
        F.col("r.label").alias("label"), F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"), F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("long").alias("support"),
    )


def feature_importances(model, spark, names=FEATURES) -> DataFrame:
    """Importances of the boosted model (sum to 1), ranked descending (ties by name)."""
    imp = model.featureImportances.toArray().tolist()
    df = spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank_no", F.row_number().over(w).cast("int"))


def logistic_coefficients(model, spark, names=FEATURES) -> DataFrame:
    coefs = model.coefficients.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, coefs)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def with_delay_probability(lines: DataFrame) -> DataFrame:
    """Add ``delay_probability`` to enriched lines; all other columns stay as they are.

    The model is fitted on the distinct (predictors, label) rows of lines with a known delivery,
    weighted by their number of lines.
    """
    month = F.col("order_month").cast("double")
    known = lines.where("delivery_days is not null").groupBy("ship_mode", "region", "category", month.alias("order_month"), LABEL)
    model = risk_pipeline().fit(cut_lineage(known.agg(F.count(F.lit(1)).cast("double").alias("weight")).repartition(4)))
    scored = model.transform(lines.withColumn("_month", F.col("order_month")).withColumn("order_month", month))
    return scored.withColumn("order_month", F.col("_month")).select(*lines.columns, vector_to_array("_probability")[1].alias("delay_probability"))


def risk_pipeline(max_iter: int = 200, reg: float = 1e-4) -> Pipeline:
    """Logistic delay model on one-hot ship mode, region and category plus the order month."""
    cats = ["ship_mode", "region", "category"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                           handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["order_month"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight", maxIter=max_iter,
                            regParam=reg, elasticNetParam=0.0, probabilityCol="_probability")
    return Pipeline(stages=[*indexers, onehot, assemble, lr])
