"""Delivery-delay model jobs over the cleansed extract of a table folder.

One study per table folder holds the encoded, split model rows (as Parquet)
and the two fitted models; the jobs below are views of it.  Fitted models are
kept for the life of the Spark application, so reports that share a model
do not refit it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import delay as dm
from orderlens.plans.layers import clean_extract, extract_version
from orderlens.plans.sqltext import with_clean
from orderlens.plans.warehouse import etl_daily_refresh, output_folder
from orderlens.session import materialize
from orderlens.sources.sinks import export_csv, publish_table
from orderlens.sources.tables import read_table, table_path

SEED = 42
TEST_SIZE = 0.2
FOLDS = 5
GBT_TREES = 200
GBT_DEPTH = 4
GBT_RATE = 0.05


class DelayStudy:
    """Model rows, split and both models for one table folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        split = dm.stratified_split(dm.model_rows(clean_extract(spark, base)), TEST_SIZE, SEED, FOLDS)
        self.rows = materialize(dm.encode(split), "delay-rows")
        self._models: dict[str, object] = {}

    def train(self, fold: int | None = None) -> DataFrame:
        if fold is None:
            return dm.collapse(self.rows.filter(F.col("split") == "train"))
        return dm.collapse(self.rows.filter(F.col("fold") != fold))

    def test(self, fold: int | None = None) -> DataFrame:
        if fold is None:
            return self.rows.filter(F.col("split") == "test")
        return self.rows.filter(F.col("fold") == fold)

    def model(self, kind: str, fold: int | None = None):
        key = f"{kind}:{fold}"
        if key not in self._models:
            train = self.train(fold)
            if kind == dm.LOGISTIC:
                self._models[key] = dm.fit_logistic(train)
            else:
                self._models[key] = dm.fit_gbt(train, GBT_TREES, GBT_DEPTH, GBT_RATE, SEED)
        return self._models[key]

    def fit_all(self, keys: list[tuple[str, int | None]], parallelism: int = 6) -> None:
        """Fit several independent models at once from driver threads.

        Each fit runs many small jobs; submitting them concurrently keeps the
        cluster busy the way ``CrossValidator(parallelism=...)`` does.
        """
        missing = [k for k in keys if f"{k[0]}:{k[1]}" not in self._models]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(missing) or 1))) as pool:
            list(pool.map(lambda k: self.model(*k), missing))

    def scored_test(self, kind: str, fold: int | None = None) -> DataFrame:
        return dm.score(self.model(kind, fold), self.test(fold))


_STUDIES: dict[tuple, DelayStudy] = {}


def study(spark: SparkSession, base: str) -> DelayStudy:
    """The delay study (model rows, split, fitted models) of a table folder, built once per application."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), extract_version(spark, base))
    if key not in _STUDIES:
        _STUDIES[key] = DelayStudy(spark, base)
    return _STUDIES[key]


def delay_feature_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Ordered integer codes, month and quarter for every model row."""
    rows = dm.encode(dm.model_rows(clean_extract(spark, base)))
    return rows.select("row_id", *[F.col(c).cast("int") for c in dm.FEATURE_COLS], F.col("is_delayed").cast("int"))


def _code_sql(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL THEN (SELECT count(DISTINCT {c}) FROM model_rows) "
            f"ELSE (SELECT count(DISTINCT x.{c}) FROM model_rows x WHERE x.{c} < r.{c}) END)::INT AS {c}_code")


DELAY_FEATURE_ENCODING_SQL = with_clean(f"""
SELECT row_id, {", ".join(_code_sql(c) for c in dm.CODED)},
       month(order_date)::INT AS order_month, quarter(order_date)::INT AS order_quarter, is_delayed::INT AS is_delayed
FROM model_rows r
""", "model_rows AS (SELECT * FROM lines WHERE ship_date IS NOT NULL)")


def delay_stratified_split(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split sizes per (split, class); the per-line assignment is written to ``out``."""
    st = study(spark, base)
    out = output_folder(spark, base, out)
    publish_table(st.rows.select("row_id", "split"), table_path(out, "delay_split"))
    return st.rows.groupBy("split", F.col("is_delayed").cast("int").alias("is_delayed")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def delay_logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the class-balanced logistic delay model."""
    return dm.logistic_coefficients(study(spark, base).model(dm.LOGISTIC), spark)


def delay_gbt_fit(spark: SparkSession, base: str) -> DataFrame:
    """Delay probability of every test row from the boosted-tree model."""
    scored = study(spark, base).scored_test(dm.BOOSTED)
    return scored.select("row_id", F.col("is_delayed").cast("int"), F.col("probability").cast("double"))


def gbt_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Feature importances of the boosted delay model, ranked."""
    return dm.feature_importances(study(spark, base).model(dm.BOOSTED), spark)


def delay_classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and support of the boosted delay model on the test rows."""
    return dm.classification_report(study(spark, base).scored_test(dm.BOOSTED))


def score_delay_probability(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Boosted-model delay probability for every model row (training rows included),
    also exported as CSV with a header."""
    st = study(spark, base)
    scored = dm.score(st.model(dm.BOOSTED), st.rows, name="delay_probability").select(
        "row_id", "order_id", "customer_name", "ship_mode", "region", "category", "sub_category",
        F.col("delivery_days").cast("int"), F.col("is_delayed").cast("int"), "delay_probability",
    )
    export_csv(scored, f"{output_folder(spark, base, out).rstrip('/')}/csv/delay_scores")
    return scored


def delay_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of both delay models on the test rows."""
    st = study(spark, base)
    out = None
    for kind in (dm.LOGISTIC, dm.BOOSTED):
        roc = dm.roc_points(st.scored_test(kind)).select(F.lit(kind).alias("model"), "threshold", "fpr", "tpr")
        out = roc if out is None else out.unionByName(roc)
    return out


def delay_model_evaluation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Holdout AUC, mean five-fold AUC and split sizes for both models.

    Also writes the boosted model's feature importances and classification
    report, and exports the per-line delay scores, to ``out``.
    """
    folder = output_folder(spark, base, out).rstrip("/")
    st = study(spark, base)
    sizes = {r["split"]: r["n"] for r in st.rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    st.fit_all([(kind, fold) for kind in (dm.LOGISTIC, dm.BOOSTED) for fold in (None, *range(FOLDS))])
    rows = []
    for kind in (dm.LOGISTIC, dm.BOOSTED):
        holdout = dm.auc_of(dm.roc_points(st.scored_test(kind))).collect()[0]["auc"]
        folds = [dm.auc_of(dm.roc_points(st.scored_test(kind, k))).collect()[0]["auc"] for k in range(FOLDS)]
        rows.append((kind, float(holdout), float(sum(folds) / len(folds)), int(sizes.get("train", 0)),
                     int(sizes.get("test", 0))))
    publish_table(gbt_feature_importance(spark, base), table_path(folder, "gbt_feature_importance"))
    publish_table(delay_classification_report(spark, base), table_path(folder, "delay_classification_report"))
    score_delay_probability(spark, base, out=folder)
    return spark.createDataFrame(rows, "model string, holdout_auc double, cv_auc double, train_rows bigint, test_rows bigint")


def delay_risk_scoring_etl(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Refresh the warehouse's enriched lines with a ``delay_probability`` from the logistic delay model.

    It is the daily refresh with its delay-risk option, so all other columns are those of a plain refresh.
    """
    out = output_folder(spark, base, out)
    etl_daily_refresh(spark, base, out, delay_risk=True)
    written = read_table(spark, out, "order_lines")
    return written.select(
        "row_id", "ship_mode", "region", "category", F.col("order_month").cast("int"),
        F.col("is_delayed").cast("int"), F.col("delay_probability").cast("double"),
    )


DELAY_STRATIFIED_SPLIT_SQL = with_clean("""
SELECT s.split, s.is_delayed, s.rows FROM (
  SELECT 'test' AS split, is_delayed, (base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END)::BIGINT AS rows FROM sized
  UNION ALL
  SELECT 'train', is_delayed, (n_c - base - CASE WHEN rk <= leftover THEN 1 ELSE 0 END)::BIGINT FROM sized
) s WHERE s.rows > 0
""", """
model_rows AS (SELECT * FROM lines WHERE ship_date IS NOT NULL)""", """
classes AS (SELECT is_delayed::INT AS is_delayed, count(*) AS n_c FROM model_rows GROUP BY 1)""", """
totals AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS t FROM classes)""", """
sized AS (
  SELECT c.is_delayed, c.n_c, (t.t * c.n_c) // t.n AS base,
         t.t - sum((t.t * c.n_c) // t.n) OVER () AS leftover,
         row_number() OVER (ORDER BY (t.t * c.n_c) % t.n DESC, c.is_delayed DESC) AS rk
  FROM classes c CROSS JOIN totals t
)""")
