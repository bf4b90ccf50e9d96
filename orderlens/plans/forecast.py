"""Monthly sales forecast jobs over the cleansed extract of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import forecast as fc
from orderlens.operators.common import join_null_safe
from orderlens.plans.layers import clean_extract, extract_version
from orderlens.plans.sqltext import with_clean
from orderlens.plans.warehouse import output_folder
from orderlens.session import cut_lineage, materialize
from orderlens.sources.sinks import export_csv, publish_table
from orderlens.sources.tables import table_path

SERIES_KEYS = ("region", "category")


def _series(spark: SparkSession, base: str, keys=()) -> DataFrame:
    return fc.monthly_series(clean_extract(spark, base), keys)


class _Single:
    """The one-series forecast of a table folder, fitted once per application."""

    cache: dict[tuple, tuple[DataFrame, DataFrame]] = {}

    @classmethod
    def get(cls, spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
        key = (spark.sparkContext.applicationId, base.rstrip("/"), extract_version(spark, base))
        if key not in cls.cache:
            series, keys = fc.keyed(cut_lineage(_series(spark, base)))
            rows, _ = fc.forecast(series, keys)
            cls.cache[key] = (series, cut_lineage(rows))
        return cls.cache[key]


def monthly_series_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales series per line region and category."""
    return _series(spark, base, SERIES_KEYS)


MONTHLY_SERIES_BY_KEY_SQL = with_clean("""
SELECT region, category, date_trunc('month', order_date)::DATE AS ds, sum(sales)::DECIMAL(22,4) AS y
FROM clean_lines GROUP BY 1, 2, 3
""")


def series_stats(spark: SparkSession, base: str) -> DataFrame:
    """Month count, mean, and peak and lowest month of the monthly sales series."""
    return fc.series_stats(_series(spark, base))


SERIES_STATS_SQL = with_clean("""
SELECT count(*)::BIGINT AS n_months, avg(y::DOUBLE) AS mean_y,
       arg_max(ds, (y, -epoch(ds))) AS peak_ds, max(y) AS peak_y,
       arg_min(ds, (y, epoch(ds))) AS low_ds, min(y) AS low_y
FROM (SELECT date_trunc('month', order_date)::DATE AS ds, sum(sales)::DECIMAL(22,4) AS y FROM clean_lines GROUP BY 1)
""")


def sales_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Forecast of the total monthly sales: training months plus 10 months after training.

    Also exports ds and the forecast with its bounds as CSV, and writes the
    holdout accuracy and the six-month total next to it.
    """
    folder = output_folder(spark, base, out).rstrip("/")
    _, rows = _Single.get(spark, base)
    result = fc.unkeyed(rows).select("ds", "yhat", "yhat_lower", "yhat_upper", "trend")
    export_csv(result.select("ds", "yhat", "yhat_lower", "yhat_upper"), f"{folder}/csv/sales_forecast")
    publish_table(forecast_accuracy(spark, base), table_path(folder, "forecast_accuracy"))
    publish_table(forecast_six_month_total(spark, base), table_path(folder, "forecast_six_month_total"))
    return result


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Holdout MAPE and MAE of the monthly sales forecast."""
    series, rows = _Single.get(spark, base)
    return fc.unkeyed(fc.accuracy(rows, series, [fc.SINGLE])).select("mape", "mae", "months_used")


def forward_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The six monthly forecasts after the last actual month, labelled and rounded."""
    series, rows = _Single.get(spark, base)
    return fc.unkeyed(fc.forward(rows, series, [fc.SINGLE], 6))


def forecast_six_month_total(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the six rounded monthly forecasts after the data ends."""
    fwd = forward_forecast(spark, base)
    return fwd.agg(
        F.coalesce(F.sum("forecast"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )


def actual_vs_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Actual monthly sales beside the forecast and its interval, marked history or future."""
    series, rows = _Single.get(spark, base)
    return fc.unkeyed(fc.actual_vs_forecast(rows, series, [fc.SINGLE]))


def forecast_trend_component(spark: SparkSession, base: str) -> DataFrame:
    """The forecast's trend part for each observed month."""
    series, rows = _Single.get(spark, base)
    j = rows.join(series.select(fc.SINGLE, "ds"), [fc.SINGLE, "ds"], "left_semi")
    return j.select("ds", "trend")


def keyed_sales_forecast(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A separate model per (line region, category) series, fitted in parallel.

    Series skipped for too few training months and per-series holdout MAPE
    and MAE are written to ``out``, with the series too short to judge their noise.
    """
    out = output_folder(spark, base, out)
    keys = list(SERIES_KEYS)
    series = cut_lineage(_series(spark, base, keys))
    rows, models = fc.forecast(series, keys)
    rows = cut_lineage(rows)
    train = fc.split_holdout(series, keys).filter(~F.col("is_holdout"))
    publish_table(fc.skipped_series(train, keys), table_path(out, "forecast_skipped"))
    publish_table(fc.accuracy(rows, series, keys), table_path(out, "forecast_accuracy_by_series"))
    publish_table(fc.exact_fits(models, keys), table_path(out, "forecast_exact_fits"))
    j = join_null_safe(rows, series, [*keys, "ds"], "left")
    return j.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_model_fit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Posterior-mode coefficients of every (line region, category) series."""
    out = output_folder(spark, base, out)
    keys = list(SERIES_KEYS)
    series = cut_lineage(_series(spark, base, keys))
    train = fc.split_holdout(series, keys).filter(~F.col("is_holdout")).drop("is_holdout")
    publish_table(fc.skipped_series(train, keys), table_path(out, "forecast_skipped"))
    models = fc.fit_models(train, keys)
    return models.select(*keys, "n_train", "y_scale", "k", "m", "sigma", "delta", "beta")


def forecast_backtest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The forecast of every (line region, category) series tested on six past periods, beside last year's sales.

    Folds skipped for too few training months, and the errors of each series, are written to ``out``.
    """
    out = output_folder(spark, base, out)
    keys = list(SERIES_KEYS)
    folds = cut_lineage(fc.rolling_folds(_series(spark, base, keys), keys))
    trained = folds.groupBy(*keys, "fold").agg(F.count(F.when(~F.col("is_tested"), 1)).alias("train_months"))
    publish_table(trained.where("train_months < 2"), table_path(out, "backtest_skipped"))
    tested = materialize(fc.backtest(folds, keys), "backtest")
    publish_table(fc.backtest_errors(tested, keys), table_path(out, "backtest_errors"))
    return tested
