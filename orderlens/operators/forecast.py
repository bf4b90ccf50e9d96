"""Monthly sales forecasting for many series at once.

Spark reduces the lines to monthly series ``(keys..., ds, y)``.  Each
series is fitted independently in ``groupBy(keys).applyInPandas``: a
series is at most a few dozen months, so one task fits it in memory, and
thousands of series spread over the cluster.  The model is additive:

    y / s = m + k t + sum_j delta_j max(0, t - c_j)
            + sum_{n=1..10} [a_n cos(2 pi n d / 365.25) + b_n sin(2 pi n d / 365.25)] + noise

with s = max |y|, t = time scaled to [0, 1] over the training months,
d = days since 1970-01-01, up to 25 changepoints c_j evenly spread over the
first 80% of training months, and priors k, m ~ N(0, 5),
delta ~ Laplace(0, 0.1), a, b ~ N(0, 10), noise sd ~ half-normal(0.5).  The
fit is the posterior mode: for a fixed noise sd the problem is an
L1/L2-penalised least-squares problem (reweighted ridge solves polished
by coordinate descent), and
the noise sd then has a closed-form update; the two steps alternate.

Prediction needs only the coefficient row, so it runs as Spark column
expressions (higher-order functions over the coefficient arrays).  The
interval adds the uncertainty of future trend changes: changepoints keep
arriving at the historical rate with Laplace(mean |delta|) sizes, which
adds variance 2 S lambda^2 h^3 / 3 at scaled horizon h past the training end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.common import join_null_safe
from orderlens.session import ship_package

YEARLY_PERIOD = 365.25
FOURIER_ORDER = 10
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.1
TREND_PRIOR_SD = 5.0
SEASON_PRIOR_SD = 10.0
NOISE_PRIOR_SD = 0.5
# Smallest noise sd of a fit, as a share of the series maximum.
NOISE_FLOOR = 1e-4
INTERVAL_WIDTH = 0.8
HOLDOUT = 4
HORIZON = 10

_EPOCH = np.datetime64("1970-01-01", "D")


def monthly_series(lines: DataFrame, keys=()) -> DataFrame:
    """Sales by calendar month per key: ``ds`` is the month start; months without lines are absent."""
    return lines.groupBy(*keys, F.trunc("order_date", "month").alias("ds")).agg(
        F.sum("sales").cast("decimal(22,4)").alias("y")
    )


def series_stats(series: DataFrame, keys=()) -> DataFrame:
    """Month count, mean, and the peak and lowest month (earliest on a tie) per key."""
    days = F.datediff("ds", F.lit("1970-01-01").cast("date"))
    agg = series.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_months"),
        F.avg(F.col("y").cast("double")).alias("mean_y"),
        F.max(F.struct(F.col("y"), (-days).alias("nd"), F.col("ds"))).alias("_peak"),
        F.min(F.struct(F.col("y"), days.alias("d"), F.col("ds"))).alias("_low"),
    )
    return agg.select(
        *keys, "n_months", "mean_y",
        F.col("_peak.ds").alias("peak_ds"), F.col("_peak.y").alias("peak_y"),
        F.col("_low.ds").alias("low_ds"), F.col("_low.y").alias("low_y"),
    )


def split_holdout(series: DataFrame, keys=(), n: int = HOLDOUT) -> DataFrame:
    """Mark the last n months of each series as holdout (``is_holdout``)."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    return series.withColumn("is_holdout", F.row_number().over(w) <= n)


def _design(t: np.ndarray, days: np.ndarray, cps: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(0.0, t - c) for c in cps]
    for n in range(1, FOURIER_ORDER + 1):
        arg = 2.0 * math.pi * n * days / YEARLY_PERIOD
        cols += [np.cos(arg), np.sin(arg)]
    return np.column_stack(cols)


def changepoint_times(t: np.ndarray) -> np.ndarray:
    """Up to 25 changepoints at evenly spaced training points within the first 80%."""
    n = len(t)
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    count = min(MAX_CHANGEPOINTS, hist - 1)
    if count <= 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, count + 1).round().astype(int)[1:]
    return t[idx]


def _penalised_least_squares(g: np.ndarray, b: np.ndarray, l1: np.ndarray, theta: np.ndarray,
                             reweights: int = 40, sweeps: int = 4) -> np.ndarray:
    """argmin 1/2 t'Gt - b't + sum l1_j |t_j|.

    Iteratively reweighted ridge solves (|t| ~ t^2 / |t_old|) get close to the
    optimum with a few small linear solves; exact coordinate-descent sweeps
    then land on it, including exact zeros for the L1 terms.
    """
    x = theta.copy()
    pen = l1 > 0
    for _ in range(reweights):
        w = np.where(pen, l1 / np.maximum(np.abs(x), 1e-8), 0.0)
        x_new = np.linalg.solve(g + np.diag(w), b)
        if np.max(np.abs(x_new - x)) < 1e-12:
            x = x_new
            break
        x = x_new
    diag = np.diag(g)
    for _ in range(sweeps):
        for j in range(len(x)):
            rho = b[j] - g[j] @ x + diag[j] * x[j]
            if pen[j]:
                rho = math.copysign(max(abs(rho) - l1[j], 0.0), rho)
            x[j] = (rho / diag[j] if diag[j] > 0 else 0.0) + 0.0
    return x


def fit_map(ds: np.ndarray, y: np.ndarray, rounds: int = 100) -> dict:
    """Posterior mode of the model for one series (``ds`` as datetime64[D], ``y`` as float).

    Alternates an exact penalised least-squares step for the coefficients
    (the prior terms are ridge and lasso penalties) with the closed-form
    update of the noise sd.
    """
    order = np.argsort(ds)
    ds, y = ds[order], y[order]
    scale = float(np.max(np.abs(y))) or 1.0
    yy = y / scale
    days = (ds - _EPOCH).astype(np.int64).astype(float)
    t0 = days[0]
    span = (days[-1] - t0) or 1.0
    t = (days - t0) / span
    cps = changepoint_times(t)
    x = _design(t, days, cps)
    p = x.shape[1]
    n_cp = len(cps)
    ridge = np.zeros(p)
    ridge[0] = ridge[1] = 1.0 / TREND_PRIOR_SD**2
    ridge[2 + n_cp:] = 1.0 / SEASON_PRIOR_SD**2
    l1 = np.zeros(p)
    l1[2:2 + n_cp] = 1.0 / CHANGEPOINT_PRIOR
    xtx = x.T @ x
    xty = x.T @ yy
    theta = np.zeros(p)
    sigma = NOISE_PRIOR_SD
    n = len(yy)
    a = 1.0 / NOISE_PRIOR_SD**2
    for _ in range(rounds):
        g = xtx / sigma**2 + np.diag(ridge)
        theta = _penalised_least_squares(g, xty / sigma**2, l1, theta)
        rss = float(np.sum((yy - x @ theta) ** 2))
        # d/dsigma [n log sigma + rss / (2 sigma^2) + a sigma^2 / 2] = 0
        new_sigma = max(math.sqrt((-n + math.sqrt(n * n + 4.0 * a * rss)) / (2.0 * a)), NOISE_FLOOR)
        if abs(new_sigma - sigma) < 1e-10 * max(1.0, sigma):
            sigma = new_sigma
            break
        sigma = new_sigma
    delta = theta[2:2 + n_cp]
    return {
        "n_train": int(n),
        "y_scale": scale,
        "k": float(theta[1]),
        "m": float(theta[0]),
        "sigma": float(sigma),
        "delta": [float(v) for v in delta],
        "beta": [float(v) for v in theta[2 + n_cp:]],
        "t0": ds[0].astype("datetime64[D]").astype(object),
        "span_days": float(span),
        "changepoints": [float(c) for c in cps],
    }


COEF_FIELDS = [
    T.StructField("n_train", T.IntegerType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("t0", T.DateType()),
    T.StructField("span_days", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
]


def fit_models(train: DataFrame, keys=()) -> DataFrame:
    """One coefficient row per series with at least 2 training months.

    Key columns must not share a name with a coefficient (k, m, sigma, ...).
    """
    ship_package(train.sparkSession)
    key_list = list(keys)
    data = train.select(*key_list, "ds", F.col("y").cast("double").alias("y"))
    key_fields = [f for f in data.schema.fields if f.name in key_list]
    schema = T.StructType(key_fields + COEF_FIELDS)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        ds = pd.to_datetime(pdf["ds"]).to_numpy().astype("datetime64[D]")
        res = fit_map(ds, pdf["y"].to_numpy(dtype=float))
        row = {k: pdf[k].iloc[0] for k in key_list}
        row.update(res)
        return pd.DataFrame([row], columns=[f.name for f in schema.fields])

    return data.groupBy(*key_list).applyInPandas(fit_group, schema)


def exact_fits(models: DataFrame, keys=()) -> DataFrame:
    """Series whose curve passes through every point; their noise, and so their interval, says nothing."""
    return models.where(F.col("sigma") <= NOISE_FLOOR).select(*keys, "n_train")


def skipped_series(train: DataFrame, keys=(), min_months: int = 2) -> DataFrame:
    """Series with too few training months to fit."""
    counts = train.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("train_months"))
    return counts.filter(F.col("train_months") < min_months)


def future_dates(train: DataFrame, keys=(), periods: int = HORIZON) -> DataFrame:
    """Training months plus ``periods`` month starts after each series' last training month."""
    last = train.groupBy(*keys).agg(F.max("ds").alias("_last"))
    ahead = last.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_i"), "_last"
    ).select(*keys, F.add_months("_last", F.col("_i")).alias("ds"))
    return train.select(*keys, "ds").unionByName(ahead)


def _z(width: float) -> float:
    from statistics import NormalDist

    return NormalDist().inv_cdf(0.5 + width / 2.0)


def predict(models: DataFrame, dates: DataFrame, keys=(), interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """``yhat``, ``yhat_lower``, ``yhat_upper`` and ``trend`` for each (key, ds) from the coefficients.

    Pure column expressions: the coefficient row is joined to its dates and
    evaluated with ``aggregate`` over the changepoint and Fourier arrays.
    """
    j = join_null_safe(dates, models, keys)
    t = F.datediff("ds", "t0") / F.col("span_days")
    cps = F.arrays_zip(F.col("delta").alias("d"), F.col("changepoints").alias("c"))
    kinks = F.aggregate(cps, F.lit(0.0), lambda acc, x: acc + x["d"] * F.greatest(F.lit(0.0), t - x["c"]))
    trend = F.col("m") + F.col("k") * t + kinks
    days = F.datediff("ds", F.lit("1970-01-01").cast("date")).cast("double")
    harmonics = F.sequence(F.lit(1), F.lit(FOURIER_ORDER))

    def add_harmonic(acc, n):
        arg = F.lit(2.0 * math.pi) * n * days / F.lit(YEARLY_PERIOD)
        a = F.element_at(F.col("beta"), n * 2 - 1)
        b = F.element_at(F.col("beta"), n * 2)
        return acc + a * F.cos(arg) + b * F.sin(arg)

    season = F.aggregate(harmonics, F.lit(0.0), add_harmonic)
    n_cp = F.size("delta")
    lam = F.when(n_cp > 0, F.aggregate(F.col("delta"), F.lit(0.0), lambda acc, d: acc + F.abs(d)) / n_cp).otherwise(0.0)
    h = F.greatest(F.lit(0.0), t - 1.0)
    sd = F.sqrt(F.col("sigma") ** 2 + F.lit(2.0) * n_cp * lam**2 * h**3 / 3.0)
    z = _z(interval_width)
    s = F.col("y_scale")
    out = j.select(
        *keys, "ds",
        (s * (trend + season)).alias("yhat"),
        (s * (trend + season - z * sd)).alias("yhat_lower"),
        (s * (trend + season + z * sd)).alias("yhat_upper"),
        (s * trend).alias("trend"),
    )
    return out


SINGLE = "_series"


def keyed(series: DataFrame, keys=()) -> tuple[DataFrame, list[str]]:
    """A single series gets a constant key so every step can join and group by key."""
    if keys:
        return series, list(keys)
    return series.withColumn(SINGLE, F.lit(0)), [SINGLE]


def unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(SINGLE) if SINGLE in df.columns else df


def forecast(series: DataFrame, keys=(), holdout: int = HOLDOUT, periods: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Fit on all but the last ``holdout`` months and predict training months plus ``periods`` ahead.

    ``series`` must carry ``keys`` (use :func:`keyed` for a single series).
    Returns (forecast rows, coefficient rows).
    """
    marked = split_holdout(series, keys, holdout)
    train = marked.filter(~F.col("is_holdout")).drop("is_holdout")
    models = fit_models(train, keys)
    return predict(models, future_dates(train, keys, periods), keys), models


def accuracy(fc: DataFrame, series: DataFrame, keys=(), holdout: int = HOLDOUT) -> DataFrame:
    """Holdout MAPE (months with y != 0) and MAE (all holdout months) per key."""
    held = split_holdout(series, keys, holdout).filter("is_holdout")
    j = join_null_safe(held, fc, [*keys, "ds"])
    err = F.abs(F.col("y").cast("double") - F.col("yhat"))
    nonzero = F.col("y") != 0
    agg = j.groupBy(*keys).agg(
        (F.lit(100.0) * F.avg(F.when(nonzero, err / F.abs(F.col("y").cast("double"))))).alias("mape"),
        F.avg(err).alias("mae"),
        F.count(F.when(nonzero, 1)).cast("int").alias("months_used"),
    )
    return agg


def forward(fc: DataFrame, series: DataFrame, keys=(), n: int = 6) -> DataFrame:
    """The first n forecast months after each series' last actual month, rounded to whole numbers."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    ahead = join_null_safe(fc, last, keys).filter(F.col("ds") > F.col("_last"))
    w = Window.partitionBy(*keys).orderBy("ds")
    first = ahead.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") <= n)
    return first.select(
        *keys, "ds",
        F.date_format("ds", "MMM yyyy").alias("label"),
        F.round("yhat").cast("long").alias("forecast"),
        F.round("yhat_lower").cast("long").alias("lower"),
        F.round("yhat_upper").cast("long").alias("upper"),
    )


def actual_vs_forecast(fc: DataFrame, series: DataFrame, keys=()) -> DataFrame:
    """Actual monthly sales beside forecast values, labelled history or future."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    j = join_null_safe(fc, series, [*keys, "ds"], "left")
    j = join_null_safe(j, last, keys)
    period = F.when(F.col("ds") <= F.col("_last"), "history").otherwise("future")
    return j.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper", period.alias("period"))


def rolling_folds(series: DataFrame, keys=(), folds: int = 6, months: int = HOLDOUT) -> DataFrame:
    """Each series once for each ``fold`` (1 is the latest), with what the fold tests and trains on.

    Fold i tests the i-th last ``months`` months; ``is_tested`` marks them, and all earlier months are for training.
    """
    last = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    back = series.withColumn("_back", F.row_number().over(last) - 1)
    each = back.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds)))).where(F.col("_back") >= (F.col("fold") - 1) * months)
    return each.withColumn("is_tested", F.col("_back") < F.col("fold") * months).drop("_back")


def backtest(folds: DataFrame, keys=()) -> DataFrame:
    """Forecast of every tested month by a model of its fold's training months, beside the same month a year before.

    All series and folds are fitted in one pass. Folds with fewer than two training months give no rows.
    """
    by = [*keys, "fold"]
    train = folds.where(~F.col("is_tested")).drop("is_tested")
    tested = folds.where("is_tested").drop("is_tested")
    expected = predict(fit_models(train, by), tested.select(*by, "ds"), by)
    year_before = train.select(*by, F.add_months("ds", 12).alias("ds"), F.col("y").alias("naive"))
    found = join_null_safe(tested, expected, [*by, "ds"])
    return join_null_safe(found, year_before, [*by, "ds"], "left").select(*keys, "ds", "fold", "y", "yhat", "yhat_lower", "yhat_upper", "naive")


def backtest_errors(tested: DataFrame, keys=()) -> DataFrame:
    """MAPE (months with y != 0) and MAE per series, for the model and for last year's sales."""
    y = F.col("y").cast("double")
    measures = []
    for name, value in (("model", F.col("yhat")), ("naive", F.col("naive").cast("double"))):
        error = F.abs(y - value)
        measures += [(100 * F.avg(F.when(y != 0, error / F.abs(y)))).alias(f"mape_{name}"), F.avg(error).alias(f"mae_{name}"), F.count(value).alias(f"months_{name}")]
    return tested.groupBy(*keys).agg(*measures)
