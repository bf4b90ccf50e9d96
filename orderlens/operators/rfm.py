"""RFM (recency, frequency, monetary) customer segmentation.

Customers are keyed by (customer_id, customer_name) exactly as written on
the lines, so two spellings of one id give two rows.  The snapshot date is
the day after the latest order.  Scores are exact quintiles computed with
:mod:`orderlens.operators.ranking` (no global window, no single-task sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import int_mean_rounded, mean_rounded, pct_of_amounts, round_to
from orderlens.operators.common import share_window, with_scalars
from orderlens.operators.ranking import approx_quantile_score, quantile_score
from orderlens.session import cut_lineage

KEY = ["customer_id", "customer_name"]

# Segment rules on (R, F) scores, first match wins; everything else is
# "Potential Loyalists".
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
RECENT = "Recent Customers"
AT_RISK = "At Risk"
LOST = "Lost"
POTENTIAL = "Potential Loyalists"


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Per (customer_id, customer_name): recency in days to the snapshot, distinct orders, sales."""
    per_cust = lines.groupBy(*KEY).agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("sales").alias("monetary"),
    )
    snapshot = per_cust.agg(F.date_add(F.max("_last"), 1).alias("_snapshot"))
    out = with_scalars(per_cust, snapshot)
    return out.select(
        *KEY,
        F.datediff("_snapshot", "_last").cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.col("monetary").cast("decimal(22,4)"),
    )


def segment_of(r: Column, f: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4), CHAMPIONS)
        .when((r >= 3) & (f >= 3), LOYAL)
        .when(r >= 4, RECENT)
        .when((r <= 2) & (f >= 3), AT_RISK)
        .when((r == 1) & (f == 1), LOST)
        .otherwise(POTENTIAL)
    )


def _finish(scored: DataFrame) -> DataFrame:
    out = scored.withColumns(
        {
            "rfm_score": (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"),
            "rfm_segment": segment_of(F.col("r_score"), F.col("f_score")),
        }
    )
    return out.select(
        *KEY, "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "rfm_segment"
    )


def rfm_scores(metrics: DataFrame, q: int = 5) -> DataFrame:
    """Exact quintile scores: M by monetary (ties share), R reversed on recency,
    F by position in (frequency, customer_id, customer_name); then sum and segment."""
    m = cut_lineage(metrics)
    scored = quantile_score(m, ["monetary"], q, "m_score")
    scored = quantile_score(scored, ["recency"], q, "_r_asc")
    scored = quantile_score(scored, ["frequency", *KEY], q, "f_score")
    scored = scored.withColumn("r_score", (F.lit(q + 1) - F.col("_r_asc")).cast("int"))
    return _finish(scored)


def rfm_scores_approx(metrics: DataFrame, q: int = 5) -> DataFrame:
    """R and M boundaries from ``percentile_approx``; F exact (its key is unique per row)."""
    m = cut_lineage(metrics)
    scored = approx_quantile_score(m, "monetary", q, "m_score")
    scored = approx_quantile_score(scored, "recency", q, "_r_asc")
    scored = quantile_score(scored, ["frequency", *KEY], q, "f_score")
    scored = scored.withColumn("r_score", (F.lit(q + 1) - F.col("_r_asc")).cast("int"))
    return _finish(scored)


def rfm_segmentation(lines: DataFrame) -> DataFrame:
    return rfm_scores(rfm_metrics(lines))


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean R, F and M (1 dp), revenue (1 dp) and share of the rounded revenues."""
    agg = segments.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency").alias("_r"),
        F.sum("frequency").alias("_f"),
        F.sum("monetary").alias("_m"),
    )
    agg = agg.withColumn("revenue", round_to("_m", 1, "decimal(22,1)"))
    total = F.sum("revenue").over(share_window())
    return agg.select(
        "rfm_segment",
        F.col("customers").cast("long"),
        int_mean_rounded("_r", "customers").alias("avg_recency"),
        int_mean_rounded("_f", "customers").alias("avg_frequency"),
        mean_rounded("_m", "customers", 1, "double").alias("avg_monetary"),
        "revenue",
        pct_of_amounts("revenue", total).alias("share_pct"),
    )


def top_in_segment(segments: DataFrame, segment: str, n: int = 10) -> DataFrame:
    """The n customers of one segment with the highest monetary value (ties by key)."""
    rows = segments.filter(F.col("rfm_segment") == segment)
    return rows.orderBy(F.col("monetary").desc(), F.col("customer_id").asc(), F.col("customer_name").asc()).limit(n)


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Per segment: customers, unrounded revenue and share of total monetary value."""
    agg = segments.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("monetary").cast("decimal(22,4)").alias("revenue"),
    )
    total = F.sum("revenue").over(share_window())
    return agg.select("rfm_segment", "customers", "revenue", pct_of_amounts("revenue", total).alias("share_pct"))


def segment_sizes(segments: DataFrame) -> DataFrame:
    return segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def segment_transitions(lines: DataFrame, cut_a: str, cut_b: str) -> DataFrame:
    """How (customer_id, customer_name) keys move between segments from one cut-off to a later one.

    Each cut is scored on its own lines (order date on or before the cut);
    keys absent at the first cut are 'New'.
    """
    def at(cut: str) -> DataFrame:
        return rfm_segmentation(lines.filter(F.col("order_date") <= F.lit(cut).cast("date")))

    a = at(cut_a).select(*[F.col(c).alias(f"_a_{c}") for c in KEY], F.col("rfm_segment").alias("segment_a"))
    b = at(cut_b).select(*KEY, F.col("rfm_segment").alias("segment_b"))
    cond = (b["customer_id"] == a["_a_customer_id"]) & b["customer_name"].eqNullSafe(a["_a_customer_name"])
    j = b.join(a, cond, "left")
    return j.groupBy(F.coalesce("segment_a", F.lit("New")).alias("segment_a"), "segment_b").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )
