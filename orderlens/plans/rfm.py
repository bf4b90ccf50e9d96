"""RFM jobs over the cleansed extract of a table folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import rfm
from orderlens.plans.layers import clean_extract
from orderlens.plans.sqltext import pct_money_sql, ratio_sql, with_clean
from orderlens.plans.warehouse import output_folder
from orderlens.session import cut_lineage
from orderlens.sources.sinks import export_csv

# Default cut-off dates of the segment-transition report.
CUT_A = "2017-12-31"
CUT_B = "2018-12-31"


def _segments(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_segmentation(clean_extract(spark, base))


def rfm_segmentation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score and segment every customer; the table is also exported as CSV with a header."""
    seg = cut_lineage(_segments(spark, base))
    export_csv(seg, f"{output_folder(spark, base, out).rstrip('/')}/csv/rfm_segmentation")
    return seg


def _score_sql(rank: str) -> str:
    return f"(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) END)"


def _rfm_cte(source: str = "clean_lines", p: str = "") -> str:
    """RFM rows of ``source`` as CTEs named ``{p}m`` .. ``{p}rfm``."""
    return f"""
{p}m AS (
  SELECT customer_id, customer_name, max(order_date) AS last_date, count(DISTINCT order_id)::BIGINT AS frequency,
         sum(sales)::DECIMAL(22,4) AS monetary
  FROM {source} GROUP BY 1, 2
), {p}r AS (
  SELECT *, ((SELECT max(last_date) FROM {p}m) + 1 - last_date)::INT AS recency FROM {p}m
), {p}k AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY monetary) AS rk_m,
         rank() OVER (ORDER BY recency) AS rk_r,
         row_number() OVER (ORDER BY frequency, customer_id NULLS FIRST, customer_name NULLS FIRST) AS rk_f
  FROM {p}r
), {p}sc AS (
  SELECT customer_id, customer_name, recency, frequency, monetary,
         (6 - {_score_sql('rk_r')})::INT AS r_score, {_score_sql('rk_f')}::INT AS f_score, {_score_sql('rk_m')}::INT AS m_score
  FROM {p}k
), {p}rfm AS (
  SELECT *, (r_score + f_score + m_score)::INT AS rfm_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
              WHEN r_score >= 4 THEN 'Recent Customers'
              WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
              WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
              ELSE 'Potential Loyalists' END AS rfm_segment
  FROM {p}sc
)"""


_RFM_CTE = _rfm_cte()

RFM_SEGMENTATION_SQL = with_clean("SELECT * FROM rfm", _RFM_CTE)


def rfm_summary(spark: SparkSession, base: str) -> DataFrame:
    """Customers, mean R, F and M, revenue and revenue share per RFM segment."""
    return rfm.rfm_summary(_segments(spark, base))


RFM_SUMMARY_SQL = with_clean(f"""
SELECT rfm_segment, customers, {ratio_sql('sr', 'customers', 1)} AS avg_recency,
       {ratio_sql('sf', 'customers', 1)} AS avg_frequency, {ratio_sql('sm', 'customers', 1, 4)} AS avg_monetary,
       revenue, {pct_money_sql('revenue', 'sum(revenue) OVER ()')} AS share_pct
FROM (
  SELECT rfm_segment, count(*)::BIGINT AS customers, sum(recency) AS sr, sum(frequency) AS sf, sum(monetary) AS sm,
         round(sum(monetary), 1)::DECIMAL(22,1) AS revenue
  FROM rfm GROUP BY 1
)
""", _RFM_CTE)


def top_champions(spark: SparkSession, base: str) -> DataFrame:
    """The ten Champions with the highest monetary value and their scores."""
    top = rfm.top_in_segment(_segments(spark, base), rfm.CHAMPIONS, 10)
    return top.select("customer_id", "customer_name", "r_score", "f_score", "monetary", "rfm_score")


TOP_CHAMPIONS_SQL = with_clean("""
SELECT customer_id, customer_name, r_score, f_score, monetary, rfm_score FROM rfm
WHERE rfm_segment = 'Champions' ORDER BY monetary DESC, customer_id, customer_name NULLS FIRST LIMIT 10
""", _RFM_CTE)


def top_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """The ten At Risk customers with the highest monetary value."""
    top = rfm.top_in_segment(_segments(spark, base), rfm.AT_RISK, 10)
    return top.select("customer_id", "customer_name", "r_score", "f_score", "monetary")


TOP_AT_RISK_SQL = with_clean("""
SELECT customer_id, customer_name, r_score, f_score, monetary FROM rfm
WHERE rfm_segment = 'At Risk' ORDER BY monetary DESC, customer_id, customer_name NULLS FIRST LIMIT 10
""", _RFM_CTE)


def rfm_segment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customers, revenue and revenue share per RFM segment."""
    return rfm.segment_distribution(_segments(spark, base))


RFM_SEGMENT_DISTRIBUTION_SQL = with_clean(f"""
SELECT rfm_segment, customers, revenue, {pct_money_sql('revenue', 'sum(revenue) OVER ()')} AS share_pct
FROM (SELECT rfm_segment, count(*)::BIGINT AS customers, sum(monetary)::DECIMAL(22,4) AS revenue FROM rfm GROUP BY 1)
""", _RFM_CTE)


def rfm_segment_transitions(spark: SparkSession, base: str, cut_a: str = CUT_A, cut_b: str = CUT_B) -> DataFrame:
    """Customers moving between RFM segments from one cut-off date to a later one."""
    return rfm.segment_transitions(clean_extract(spark, base), cut_a, cut_b)


def approx_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """RFM with approximate R and M quintile boundaries, for very large customer bases."""
    return rfm.rfm_scores_approx(rfm.rfm_metrics(clean_extract(spark, base)))


RFM_SEGMENT_TRANSITIONS_SQL = with_clean(
    """
SELECT coalesce(a.rfm_segment, 'New') AS segment_a, b.rfm_segment AS segment_b, count(*)::BIGINT AS customers
FROM b_rfm b LEFT JOIN a_rfm a ON a.customer_id = b.customer_id AND a.customer_name IS NOT DISTINCT FROM b.customer_name
GROUP BY 1, 2
""",
    f"lines_a AS (SELECT * FROM clean_lines WHERE order_date <= DATE '{CUT_A}')",
    f"lines_b AS (SELECT * FROM clean_lines WHERE order_date <= DATE '{CUT_B}')",
    _rfm_cte("lines_a", "a_"),
    _rfm_cte("lines_b", "b_"),
)
