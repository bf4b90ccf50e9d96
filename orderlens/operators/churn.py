"""How likely customers are to stop buying, learned from what earlier customers did."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize

#: A customer without an order for this many days has stopped buying.
QUIET_DAYS = 180
#: The model learns from this many earlier dates, each ``QUIET_DAYS`` before the next.
SNAPSHOTS = 3
FEATURES = ["f_recency", "f_frequency", "f_monetary", "f_age", "f_overdue"]


def snapshot(fact: DataFrame, as_of: datetime.date) -> DataFrame:
    """Every customer's orders up to a date, and whether they bought in the ``QUIET_DAYS`` after it (``came_back``)."""
    before = F.col("order_date") <= F.lit(as_of)
    days = F.datediff(F.lit(as_of), F.col("order_date"))
    rows = fact.where(F.col("order_date") <= F.lit(as_of + datetime.timedelta(days=QUIET_DAYS))).groupBy("customer_id").agg(
        F.min(F.when(before, days)).alias("recency"), F.max(F.when(before, days)).alias("age"),
        F.countDistinct(F.when(before, F.col("order_id"))).alias("frequency"), F.sum(F.when(before, F.col("sales"))).cast("decimal(22,4)").alias("monetary"),
        F.max((~before).cast("int")).alias("came_back")).where("recency is not null")
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    gap = (F.col("age") - F.col("recency")) / F.greatest(F.col("frequency") - 1, F.lit(1))
    return rows.withColumns({
        "f_recency": log("recency"), "f_frequency": log("frequency"), "f_monetary": log("monetary"), "f_age": log("age"),
        "f_overdue": F.when(F.col("frequency") > 1, F.log1p(F.col("recency") / (gap + 1))).otherwise(0.0)})


def churn_probability(fact: DataFrame, as_of: datetime.date) -> DataFrame:
    """Customers with an order up to ``as_of``: recency, frequency, monetary, came_back and churn_probability.

    The model learns from earlier dates whose following ``QUIET_DAYS`` are over by ``as_of``, so later
    rows have no part in it. Without customers of both kinds there, the probability is their share.
    """
    known = fact.where(F.col("order_date") <= F.lit(as_of))
    past = None
    for k in range(1, SNAPSHOTS + 1):
        one = snapshot(known, as_of - datetime.timedelta(days=QUIET_DAYS * k)).select(*FEATURES, (1 - F.col("came_back")).cast("double").alias("label"))
        past = one if past is None else past.unionByName(one)
    past = materialize(past, "earlier-customers")
    n, churned = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = snapshot(fact, as_of)
    if not 0 < churned < n:
        return now.withColumn("churn_probability", F.lit((churned + 0.5) / (n + 1)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors.transform(past))
    scored = model.transform(vectors.transform(now))
    # Sums of doubles depend a little on how rows are spread over tasks.
    return scored.withColumn("churn_probability", F.round(vector_to_array("probability")[1], 6))
