"""Streaming ingestion of arriving extract rows into an exact, restartable line store.

Rows may arrive in any order and in any batch split, and a row_id may come
again with a different version.  The clean line of a row_id is its smallest
valid version (the batch rule), so a stream cannot simply keep the first
copy.  The store is a *changelog*: ``+1`` for a version that becomes the
line, ``-1`` for the version it replaces.  Summing ``sign x measure`` over
the changelog gives exactly the batch result, whatever the arrival order.

Each micro-batch is handled with plain DataFrame operations: the batch's
best version per row_id (a ``row_number`` window), the current line of
those row_ids (the latest ``+1`` entry written by *earlier* batches), and a
comparison that emits the retraction and the addition when the line
changes.  Invalid rows and losing copies go to quarantine.  No Python runs
per row and no operator state is kept: the changelog itself is the state.

Exactly-once: every output of batch K is written with dynamic partition
overwrite into partitions keyed by K, and lookups only read batches before
K, so a batch replayed after a failure recomputes and rewrites the same
files; source offsets live in the checkpoint folder.

Alerts are an append-only table: a row_id gets one alert in the batch after
which its line first counts as delayed.  They come from the changelog, so a
losing copy raises none, and they stay when a later copy replaces the line.

Marts stay current: after each batch only the (order_year, order_quarter)
partitions the batch touched are re-aggregated (partition pruning keeps
late lines cheap) and the small mart table is replaced in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.cleanse import REASONS, normalised_exprs, split_copies
from orderlens.schema import CLEAN_SCHEMA, EXTRACT_COLUMNS, EXTRACT_SCHEMA
from orderlens.sources.sinks import any_match, path_exists, publish_table

VERSION_COLUMNS = [c for c in EXTRACT_COLUMNS if c != "row_id"]
DUPLICATE = "duplicate row_id"



def extract_source(base: str) -> str:
    """Every extract file of a table folder: the table and any increment dropped beside it."""
    return f"{base.rstrip('/')}/order_extract*.parquet"


def normalized_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving extract rows, trimmed and typed, with the reason they are invalid (NULL when valid)."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    reason = None
    for name, text in REASONS:
        test = F.col(name).isNull()
        reason = F.when(test, text) if reason is None else reason.when(test, text)
    typed = raw.select(*[e.alias(c) for c, e in normalised_exprs().items()])
    return typed.withColumn("reason", reason)


def _net_lines(changes: DataFrame) -> DataFrame:
    """Signed line measures: every aggregate below is a sum of ``sign x value``."""
    dd = F.datediff("ship_date", "order_date")
    return changes.select(
        "*",
        F.year("order_date").cast("int").alias("order_year"),
        F.concat(F.lit("Q"), F.quarter("order_date").cast("string")).alias("order_quarter"),
        dd.cast("int").alias("delivery_days"),
        F.when(dd > 5, 1).otherwise(0).alias("is_delayed"),
    )


def regional_from_changes(changes: DataFrame) -> DataFrame:
    """Regional mart from a changelog: exact, because retracted versions cancel their adds."""
    keys = ["region", "order_year", "order_quarter"]
    s = F.col("sign")
    per_order = changes.filter(F.col("order_id").isNotNull()).groupBy(*keys, "order_id").agg(F.sum(s).alias("_n"))
    orders = per_order.filter(F.col("_n") > 0).groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count"))
    measures = changes.groupBy(*keys).agg(
        F.sum(s).alias("_lines"),
        F.sum(s * F.col("sales")).alias("_sales"),
        F.sum(s * F.col("delivery_days")).alias("_dd"),
        F.sum(F.when(F.col("delivery_days").isNotNull(), s).otherwise(0)).alias("_dd_n"),
        F.sum(s * F.col("is_delayed")).alias("_delayed"),
    ).filter(F.col("_lines") > 0)
    o = orders.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "order_count")
    j = measures.join(o, [measures[k].eqNullSafe(o[f"_o_{k}"]) for k in keys], "left")
    return j.select(
        "region",
        F.col("order_year").cast("int"),
        "order_quarter",
        F.col("_sales").cast("decimal(22,4)").alias("total_sales"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.when(F.col("_dd_n") > 0, F.col("_dd").cast("double") / F.col("_dd_n")).alias("avg_delivery_days"),
        F.col("_delayed").cast("long").alias("delayed_count"),
    )


DELAYED_COLUMNS = ["row_id", "order_id", "customer_id", "ship_mode", "region", "order_date", "ship_date",
                   "delivery_days"]


def delayed_from_changes(changes: DataFrame) -> DataFrame:
    """Current lines that shipped more than five days after the order.

    A line is current when its additions outnumber its retractions.  A row_id has one current version at
    most, so the reported columns tell enough and the others need not be grouped.  A retraction is written
    to the partition of the version it retracts, so this holds within every (order_year, order_quarter)
    partition on its own.
    """
    late = changes.filter(F.col("delivery_days") > 5)
    return late.groupBy(*DELAYED_COLUMNS).agg(F.sum("sign").alias("_net")).filter(F.col("_net") > 0).drop("_net")


def daily_from_changes(changes: DataFrame) -> DataFrame:
    """Daily sales from a changelog: lines, sales and distinct orders per order date."""
    s = F.col("sign")
    per_order = changes.filter(F.col("order_id").isNotNull()).groupBy("order_date", "order_id").agg(
        F.sum(s).alias("_n")
    )
    orders = per_order.filter(F.col("_n") > 0).groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"))
    measures = changes.groupBy("order_date").agg(
        F.sum(s).alias("_lines"), F.sum(s * F.col("sales")).alias("_sales")
    ).filter(F.col("_lines") > 0)
    j = measures.join(orders, "order_date", "left")
    return j.select(
        "order_date",
        F.col("_lines").cast("long").alias("lines"),
        F.col("_sales").cast("decimal(22,4)").alias("sales"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )


# Signed line versions; a batch without valid lines leaves a changelog that has no file to tell.
CHANGES = (CLEAN_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
           + ", sign int, delivery_days int, is_delayed int, order_year int, order_quarter string, batch_id long")


ALERTS = ("row_id long, order_id string, customer_id string, ship_mode string, region string, order_date date, "
          "ship_date date, delivery_days int, restart int, batch_id long")


class LineStore:
    """Folders of one streaming line store: checkpoint, changelog, quarantine, marts and alerts.

    A store that starts again over replaced files is given the ``alerts`` folder of the one before it and its own
    number as ``restart``, so that no line is reported twice.
    """

    def __init__(self, root: str, alerts: str | None = None, restart: int = 0):
        self.root = root.rstrip("/")
        self.alerts = alerts or f"{self.root}/alerts"
        self.restart = restart
        self.checkpoint = f"{self.root}/_checkpoint"
        self.changelog = f"{self.root}/changelog"
        self.quarantine = f"{self.root}/quarantine"
        self.regional = f"{self.root}/kpi_regional"
        self.daily = f"{self.root}/daily_sales"
        self.delayed = f"{self.root}/delayed_lines"

    def read_changes(self, spark: SparkSession) -> DataFrame | None:
        if not any_match(spark, f"{self.changelog}/order_year=*"):  # nothing valid so far
            return None
        return spark.read.schema(CHANGES).parquet(self.changelog)

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        """One row for each line that ever counted as delayed, as it was then."""
        if not any_match(spark, f"{self.alerts}/restart=*"):
            return spark.createDataFrame([], ALERTS)
        return spark.read.schema(ALERTS).parquet(self.alerts)

    def _raise_alerts(self, spark: SparkSession, changes: DataFrame, batch_id: int) -> None:
        """Append the delayed lines among a batch's changes that no earlier batch reported."""
        earlier = self.read_alerts(spark).filter(
            (F.col("restart") < self.restart) | (F.col("restart") == self.restart) & (F.col("batch_id") < batch_id))
        delayed = changes.filter((F.col("sign") == 1) & (F.col("delivery_days") > 5)).select(*DELAYED_COLUMNS)
        new = delayed.join(earlier.select("row_id"), "row_id", "left_anti")
        (
            new.withColumns({"restart": F.lit(self.restart), "batch_id": F.lit(batch_id)}).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("restart", "batch_id").parquet(self.alerts)
        )

    def _refresh(self, spark: SparkSession, target: str, touched: list[tuple], build, keys: list[str]) -> None:
        """Re-aggregate only the touched (year, quarter) partitions and replace the mart."""
        changes = self.read_changes(spark)
        if changes is None or not touched:
            return
        cond = None
        for y, q in touched:
            c = (F.col("order_year") == y) & (F.col("order_quarter") == q)
            cond = c if cond is None else cond | c
        fresh = build(changes.filter(cond))
        if path_exists(spark, target):
            old = spark.read.parquet(target)
            key_year = F.year("order_date") if "order_date" in keys else F.col("order_year")
            key_q = (
                F.concat(F.lit("Q"), F.quarter("order_date").cast("string"))
                if "order_date" in keys else F.col("order_quarter")
            )
            hit = None
            for y, q in touched:
                c = (key_year == y) & (key_q == q)
                hit = c if hit is None else hit | c
            fresh = old.filter(~hit).unionByName(fresh)
        publish_table(fresh, target)

    def _current_lines(self, spark: SparkSession, keys: DataFrame, batch_id: int) -> DataFrame | None:
        """The line each given row_id had after all batches before ``batch_id``."""
        changes = self.read_changes(spark)
        if changes is None:
            return None
        earlier = changes.filter((F.col("batch_id") < batch_id) & (F.col("sign") == 1))
        hits = earlier.join(keys, "row_id", "left_semi")
        latest = Window.partitionBy("row_id").orderBy(F.col("batch_id").desc())
        return hits.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1).select(*EXTRACT_COLUMNS)

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        joined: list[DataFrame] = []
        try:
            version = [F.col(c).asc_nulls_first() for c in VERSION_COLUMNS]
            # Rows alone with their row_id need no comparison, so they are neither shuffled nor sorted by it.
            alone, several = split_copies(batch)
            # Identical copies collapse map-side first, so a hot row_id costs one row per task.
            versions = several.filter(F.col("reason").isNull()).groupBy(*EXTRACT_COLUMNS).agg(
                F.count(F.lit(1)).alias("_copies"))
            ranked = versions.withColumn(
                "_r", F.row_number().over(Window.partitionBy("row_id").orderBy(*version))
            )
            best = alone.filter(F.col("reason").isNull()).select(*EXTRACT_COLUMNS).unionByName(
                ranked.filter(F.col("_r") == 1).select(*EXTRACT_COLUMNS))
            losing = F.when(F.col("_r") == 1, F.col("_copies") - 1).otherwise(F.col("_copies"))
            invalid = batch.filter(F.col("reason").isNotNull()).groupBy(*EXTRACT_COLUMNS, "reason").agg(
                F.count(F.lit(1)).alias("copies"))
            dropped = [
                invalid,
                ranked.select(*EXTRACT_COLUMNS, F.lit(DUPLICATE).alias("reason"), losing.alias("copies"))
                .filter(F.col("copies") > 0),
            ]
            current = self._current_lines(spark, best.select("row_id"), batch_id)
            if current is None:
                adds, retracts = best, None
            else:
                b = best.select(*[F.col(c).alias(f"b_{c}") for c in EXTRACT_COLUMNS])
                p = current.select(*[F.col(c).alias(f"p_{c}") for c in EXTRACT_COLUMNS])
                j = b.join(p, b["b_row_id"] == p["p_row_id"], "left").persist()
                joined.append(j)
                b_key = F.struct(*[F.col(f"b_{c}") for c in VERSION_COLUMNS])
                p_key = F.struct(*[F.col(f"p_{c}") for c in VERSION_COLUMNS])
                new = F.col("p_row_id").isNull()
                better = ~new & (b_key < p_key)
                adds = j.filter(new | better).select(*[F.col(f"b_{c}").alias(c) for c in EXTRACT_COLUMNS])
                retracts = j.filter(better).select(*[F.col(f"p_{c}").alias(c) for c in EXTRACT_COLUMNS])
                dropped.append(j.filter(~new & ~better).select(
                    *[F.col(f"b_{c}").alias(c) for c in EXTRACT_COLUMNS], F.lit(DUPLICATE).alias("reason"),
                    F.lit(1).alias("copies")))
            changes = adds.withColumn("sign", F.lit(1))
            if retracts is not None:
                changes = changes.unionByName(retracts.withColumn("sign", F.lit(-1)))
            partitions = ["order_year", "order_quarter", "batch_id"]
            signed = _net_lines(changes).withColumn("batch_id", F.lit(batch_id))
            (
                signed.sortWithinPartitions(*partitions, "row_id").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(self.changelog)
            )
            written = self.read_changes(spark)
            written = spark.createDataFrame([], CHANGES) if written is None else written.filter(F.col("batch_id") == batch_id)
            self._raise_alerts(spark, written, batch_id)
            quarantined = dropped[0]
            for d in dropped[1:]:
                quarantined = quarantined.unionByName(d)
            quarantined = quarantined.withColumn("copies", F.col("copies").cast("long"))
            (
                quarantined.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine)
            )
            touched = [
                (r["order_year"], r["order_quarter"])
                for r in written.select("order_year", "order_quarter").distinct().collect()
            ]
            self._refresh(spark, self.regional, touched, regional_from_changes, ["order_year", "order_quarter"])
            self._refresh(spark, self.daily, touched, daily_from_changes, ["order_date"])
            self._refresh(spark, self.delayed, touched, delayed_from_changes, ["order_date"])
        finally:
            for df in [batch, *joined]:
                df.unpersist()

    def run(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
            until_caught_up: bool = True):
        """Start (or resume) the stream; with ``until_caught_up`` process what is there and stop."""
        norm = normalized_stream(spark, source, max_files_per_trigger)
        writer = norm.writeStream.foreachBatch(self.handle_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if until_caught_up:
            query.awaitTermination()
        return query
