"""Validate and cleanse the raw extract into typed clean lines.

Rules, in order:

1. trim spaces and tabs from both ends of every text column;
2. title-case the segment (``home office`` -> ``Home Office``);
3. read both dates day-first; a value that is not a real calendar day is NULL;
4. drop lines whose row_id, customer_id, product_id, sales or order_date is
   NULL or unreadable (they go to quarantine with the reason);
5. keep one line per row_id: the smallest by all columns in file order
   (typed values, NULLs first), so the survivor does not depend on arrival
   order or partitioning.

Step 5 is a ``row_number() == 1`` filter over a window keyed by row_id.
Row ids are near-unique, so only the few rows whose row_id comes more than
once go through that window (see :func:`split_copies`); all others pass
without a shuffle or a sort.  Spark plans the window with a partial group
limit before the shuffle, so repeated copies are thinned map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    day_first_date,
    delivery_days,
    is_delayed,
    postal_or_default,
    quarter_label,
    revenue_band,
    title_case,
    trim_blank,
)
from orderlens.schema import DATE_COLUMNS, EXTRACT_COLUMNS, TEXT_COLUMNS
from orderlens.session import cut_lineage

REQUIRED = ("row_id", "customer_id", "product_id", "sales", "order_date")

# Quarantine reasons, in the order they are tested.
REASONS = (
    ("row_id", "row_id is null"),
    ("customer_id", "customer_id is null"),
    ("product_id", "product_id is null"),
    ("sales", "sales is null"),
    ("order_date", "order_date is null or unreadable"),
)
DUPLICATE_REASON = "duplicate row_id"

#: Up to so many repeated row ids are sent to every executor; with more, all rows count as copies.
SENT_IDS = 5_000_000


def normalised_exprs() -> dict:
    exprs = {}
    for name in EXTRACT_COLUMNS:
        c = F.col(name)
        if name in TEXT_COLUMNS:
            c = trim_blank(c)
        if name == "segment":
            c = title_case(c)
        if name in DATE_COLUMNS:
            c = day_first_date(c)
        exprs[name] = c
    return exprs


def normalise(raw: DataFrame) -> DataFrame:
    """Steps 1-3: trimmed text, title-cased segment, typed dates (no rows dropped)."""
    return raw.select(*[expr.alias(name) for name, expr in normalised_exprs().items()])


def _keep_condition():
    cond = None
    for name in REQUIRED:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def _survivor_window():
    order = [F.col(c).asc_nulls_first() for c in EXTRACT_COLUMNS if c != "row_id"]
    return Window.partitionBy("row_id").orderBy(*order)


def split_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their row_id (or have none), and the rows whose row_id comes more than once.

    Only the row ids are shuffled to tell them apart.  Where too many repeat, the second frame has all rows
    and the first none, so whoever compares the copies in the second frame is right either way.
    """
    counts = rows.filter(F.col("row_id").isNotNull()).groupBy("row_id").agg(F.count(F.lit(1)).alias("_rows"))
    repeated = cut_lineage(counts.filter(F.col("_rows") > 1).select("row_id"))
    if repeated.count() > SENT_IDS:
        return rows.filter(F.lit(False)), rows
    ids = F.broadcast(repeated)
    return rows.join(ids, "row_id", "left_anti"), rows.join(ids, "row_id", "left_semi")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Typed clean lines: one per row_id, 18 columns, dates as dates."""
    alone, copies = (normalise(rows).filter(_keep_condition()) for rows in split_copies(raw))
    ranked = copies.withColumn("_copy", F.row_number().over(_survivor_window()))
    return alone.unionByName(ranked.filter(F.col("_copy") == 1).drop("_copy"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows the cleansing drops, as stored, with the reason and how many copies each stands for.

    Columns: the 18 raw columns, ``reason`` and ``copies``.  Valid rows that are alone
    with their row_id are kept lines and go no further.  Identical raw rows
    are collapsed next (partial aggregation, so a row_id repeated across a
    huge share of the extract costs one row per task before the shuffle);
    then only the distinct versions of each row_id are ranked.  The row that
    became the clean line counts one copy less.  Read rows = kept lines +
    the sum of ``copies``.
    """
    reason = None
    for name, text in REASONS:
        test = F.col(name).isNull()
        reason = F.when(test, text) if reason is None else reason.when(test, text)
    alone, several = (
        rows.select(
            *[F.col(c).alias(f"_raw_{c}") for c in EXTRACT_COLUMNS],
            *[expr.alias(c) for c, expr in normalised_exprs().items()],
        ).withColumn("reason", reason)
        for rows in split_copies(raw)
    )
    both = alone.filter(F.col("reason").isNotNull()).unionByName(several)
    raw_names = [f"_raw_{c}" for c in EXTRACT_COLUMNS]
    versions = both.groupBy(*raw_names, *EXTRACT_COLUMNS, "reason").agg(
        F.count(F.lit(1)).alias("copies")
    )
    raw_cols = [F.col(f"_raw_{c}").alias(c) for c in EXTRACT_COLUMNS]
    invalid = versions.filter(F.col("reason").isNotNull()).select(*raw_cols, "reason", "copies")
    order = [F.col(c).asc_nulls_first() for c in EXTRACT_COLUMNS if c != "row_id"]
    order += [F.col(c).asc_nulls_first() for c in raw_names]
    ranked = versions.filter(F.col("reason").isNull()).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("row_id").orderBy(*order))
    )
    losing = F.when(F.col("_rank") == 1, F.col("copies") - 1).otherwise(F.col("copies"))
    dups = ranked.select(*raw_cols, F.lit(DUPLICATE_REASON).alias("reason"), losing.alias("copies"))
    return invalid.unionByName(dups.filter(F.col("copies") > 0)).withColumn("copies", F.col("copies").cast("long"))


def ingest_report(raw: DataFrame, clean: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows read, kept and quarantined, one row each as (stage, rows)."""
    parts = [
        (raw, "read", F.count(F.lit(1))),
        (clean, "kept", F.count(F.lit(1))),
        (dropped, "quarantined", F.sum("copies")),
    ]
    out = None
    for df, stage, measure in parts:
        one = df.agg(F.coalesce(measure, F.lit(0)).cast("long").alias("rows")).select(
            F.lit(stage).alias("stage"), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def with_postal_default(lines: DataFrame) -> DataFrame:
    return lines.withColumn("postal_code", postal_or_default("postal_code"))


def enrich(lines: DataFrame) -> DataFrame:
    """Add the six derived fields of the daily refresh to clean lines."""
    return lines.withColumns(
        {
            "delivery_days": delivery_days(),
            "is_delayed": is_delayed(delivery_days()),
            "order_year": F.year("order_date").cast("int"),
            "order_month": F.month("order_date").cast("int"),
            "order_quarter": quarter_label("order_date"),
            "revenue_band": revenue_band("sales"),
        }
    )


def with_delivery(lines: DataFrame) -> DataFrame:
    """delivery_days (NULL when unknown) and is_delayed (unknown counts as on time)."""
    return lines.withColumns({"delivery_days": delivery_days(), "is_delayed": is_delayed(delivery_days())})
