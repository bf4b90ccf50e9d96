"""Streaming jobs over the extract files of a table folder.

Each job runs its stream until it has caught up with the files present
(``availableNow``), then returns the maintained table.  Progress, operator
state and outputs live below the shared checkpoint root, so calling a job
again resumes where the last run stopped: nothing is lost or counted twice.

A stream reads each file once.  So the files that a store has read are listed
beside it with their sizes and times, and when one of them was replaced, the
job starts a fresh store over all files present.  A delivery whose files are
all gone counts as archived; its lines stay in the store until such a restart.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.sqltext import with_clean
from orderlens.session import work_dir
from orderlens.sources.sinks import file_versions, path_exists, publish_table, standing_path
from orderlens.sources.tables import table_path
from orderlens.streaming.line_store import (
    CHANGES,
    LineStore,
    daily_from_changes,
    delayed_from_changes,
    extract_source,
    regional_from_changes,
)

# Bump when the changelog or state layout changes, so old checkpoints are not resumed.
LAYOUT = "v5"

SOURCES = "restarts int, dataset string, file string, size long, modified long"


def _root(spark: SparkSession, base: str, name: str) -> str:
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "streams", LAYOUT, tag, name)


def _read_sources(spark: SparkSession, root: str) -> tuple[int, dict]:
    """How often the store below ``root`` was restarted, and the files that it knows."""
    path = standing_path(spark, table_path(root, "sources"))
    rows = spark.read.parquet(path).collect() if path_exists(spark, path) else []
    return max((r.restarts for r in rows), default=0), {(r.dataset, r.file): (r.size, r.modified) for r in rows}


def _store(root: str, restarts: int) -> LineStore:
    root = root.rstrip("/")
    return LineStore(f"{root}/restart-{restarts}" if restarts else root, f"{root}/alerts", restarts)


def _store_for_files(spark: SparkSession, base: str, root: str) -> LineStore:
    """The store below ``root`` to stream into: a new one if a file that the last one knows was replaced."""
    present = file_versions(spark, extract_source(base))
    restarts, known = _read_sources(spark, root)
    datasets = {dataset for dataset, _ in present}
    if any(present.get(file) != version for file, version in known.items() if file[0] in datasets):
        restarts, known = restarts + 1, {}
    if not present.items() <= known.items():
        rows = [(restarts, *file, *version) for file, version in (known | present).items()]
        publish_table(spark.createDataFrame(rows, SOURCES), table_path(root, "sources"))
    return _store(root, restarts)


def line_store(spark: SparkSession, base: str, root: str | None = None) -> LineStore:
    """The streaming line store of a table folder (or of an explicit root folder)."""
    root = root or _root(spark, base, "lines")
    return _store(root, _read_sources(spark, root)[0])


def _caught_up(spark: SparkSession, base: str, root: str | None, max_files_per_trigger: int | None) -> LineStore:
    store = _store_for_files(spark, base, root or _root(spark, base, "lines"))
    store.run(spark, extract_source(base), max_files_per_trigger)
    return store


def _maintained(spark: SparkSession, table: str, store: LineStore, build) -> DataFrame:
    """The incrementally maintained table, or the changelog aggregate before the first batch."""
    if path_exists(spark, table):
        return spark.read.parquet(table)
    changes = store.read_changes(spark)
    if changes is None:
        return build(spark.createDataFrame([], CHANGES))
    return build(changes)


def streaming_regional_kpis(spark: SparkSession, base: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The regional mart kept current from the streamed extract (late lines included)."""
    store = _caught_up(spark, base, root, max_files_per_trigger)
    return _maintained(spark, store.regional, store, regional_from_changes)


def streaming_daily_sales(spark: SparkSession, base: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running daily lines, sales and distinct orders by order date from the streamed extract."""
    store = _caught_up(spark, base, root, max_files_per_trigger)
    return _maintained(spark, store.daily, store, daily_from_changes)


STREAMING_DAILY_SALES_SQL = with_clean("""
SELECT order_date, count(*)::BIGINT AS lines, sum(sales)::DECIMAL(22,4) AS sales,
       count(DISTINCT order_id)::BIGINT AS orders
FROM clean_lines GROUP BY order_date
""")


def streaming_delayed_lines(spark: SparkSession, base: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Delayed clean lines of the streamed extract, each row_id once.

    The store also keeps the append-only table ``<root>/alerts``, see
    :meth:`LineStore.read_alerts`: each row_id gets one alert when its line first
    counts as delayed.  It stays if a later copy makes the line punctual, and is
    not repeated when the stream starts again over a replaced file.
    """
    store = _caught_up(spark, base, root, max_files_per_trigger)
    return _maintained(spark, store.delayed, store, delayed_from_changes)


STREAMING_DELAYED_LINES_SQL = with_clean("""
SELECT row_id, order_id, customer_id, ship_mode, region, order_date, ship_date, delivery_days
FROM lines WHERE delivery_days > 5
""")


def _regional_sql() -> str:
    from orderlens.plans.warehouse import KPI_REGIONAL_MART_SQL

    return KPI_REGIONAL_MART_SQL


STREAMING_REGIONAL_KPIS_SQL = _regional_sql()
