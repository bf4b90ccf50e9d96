"""Shared cleansed layer of a table folder's extract.

Many jobs start from the same clean lines.  The cleansing (trim, parse,
validate, one line per row_id) involves a shuffle over the whole extract,
so it is materialised once per application and extract version in the
shared work folder as Parquet and reused by every job, the way a warehouse keeps
a cleansed table that reports read; each job scans only the columns that it needs.  The extract version is the list of its
files with sizes and modification times, so a changed or grown extract is
cleansed again.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleanse import clean_lines
from orderlens.session import materialize
from orderlens.sources.sinks import file_versions
from orderlens.sources.tables import read_extract, table_path

_LOCK = threading.Lock()
_CLEAN: dict[tuple, DataFrame] = {}


def extract_version(spark: SparkSession, base: str) -> tuple:
    """Name, size and modification time of every file of the extract table."""
    return tuple(sorted(file_versions(spark, table_path(base, "order_extract")).items()))


def clean_extract(spark: SparkSession, base: str) -> DataFrame:
    """Clean lines of the extract in ``base``, materialised once per extract version."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), extract_version(spark, base))
    with _LOCK:
        if key not in _CLEAN:
            _CLEAN[key] = materialize(clean_lines(read_extract(spark, base)), "clean-lines")
        return _CLEAN[key]
