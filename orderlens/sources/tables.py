"""Readers for the order-line extract and the warehouse tables.

Every reader takes the location as an argument.  A *table folder* holds one
Parquet dataset per table, named ``<table>.parquet``; that is the layout the
writers in :mod:`orderlens.sources.sinks` produce as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderlens.schema import CSV_HEADERS, EXTRACT_COLUMNS, EXTRACT_SCHEMA
from orderlens.sources.sinks import standing_path


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder (filters and columns push down to the scan)."""
    return spark.read.parquet(standing_path(spark, table_path(base, name)))


def read_extract(spark: SparkSession, base: str) -> DataFrame:
    """The staged extract, projected onto its fixed 18-column schema.

    Columns are selected by name and cast to the declared types, so a file
    with extra columns or a different column order reads the same way and a
    type change fails instead of being inferred.
    """
    raw = read_table(spark, base, "order_extract")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields])


#: One field of a CSV line: quoted, with inner quotes doubled, or free of quotes.
_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'


def _breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a delivered CSV file has a line that is neither empty nor one whole record, as with quoted line breaks."""
    line = F.col("value")
    whole = line.rlike(f"^(?:{_FIELD}(?:,{_FIELD}){{{len(CSV_HEADERS) - 1}}})?\\r?$")
    found = spark.read.text(path, lineSep="\n").agg(
        F.coalesce(F.bool_and(whole), F.lit(True)).alias("whole"),
        F.countDistinct(line.endswith("\r")).alias("endings"),
    ).first()
    return not found.whole or found.endings > 1


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered order lines: UTF-8 CSV with a header, double quotes, inner quotes doubled.

    Fields are matched by their header name, in any order.  A missing, repeated or unknown name
    fails here; a record with a wrong number of fields or an unreadable number fails when it is
    read.  Empty fields and empty text become NULL; all else stays as delivered.

    Files are read in parts by many tasks.  Only where a record spans lines, a part can't tell
    where its first record begins, so each file is then read by one task.
    """
    options = {"quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": True, "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    first = spark.read.options(**options).csv(path).first()
    header = [] if first is None else [str(name).removeprefix("\ufeff") for name in first]
    if sorted(header) != sorted(CSV_HEADERS):
        raise ValueError(f"unexpected header: {header}; expected {CSV_HEADERS}")
    field = {name: EXTRACT_SCHEMA[column] for name, column in zip(CSV_HEADERS, EXTRACT_COLUMNS)}
    schema = StructType([StructField(name, field[name].dataType) for name in header])
    options["multiLine"] = _breaks_lines(spark, path)
    rows = spark.read.schema(schema).options(header=True, enforceSchema=False, **options).csv(path)  # checks every file's header
    return rows.select([F.col(name).alias(field[name].name) for name in CSV_HEADERS])


def read_star(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three star tables of a warehouse folder."""
    return {name: read_table(spark, base, name) for name in ("fact_orders", "dim_customers", "dim_products")}


__all__ = ["CSV_HEADERS", "read_extract", "read_orders_csv", "read_star", "read_table", "table_path"]
