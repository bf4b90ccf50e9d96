"""Tables in a named database, which users query by name with SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")


def publish_to_catalog(df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace ``database.table`` with the rows of ``df`` and read it back by name.

    The rows are written to a new folder of the database first. The table then changes its place, so it is
    never absent or half written, and no old row stays. Its columns must be those of an earlier version.
    """
    spark, name = df.sparkSession, _quoted(database, table)
    place = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(place)
    quoted = place.replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({', '.join(f'{_quoted(f.name)} {f.dataType.simpleString()}' for f in df.schema)}) USING parquet LOCATION '{quoted}'")
    return spark.table(name)
