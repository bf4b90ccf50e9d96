"""Tables published in versions: each is a complete copy, and one small file names the current one.

A version's folder is written whole before the small file is replaced, which is a single step. So
readers who follow the file always find one whole version, also after a run that stopped at any moment, and
a version that they began to read doesn't change. Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.sinks import _fs, path_exists

POINTER = "_current.json"


def published_versions(spark: SparkSession, table: str) -> list[str]:
    """Folder names of all published versions, the current one last; empty before the first publication."""
    path = f"{table.rstrip('/')}/{POINTER}"
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())["versions"]
    finally:
        stream.close()


def _point_to(spark: SparkSession, table: str, versions: list[str]) -> None:
    jvm, name = spark._jvm, f"{table.rstrip('/')}/{POINTER}"
    fs, fresh = _fs(spark, f"{name}.{uuid.uuid4().hex}")
    out = fs.create(fresh, False)
    try:
        out.write(bytearray(json.dumps({"versions": versions}).encode()))
    finally:
        out.close()
    fresh = fs.makeQualified(fresh)
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fresh.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(fresh, fs.makeQualified(_fs(spark, name)[1]), options)


def publish_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and make it the current one; returns its folder name."""
    spark = df.sparkSession
    versions = published_versions(spark, table)
    name = f"v{len(versions) + 1}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table.rstrip('/')}/{name}")
    _point_to(spark, table, [*versions, name])
    return name


def read_version(spark: SparkSession, table: str, version: str | None = None) -> DataFrame:
    """One published version of ``table``, by default the current one."""
    versions = published_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no version of {table} has been published")
    return spark.read.parquet(f"{table.rstrip('/')}/{version or versions[-1]}")
