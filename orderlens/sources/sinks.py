"""Writers: Parquet tables replaced in one step, CSV exports and JDBC targets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Follows the name of a dataset that was moved aside for a new one.
RETIRED = ".__retired_"

#: Rows of one exported CSV file at most: quoted line breaks keep readers from splitting a file, so each is read by one task.
CSV_FILE_ROWS = 500_000


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path with wildcards."""
    fs, p = _fs(spark, pattern)
    return bool(fs.globStatus(p))


def file_versions(spark: SparkSession, pattern: str) -> dict[tuple[str, str], tuple[int, int]]:
    """Size and modification time of each file (dataset, file) of the datasets that match a path with wildcards."""
    fs, p = _fs(spark, pattern)
    found = {}
    for dataset in fs.globStatus(p) or []:
        files = fs.listFiles(dataset.getPath(), True)
        while files.hasNext():
            status = files.next()
            found[dataset.getPath().toString(), status.getPath().toString()] = status.getLen(), status.getModificationTime()
    return found


def standing_path(spark: SparkSession, target: str) -> str:
    """Where the dataset of ``target`` lies now.

    A run that stops after :func:`publish` has moved the old dataset aside and before the new one is
    in place leaves no ``target``.  The newest copy moved aside is then the dataset that still holds.
    """
    fs, path = _fs(spark, target)
    if fs.exists(path):
        return target
    _, aside = _fs(spark, f"{target.rstrip('/')}{RETIRED}*")
    found = fs.globStatus(aside) or []
    return max(found, key=lambda f: f.getModificationTime()).getPath().toString() if len(found) else target


def publish(spark: SparkSession, target: str, write) -> str:
    """Replace the dataset at ``target`` in one step.

    ``write(path)`` writes the new data completely to a fresh sibling folder;
    only then is the old dataset moved aside and the new one renamed into
    place, so readers never see a half-written dataset and a stopped run
    leaves the old one intact.  The new data may be computed from ``target``
    itself (merges), because the old files stay until the new ones exist.
    Rerunning gives the same result, also after a stop between the two
    renames: read through :func:`standing_path`, which finds the old dataset.
    """
    token = uuid.uuid4().hex[:12]
    staging = f"{target.rstrip('/')}.__staging_{token}"
    fs, tgt = _fs(spark, target)
    _, stg = _fs(spark, staging)
    try:
        write(staging)
    except Exception:
        # The half-written staging folder was created by this call; the old dataset is untouched.
        if fs.exists(stg):
            fs.delete(stg, True)
        raise
    retired = None
    if fs.exists(tgt):
        _, retired = _fs(spark, f"{target.rstrip('/')}{RETIRED}{token}")
        if not fs.rename(tgt, retired):
            raise RuntimeError(f"could not move the old dataset aside: {target}")
    if not fs.rename(stg, tgt):
        if retired is not None:
            fs.rename(retired, tgt)
        raise RuntimeError(f"could not publish the new dataset: {target}")
    if retired is not None:
        # The replaced copy, renamed away by this call, is the only thing removed.
        fs.delete(retired, True)
    return target


def publish_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Replace the Parquet table at ``target`` with ``df`` (see :func:`publish`)."""

    def write(path: str) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return publish(df.sparkSession, target, write)


def export_csv(df: DataFrame, path: str) -> str:
    """Write CSV with one header row, values untrimmed, quotes doubled, NULL as an empty field.

    Replaces an earlier export at the same path (see :func:`publish`).
    """

    def write(staging: str) -> None:
        (
            df.write.mode("errorifexists")
            .option("maxRecordsPerFile", CSV_FILE_ROWS)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("quoteAll", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("encoding", "UTF-8")
            .csv(staging)
        )

    return publish(df.sparkSession, path, write)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export written by :func:`export_csv` back with a known schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\0")  # stands for an empty field without quotes; quoted, it is empty text
        .option("emptyValue", "")
        .option("multiLine", True)
        .csv(path)
    )


def _jdbc_execute(spark: SparkSession, url: str, properties: dict, statements: list[str]) -> None:
    """Run DDL statements in one transaction on the Spark driver's JDBC connection."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _jdbc_table_exists(spark: SparkSession, url: str, properties: dict, table: str) -> bool:
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        rs = conn.getMetaData().getTables(None, None, table.upper(), None)
        found = bool(rs.next())
        rs.close()
        if not found:
            rs = conn.getMetaData().getTables(None, None, table, None)
            found = bool(rs.next())
            rs.close()
        return found
    finally:
        conn.close()


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Drop and recreate ``table`` with all rows of ``df``, or leave it untouched on failure.

    Executors write a staging table in parallel; the driver then swaps it in
    with one DROP + RENAME transaction.
    """
    spark = df.sparkSession
    staging = f"{table}_stg"
    try:
        df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    except Exception:
        # Drop the partial staging table this call created; the target table is untouched.
        if _jdbc_table_exists(spark, url, properties, staging):
            _jdbc_execute(spark, url, properties, [f"DROP TABLE {staging}"])
        raise
    statements = []
    if _jdbc_table_exists(spark, url, properties, table):
        statements.append(f"DROP TABLE {table}")
    statements.append(f"RENAME TABLE {staging} TO {table}")
    _jdbc_execute(spark, url, properties, statements)


def read_jdbc_count(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties).agg(F.count(F.lit(1)).cast("long").alias("rows"))
