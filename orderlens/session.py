"""Session helpers: a sensible local/cluster session and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "orderlens", master: str | None = None, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    On a cluster, pass no master and let spark-submit decide; the cluster's
    ``spark.checkpoint.dir`` is kept.  ``checkpoint_dir`` is applied only when
    the session has none, as in local tests.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, setting ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    target = configured or fallback
    if not target and sc.master.startswith("local"):
        # A single-machine session may use a fresh local folder; a cluster never does.
        import tempfile

        target = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
    if not target:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A job folder below the shared checkpoint root (never a machine-local temp dir).

    ``setCheckpointDir`` appends a per-application folder; jobs that must survive
    restarts (streams, staged writes) live next to it, under the configured root.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root.rstrip("/"), "orderlens", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage.

    Used before iterative work (model fits, order statistics) so that a lost
    executor recomputes from the checkpoint, not from the raw extract.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    Like :func:`cut_lineage`, but later reads prune columns and push filters down, and
    the planner knows the table's real size.  The folder is new for every call and goes
    when the application ends.
    """
    spark = df.sparkSession
    target = work_dir(spark, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(target)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(target)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``orderlens`` importable in Python workers (grouped fits, stream state).

    Executors may not have the package installed; a zip of it is written once
    per application to the shared work folder and added with ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = work_dir(spark, "pyfiles", app, "orderlens.zip")
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
