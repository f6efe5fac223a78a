"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "matchlens",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with the settings the library is tuned for.

    AQE is on so that shuffle partitions are coalesced and skewed join
    partitions are split at run time; the UI is off; time is UTC.
    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for local runs; on a
    cluster that setting comes from the cluster and names a shared folder.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Executors may be lost at any
    time, so lineage is cut and stream state kept only in this folder, never in
    a machine-local temporary folder.
    """
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs with Arrow-batched Python stages call this once per Spark context:
    the package is zipped and added with ``addPyFile``, the same as passing it
    with ``--py-files``; Spark sends the archive from the driver to executors.
    Nothing is done when the package is already shipped.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="code-"), "matchlens"),
        "zip",
        os.path.dirname(package_dir),
        os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
