"""Session construction and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC calendar arithmetic, adaptive execution for
# runtime coalescing, skew splitting and broadcast conversion.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store intermediate tables, checkpoints or stream state put
    them here, because every executor can reach it.  The folder is read from
    the session; a missing setting is an error rather than a silent fallback
    to a machine-local path.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """The lasting folder of published tables, the same for every run and application."""
    # Spark keeps each application's checkpoints in a folder of its own inside the configured one.
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    folder = configured or shared_dir(spark).rsplit("/", 1)[0]
    return f"{folder.rstrip('/')}/warehouse"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
