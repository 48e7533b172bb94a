"""Session settings and shared locations.

Jobs never invent storage locations.  Lineage is cut with reliable checkpoints
in the folder the cluster names in ``spark.checkpoint.dir``; published tables
live under ``reelcat.warehouse.dir``, by default the session's
``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "reelcat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off, in which published tables and reports open by name."""
    from reelcat.plans.names import open_names  # publishing needs the settings below

    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    open_names(session)
    return session


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


WAREHOUSE_CONF = "reelcat.warehouse.dir"


def warehouse_dir(spark: SparkSession) -> str:
    """Root of published tables: ``reelcat.warehouse.dir`` if set, else the session's warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")
