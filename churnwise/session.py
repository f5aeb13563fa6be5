"""Session settings and the shared folder used to cut lineage and store outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock arithmetic, ANSI errors kept,
# adaptive execution for partition coalescing and skewed joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "churnwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: day counts and calendar fields of the
    zone-less invoice times must not shift with a daylight-saving zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` (also used for checkpoints).

    On a cluster this must be configured (HDFS, S3, ...). Only a local-mode
    session without one falls back to a fixed folder on this machine, so
    stored models are found again by later local runs. The answer is fixed
    for the life of the Spark context.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHARED:
        return _SHARED[app]
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not base:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        base = os.path.join(tempfile.gettempdir(), "churnwise-shared")
        os.makedirs(base, exist_ok=True)
    if not (hasattr(sc, "getCheckpointDir") and sc.getCheckpointDir()):
        sc.setCheckpointDir(base)
    _SHARED[app] = base
    return base


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs below the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "churnwise-output", *parts)
