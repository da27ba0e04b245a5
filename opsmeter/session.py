"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every opsmeter job expects: UTC calendar days, adaptive execution
# with skew splitting for shuffle joins, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "opsmeter", master: str | None = None,
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir``) is the one location
    every executor can read and write.  When it is unset, a local-mode
    session gets a private folder; a cluster session must have it configured.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            base = sc.getCheckpointDir() or configured
    if not base:
        # On one machine a private folder is shared by all tasks; on a cluster it is not.
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="opsmeter-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    path = "/".join([base.rstrip("/"), *parts, uuid.uuid4().hex])
    return path


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and keep it in the shared checkpoint directory."""
    if not frame.sparkSession.sparkContext.getCheckpointDir():
        shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
