"""Session settings and the shared scratch folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or need a private warehouse
use the folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is missing on a single-machine (``local``) master does the library
pick a temporary folder itself, since there the machine is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on a local master if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (HDFS, object store) before running jobs that checkpoint")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/starmart/{name}-{uuid.uuid4().hex[:12]}"
