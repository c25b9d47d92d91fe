"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe parsing is done with try_ functions,
# adaptive execution re-plans joins and skewed partitions at runtime, and the
# broadcast threshold bounds what a runtime broadcast may hold. Checkpointed
# tables are deleted once nothing refers to them any more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Heap for a session this module starts itself (local mode runs every task in
# the driver JVM).
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", app_name: str = "servicelens", **conf: str) -> SparkSession:
    """A session with the library's settings; extra settings override them."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false"))
    defaults = {**DEFAULT_CONF, "spark.driver.memory": LOCAL_DRIVER_MEMORY}
    for k, v in {**defaults, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder Spark already knows, else ``spark.checkpoint.dir``. Only a
    local-mode session with neither gets a fresh temporary folder; a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="servicelens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/servicelens/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used for frames that many results reuse (the classified lines): the work
    runs once, the plan above it starts from the written files, and a lost
    executor re-reads them instead of recomputing the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
