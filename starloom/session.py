"""Session settings and the shared work folder.

Every job in the library runs on a caller-provided ``SparkSession``. Jobs
that persist tables (the warehouse, exports, streaming checkpoints) write
under a folder the caller names; when none is named they use the shared
folder the cluster declares in ``spark.checkpoint.dir``, so every executor
can reach it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library's results depend on: UTC dates, strict ANSI casts
# (bad text fails instead of turning into null), and adaptive execution
# so shuffle partition counts and skewed joins are re-planned at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to a running session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir);
    a job that needs to persist data and finds neither fails loudly rather
    than falling back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/starloom-{purpose}-{uuid.uuid4().hex[:12]}"
