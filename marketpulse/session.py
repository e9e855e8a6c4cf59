"""Session helpers: a tuned local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "marketpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    UTC session time, adaptive execution with skew-join splitting and partition
    coalescing, and no web UI.  On a cluster, pass the cluster's own master and
    size ``shuffle_partitions`` so one shuffle partition stays well under
    executor memory (about 128-256 MB of shuffle data each).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint folder.
    Jobs that write tables, stream checkpoints or lineage cuts put them below it,
    so every executor sees the same files.  Raises when neither is set: a
    machine-local default would break on a cluster.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir or call "
        "spark.sparkContext.setCheckpointDir(...) before running jobs that write."
    )


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/marketpulse/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)
