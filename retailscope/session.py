"""Session helpers: a session for local runs and shared work folders.

Jobs that cut lineage or keep intermediate tables write them below the
cluster's checkpoint folder, ``spark.checkpoint.dir``, which must be on
storage every executor can reach.  On a local session without that setting
a fresh temporary folder stands in for it; on a cluster the setting is
required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "retailscope", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for the library: adaptive execution on, shuffle
    partitions sized to the cores, UTC session time, no web UI."""
    partitions = shuffle_partitions or 2 * cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  When neither is set, a local session gets a new temporary
    folder; any other session raises, since a machine-local folder is not
    visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder on shared storage before running this job"
            )
        base = tempfile.mkdtemp(prefix="retailscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_base(spark), "retailscope", f"{purpose}-{uuid.uuid4().hex[:12]}")
