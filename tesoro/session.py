"""Session helpers: building a session and finding shared working folders.

Jobs that write intermediate or final outputs put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by every
executor, so outputs survive the loss of any one machine. A private folder is
created only when the session has none, which happens in tests and local runs.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tesoro", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured for the jobs of this package (AQE on, UTC clock, no web UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # streaming state on the executors' disks instead of their memory
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a private one only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tesoro-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Base folder for job outputs: the configured checkpoint folder of the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/tesoro-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df.checkpoint()`` into the session's checkpoint folder, making sure the session has one.

    Cuts the lineage of a result that later steps read more than once, so it
    is computed once and survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
