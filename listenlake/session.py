"""Session settings and shared working folders.

Jobs that write intermediate or published data need a folder every executor
can reach.  The cluster names one in ``spark.checkpoint.dir``; jobs read it
from the session and create a fresh sub-folder per run inside it.  Only a
local-mode session without that setting gets a private temporary folder,
because on a single machine local disk is shared by every task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "listenlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are planned for.

    Adaptive execution re-plans joins and shuffle sizes at run time from
    measured statistics: it turns a join into a broadcast only when the
    measured side is small, splits skewed join partitions and coalesces tiny
    shuffle partitions.  Times are UTC throughout.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Keep the state of streams on disk instead of in executor memory.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Let Spark delete checkpoint files of datasets that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Uses the cluster's checkpoint directory.  A local-mode session without one
    gets a new temporary folder, set as its checkpoint directory; any other
    session without one is refused, since a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors "
            "for checkpoints and their output"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="listenlake-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a named table in a data folder holding one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
