"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_SHARED_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[str, str] = {}


# Settings recommended for a large cluster (pass as ``extra`` to build_session,
# or put them in the cluster's defaults). AQE sizes shuffle partitions from the
# advisory size, so the initial partition count only needs to be generous.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bizlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for these jobs.

    AQE is on so small shuffles coalesce, skewed join partitions split and
    joins whose build side turns out small switch to broadcast at runtime.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Written tables and stream checkpoints live below it. Without the setting, the
    folder given to ``setCheckpointDir`` counts. A local session that has neither
    gets a fresh folder; on a cluster that is an error, since executors would
    not see it.
    """
    context = spark.sparkContext
    path = spark.conf.get(_SHARED_DIR_KEY, None)
    key = context.applicationId
    if not path and key not in _LOCAL_DIRS:
        given = context._jsc.sc().getCheckpointDir()
        path = given.get() if given.isDefined() else None
    if path:
        return path.rstrip("/")
    if not context.master.startswith("local[") and context.master != "local":
        raise ValueError(f"{_SHARED_DIR_KEY} must name a folder that driver and executors share")
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="bizlens-")
        context.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def table_path(spark: SparkSession, name: str) -> str:
    """Storage location of a named output table under the shared folder."""
    return os.path.join(shared_dir(spark), "bizlens_tables", name)
