"""Session helpers: UTC time zone and a shared working folder for job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    app_name: str = "roadpulse", master: str | None = None, rocksdb_state: bool = False, **conf: str
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution is on so shuffle partition counts follow the data, and the
    session time zone is UTC because every event time in the traffic feeds is UTC.
    ``rocksdb_state`` keeps streaming aggregate state in RocksDB rather than on
    the JVM heap, for long-running jobs whose state outgrows memory.  Keyword
    arguments are further Spark settings (dots written as given).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if rocksdb_state:
        defaults["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (window bounds and dates are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir``, or from a checkpoint folder set on the
    SparkContext.  Only a local-mode session without either gets a fresh
    folder of its own, registered as its checkpoint folder so later calls
    agree; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadpulse-"))
    return sc.getCheckpointDir().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark)
    return f"{base}/{job}/{uuid.uuid4().hex}"
