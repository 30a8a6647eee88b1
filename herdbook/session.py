"""Session settings and the shared work folder.

Jobs that write files (exports, quarantine tables, streaming checkpoints)
write under one shared folder.  It is taken, in order, from the session
setting ``herdbook.work.dir`` or from the cluster's ``spark.checkpoint.dir``.
Only a ``local[...]`` session without either setting gets a fresh folder of
its own, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "herdbook.work.dir"

# Settings for large runs: adaptive execution re-plans joins from runtime
# sizes (broadcasting only sides measured small), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "herdbook", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    v = spark.conf.get(key, None)
    if v:
        return v
    return spark.sparkContext.getConf().get(key, None)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the cluster's default file system, if it names none, so
    that Spark and the workers' own writers mean the same place."""
    if ":/" in path:
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return path if default.startswith("file:") else default.rstrip("/") + "/" + path.lstrip("/")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for files this library writes (see module doc)."""
    v = _conf(spark, WORK_DIR_CONF)
    if v:
        return qualified(spark, v.rstrip("/"))
    cp = _conf(spark, "spark.checkpoint.dir")
    if cp:
        return qualified(spark, cp.rstrip("/") + "/herdbook")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    path = tempfile.mkdtemp(prefix="herdbook-")
    spark.conf.set(WORK_DIR_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path + "/checkpoints")
    return path


def job_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of one job under :func:`work_dir`."""
    return f"{work_dir(spark)}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder, else
    use one under :func:`work_dir`."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/checkpoints")


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
