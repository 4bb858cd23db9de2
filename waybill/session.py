"""Spark session settings and the shared work folder."""

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every waybill job relies on: UTC clocks, adaptive execution (it
# sizes shuffles at run time, broadcasts small sides and splits skewed join
# partitions) and the RocksDB state store for streaming state that outgrows
# memory.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files a job wrote are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = None, app_name: str = "waybill", extra: dict = None) -> SparkSession:
    """A session with waybill's settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder as its checkpoint folder; on
    a cluster an unset value is an error, since executors cannot share a
    machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_folder(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Queries that run in this block give back the disk of their shuffles as they end.

    Else it stays taken until the driver happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def kept_rows(df: DataFrame, name: str):
    """The rows of ``df``, computed once and kept as compressed Parquet in a new work folder while the block runs.

    Like a checkpoint they survive a lost executor, but they take a fraction
    of its disk, and none once the block ends.
    """
    spark = df.sparkSession
    folder = work_folder(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        with freed_shuffles(spark):
            df.write.option("compression", "zstd").parquet(f"{folder}/rows")
        yield spark.read.schema(df.schema).parquet(f"{folder}/rows")
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
