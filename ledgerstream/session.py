"""Session helpers: the settings every job relies on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs assume.  UTC makes dates, hours and days of the week
# independent of the machine; AQE coalesces small shuffles and splits skewed
# partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "ledgerstream",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone, as every date, hour and week in the library is UTC, and read repeated JSON keys."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last one counts
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of 4 MB, as batches counted in rows take much memory with long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _megabytes(size: str) -> float:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024.0 ** (" kmgtp".index(unit or " ") - 2)


@contextmanager
def small_tasks(spark: SparkSession, megabytes: int = 16) -> Iterator[None]:
    """Let a task read at most about ``megabytes`` of shuffled data in the jobs that run inside.

    For jobs whose rows take many times their shuffled size in memory.  A session that asks for
    smaller tasks or more shuffle partitions keeps its settings.
    """
    size, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = {key: spark.conf.get(key, None) for key in (size, number)}
    if _megabytes(before[size] or "64m") > megabytes:
        spark.conf.set(size, f"{megabytes}m")
    # tasks are merged from these partitions, never cut; above 200, Spark sorts what it shuffles in memory
    spark.conf.set(number, str(max(200, int(before[number] or spark.conf.get("spark.sql.shuffle.partitions")))))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams that start from now on in RocksDB, on the executors' disks and in bounded memory.

    Spark's default keeps every key in the executors' memory.  A stream that goes on from an older checkpoint
    stays with the store it began with.
    """
    store = "spark.sql.streaming.stateStore"
    spark.conf.set(f"{store}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(f"{store}.rocksdb.boundedMemoryUsage", "true")
    spark.conf.set(f"{store}.rocksdb.trackTotalNumberOfRows", "false")  # counting costs a look-up per write


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or a folder set earlier with
    ``setCheckpointDir``); on a cluster it must name storage every executor
    can reach, and a session without one raises an error.  Only a local session
    gets a private folder, registered as the checkpoint folder, so that later
    calls agree.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerstream-"))
        configured = sc.getCheckpointDir()
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the work folder for one job run."""
    # Spark creates the folder on first write, on whatever filesystem it names
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder, so that lost executors lose nothing.

    The shuffle files behind them go at once, not when Spark's driver next collects its garbage: an
    iterative job would fill the disks with them.
    """
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a plan of its own, as the caller's may run again
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
