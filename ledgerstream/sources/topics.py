"""Message logs: read, resume, publish, compact and measure partitioned topics.

A log is anything with the broker record columns ``key, value, topic,
partition, offset, timestamp``: a Kafka topic (``format("kafka")``) or, offline,
a Parquet folder of records (a "log folder").  ``(topic, partition, offset)``
identifies a record and offsets run 0.. per partition in append order.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstream.functions.timeutil import ts_lit
from ledgerstream.session import checkpointed

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` pass through as ``kafka.*`` client settings."""

    bootstrap_servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers, "subscribe": self.topic}
        opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in self.options.items()})
        return opts


@dataclass(frozen=True)
class LogFolder:
    """An offline log: a Parquet folder of broker records."""

    path: str


def read_log(spark: SparkSession, source: LogFolder | KafkaTopic) -> DataFrame:
    """Everything the log holds now (a bounded read)."""
    if isinstance(source, KafkaTopic):
        return (
            spark.read.format("kafka").options(**source.reader_options())
            .option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
        )
    return spark.read.schema(LOG_SCHEMA).parquet(source.path)


def topic_stream(
    spark: SparkSession,
    source: LogFolder | KafkaTopic,
    start: str = "earliest",
    max_records_per_trigger: int | None = None,
    starting_offsets: dict[int, int] | None = None,
    max_files_per_trigger: int | None = None,
    start_record: str | None = None,
) -> DataFrame:
    """An unbounded stream of every partition of a topic, record columns unchanged.

    ``start`` is 'earliest' or 'latest'; ``starting_offsets`` (partition ->
    next offset) overrides it for a Kafka topic.  Each trigger reads at most
    ``max_records_per_trigger`` records from Kafka, or ``max_files_per_trigger``
    files from a log folder.  Progress lives in the
    query's checkpoint, so a restarted query resumes after the last committed
    batch.  A log folder streams its files in arrival order; there 'latest'
    keeps the records appended (by their log timestamp) at or after the start.
    ``start_record`` names a folder, beside the checkpoint, that remembers this
    first start, so that a restarted query misses nothing appended meanwhile.
    """
    if isinstance(source, KafkaTopic):
        reader = spark.readStream.format("kafka").options(**source.reader_options())
        if starting_offsets:
            reader = reader.option(
                "startingOffsets",
                json.dumps({source.topic: {str(p): int(o) for p, o in starting_offsets.items()}}),
            )
        else:
            reader = reader.option("startingOffsets", start)
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        return reader.load().select(*RECORD_COLUMNS)
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(source.path).select(*RECORD_COLUMNS)
    if start == "latest":
        started = dt.datetime.now(dt.timezone.utc)
        if start_record:
            started = _first_start(spark, start_record, started)
        records = records.filter(F.col("timestamp") >= ts_lit(started))
    return records


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _first_start(spark: SparkSession, path: str, now: dt.datetime) -> dt.datetime:
    """The start time stored at ``path``; the first call stores ``now``."""
    if _stored(spark, path) is None:
        spark.range(1).select(ts_lit(now).alias("started")).coalesce(1).write.parquet(path)
    text = spark.read.parquet(path).agg(F.min("started").cast("string")).first()[0]
    return dt.datetime.fromisoformat(text)


def topic_drain(log: DataFrame, topic: str, partitions: list[int] | None = None) -> DataFrame:
    """Records of ``topic`` that are in the log now, optionally only some partitions."""
    out = log.filter(F.col("topic") == F.lit(topic))
    if partitions is not None:
        out = out.filter(F.col("partition").isin([int(p) for p in partitions]))
    return out.select(*RECORD_COLUMNS)


def topic_resume(log: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` at or after each partition's stored next offset.

    Partitions without a stored offset are read from 0.  The offsets table has
    one row per (topic, partition) -- bounded by the topic's partition count,
    not by data volume -- so it is broadcast.
    """
    stored = F.broadcast(
        offsets.filter(F.col("topic") == F.lit(topic))
        .groupBy(F.col("partition_id").alias("partition"))
        .agg(F.max("offset").alias("_stored"))
    )
    return (
        log.filter(F.col("topic") == F.lit(topic))
        .join(stored, "partition", "left")
        .filter(F.col("offset") >= F.coalesce(F.col("_stored"), F.lit(0)))
        .select(*RECORD_COLUMNS)
    )


def starting_positions(offsets: DataFrame, topic: str) -> dict[int, int]:
    """Stored next offsets of ``topic`` as a small dict, to seed a Kafka stream.

    One value per partition of the topic, so collecting it is bounded.
    """
    rows = offsets.filter(F.col("topic") == F.lit(topic)).select("partition_id", "offset").collect()
    return {int(r.partition_id): int(r.offset) for r in rows}


def offset_upsert(offsets: DataFrame, records_read: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Replace each (topic, partition)'s next offset with the largest offset read + 1.

    Stored rows with nothing read, other topics included, stay unchanged.
    """
    fresh = records_read.groupBy("topic", F.col("partition").alias("partition_id")).agg(
        (F.max("offset") + 1).alias("new_offset")
    )
    stored = offsets.select(
        "topic", "partition_id", F.col("offset").alias("old_offset"), F.col("updated_at").alias("old_updated_at")
    ).dropDuplicates(["topic", "partition_id"])
    return stored.join(fresh, ["topic", "partition_id"], "full").select(
        "topic",
        F.col("partition_id").cast("int"),
        F.coalesce(F.col("new_offset"), F.col("old_offset")).cast("bigint").alias("offset"),
        F.when(F.col("new_offset").isNotNull(), ts_lit(as_of)).otherwise(F.col("old_updated_at")).alias("updated_at"),
    )


def consumer_lag(log: DataFrame, offsets: DataFrame, topic: str) -> DataFrame:
    """Stored offset, log end and lag per partition holding records of ``topic``."""
    ends = (
        log.filter(F.col("topic") == F.lit(topic))
        .groupBy("topic", F.col("partition").alias("partition_id"))
        .agg((F.max("offset") + 1).alias("log_end_offset"))
    )
    stored = F.broadcast(
        offsets.filter(F.col("topic") == F.lit(topic))
        .groupBy("topic", "partition_id").agg(F.max("offset").alias("stored_offset"))
    )
    return ends.join(stored, ["topic", "partition_id"], "left").select(
        "topic", F.col("partition_id").cast("int"), F.col("stored_offset").cast("bigint"),
        F.col("log_end_offset").cast("bigint"),
        (F.col("log_end_offset") - F.coalesce(F.col("stored_offset"), F.lit(0))).cast("bigint").alias("lag"),
    )


def partition_counts(log: DataFrame, topic: str, known: DataFrame | None = None) -> DataFrame:
    """Records per partition without decoding; known but empty partitions report 0.

    ``known`` (optional) has a ``partition_id`` column naming more partitions.
    """
    counts = (
        log.filter(F.col("topic") == F.lit(topic))
        .groupBy(F.col("partition").alias("partition_id")).agg(F.count(F.lit(1)).alias("records"))
    )
    if known is None:
        return counts.select(F.col("partition_id").cast("int"), F.col("records").cast("bigint"))
    names = F.broadcast(known.select("partition_id").distinct())
    return counts.join(names, "partition_id", "full").select(
        F.col("partition_id").cast("int"), F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


def latest_by_key(log: DataFrame) -> DataFrame:
    """Compacted view: per (topic, partition, key) the record with the highest offset,
    unless its value is NULL (a delete).  Keys compare as raw bytes.

    ``max_by`` aggregates partially before the shuffle, so a hot key does not
    bring all its records to one task.
    """
    latest = (
        log.filter(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("last"))
    )
    return latest.filter(F.col("last.value").isNotNull()).select(
        "topic", "partition", "key", F.col("last.offset").alias("offset"),
        F.col("last.value").alias("value"), F.col("last.timestamp").alias("timestamp"),
    )


def publish(records: DataFrame, sink: LogFolder | KafkaTopic, topic: str, partitions: int | None = None) -> None:
    """Append ``value`` rows (and ``key`` when present) to a topic without a key.

    For a log folder, every task deals its records out to the ``partitions`` log
    partitions (by default as many as there are tasks) in turn.  Offsets go on
    from those in the folder and have no gaps: a task's records follow those of
    the tasks before it, whose counts are known once the records are written.
    One publisher may append to a folder at a time.
    """
    key = F.col("key") if "key" in records.columns else F.lit(None).cast("binary")
    spark = records.sparkSession
    rows = records.select(key.alias("key"), F.col("value").cast("binary").alias("value"))
    if isinstance(sink, KafkaTopic):
        (rows.write.format("kafka").options(**{k: v for k, v in sink.reader_options().items() if k != "subscribe"})
         .option("topic", topic).save())
        return
    task = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(task.cast("bigint"), 33)  # within the task
    placed = checkpointed(rows.withColumn("_task", task).withColumn("_place", place))
    count = int(partitions) if partitions else max(placed.rdd.getNumPartitions(), 1)
    dealt = placed.withColumn("partition", F.pmod(F.col("_task") + F.col("_place"), F.lit(count)).cast("int"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("partition", "_task").agg(F.count("*").alias("_rows")).select(
        "partition", "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    existing = _stored(spark, sink.path)
    if existing is not None:
        ends = existing.where(F.col("topic") == topic).groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        starts = starts.join(ends, "partition", "left").withColumn("_start", F.col("_start") + F.coalesce("_end", F.lit(0)))
    dealt.join(starts.select("partition", "_task", "_start"), ["partition", "_task"]).select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.col("_start") + F.floor(F.col("_place") / count)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(sink.path)


def text_file_ingest(
    spark: SparkSession, path: str, sink: LogFolder | KafkaTopic, topic: str, partitions: int | None = None
) -> None:
    """Publish a UTF-8 text file as one record per line ('\\n' ends a line; empty lines are empty values)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    publish(lines.select(F.col("value").cast("binary").alias("value")), sink, topic, partitions)
