"""Continuous ingestion of the raw event log into a clean, day-partitioned event table.

The stream reads new event files with a fixed schema. Each micro-batch is
de-duplicated on ``event_id`` and then anti-joined against the event ids
already stored in the day partitions it touches, so a copy delivered in
any earlier batch is dropped. Because the stored table itself is the
de-duplication state, a batch that is replayed after a failure (its files
partly or wholly written) only adds what is missing: a restart neither
loses nor repeats events, and no per-key state grows in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.activity import clean_type, clean_uid

EVENT_SCHEMA = (
    "event_id bigint, uid string, tenant string, event_type string, event_time timestamp, "
    "client_ts bigint, amount double, city string, province string, country string, ip string, "
    "os string, props string, ds string"
)


def normalise(events: DataFrame) -> DataFrame:
    """uid trimmed (empty to null) and event type trimmed and lower-cased; other columns unchanged."""
    return events.withColumn("uid", clean_uid(F.col("uid"))).withColumn("event_type", clean_type(F.col("event_type")))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_clean_events(spark: SparkSession, target: str, schema: str | StructType = EVENT_SCHEMA) -> DataFrame:
    """The clean event table, with ``ds`` kept as text (partition values are not type-inferred)."""
    return spark.read.schema(schema).parquet(target)


def append_new_events(batch: DataFrame, target: str, key: str = "event_id", part: str = "ds") -> None:
    """Append the batch's events whose key is not yet stored in their day partition.

    The stored side of the anti-join is pruned twice before it is read: to
    the day partitions the batch touches, and to the batch's key range,
    which Parquet row-group statistics turn into skipped row groups because
    every batch is written sorted by key.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    if _exists(spark, target):
        days = [r[0] for r in fresh.select(part).distinct().collect()]
        lo, hi = fresh.agg(F.min(key), F.max(key)).first()
        stored = read_clean_events(spark, target).where(F.col(part).isin(days))
        if lo is not None:
            stored = stored.where(F.col(key).between(lo, hi))
        fresh = fresh.join(stored.select(key, part), [key, part], "left_anti")
    fresh.sortWithinPartitions(part, key).write.mode("append").partitionBy(part).parquet(target)


def ingest_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    *,
    schema: str | StructType = EVENT_SCHEMA,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    file_pattern: str | None = None,
    trigger_interval: str = "1 minute",
):
    """Start the ingestion stream from Parquet files in directory ``source`` into ``target``.

    ``file_pattern`` restricts the files read (a glob on file names).

    With ``until_caught_up`` the query processes everything available and
    stops (an ``availableNow`` trigger); otherwise it keeps running with a
    micro-batch every ``trigger_interval`` and the caller owns the returned
    ``StreamingQuery``.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = normalise(reader.parquet(source))
    writer = (
        stream.writeStream.foreachBatch(lambda df, _id: append_new_events(df, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=trigger_interval)
    q = writer.start()
    if until_caught_up:
        q.awaitTermination()
    return q
