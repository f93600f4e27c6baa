import os

from pyspark.sql import functions as F

from cohortkit.streaming.ingest import EVENT_SCHEMA, ingest_events, read_clean_events


def _chunks(spark, sf, src):
    ev = spark.read.schema(EVENT_SCHEMA).parquet(f"{sf}/user_events.parquet")
    a = ev.where(F.col("event_id") % 3 == 0)
    b = ev.where(F.col("event_id") % 3 == 1)
    c = ev.where(F.col("event_id") % 3 == 2).unionByName(a.limit(50))
    for i, part in enumerate((a, b, c)):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
    return ev


def _move_in(src, staging, name):
    os.makedirs(staging, exist_ok=True)
    for f in os.listdir(os.path.join(src, name)):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, name, f), os.path.join(staging, f"{name}-{f}"))


def test_restart_neither_loses_nor_repeats(spark, sf, scratch):
    src, feed = os.path.join(scratch, "src"), os.path.join(scratch, "feed")
    target, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    ev = _chunks(spark, sf, src)
    _move_in(src, feed, "batch0")
    ingest_events(spark, feed, target, ckpt, max_files_per_trigger=1)
    _move_in(src, feed, "batch1")
    _move_in(src, feed, "batch2")
    ingest_events(spark, feed, target, ckpt, max_files_per_trigger=1)
    # a lost checkpoint replays every file; the stored table still keeps one row per event
    ingest_events(spark, feed, target, os.path.join(scratch, "ckpt2"), max_files_per_trigger=1)
    out = read_clean_events(spark, target)
    n, distinct = out.count(), out.select("event_id").distinct().count()
    assert n == distinct == ev.select("event_id").distinct().count()
    bad = out.where(F.col("event_type") != F.lower(F.trim(F.col("event_type")))).count()
    assert bad == 0


def test_continuous_mode_returns_running_query(spark, sf, scratch):
    src = os.path.join(scratch, "src")
    ev = spark.read.schema(EVENT_SCHEMA).parquet(f"{sf}/user_events.parquet")
    ev.coalesce(1).write.parquet(src)
    q = ingest_events(spark, src, os.path.join(scratch, "events"), os.path.join(scratch, "ckpt"),
                       until_caught_up=False, trigger_interval="1 second")
    try:
        assert q.isActive
        q.processAllAvailable()
    finally:
        q.stop()
    out = read_clean_events(spark, os.path.join(scratch, "events"))
    assert out.count() == ev.select("event_id").distinct().count()


def test_ingest_job_reads_a_table_folder(spark, sf, scratch):
    from cohortkit.plans import activity

    root = os.path.join(scratch, "tables")
    # the same events stored as a folder of part files
    spark.read.parquet(f"{sf}/user_events.parquet").repartition(3).write.parquet(os.path.join(root, "user_events.parquet"))
    out = activity.ingest_events(spark, root)
    assert out.count() == spark.read.parquet(f"{sf}/user_events.parquet").select("event_id").distinct().count()
