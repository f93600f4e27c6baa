import os

import pytest
from pyspark.sql import functions as F

from cohortkit.sources import delimited, partitions
from cohortkit.spec import LOGIN


def _results(spark, sf):
    return spark.read.parquet(f"{sf}/published_results.parquet")


def test_overwrite_is_idempotent_and_local(spark, sf, scratch):
    src = _results(spark, sf)
    table = f"{scratch}/t"
    partitions.create_partitioned(src, table)
    day = src.where("ds = '2026-05-28'")
    for _ in range(2):
        partitions.overwrite_partition(day.where("model_sex = 1"), table, "2026-05-28")
    out = partitions.read_partitioned(spark, table, partitions.results_ddl() + ", ds string")
    assert out.where("ds = '2026-05-27'").count() == src.where("ds = '2026-05-27'").count()
    assert out.where("ds = '2026-05-28'").count() == day.where("model_sex = 1").count()
    partitions.overwrite_partition(day.limit(0), table, "2026-05-28")
    out = partitions.read_partitioned(spark, table, partitions.results_ddl() + ", ds string")
    assert out.where("ds = '2026-05-28'").count() == 0


@pytest.mark.parametrize("registered", [False, True])
def test_failing_write_leaves_the_old_rows(spark, scratch, registered):
    table = f"{scratch}/t"
    rows = spark.range(5).repartition(2)
    for day in ("2026-05-27", "2026-05-28"):
        assert partitions.overwrite_partition(rows, table, day) == 5
    read = lambda: partitions.read_partitioned(spark, table, "id long, ds string")
    if registered:
        partitions.register_table(spark, "default.kept_rows", table, "id long")
        read = lambda: spark.table("default.kept_rows")
    # the first rows are written before the last one fails
    failing = spark.range(0, 2000, 1, 4).withColumn("id", F.when(F.col("id") < 1999, F.col("id")).otherwise(F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        partitions.overwrite_partition(failing, table, "2026-05-28")
    assert sorted(tuple(r) for r in read().collect()) == [(i, d) for i in range(5) for d in ("2026-05-27", "2026-05-28")]


def test_partition_can_be_replaced_by_its_own_rows(spark, scratch):
    table = f"{scratch}/t"
    partitions.overwrite_partition(spark.range(5), table, "2026-05-28")
    own = partitions.read_partition(spark, table, "2026-05-28")
    assert partitions.overwrite_partition(own.where("id > 1"), table, "2026-05-28") == 3
    assert sorted(r.id for r in partitions.read_partition(spark, table, "2026-05-28").collect()) == [2, 3, 4]


def test_write_results_file_count(spark, sf, scratch):
    table = f"{scratch}/r"
    day = _results(spark, sf).where("ds = '2026-05-28'").withColumn("extra", F.lit(1))
    ds = partitions.write_results(day, table, "2026-05-29", num_files=3)
    files = [f for f in os.listdir(f"{table}/ds={ds}") if f.endswith(".parquet")]
    assert 1 <= len(files) <= 3
    assert partitions.write_results(day.limit(1), table, "", today=__import__("datetime").date(2026, 6, 1)) == "2026-06-01"


def test_partition_value_must_be_plain(spark, sf, scratch):
    with pytest.raises(ValueError):
        partitions.overwrite_partition(_results(spark, sf), f"{scratch}/x", "../oops")


def test_expire_guard_dry_run_and_removal(spark, sf, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS keep_db LOCATION '{scratch}/keep'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS other_db LOCATION '{scratch}/other'")
    src = _results(spark, sf).unionByName(_results(spark, sf).limit(3).withColumn("ds", F.lit("train_x")))
    src.write.partitionBy("ds").saveAsTable("keep_db.res")
    src.write.partitionBy("ds").saveAsTable("other_db.res")
    with pytest.raises(PermissionError):
        partitions.expire_partition(spark, "other_db.res", "2026-05-28", 1, "keep_db")
    assert spark.table("other_db.res").count() == src.count()
    dry = partitions.expire_partition(spark, "keep_db.res", "2026-05-28", 1, "keep_db", dry_run=True).collect()
    assert [tuple(r) for r in dry] == [("keep_db.res", "2026-05-27")]
    assert spark.table("keep_db.res").where("ds = '2026-05-27'").count() > 0
    done = partitions.expire_partition(spark, "keep_db.res", "2026-05-28", 1, "keep_db").collect()
    assert len(done) == 1
    left = {r.ds for r in spark.table("keep_db.res").select("ds").distinct().collect()}
    assert left == {"2026-05-28", "train_x"}
    assert partitions.expire_partition(spark, "keep_db.res", "2026-05-28", 1, "keep_db").count() == 0


def test_expire_external_removes_files(spark, sf, scratch):
    path = f"{scratch}/ext"
    _results(spark, sf).write.partitionBy("ds").parquet(path)
    partitions.register_table(spark, "keep_db.ext", path, partitions.results_ddl())
    partitions.expire_partition(spark, "keep_db.ext", "2026-05-28", 1, "keep_db")
    gone = f"{path}/ds=2026-05-27"
    assert not os.path.exists(gone) or not [f for f in os.listdir(gone) if f.endswith(".parquet")]


def test_delimited_round_trip_and_width(spark, scratch):
    # made-up rows for the test, including a value with a line break and a \x01
    df = spark.createDataFrame(
        [("1", None, "a\nb", 5), ("2", "x\x01y", "", None)], "a string, b string, c string, d bigint"
    )
    n = delimited.write_delimited(df, f"{scratch}/lines")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect())
    assert n == 2
    assert lines == ["1\x01\x01a b\x015", "2\x01x y\x01\x01"]
    short = spark.createDataFrame([("u\x011",)], "line string")
    with pytest.raises(Exception, match="wrong field count"):
        delimited.parse_delimited(short, LOGIN).select("ouid").collect()


def test_compact_missing_root_is_noop(spark, scratch):
    assert partitions.compact_staged(spark, f"{scratch}/nothing", f"{scratch}/t", "2026-05-21") is None
    assert not os.path.exists(f"{scratch}/t")


def test_expire_sweep_removes_older_dates_only(spark, sf, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sweep_db LOCATION '{scratch}/sweep'")
    base = _results(spark, sf).where("ds = '2026-05-28'").limit(4)
    days = ["2026-05-20", "2026-05-25", "2026-05-27", "2026-05-28", "train_x", "2026-13-01"]
    from functools import reduce

    df = reduce(lambda a, b: a.unionByName(b), [base.withColumn("ds", F.lit(d)) for d in days])
    df.write.partitionBy("ds").saveAsTable("sweep_db.res")
    one = partitions.expire_partition(spark, "sweep_db.res", "2026-05-28", 1, "sweep_db", dry_run=True)
    assert [r.ds for r in one.collect()] == ["2026-05-27"]
    swept = partitions.expire_partition(spark, "sweep_db.res", "2026-05-28", 1, "sweep_db", sweep=True)
    assert [r.ds for r in swept.collect()] == ["2026-05-20", "2026-05-25", "2026-05-27"]
    left = sorted(r.ds for r in spark.table("sweep_db.res").select("ds").distinct().collect())
    assert left == ["2026-05-28", "2026-13-01", "train_x"]


def test_compacting_only_empty_staged_files_leaves_the_partition(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "n int, t string")
    partitions.overwrite_partition(rows, f"{scratch}/table", "train_2026-05-28")
    rows.limit(0).write.parquet(f"{scratch}/staged/one")
    assert partitions.compact_staged(spark, f"{scratch}/staged", f"{scratch}/table", "2026-05-28", rows.schema) is None
    assert partitions.read_partition(spark, f"{scratch}/table", "train_2026-05-28").count() == 1


def test_conforming_keeps_every_digit(spark):
    from cohortkit.operators.datasets import conform_schema

    df = spark.sql("""SELECT 9007199254740993 AS n, '9007199254740993' AS t, '2.9' AS f,
        9007199254740993.7BD AS d, -2.9BD AS m, CAST(NULL AS DECIMAL(38, 2)) AS z""")
    target = [("n", "bigint"), ("t", "bigint"), ("f", "int"), ("d", "bigint"), ("m", "int"), ("z", "bigint")]
    assert conform_schema(df, target).first() == (9007199254740993, 9007199254740993, 2, 9007199254740993, -2, None)


def test_features_are_parsed_by_one_function(spark):
    lines = spark.createDataFrame([("\x01".join(["1"] * 7 + ["", "2.5"] + ["3"] * 48),)], "line string")
    parsed = delimited.parse_delimited(lines, LOGIN)
    # code with a part for each feature would be too long to be compiled
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(") < len(LOGIN.names)
    assert list(parsed.first())[7:10] == [None, 2.5, 3.0]
