import os

from cohortkit.__main__ import main


def test_run_one_job(spark, sf, scratch):
    out = os.path.join(scratch, "labels")
    assert main(["build_labels", sf, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf}/registration.parquet").selectExpr(
        "try_cast(regexp_replace(uid, '^\\\\s+|\\\\s+$', '') as int) as id").where("id is not null").distinct().count()
