"""Jobs that write and read back tables: text export, partition overwrite, results publishing, staging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import partitions as parts
from ..sources.delimited import write_delimited as export_lines
from ..sources.tables import load_table, scan_partition
from .workspace import run_dir

log = logging.getLogger(__name__)

REGISTRATION_COLUMNS = ["uid", "tenant", "sex", "birthday", "birthday_ts", "id_card", "ds"]
RESULTS_SCHEMA = parts.results_ddl() + ", ds string"


def write_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Export one registration snapshot as \\x01 text and read the lines back."""
    out = run_dir(spark, "write_delimited")
    day = scan_partition(load_table(spark, root, "registration"), "2026-05-28")
    written = export_lines(day, out, REGISTRATION_COLUMNS)
    log.info("wrote %d delimited lines to %s", written, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def overwrite_partition(spark: SparkSession, root: str) -> DataFrame:
    """Create a results table, then replace one day twice with a subset; return the table."""
    table = f"{run_dir(spark, 'overwrite_partition')}/results"
    src = load_table(spark, root, "published_results")
    parts.create_partitioned(src, table)
    subset = scan_partition(src, "2026-05-28").where(F.col("model_sex") == 1)
    parts.overwrite_partition(subset, table, "2026-05-28")
    parts.overwrite_partition(subset, table, "2026-05-28")
    return parts.read_partitioned(spark, table, RESULTS_SCHEMA)


def write_results(spark: SparkSession, root: str) -> DataFrame:
    """Publish the last day's results into a new dated partition in at most ten files and read it back."""
    table = f"{run_dir(spark, 'write_results')}/results"
    day = scan_partition(load_table(spark, root, "published_results"), "2026-05-28")
    ds = parts.write_results(day, table, "2026-05-29", num_files=10)
    return parts.read_partition(spark, table, ds, parts.results_ddl())


def stage_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Stage the whole profile table as Parquet and read it back unchanged."""
    return parts.stage_parquet(load_table(spark, root, "user_profile"), f"{run_dir(spark, 'stage_parquet')}/staged")


WRITE_DELIMITED_SQL = (
    "SELECT concat_ws(chr(1), "
    + ", ".join(
        f"coalesce(regexp_replace(CAST({c} AS VARCHAR), '\\r\\n|[\\r\\n' || chr(1) || ']', ' ', 'g'), '')"
        for c in REGISTRATION_COLUMNS
    )
    + ") AS line FROM registration WHERE ds = '2026-05-28'"
)
OVERWRITE_PARTITION_SQL = (
    "SELECT * FROM published_results WHERE ds = '2026-05-27' "
    "UNION ALL SELECT * FROM published_results WHERE ds = '2026-05-28' AND model_sex = 1"
)
WRITE_RESULTS_SQL = (
    "SELECT uid, real_sex, real_age, label_age, model_sex, model_age, game_label, '2026-05-29' AS ds "
    "FROM published_results WHERE ds = '2026-05-28'"
)
STAGE_PARQUET_SQL = "SELECT * FROM user_profile"
