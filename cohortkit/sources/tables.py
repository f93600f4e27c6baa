"""Reading named tables and scanning one snapshot partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` if present, else ``<root>/<name>``.

    Presence is checked on the session's file system (local, HDFS or an
    object store) when a session is given or active.
    """
    p = f"{root.rstrip('/')}/{name}.parquet"
    session = spark or SparkSession.getActiveSession()
    if session is None:
        return p
    try:
        return p if _exists(session, p) else f"{root.rstrip('/')}/{name}"
    except Exception:
        return p


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` as Parquet."""
    return spark.read.parquet(table_path(root, name, spark))


def scan_partition(df: DataFrame, ds: str, column: str = "ds") -> DataFrame:
    """One snapshot of a ds-keyed table; on a partitioned table this prunes to one directory."""
    return df.where(F.col(column) == F.lit(ds))
