"""Where jobs put the tables, staging folders and models they write.

Jobs write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every
executor can reach. Each run takes a fresh sub-folder, so reruns and
concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for written tables (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or _context_dir(spark)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"
