"""Runnable jobs over a folder of tables.

Each public function here takes ``(spark, root)``, reads the tables it needs
from ``root`` and returns the job's result DataFrame. Jobs that write take
their output locations from the session's shared checkpoint folder
(``spark.checkpoint.dir``), see ``cohortkit.plans.workspace``.
"""
