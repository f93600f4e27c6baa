"""Partitioned tables keyed by a text ``ds`` column, addressed by path or by catalog name.

Every write replaces exactly the partitions it names. The partition value
is part of the directory name, so it is checked to be a plain token
(letters, digits, ``_``, ``-``, ``.``) before it is used in a path.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TOKEN = re.compile(r"\A[A-Za-z0-9_.\-]+\Z")

# Columns of the published results table, in stored order.
RESULT_COLUMNS = (
    ("uid", "string"), ("real_sex", "int"), ("real_age", "int"), ("label_age", "int"),
    ("model_sex", "int"), ("model_age", "int"), ("game_label", "array<string>"),
)


def _check_value(value: str) -> str:
    if not _TOKEN.match(value or ""):
        raise ValueError(f"partition value {value!r} is not a plain token")
    return value


def partition_value(value: str) -> str:
    """``value`` checked to be usable as a partition directory value."""
    return _check_value(value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def partition_path(table_path: str, value: str, column: str = "ds") -> str:
    """Folder of partition ``column=value`` under a path table."""
    return f"{table_path.rstrip('/')}/{column}={_check_value(value)}"


def create_partitioned(df: DataFrame, table_path: str, column: str = "ds") -> None:
    """Write ``df`` as a new table partitioned by ``column``; fails if the table exists."""
    df.write.mode("errorifexists").partitionBy(column).parquet(table_path)


def overwrite_partition(
    df: DataFrame, table_path: str, value: str, column: str = "ds", num_files: int | None = None
) -> int:
    """Replace partition ``column=value`` of the table at ``table_path`` with ``df``'s rows.

    The new rows are written beside the partition and take its place when
    all of them are there: a write that fails leaves the old rows as they
    were, and ``df`` may read the partition that it replaces.

    ``df`` holds the rows of that partition; a ``column`` column in it is
    dropped, since the directory carries the value. The table is created
    if absent and other partitions are left alone.
    An empty ``df`` leaves the partition empty. Rerunning with the same
    rows gives the same table. ``num_files`` caps the files written.
    Returns the number of rows written.
    """
    data = df.drop(column) if column in df.columns else df
    if num_files:
        data = data.repartition(num_files)
    path = partition_path(table_path, value, column)
    spark = data.sparkSession
    before = _files(spark, path)
    (data.withColumn(column, F.lit(value)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(table_path))
    if _files(spark, path) == before:
        # without new rows no partition is replaced
        spark.createDataFrame([], data.schema).write.mode("overwrite").parquet(path)
    # the count of a Parquet folder comes from the file footers, not from the data
    return spark.read.schema(data.schema).parquet(path).count()


def partition_values(spark: SparkSession, table_path: str, column: str = "ds") -> list[str]:
    """The values of a path table's partitions, in order; none if the table doesn't exist."""
    return sorted(name.removeprefix(f"{column}=") for name in _files(spark, table_path) if name.startswith(f"{column}="))


def _files(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in a folder; none if it doesn't exist. Every write gives its files new names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in files.listStatus(folder)} if files.exists(folder) else set()


def read_partitioned(spark: SparkSession, table_path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a path table; with a schema the partition column keeps its declared (text) type."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(table_path)


def read_partition(spark: SparkSession, table_path: str, value: str, schema: str | StructType | None = None,
                   column: str = "ds") -> DataFrame:
    """One partition's rows with the partition column attached as text."""
    r = spark.read.schema(schema) if schema is not None else spark.read
    return r.parquet(partition_path(table_path, value, column)).withColumn(column, F.lit(value))


def result_columns(key: str = "uid") -> list[tuple[str, str]]:
    """The result columns with the user key named ``key`` (``uid``, or e.g. ``did`` for device-keyed products)."""
    return [(key, "string")] + list(RESULT_COLUMNS[1:])


def results_ddl(key: str = "uid") -> str:
    """DDL of the published results columns with the user key named ``key``."""
    return ", ".join(f"{n} {t}" for n, t in result_columns(key))


def write_results(
    df: DataFrame, table_path: str, ds: str | None = None, num_files: int = 10, today: dt.date | None = None,
    key: str = "uid",
) -> str:
    """Publish the seven result columns, in order and type, into partition ``ds`` in at most ``num_files`` files.

    An empty ``ds`` means the run's current date. Returns the ds written.
    """
    day = ds or (today or dt.date.today()).isoformat()
    cols = [F.col(n).cast(t).alias(n) for n, t in result_columns(key)]
    overwrite_partition(df.select(*cols), table_path, day, num_files=num_files)
    return day


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back with the same schema."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compact_staged(
    spark: SparkSession, staged_root: str, table_path: str, day: str, schema: str | StructType | None = None,
    column: str = "ds",
) -> DataFrame | None:
    """Union every staged Parquet file under ``staged_root`` into partition ``train_<day>``.

    One recursive read covers all staged directories; empty ones add
    nothing. A missing root, or one without a single staged row, is a no-op
    that returns None and leaves the table unchanged. The staged files stay in place.
    """
    if not path_exists(spark, staged_root):
        return None
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        staged = reader.parquet(staged_root)
    except Exception as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    if staged.isEmpty():
        return None
    value = f"train_{day}"
    overwrite_partition(staged.withColumn(column, F.lit(value)), table_path, value, column)
    return read_partition(spark, table_path, value, staged.drop(column).schema, column)


def _db_of(spark: SparkSession, table: str) -> str:
    return table.rsplit(".", 1)[0] if "." in table else spark.catalog.currentDatabase()


def register_table(spark: SparkSession, name: str, path: str, ddl: str, partition_cols: tuple[str, ...] = ("ds",)) -> None:
    """Register the path table at ``path`` in the catalog (external, Parquet) and pick up its partitions."""
    db = _db_of(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    cols = ", ".join(partition_cols)
    declared = {c.strip().split(" ", 1)[0] for c in ddl.split(",")}
    ddl = ", ".join([ddl] + [f"{c} string" for c in partition_cols if c not in declared])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({cols}) LOCATION '{path}'")
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _is_date(value: str) -> bool:
    try:
        return re.fullmatch(r"\d{4}-\d{2}-\d{2}", value) is not None and bool(dt.date.fromisoformat(value))
    except ValueError:
        return False


def expire_partition(
    spark: SparkSession, table: str, data_day: str, n: int, allowed_db: str, *, dry_run: bool = False,
    column: str = "ds", sweep: bool = False,
) -> DataFrame:
    """Remove the partitions dated ``data_day - n`` days from catalog table ``table``.

    With ``sweep`` every dated partition on or before that day goes, so a
    skipped run leaves nothing behind. Refuses tables outside
    ``allowed_db``. Partition values that are not dates are never touched;
    a missing partition is not an error. The
    catalog entry is dropped; for an external table the partition's files
    are first replaced by nothing through an empty overwrite. For a table
    also partitioned by other columns, every partition with that date goes.
    Returns one row (table_name, ds) per removed (or, with ``dry_run``,
    removable) partition.
    """
    if _db_of(spark, table) != allowed_db:
        raise PermissionError(f"table {table} is outside the allowed database {allowed_db}")
    target = (dt.date.fromisoformat(data_day) - dt.timedelta(days=n)).isoformat()
    specs = []
    for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(kv.split("=", 1) for kv in r[0].split("/"))
        value = spec.get(column)
        if value == target or (sweep and value is not None and _is_date(value) and value < target):
            specs.append(spec)
    if specs and not dry_run:
        info = spark.catalog.getTable(table)
        keys = set(specs[0])
        fields = [f for f in spark.table(table).schema.fields if f.name not in keys]
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        for spec in specs:
            clause = ", ".join(f"{k} = '{_check_value(v)}'" for k, v in spec.items())
            if info.tableType == "EXTERNAL":
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({clause}) SELECT {nulls} WHERE false")
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({clause})")
    removed = sorted({spec[column] for spec in specs})
    return spark.createDataFrame([(table, v) for v in removed], "table_name string, ds string")
