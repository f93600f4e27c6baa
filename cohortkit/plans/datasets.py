"""Training-set jobs over exported feature lines (``feature_lines``) and scored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SEX_OVERSAMPLE
from ..operators import datasets as ds_ops
from ..sources.delimited import parse_delimited
from ..sources.tables import load_table, scan_partition
from ..spec import WIDE

TRAIN_DS = "astra_train_2026-05-21"
POOLED = ("astra_train_2026-05-21", "borealis_train_2026-05-21")
SEED = 42


def training_partition(spark: SparkSession, root: str, ds: str, spec=WIDE, check_width: bool = True) -> DataFrame:
    """One exported training partition parsed into typed columns (wrong-width lines fail the job)."""
    lines = scan_partition(load_table(spark, root, "feature_lines"), ds)
    return parse_delimited(lines, spec, check_width=check_width)


def tenant_of(ds: str) -> str:
    """The product name of a training partition value such as 'astra_train_2026-05-21'."""
    return ds.split("_train_", 1)[0]


def select_target(spark: SparkSession, root: str) -> DataFrame:
    """One exported training partition's rows with a known age band, as label plus feature array."""
    return ds_ops.select_target(training_partition(spark, root, TRAIN_DS), WIDE, "age")


def split_train_validation(spark: SparkSession, root: str) -> DataFrame:
    """One exported training partition's users split 80/20 by a seeded hash of the user key."""
    parsed = training_partition(spark, root, TRAIN_DS).select("ouid", "sex_Y", "age_Y")
    return ds_ops.split_train_validation(parsed, SEED)


def pool_labels(spark: SparkSession, root: str, partitions=POOLED) -> DataFrame:
    """The identity and label columns of several tenants' training partitions, appended with tenant."""
    frames = {
        tenant_of(p): training_partition(spark, root, p, check_width=False).select("ouid", "sex_Y", "age_Y")
        for p in partitions
    }
    return ds_ops.pool_tenants(frames).select("tenant", "ouid", "sex_Y", "age_Y")


def oversample(spark: SparkSession, root: str) -> DataFrame:
    """Pooled sex labels with class 2 repeated twice (astra) or five times (borealis)."""
    pooled = pool_labels(spark, root)
    return ds_ops.oversample(
        pooled, "sex_Y", SEX_OVERSAMPLE, tenant_col="tenant",
        per_tenant={"borealis": {1: 1, 2: 5}},
    )


def constant_tag(spark: SparkSession, root: str) -> DataFrame:
    """The last published day's results with a product's constant tag as their tag list."""
    day = scan_partition(load_table(spark, root, "published_results"), "2026-05-28")
    return ds_ops.constant_tag(day, ("astra",)).select("uid", "game_label")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Held-out age scores renamed, ordered and cast by name to a results-style schema."""
    df = load_table(spark, root, "holdout_scores").where(F.col("task") == "age")
    target = [("ouid", "string"), ("label_age", "int"), ("model_age", "int"), ("score", "double")]
    return ds_ops.conform_schema(df, target, {"uid": "ouid", "label": "label_age", "prediction": "model_age"})


def _field(i: int) -> str:
    return f"string_split(line, chr(1))[{i + 1}]"


def _num(i: int, t: str) -> str:
    v = f"TRY_CAST(nullif({_field(i)}, '') AS DOUBLE)"
    return v if t == "DOUBLE" else f"TRY_CAST(trunc({v}) AS {t})"


SELECT_TARGET_SQL = f"""SELECT {_field(0)} AS ouid, {_num(1, 'INTEGER')}::DOUBLE AS sex, {_num(2, 'INTEGER')}::DOUBLE AS age,
  {_num(6, 'INTEGER')} AS label_age, {_num(6, 'INTEGER')}::DOUBLE AS y,
  list_transform(string_split(line, chr(1))[8:], lambda f: coalesce(TRY_CAST(nullif(f, '') AS DOUBLE), 0.0)) AS x
FROM feature_lines WHERE ds = '{TRAIN_DS}' AND {_num(6, 'INTEGER')} <> -1"""

OVERSAMPLE_SQL = f"""WITH p AS (
  SELECT split_part(ds, '_train_', 1) AS tenant, {_field(0)} AS ouid, {_num(5, 'INTEGER')} AS sex_Y, {_num(6, 'INTEGER')} AS age_Y
  FROM feature_lines WHERE ds IN ({", ".join(f"'{p}'" for p in POOLED)})
), f AS (
  SELECT *, CASE WHEN sex_Y = 1 THEN 1 WHEN sex_Y = 2 THEN (CASE WHEN tenant = 'borealis' THEN 5 ELSE 2 END) END AS k FROM p
)
SELECT tenant, ouid, sex_Y, age_Y FROM f, range(0, 100) r(i) WHERE k IS NOT NULL AND i < k"""

CONSTANT_TAG_SQL = "SELECT uid, ['astra'] AS game_label FROM published_results WHERE ds = '2026-05-28'"
CONFORM_SCHEMA_SQL = (
    "SELECT uid AS ouid, TRY_CAST(trunc(label) AS INTEGER) AS label_age, TRY_CAST(trunc(prediction) AS INTEGER) AS model_age, "
    "score FROM holdout_scores WHERE task = 'age'"
)
