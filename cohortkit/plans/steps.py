"""Single steps of the export, scoring and tagging jobs, runnable on their own.

Each step reads the tables under ``root`` and returns what it hands to the
next step, which makes intermediate results easy to inspect and check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import PAYMENT_TRAITS
from ..functions.codes import text_to_int, trim_ws
from ..operators import labels as lab
from ..operators import tags as tg
from ..operators.features import extract_features
from ..sources.tables import load_table, scan_partition as scan_day
from ..spec import WIDE
from .datasets import POOLED, TRAIN_DS, pool_labels, training_partition
from .labels import BUILD_LABELS_SQL
from .profile import feature_set_sql
from .scoring import RUN_DAY, apply_models, data_day, train_models
from .tags import DATA_DAY, REFRESH_INTEREST_TAGS_SQL, top_tags_sql
from .workspace import run_dir

SNAPSHOT_DAY = "2026-05-28"
AS_OF = "2026-05-29"
LABEL_COLUMNS = ("sex", "age", "sex_Y", "age_Y")


def scan_partition(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot of the profile table (pruned to that ds)."""
    return scan_day(load_table(spark, root, "user_profile"), SNAPSHOT_DAY)


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """One exported training partition parsed into typed columns; a wrong-width line fails the job."""
    return training_partition(spark, root, TRAIN_DS).drop("ds")


def mask_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide features of the snapshot day for a product without payments: its payment traits are zeros."""
    day = scan_day(load_table(spark, root, "user_profile"), SNAPSHOT_DAY)
    return extract_features(day, WIDE, masked=PAYMENT_TRAITS)


def _profile_users(spark: SparkSession, root: str) -> DataFrame:
    day = scan_day(load_table(spark, root, "user_profile"), SNAPSHOT_DAY)
    uid = trim_ws(F.col("uid"))
    return day.select(uid.alias("uid"), text_to_int(uid).alias("id"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    reg = load_table(spark, root, "registration")
    return lab.build_labels(reg, AS_OF, SNAPSHOT_DAY).select("id", *LABEL_COLUMNS)


def join_scoring_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row of the day with its labels, left-joined on the integer id (null when unknown)."""
    return _profile_users(spark, root).join(_labels(spark, root), "id", "left").select("uid", *LABEL_COLUMNS)


def fill_unknown_labels(spark: SparkSession, root: str) -> DataFrame:
    """The scoring join with unknown sex, age and targets set to -1."""
    return join_scoring_labels(spark, root).fillna(-1, list(LABEL_COLUMNS))


def join_training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Profile rows of the day that have a label row (inner join on the integer id)."""
    return _profile_users(spark, root).join(_labels(spark, root), "id", "inner").select("uid", *LABEL_COLUMNS)


def filter_any_label(spark: SparkSession, root: str) -> DataFrame:
    """Training-join rows with at least one known target."""
    return join_training_labels(spark, root).where((F.col("sex_Y") != -1) | (F.col("age_Y") != -1))


def join_without_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label columns for a product with no registrations: typed -1 for every profile row, no join."""
    return _profile_users(spark, root).select("uid", *[F.lit(-1).alias(c) for c in LABEL_COLUMNS])


def join_tag_sources(spark: SparkSession, root: str) -> DataFrame:
    """Users present in both interest stores with their news and video top tags."""
    news = tg.top_tags_per_source(load_table(spark, root, "news_interest")).withColumnRenamed("tags", "news")
    video = tg.top_tags_per_source(load_table(spark, root, "video_interest")).withColumnRenamed("tags", "video")
    return news.join(video, "key", "inner")


def enrich_by_hashed_key(spark: SparkSession, root: str) -> DataFrame:
    """The day's published results with merged tags replacing the tag column where the uid's MD5 key has them."""
    results = scan_day(load_table(spark, root, "published_results"), DATA_DAY).drop("ds")
    merged = tg.merge_top_tags(load_table(spark, root, "news_interest"), load_table(spark, root, "video_interest"))
    return tg.enrich_by_hashed_key(results, merged)


def pool_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Several products' training labels appended with their product name."""
    return pool_labels(spark, root, POOLED)


def score_age_and_sex(spark: SparkSession, root: str) -> DataFrame:
    """Apply the age model, then the sex model, to the snapshot day's wide features."""
    models = train_models(spark, root, TRAIN_DS, WIDE, f"{run_dir(spark, 'score_age_and_sex')}/models")
    feats = extract_features(scan_day(load_table(spark, root, "user_profile"), data_day(RUN_DAY)), WIDE)
    return apply_models(feats, WIDE, models, spark).select("uid", "model_age", "model_sex")


# ---- portable SQL statements of the same results --------------------------------

SCAN_PARTITION_SQL = f"SELECT * FROM user_profile WHERE ds = '{SNAPSHOT_DAY}'"

_USERS = (
    "SELECT regexp_replace(uid, '^\\s+|\\s+$', '', 'g') AS uid, "
    "TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(uid, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
    f"THEN regexp_replace(uid, '^\\s+|\\s+$', '', 'g') END AS INTEGER) AS id FROM user_profile WHERE ds = '{SNAPSHOT_DAY}'"
)
_LBL = f"lbl AS ({BUILD_LABELS_SQL}), u AS ({_USERS})"

JOIN_SCORING_LABELS_SQL = f"WITH {_LBL} SELECT u.uid, sex, age, sex_Y, age_Y FROM u LEFT JOIN lbl ON lbl.id = u.id"
FILL_UNKNOWN_LABELS_SQL = (
    f"WITH {_LBL} SELECT u.uid, coalesce(sex, -1) AS sex, coalesce(age, -1) AS age, "
    "coalesce(sex_Y, -1) AS sex_Y, coalesce(age_Y, -1) AS age_Y FROM u LEFT JOIN lbl ON lbl.id = u.id"
)
JOIN_TRAINING_LABELS_SQL = f"WITH {_LBL} SELECT u.uid, sex, age, sex_Y, age_Y FROM u JOIN lbl ON lbl.id = u.id"
FILTER_ANY_LABEL_SQL = JOIN_TRAINING_LABELS_SQL + " WHERE sex_Y <> -1 OR age_Y <> -1"
JOIN_WITHOUT_LABELS_SQL = f"WITH u AS ({_USERS}) SELECT uid, -1 AS sex, -1 AS age, -1 AS sex_Y, -1 AS age_Y FROM u"
JOIN_TAG_SOURCES_SQL = (
    f"WITH a AS ({top_tags_sql('news_interest')}), b AS ({top_tags_sql('video_interest')}) "
    "SELECT a.key, a.tags AS news, b.tags AS video FROM a JOIN b ON a.key = b.key"
)
ENRICH_BY_HASHED_KEY_SQL = REFRESH_INTEREST_TAGS_SQL
POOL_TENANTS_SQL = f"""SELECT split_part(ds, '_train_', 1) AS tenant, string_split(line, chr(1))[1] AS ouid,
  TRY_CAST(trunc(TRY_CAST(nullif(string_split(line, chr(1))[6], '') AS DOUBLE)) AS INTEGER) AS sex_Y,
  TRY_CAST(trunc(TRY_CAST(nullif(string_split(line, chr(1))[7], '') AS DOUBLE)) AS INTEGER) AS age_Y
FROM feature_lines WHERE ds IN ({", ".join(f"'{p}'" for p in POOLED)})"""


def _read_delimited_sql() -> str:
    cols = []
    for i, (n, t) in enumerate(WIDE.table_columns()):
        f = f"nullif(string_split(line, chr(1))[{i + 1}], '')"
        if i >= 7 or t == "double":
            cols.append(f"TRY_CAST({f} AS DOUBLE) AS {n}")
        elif t == "string":
            cols.append(f"{f} AS {n}")
        else:
            cols.append(f"TRY_CAST(trunc(TRY_CAST({f} AS DOUBLE)) AS {t.upper()}) AS {n}")
    return f"SELECT {', '.join(cols)} FROM feature_lines WHERE ds = '{TRAIN_DS}'"


READ_DELIMITED_SQL = _read_delimited_sql()
MASK_FEATURES_SQL = feature_set_sql(WIDE, f"WHERE ds = '{SNAPSHOT_DAY}'", masked=PAYMENT_TRAITS)
