"""Label jobs over the ``registration`` snapshots.

The SQL constants state the same results in portable SQL over a view named
``registration``; they share one CTE chain that applies the ID rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.idcard import CHECK_CHARS, CHECK_WEIGHTS, MIN_BIRTH_YEAR, REGION_CODES
from ..operators import labels as lab
from ..sources.tables import load_table

AS_OF = "2026-05-29"
AS_OF_DS = "2026-05-28"


def _reg(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "registration")


def audit_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every registration row's ID audit outcome (valid, or the first rule it fails)."""
    return lab.audit_id_numbers(_reg(spark, root), AS_OF)


def id_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Registration rows per snapshot day and ID audit outcome, for data-quality monitoring."""
    return lab.id_audit_counts(_reg(spark, root), AS_OF)


def resolve_sex(spark: SparkSession, root: str) -> DataFrame:
    """Every registration row's resolved sex: declared 1/2, else from a valid ID, else -1."""
    return lab.resolve_sex(_reg(spark, root), AS_OF)


def epoch_birthdays(spark: SparkSession, root: str) -> DataFrame:
    """Every registration row's epoch-second birthday as yyyyMMdd in the registration zone."""
    return lab.epoch_birthdays(_reg(spark, root))


def resolve_birthday(spark: SparkSession, root: str) -> DataFrame:
    """Every registration row's resolved birthday, or '-1' when none passes."""
    return lab.resolve_birthday(_reg(spark, root), AS_OF)


def derive_age(spark: SparkSession, root: str) -> DataFrame:
    """Every registration row's age in whole calendar years as of the day after the last snapshot."""
    return lab.derive_age(_reg(spark, root), AS_OF)


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every registration row's age and age band."""
    return lab.age_bands(_reg(spark, root), AS_OF)


def latest_registration(spark: SparkSession, root: str) -> DataFrame:
    """Each integer user id's newest registration row up to the last snapshot day."""
    return lab.latest_registration(_reg(spark, root), AS_OF_DS).select(
        "id", "uid", "sex", "birthday", "birthday_ts", "id_card", "ds"
    )


def build_labels(spark: SparkSession, root: str) -> DataFrame:
    """The per-user label table built from the newest registration row of each user."""
    return lab.build_labels(_reg(spark, root), AS_OF, AS_OF_DS)


def label_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per product: users with a usable sex label, age label, both or neither."""
    labels = lab.build_labels(_reg(spark, root), AS_OF, AS_OF_DS, keep=("tenant",))
    return lab.label_coverage_report(labels)


# ---- portable SQL statements of the same results --------------------------------

_MAX_YEAR = int(AS_OF[:4])
_REGIONS = ", ".join(f"'{r}'" for r in REGION_CODES)
_CHECKSUM = " + ".join(
    f"TRY_CAST(substr(id_card, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(CHECK_WEIGHTS)
)


def _valid_birth(x: str) -> str:
    return (
        f"(coalesce(regexp_full_match({x}, '[0-9]{{8}}'), false) "
        f"AND try_strptime({x}, '%Y%m%d') IS NOT NULL "
        f"AND year(try_strptime({x}, '%Y%m%d')) BETWEEN {MIN_BIRTH_YEAR} AND {_MAX_YEAR})"
    )


_ID_BIRTH = "CASE WHEN length(id_card) = 18 THEN substr(id_card, 7, 8) ELSE '19' || substr(id_card, 7, 6) END"

_REASON = f"""CASE
    WHEN id_card IS NULL OR id_card = '' THEN 'missing'
    WHEN NOT regexp_full_match(id_card, '[0-9]{{15}}|[0-9]{{17}}[0-9xX]') THEN 'format'
    WHEN substr(id_card, 1, 2) NOT IN ({_REGIONS}) THEN 'region'
    WHEN NOT {_valid_birth(_ID_BIRTH)} THEN 'date'
    WHEN length(id_card) = 18 AND upper(substr(id_card, 18, 1)) <> substr('{CHECK_CHARS}', (({_CHECKSUM}) % 11) + 1, 1) THEN 'checksum'
    ELSE 'valid' END"""

_DECLARED_SEX = (
    "TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(sex, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+') "
    "THEN regexp_replace(sex, '^\\s+|\\s+$', '', 'g') END AS INTEGER)"
)
_ID_SEX = (
    "CASE WHEN TRY_CAST(CASE WHEN length(id_card) = 18 THEN substr(id_card, 17, 1) "
    "ELSE substr(id_card, 15, 1) END AS INTEGER) % 2 = 1 THEN 1 ELSE 2 END"
)
_TS_BIRTH = (
    "CASE WHEN birthday_ts IS NOT NULL AND birthday_ts <> 0 THEN "
    "strftime(DATE '1970-01-01' + CAST(floor((birthday_ts + 28800) / 86400) AS INTEGER), '%Y%m%d') END"
)

AUDITED_CTE = f"""audited AS (
  SELECT *, {_REASON} AS reason, {_DECLARED_SEX} AS declared_sex, {_TS_BIRTH} AS birthday_from_ts
  FROM registration
), resolved AS (
  SELECT *,
    CASE WHEN declared_sex IN (1, 2) THEN declared_sex WHEN reason = 'valid' THEN {_ID_SEX} ELSE -1 END AS sex_r,
    CASE WHEN {_valid_birth('birthday')} THEN birthday
         WHEN {_valid_birth('birthday_from_ts')} THEN birthday_from_ts
         WHEN reason = 'valid' THEN {_ID_BIRTH}
         ELSE '-1' END AS birthday_r
  FROM audited
), aged AS (
  SELECT *, CASE WHEN birthday_r = '-1' THEN -1 ELSE {_MAX_YEAR} - CAST(substr(birthday_r, 1, 4) AS INTEGER) END AS age_r
  FROM resolved
), banded AS (
  SELECT *, CASE WHEN age_r < 0 THEN -1 WHEN age_r <= 10 THEN 0 WHEN age_r <= 20 THEN 1 WHEN age_r <= 30 THEN 2
    WHEN age_r <= 40 THEN 3 WHEN age_r <= 50 THEN 4 WHEN age_r <= 60 THEN 5 WHEN age_r <= 70 THEN 6 ELSE 7 END AS band_r
  FROM aged
)"""

AUDIT_ID_NUMBERS_SQL = f"WITH {AUDITED_CTE} SELECT uid, ds, id_card, reason FROM audited"
ID_AUDIT_COUNTS_SQL = f"WITH {AUDITED_CTE} SELECT ds, reason, count(*) AS rows FROM audited GROUP BY ds, reason"
RESOLVE_SEX_SQL = f"WITH {AUDITED_CTE} SELECT uid, ds, sex_r AS sex FROM resolved"
EPOCH_BIRTHDAYS_SQL = f"WITH {AUDITED_CTE} SELECT uid, ds, birthday_from_ts FROM audited"
RESOLVE_BIRTHDAY_SQL = f"WITH {AUDITED_CTE} SELECT uid, ds, birthday_r AS birthday FROM resolved"
DERIVE_AGE_SQL = f"WITH {AUDITED_CTE} SELECT uid, ds, age_r AS age FROM aged"
AGE_BANDS_SQL = f"WITH {AUDITED_CTE} SELECT uid, ds, age_r AS age, band_r AS band FROM banded"

_LATEST = f"""latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ds DESC, uid ASC, id_card ASC NULLS FIRST) AS rn
    FROM (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(uid, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                 THEN regexp_replace(uid, '^\\s+|\\s+$', '', 'g') END AS INTEGER) AS id
          FROM registration WHERE ds <= '{AS_OF_DS}') k
    WHERE id IS NOT NULL) r
  WHERE rn = 1
)"""

LATEST_REGISTRATION_SQL = f"WITH {_LATEST} SELECT id, uid, sex, birthday, birthday_ts, id_card, ds FROM latest"

_LABELS_FROM_LATEST = AUDITED_CTE.replace("FROM registration", "FROM latest")
BUILD_LABELS_SQL = (
    f"WITH {_LATEST}, {_LABELS_FROM_LATEST} SELECT id, sex_r AS sex, age_r AS age, birthday_r AS birthday, "
    "coalesce(id_card, '') AS real_card, sex_r AS sex_Y, band_r AS age_Y FROM banded"
)
LABEL_COVERAGE_REPORT_SQL = (
    f"WITH {_LATEST}, {_LABELS_FROM_LATEST} SELECT tenant, count(*) AS users, "
    "count(*) FILTER (WHERE sex_r <> -1) AS sex_known, count(*) FILTER (WHERE band_r <> -1) AS age_known, "
    "count(*) FILTER (WHERE sex_r <> -1 AND band_r <> -1) AS both_known, "
    "count(*) FILTER (WHERE sex_r = -1 AND band_r = -1) AS none_known FROM banded GROUP BY tenant"
)
