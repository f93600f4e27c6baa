"""Feature jobs over the behaviour-profile table ``user_profile``.

Each job flattens every profile row (copies included) into one group of
model features, keyed by ``uid`` and ``ds``. The SQL constants state the
same results in portable SQL over a view named ``user_profile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.maps import HOUR_BANDS, WEEKDAYS, band_name, hour_keys
from ..functions.sql import register_array_stats
from ..operators import features as feat
from ..operators.models import assemble_vectors as assemble
from ..sources.tables import load_table, scan_partition
from ..spec import LOGIN, WIDE

SNAPSHOT_DAY = "2026-05-28"
LOGIN_TENANT = "fjord"


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "user_profile")


def impute_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's scalar features with missing values replaced by their sentinel, zero or kept null."""
    return feat.impute_sentinels(_profile(spark, root))


def cast_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's six coded payment traits as integers with their defaults."""
    return feat.cast_codes(_profile(spark, root))


def os_indicator(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's first and latest OS as a 0/1 'is exactly ios' flag."""
    return feat.os_indicator(_profile(spark, root))


def weekday_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's four weekday maps spread over seven columns each."""
    return feat.weekday_features(_profile(spark, root))


def hour_band_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's four hour maps summed into eight three-hour bands each."""
    return feat.hour_band_features(_profile(spark, root))


def hourly_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's login hour map spread over 24 hourly columns."""
    return feat.hourly_features(_profile(spark, root))


def array_stat_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's login and payment time-segment statistics."""
    return feat.array_stat_features(_profile(spark, root))


def array_size_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's place and IP list sizes (repeats counted, -1 for null)."""
    return feat.array_size_features(_profile(spark, root))


def epoch_hour_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's first and latest visit hour in UTC."""
    return feat.epoch_hour_features(_profile(spark, root), zone="UTC")


def timestamp_hour_features(spark: SparkSession, root: str) -> DataFrame:
    """Every profile row's first and latest payment hour in UTC."""
    return feat.timestamp_hour_features(_profile(spark, root), zone="UTC")


def login_features(spark: SparkSession, root: str) -> DataFrame:
    """The login-only product's 50 features for one snapshot day."""
    day = scan_partition(_profile(spark, root), SNAPSHOT_DAY).where(F.col("tenant") == LOGIN_TENANT)
    return feat.login_features(day)


def wide_features(spark: SparkSession, root: str) -> DataFrame:
    """The 104 wide features of every profile row of one snapshot day."""
    return feat.wide_features(scan_partition(_profile(spark, root), SNAPSHOT_DAY))


def sql_array_stats(spark: SparkSession, root: str) -> DataFrame:
    """The four array statistics called by name from SQL."""
    register_array_stats(spark)
    _profile(spark, root).createOrReplaceTempView("user_profile")
    return spark.sql(ARRAY_STATS_BY_NAME_SQL)


def assemble_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot day's wide features packed into one dense vector per row."""
    return assemble(wide_features(spark, root), WIDE.names, keep=("uid",))


ARRAY_STATS_BY_NAME_SQL = """
SELECT uid, ds,
       min_value(pc_login_time_segment) AS mn,
       max_value(pc_login_time_segment) AS mx,
       avg_value(pc_login_time_segment) AS av,
       variance_of_mean(pc_login_time_segment) AS sd
FROM user_profile
"""


# ---- portable SQL statements of the same results --------------------------------

def _sql_select(cols: list[str], where: str = "", keys: str = "uid, ds") -> str:
    body = ",\n  ".join(cols)
    return f"SELECT {keys},\n  {body}\nFROM user_profile {where}"


def _lookup(m: str, key: str, zero: str) -> str:
    return f"coalesce({m}['{key}'], {zero})"


def _hour_sql(m: str, hour: int, zero: str) -> str:
    return " + ".join(_lookup(m, k, zero) for k in hour_keys(hour))


def _weekday_sql() -> list[str]:
    out = []
    for m, t in feat.WEEK_MAPS.items():
        zero = "0.0" if t == "double" else "0"
        out += [f"CAST({_lookup(m, d, zero)} AS {t.upper()}) AS {m}_{d}" for d in WEEKDAYS]
    return out


def _band_sql() -> list[str]:
    out = []
    for m, t in feat.HOUR_MAPS.items():
        zero = "0.0" if t == "double" else "0"
        for lo, hi in HOUR_BANDS:
            s = " + ".join(_hour_sql(m, h, zero) for h in range(lo + 1, hi + 1))
            out.append(f"CAST({s} AS {t.upper()}) AS {m}_{band_name(lo, hi)}")
    return out


def _hourly_sql() -> list[str]:
    m = "pc_login_hour_num"
    return [f"CAST({_hour_sql(m, 24 if h == 0 else h, '0')} AS BIGINT) AS {m}_{h}" for h in range(24)]


def _sentinel_sql() -> list[str]:
    types = {**WIDE.types(), **LOGIN.types()}
    out = []
    for n, fill in feat.SENTINELS.items():
        t = types[n].upper()
        out.append(f"CAST({n} AS {t}) AS {n}" if fill is None else f"CAST(coalesce({n}, {fill}) AS {t}) AS {n}")
    return out


def _code_sql() -> list[str]:
    out = []
    for n, fill in feat.CODE_DEFAULTS.items():
        t = f"regexp_replace({n}, '^\\s+|\\s+$', '', 'g')"
        v = (f"TRY_CAST(trunc(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
             f"THEN TRY_CAST({t} AS DECIMAL(38,10)) END) AS INTEGER)")
        out.append(f"{v} AS {n}" if fill is None else f"coalesce({v}, {fill}) AS {n}")
    return out


def _stat_sql() -> list[str]:
    out = []
    for a in feat.SEGMENT_ARRAYS:
        nn = f"list_filter({a}, lambda x: x IS NOT NULL)"
        out += [
            f"coalesce(list_min({nn}), 0)::BIGINT AS {a}_min",
            f"coalesce(list_max({nn}), 0)::BIGINT AS {a}_max",
            f"coalesce(list_avg({nn}::DOUBLE[]), 0.0) AS {a}_avg",
            f"coalesce(list_aggregate({nn}::DOUBLE[], 'stddev_pop'), 0.0) AS {a}_std",
        ]
    return out


IMPUTE_SENTINELS_SQL = _sql_select(_sentinel_sql())
CAST_CODES_SQL = _sql_select(_code_sql())
OS_INDICATOR_SQL = _sql_select([f"CAST(coalesce({c} = 'ios', false) AS INTEGER) AS {c}" for c in feat.OS_COLUMNS])
WEEKDAY_FEATURES_SQL = _sql_select(_weekday_sql())
HOUR_BAND_FEATURES_SQL = _sql_select(_band_sql())
HOURLY_FEATURES_SQL = _sql_select(_hourly_sql())
ARRAY_STAT_FEATURES_SQL = _sql_select(_stat_sql())
ARRAY_SIZE_FEATURES_SQL = _sql_select(
    [f"CAST(coalesce(len({a}), -1) AS INTEGER) AS {a}_set_count" for a in feat.PLACE_ARRAYS]
)
EPOCH_HOUR_FEATURES_SQL = _sql_select(
    [f"CAST(coalesce(((floor({c} / 3600) % 24) + 24) % 24, 0) AS INTEGER) AS {c}" for c in feat.VISIT_EPOCHS]
)
TIMESTAMP_HOUR_FEATURES_SQL = _sql_select(
    [f"CAST(coalesce(hour(timezone('UTC', {c})), 0) AS INTEGER) AS {c}" for c in feat.PAY_TIMES]
)
ARRAY_STATS_SQL_FUNCTIONS_SQL = _sql_select([
    "CASE WHEN pc_login_time_segment IS NOT NULL THEN coalesce(list_min(list_filter(pc_login_time_segment, lambda x: x IS NOT NULL)), 0) END::BIGINT AS mn",
    "CASE WHEN pc_login_time_segment IS NOT NULL THEN coalesce(list_max(list_filter(pc_login_time_segment, lambda x: x IS NOT NULL)), 0) END::BIGINT AS mx",
    "CASE WHEN pc_login_time_segment IS NOT NULL THEN coalesce(list_avg(list_filter(pc_login_time_segment, lambda x: x IS NOT NULL)::DOUBLE[]), 0.0) END AS av",
    "CASE WHEN pc_login_time_segment IS NOT NULL THEN coalesce(list_aggregate(list_filter(pc_login_time_segment, lambda x: x IS NOT NULL)::DOUBLE[], 'stddev_pop'), 0.0) END AS sd",
])


def _feature_sql_by_name() -> dict[str, str]:
    """SQL of every feature, by output name."""
    parts = {}
    for sql in _sentinel_sql() + _code_sql() + _weekday_sql() + _band_sql() + _hourly_sql() + _stat_sql() + [
        f"CAST(coalesce(len({a}), -1) AS INTEGER) AS {a}_set_count" for a in feat.PLACE_ARRAYS
    ] + [
        f"CAST(coalesce(((floor({c} / 3600) % 24) + 24) % 24, 0) AS INTEGER) AS {c}" for c in feat.VISIT_EPOCHS
    ] + [
        f"CAST(coalesce(hour(timezone('UTC', {c})), 0) AS INTEGER) AS {c}" for c in feat.PAY_TIMES
    ] + [f"CAST(coalesce({c} = 'ios', false) AS INTEGER) AS {c}" for c in feat.OS_COLUMNS]:
        parts[sql.rsplit(" AS ", 1)[1]] = sql
    return parts


def feature_columns_sql(spec, masked: tuple[str, ...] = ()) -> list[str]:
    """SQL select items of a feature set in spec order; masked features are typed zeros."""
    parts = _feature_sql_by_name()
    types = spec.types()
    return [f"CAST(0 AS {types[n].upper()}) AS {n}" if n in masked else parts[n] for n in spec.names]


def feature_set_sql(spec, where: str, masked: tuple[str, ...] = ()) -> str:
    """SQL of a feature set in spec order over ``user_profile``."""
    return _sql_select(feature_columns_sql(spec, masked), where, keys="uid")


LOGIN_FEATURES_SQL = feature_set_sql(LOGIN, f"WHERE ds = '{SNAPSHOT_DAY}' AND tenant = '{LOGIN_TENANT}'")
WIDE_FEATURES_SQL = feature_set_sql(WIDE, f"WHERE ds = '{SNAPSHOT_DAY}'")
