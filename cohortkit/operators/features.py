"""Flattening of the nested behaviour profile into numeric model features.

Every feature is one native column expression; a feature set is one
``select`` generated from its ordered spec (``cohortkit.spec``), so the plan
is a single narrow projection with no shuffle and no Python evaluation.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import array_stats, counted_stats, size_or_minus_one
from ..functions.codes import code_to_int
from ..functions.maps import HOUR_BANDS, WEEKDAYS, band_name, hour_band, hour_value, map_value
from ..functions.timecols import epoch_local_seconds, hour_of_day, local_seconds
from ..spec import LOGIN, WIDE, FeatureSpec

# Fill values for missing scalar profile columns. None keeps the null.
SENTINELS = {
    "latest_pc_visit_day": 3650,
    "latest_pc_login_day": 3660,
    "first_pc_visit_day": 3660,
    "first_pc_login_day": 3660,
    "pc_login_times": None,
    "pc_login_avgtimes_m": 0,
    "pc_login_mediantimes_m": 0,
    "login_time_segment_avg": 1000000,
    "login_time_segment_median": 1000000,
    "latest_pc_pay_money": 0,
    "first_pc_pay_money": 0,
    "pc_pay_times": None,
    "pc_pay_avgtimes_m": 0,
    "pc_pay_mediantimes_m": 0,
    "pay_time_segment_avg": 0,
    "pay_time_segment_median": 0,
    "pc_pay_game_money": None,
    "max_paytime_interval": 0,
    "total_paytime_interval": 0,
    "avg_pay_times_weekly": 0,
    "avg_login_times_weekly": 0,
    "his_charge": None,
}

# Coded traits and the value a missing or unreadable code takes (None keeps null).
CODE_DEFAULTS = {
    "user_payfrequency": 0,
    "user_paytype": 0,
    "user_payactive": 0,
    "userisrepay": None,
    "userismotion": None,
    "user_payvariety": 0,
}

WEEK_MAPS = {
    "pc_visit_week_num": "bigint",
    "pc_login_week_num": "bigint",
    "pc_pay_week_num": "bigint",
    "pc_pay_week_money": "double",
}
HOUR_MAPS = {
    "pc_visit_hour_num": "bigint",
    "pc_login_hour_num": "bigint",
    "pc_pay_hour_num": "bigint",
    "pc_pay_hour_money": "double",
}
SEGMENT_ARRAYS = ("pc_login_time_segment", "pc_pay_time_segment")
PLACE_ARRAYS = ("pc_city_array", "pc_prov_array", "pc_coun_array", "pc_ip_array")
VISIT_EPOCHS = ("latest_pc_visit_in_time", "first_pc_visit_in_time")
PAY_TIMES = ("latest_pc_pay_time", "first_pc_pay_time")
OS_COLUMNS = ("latest_pc_os", "first_pc_os")

# Scalar columns of the wide table and their stored types.
_SCALAR_TYPES = {**WIDE.types(), **LOGIN.types()}


def sentinel_columns() -> dict[str, Column]:
    """Scalar profile features with their fill values."""
    out = {}
    for name, fill in SENTINELS.items():
        t = _SCALAR_TYPES[name]
        c = F.col(name).cast(t)
        out[name] = c if fill is None else F.coalesce(c, F.lit(fill).cast(t))
    return out


def code_columns() -> dict[str, Column]:
    """The six coded payment traits as integers with their defaults."""
    out = {}
    for name, fill in CODE_DEFAULTS.items():
        c = code_to_int(F.col(name).cast("string"))
        out[name] = c if fill is None else F.coalesce(c, F.lit(fill))
    return out


def os_columns() -> dict[str, Column]:
    """First and latest OS as 0/1 'is exactly ios' flags."""
    return {n: F.coalesce((F.col(n) == F.lit("ios")).cast("int"), F.lit(0)) for n in OS_COLUMNS}


def weekday_columns() -> dict[str, Column]:
    """The four weekday maps as 28 columns."""
    return {
        f"{m}_{d}": map_value(F.col(m), d, t).cast(t)
        for m, t in WEEK_MAPS.items()
        for d in WEEKDAYS
    }


def hour_band_columns(compat: bool = False) -> dict[str, Column]:
    """Eight bands per hour map; ``compat`` reads only the padded keys '01'..'24'."""
    conv = "padded" if compat else "any"
    return {
        f"{m}_{band_name(lo, hi)}": hour_band(F.col(m), lo, hi, t, conv).cast(t)
        for m, t in HOUR_MAPS.items()
        for lo, hi in HOUR_BANDS
    }


def hourly_columns(m: str = "pc_login_hour_num", compat: bool = False) -> dict[str, Column]:
    """Column ``m_0`` holds midnight (hour 24); ``m_h`` hour h for h = 1..23.

    ``compat`` reads only the unpadded keys '1'..'24'.
    """
    conv = "unpadded" if compat else "any"
    return {f"{m}_{h}": hour_value(F.col(m), 24 if h == 0 else h, "bigint", conv).cast("bigint") for h in range(24)}


def array_stat_columns(compat: bool = False, columns: Collection[str] = ()) -> dict[str, Column]:
    """min, max, mean, deviation per segment array; ``compat`` swaps the payment min and max.

    Where ``columns`` of the profile has an array's ``_counts``, they take its place.
    """
    out = {}
    for a in SEGMENT_ARRAYS:
        stats = counted_stats(F.col(f"{a}_counts")) if f"{a}_counts" in columns else array_stats(F.col(a))
        if compat and a == "pc_pay_time_segment":
            stats["min"], stats["max"] = stats["max"], stats["min"]
        for stat, c in stats.items():
            out[f"{a}_{stat}"] = c.cast("bigint" if stat in ("min", "max") else "double")
    return out


def array_size_columns(columns: Collection[str] = ()) -> dict[str, Column]:
    """Entry counts of the place and IP lists, -1 for null; taken from ``_count`` columns where the profile has them."""
    return {f"{a}_set_count": F.coalesce(F.col(f"{a}_count"), F.lit(-1)).cast("int") if f"{a}_count" in columns
            else size_or_minus_one(F.col(a)) for a in PLACE_ARRAYS}


def epoch_hour_columns(zone: str = "UTC") -> dict[str, Column]:
    """Hour of the first and latest visit (epoch seconds) in ``zone``; null is 0."""
    return {
        n: F.coalesce(hour_of_day(epoch_local_seconds(F.col(n).cast("bigint"), zone)), F.lit(0))
        for n in VISIT_EPOCHS
    }


def timestamp_hour_columns(zone: str = "UTC") -> dict[str, Column]:
    """Hour of the first and latest payment in ``zone``; null is 0."""
    return {
        n: F.coalesce(hour_of_day(local_seconds(F.col(n).cast("timestamp"), zone)), F.lit(0))
        for n in PAY_TIMES
    }


def feature_catalog(zone: str = "UTC", compat: bool = False, columns: Collection[str] = ()) -> dict[str, Column]:
    """Every feature any feature set can hold, by name, from a profile with ``columns``."""
    cat: dict[str, Column] = {}
    for part in (
        sentinel_columns(), code_columns(), os_columns(), weekday_columns(),
        hour_band_columns(compat), hourly_columns(compat=compat), array_stat_columns(compat, columns),
        array_size_columns(columns), epoch_hour_columns(zone), timestamp_hour_columns(zone),
    ):
        cat.update(part)
    return cat


def _keyed(profile: DataFrame, cols: dict[str, Column], keys=("uid", "ds")) -> DataFrame:
    return profile.select(*keys, *[c.alias(n) for n, c in cols.items()])


def impute_sentinels(profile: DataFrame) -> DataFrame:
    """Missing scalar profile values become their fixed sentinel, zero, or stay null."""
    return _keyed(profile, sentinel_columns())


def cast_codes(profile: DataFrame) -> DataFrame:
    """The six coded payment traits as integers, with each trait's default."""
    return _keyed(profile, code_columns())


def os_indicator(profile: DataFrame) -> DataFrame:
    """1 when the first or latest OS is exactly 'ios', else 0."""
    return _keyed(profile, os_columns())


def weekday_features(profile: DataFrame) -> DataFrame:
    """The four weekday maps spread over seven columns each."""
    return _keyed(profile, weekday_columns())


def hour_band_features(profile: DataFrame) -> DataFrame:
    """The four hour maps summed into eight three-hour bands each."""
    return _keyed(profile, hour_band_columns())


def hourly_features(profile: DataFrame) -> DataFrame:
    """The login hour map spread over 24 hourly columns."""
    return _keyed(profile, hourly_columns())


def array_stat_features(profile: DataFrame) -> DataFrame:
    """min, max, mean and population deviation of the two time-segment arrays."""
    return _keyed(profile, array_stat_columns(columns=profile.columns))


def array_size_features(profile: DataFrame) -> DataFrame:
    """Entry counts of the place and IP arrays, repeats included; -1 for null."""
    return _keyed(profile, array_size_columns(profile.columns))


def epoch_hour_features(profile: DataFrame, zone: str = "UTC") -> DataFrame:
    """Hour of day of the first and latest visit in ``zone``."""
    return _keyed(profile, epoch_hour_columns(zone))


def timestamp_hour_features(profile: DataFrame, zone: str = "UTC") -> DataFrame:
    """Hour of day of the first and latest payment in ``zone``."""
    return _keyed(profile, timestamp_hour_columns(zone))


def extract_features(
    profile: DataFrame,
    spec: FeatureSpec,
    *,
    key: str = "uid",
    key_alias: str = "uid",
    masked: tuple[str, ...] = (),
    zone: str = "UTC",
    keep: tuple[str, ...] = (),
    compat: bool = False,
) -> DataFrame:
    """Profile rows to key + the spec's features, in spec order, in one projection.

    Features named in ``masked`` are emitted as typed zeros so the vector
    width stays fixed; their source columns need not exist. ``keep`` passes
    further columns through after the key. ``compat`` gives the legacy
    feature values: literal hour keys and swapped payment segment min/max.
    """
    cat = feature_catalog(zone, compat, profile.columns)
    types = spec.types()
    cols = []
    for name in spec.names:
        expr = F.lit(0).cast(types[name]) if name in masked else cat[name].cast(types[name])
        cols.append(expr.alias(name))
    return profile.select(F.col(key).alias(key_alias), *keep, *cols)


def wide_features(profile: DataFrame, **kw) -> DataFrame:
    """Profile to key + the 104 wide features."""
    return extract_features(profile, WIDE, **kw)


def login_features(profile: DataFrame, **kw) -> DataFrame:
    """Profile to key + the 50 login-only features."""
    return extract_features(profile, LOGIN, **kw)
