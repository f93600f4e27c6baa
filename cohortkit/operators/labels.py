"""Demographic labels from registration snapshots.

Sex and birthday are resolved from declared values first and from a valid
resident ID second; age and age band follow from the birthday. Each step is
a column expression, so the whole label table is one projection over the
latest registration row of each user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import text_to_int
from ..functions.idcard import id_birth_text, id_reason, id_sex, lenient_date, valid_birth_text
from ..functions.timecols import epoch_local_seconds, local_date

# Upper age of each band 0..6; anything older is band 7, negative is -1.
AGE_BAND_EDGES = (10, 20, 30, 40, 50, 60, 70)

# Zone in which epoch-second birthdays were recorded.
REGISTRATION_ZONE = "+08:00"


def _as_date(as_of) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def _max_year(as_of, reject_future: bool) -> int:
    return _as_date(as_of).year if reject_future else 9999


def declared_sex(sex: Column) -> Column:
    """The declared sex text, trimmed, as an integer (null when it is not one)."""
    return text_to_int(sex.cast("string"))


def sex_expr(sex: Column, id_card: Column, max_year: int, compat: bool = False) -> Column:
    """Declared 1 or 2, else the sex digit of a valid ID, else -1."""
    d = declared_sex(sex)
    return (
        F.when(d.isin(1, 2), d)
        .when(id_reason(id_card, max_year, compat) == "valid", id_sex(id_card))
        .otherwise(F.lit(-1))
    )


def epoch_birthday_expr(birthday_ts: Column, zone: str = REGISTRATION_ZONE) -> Column:
    """yyyyMMdd of an epoch-second birthday in ``zone``; null and 0 are missing."""
    secs = birthday_ts.cast("bigint")
    return F.when(
        secs.isNotNull() & (secs != 0),
        F.date_format(local_date(epoch_local_seconds(secs, zone)), "yyyyMMdd"),
    )


def birthday_expr(
    birthday: Column | None,
    birthday_ts: Column | None,
    id_card: Column,
    max_year: int,
    zone: str = REGISTRATION_ZONE,
    compat: bool = False,
) -> Column:
    """First passing candidate of: declared text, epoch birthday, date in a valid ID; else '-1'."""
    chain = None
    candidates = []
    if birthday is not None:
        candidates.append(birthday.cast("string"))
    if birthday_ts is not None:
        candidates.append(epoch_birthday_expr(birthday_ts, zone))
    for cand in candidates:
        cond = valid_birth_text(cand, max_year, compat)
        chain = F.when(cond, cand) if chain is None else chain.when(cond, cand)
    from_id = id_birth_text(id_card)
    id_ok = id_reason(id_card, max_year, compat) == "valid"
    chain = F.when(id_ok, from_id) if chain is None else chain.when(id_ok, from_id)
    return chain.otherwise(F.lit("-1"))


def age_expr(birthday: Column, as_of, compat: bool = False) -> Column:
    """as-of year minus birth year; ``compat`` takes the year after roll-over of 00 months and days."""
    year = _as_date(as_of).year
    birth_year = F.year(lenient_date(birthday)) if compat else F.substring(birthday, 1, 4).try_cast("int")
    return F.when(birthday == "-1", F.lit(-1)).otherwise(F.lit(year) - birth_year).cast("int")


def band_expr(age: Column, edges: tuple[int, ...] = AGE_BAND_EDGES) -> Column:
    """Age band from an age in years: 0-10 is 0, ..., 61-70 is 6, older is 7, negative is -1."""
    chain = F.when(age.isNull() | (age < 0), F.lit(-1))
    for band, hi in enumerate(edges):
        chain = chain.when(age <= hi, F.lit(band))
    return chain.otherwise(F.lit(len(edges)))


def _cols(reg: DataFrame, names: tuple[str, ...]) -> dict[str, Column | None]:
    have = set(reg.columns)
    return {n: (F.col(n) if n in have else None) for n in names}


def audit_id_numbers(reg: DataFrame, as_of="2026-05-29", reject_future: bool = True, compat: bool = False) -> DataFrame:
    """Each row's ID checked as stored: 'valid' or the first rule it fails."""
    reason = id_reason(F.col("id_card"), _max_year(as_of, reject_future), compat)
    return reg.select("uid", "ds", "id_card", reason.alias("reason"))


def id_audit_counts(reg: DataFrame, as_of="2026-05-29", reject_future: bool = True) -> DataFrame:
    """Rows per snapshot day and ID audit outcome (partial aggregation before the shuffle)."""
    return (
        audit_id_numbers(reg.select("uid", "ds", "id_card"), as_of, reject_future)
        .groupBy("ds", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def resolve_sex(reg: DataFrame, as_of="2026-05-29", reject_future: bool = True) -> DataFrame:
    """Declared 1 or 2 wins; else the sex digit of a valid ID; else -1."""
    return reg.select("uid", "ds", sex_expr(F.col("sex"), F.col("id_card"), _max_year(as_of, reject_future)).alias("sex"))


def epoch_birthdays(reg: DataFrame, zone: str = REGISTRATION_ZONE) -> DataFrame:
    """Epoch-second birthdays as yyyyMMdd in the registration zone; 0 and null mean missing."""
    return reg.select("uid", "ds", epoch_birthday_expr(F.col("birthday_ts"), zone).alias("birthday_from_ts"))


def resolve_birthday(reg: DataFrame, as_of="2026-05-29", reject_future: bool = True, zone: str = REGISTRATION_ZONE) -> DataFrame:
    """Every row's resolved birthday text, or '-1'."""
    c = _cols(reg, ("birthday", "birthday_ts"))
    b = birthday_expr(c["birthday"], c["birthday_ts"], F.col("id_card"), _max_year(as_of, reject_future), zone)
    return reg.select("uid", "ds", b.alias("birthday"))


def derive_age(reg: DataFrame, as_of="2026-05-29", reject_future: bool = True, zone: str = REGISTRATION_ZONE) -> DataFrame:
    """Age in whole years by calendar year only; -1 when the birthday is unknown."""
    b = resolve_birthday(reg, as_of, reject_future, zone)
    return b.select("uid", "ds", age_expr(F.col("birthday"), as_of).alias("age"))


def age_bands(reg: DataFrame, as_of="2026-05-29", reject_future: bool = True, zone: str = REGISTRATION_ZONE) -> DataFrame:
    """Every row's age and age band."""
    a = derive_age(reg, as_of, reject_future, zone)
    return a.select("uid", "ds", "age", band_expr(F.col("age")).alias("band"))


def latest_registration(reg: DataFrame, as_of_ds: str = "2026-05-28") -> DataFrame:
    """Each integer user id's newest row with ds on or before ``as_of_ds``.

    Ties on ds break on the smallest raw uid text, then the smallest ID
    (nulls first). A top-1 window lets Spark apply a partial group limit
    before the shuffle, so a user with very many rows never reaches the
    exchange whole.
    """
    keyed = reg.where(F.col("ds") <= F.lit(as_of_ds)).withColumn("id", text_to_int(F.col("uid")))
    w = Window.partitionBy("id").orderBy(
        F.col("ds").desc(), F.col("uid").asc(), F.col("id_card").asc_nulls_first()
    )
    return (
        keyed.where(F.col("id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def update_latest_registration(previous: DataFrame, new_rows: DataFrame, as_of_ds: str) -> DataFrame:
    """Fold new snapshot rows into a stored ``latest_registration`` result.

    Keeping the newest row per user is an associative maximum under a total
    order (ds, then uid text, then ID), so the newest of (yesterday's result
    plus today's rows) equals the newest over the whole history. A daily
    run then reads one row per user plus one snapshot instead of every
    snapshot ever taken.
    """
    cols = [c for c in previous.columns if c != "id"]
    return latest_registration(previous.select(*cols).unionByName(new_rows.select(*cols)), as_of_ds)


def build_labels(
    reg: DataFrame,
    as_of="2026-05-29",
    as_of_ds: str = "2026-05-28",
    reject_future: bool = True,
    zone: str = REGISTRATION_ZONE,
    keep: tuple[str, ...] = (),
    compat: bool = False,
) -> DataFrame:
    """Per-user label table ``id, sex, age, birthday, real_card, sex_Y, age_Y``.

    Works on any registration layout whose columns are named ``uid``,
    ``sex``, ``id_card`` and optionally ``birthday`` and ``birthday_ts``
    (see ``normalize_registration``). ``compat`` gives the legacy label
    jobs: lenient dates with roll-over and a final 'X' that never passes.
    """
    latest = latest_registration(reg, as_of_ds)
    max_year = _max_year(as_of, reject_future)
    c = _cols(latest, ("birthday", "birthday_ts"))
    staged = latest.select(
        "id", *keep,
        sex_expr(F.col("sex"), F.col("id_card"), max_year, compat).alias("sex"),
        birthday_expr(c["birthday"], c["birthday_ts"], F.col("id_card"), max_year, zone, compat).alias("birthday"),
        F.coalesce(F.col("id_card"), F.lit("")).alias("real_card"),
    )
    aged = staged.withColumn("age", age_expr(F.col("birthday"), as_of, compat))
    return aged.select(
        "id", *keep, "sex", "age", "birthday", "real_card",
        F.col("sex").alias("sex_Y"), band_expr(F.col("age")).alias("age_Y"),
    )


def label_coverage_report(labels: DataFrame) -> DataFrame:
    """Per tenant: users, and how many have a sex label, an age label, both or neither."""
    sk = F.col("sex_Y") != -1
    ak = F.col("age_Y") != -1
    return labels.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(sk).alias("sex_known"),
        F.count_if(ak).alias("age_known"),
        F.count_if(sk & ak).alias("both_known"),
        F.count_if(~sk & ~ak).alias("none_known"),
    )


# Registration layouts: the source column holding each standard column.
LAYOUT_STRING_BIRTHDAY = {"uid": "id", "sex": "sex", "birthday": "birthday", "id_card": "real_card"}
LAYOUT_EPOCH_BIRTHDAY = {"uid": "uid", "sex": "sex", "birthday_ts": "birthday", "id_card": "idcard"}
LAYOUT_TEXT_KEY = {"uid": "uid", "sex": "sex", "birthday": "birthday", "id_card": "cardid"}
LAYOUT_NO_BIRTHDAY = {"uid": "uid", "sex": "sex", "id_card": "id_card_num"}


def normalize_registration(reg: DataFrame, layout: dict[str, str], keep: tuple[str, ...] = ("ds",)) -> DataFrame:
    """Rename a registration layout's columns to ``uid, sex, birthday, birthday_ts, id_card``.

    Columns a layout lacks are absent, and the label jobs skip the
    candidates they would feed.
    """
    cols = [F.col(src).cast("string" if std != "birthday_ts" else "bigint").alias(std) for std, src in layout.items()]
    return reg.select(*cols, *[k for k in keep if k in reg.columns])
