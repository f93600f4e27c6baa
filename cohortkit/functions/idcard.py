"""Resident ID number rules, birthday text checks and sex/birthday from an ID.

An 18-character ID is 17 digits plus a check character; a 15-character ID
is all digits and writes the birth year with two digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First two digits of a valid ID: the province-level region codes.
REGION_CODES = (
    "11", "12", "13", "14", "15",
    "21", "22", "23",
    "31", "32", "33", "34", "35", "36", "37",
    "41", "42", "43", "44", "45", "46",
    "50", "51", "52", "53", "54",
    "61", "62", "63", "64", "65",
    "71", "81", "82", "91",
)

# Weights of the first 17 digits in the checksum of an 18-character ID.
CHECK_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)

# Check character for each value of (weighted sum mod 11), index 0 to 10.
CHECK_CHARS = "10X98765432"

# The same table with a lower-case x, compared case-sensitively by the legacy rule.
CHECK_CHARS_LOWER = "10x98765432"

# Oldest birth year accepted in a birthday or an ID.
MIN_BIRTH_YEAR = 1938

# Audit outcomes, in the order the rules are applied.
REASONS = ("missing", "format", "region", "date", "checksum", "valid")

_FORMAT = r"\A([0-9]{15}|[0-9]{17}[0-9xX])\z"


def id_birth_text(id_card: Column) -> Column:
    """yyyyMMdd embedded in an ID: characters 7-14, or '19' + characters 7-12 of a short ID."""
    return F.when(F.length(id_card) == 18, F.substring(id_card, 7, 8)).otherwise(
        F.concat(F.lit("19"), F.substring(id_card, 7, 6))
    )


def lenient_date(text: Column) -> Column:
    """yyyyMMdd digits read with roll-over: month 00 and day 00 step back, 31 February runs on."""
    y = F.substring(text, 1, 4).try_cast("int")
    m = F.substring(text, 5, 2).try_cast("int")
    d = F.substring(text, 7, 2).try_cast("int")
    return F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)


def valid_birth_text(text: Column, max_year: int, lenient: bool = False) -> Column:
    """True when ``text`` is exactly eight digits forming a real date with year in range.

    Months or days of 00 and impossible dates such as 31 February fail; null
    gives false. ``lenient`` only requires month <= 12 and day <= 31, as
    the legacy rule does.
    """
    if lenient:
        y = F.substring(text, 1, 4).try_cast("int")
        m = F.substring(text, 5, 2).try_cast("int")
        d = F.substring(text, 7, 2).try_cast("int")
        return F.coalesce(
            text.rlike(r"\A[0-9]{8}\z") & y.between(MIN_BIRTH_YEAR, max_year) & (m <= 12) & (d <= 31),
            F.lit(False),
        )
    as_date = F.try_to_date(text, "yyyyMMdd")
    return F.coalesce(
        text.rlike(r"\A[0-9]{8}\z")
        & as_date.isNotNull()
        & F.year(as_date).between(MIN_BIRTH_YEAR, max_year),
        F.lit(False),
    )


def _checksum_ok(id_card: Column, compat: bool = False) -> Column:
    total = sum(
        F.substring(id_card, i + 1, 1).try_cast("int") * w for i, w in enumerate(CHECK_WEIGHTS)
    )
    table = CHECK_CHARS_LOWER if compat else CHECK_CHARS
    expected = F.substring(F.lit(table), (F.pmod(total, F.lit(11)) + 1).cast("int"), 1)
    last = F.substring(id_card, 18, 1)
    return (last == expected) if compat else (F.upper(last) == expected)


def id_reason(id_card: Column, max_year: int, compat: bool = False) -> Column:
    """The first ID rule that ``id_card`` fails, or 'valid'. The ID is taken as stored.

    ``compat`` applies the legacy rules: lenient dates and a case-sensitive
    lower-case check character (so a final 'X' always fails).
    """
    is_long = F.length(id_card) == 18
    return (
        F.when(id_card.isNull() | (id_card == ""), F.lit("missing"))
        .when(~id_card.rlike(_FORMAT), F.lit("format"))
        .when(~F.substring(id_card, 1, 2).isin(*REGION_CODES), F.lit("region"))
        .when(~valid_birth_text(id_birth_text(id_card), max_year, compat), F.lit("date"))
        .when(is_long & ~_checksum_ok(id_card, compat), F.lit("checksum"))
        .otherwise(F.lit("valid"))
    )


def id_sex(id_card: Column) -> Column:
    """1 (odd) or 2 (even) from the sex digit: 15th of a short ID, 17th of a long one."""
    digit = F.when(F.length(id_card) == 18, F.substring(id_card, 17, 1)).otherwise(
        F.substring(id_card, 15, 1)
    ).try_cast("int")
    return F.when(F.pmod(digit, F.lit(2)) == 1, F.lit(1)).otherwise(F.lit(2))
