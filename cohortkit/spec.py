"""Ordered feature specifications.

A feature set is one ordered list of (name, type). The same list yields the
projection that builds the features, the stored table schema, the text
layout of exported lines and the order of the model's feature vector, so
the four can never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from .functions.maps import HOUR_BANDS, WEEKDAYS, band_name

# Identity and label columns that precede the features in a feature table.
LABEL_COLUMNS = (
    ("ouid", "string"),
    ("sex", "int"),
    ("age", "int"),
    ("birthday", "string"),
    ("real_card", "string"),
    ("sex_Y", "int"),
    ("age_Y", "int"),
)


@dataclass(frozen=True)
class FeatureSpec:
    """An ordered, typed list of feature columns."""

    name: str
    features: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.features]

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def line_width(self) -> int:
        """Fields in one exported text line: label columns, then features."""
        return len(LABEL_COLUMNS) + self.width

    def types(self) -> dict[str, str]:
        return dict(self.features)

    def table_columns(self) -> list[tuple[str, str]]:
        return list(LABEL_COLUMNS) + list(self.features)

    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t in self.table_columns())


def _days(m: str, t: str) -> list[tuple[str, str]]:
    return [(f"{m}_{d}", t) for d in WEEKDAYS]


def _bands(m: str, t: str) -> list[tuple[str, str]]:
    return [(f"{m}_{band_name(lo, hi)}", t) for lo, hi in HOUR_BANDS]


def _stats(a: str, order: tuple[str, ...] = ("min", "max")) -> list[tuple[str, str]]:
    return [(f"{a}_{s}", "bigint") for s in order] + [(f"{a}_avg", "double"), (f"{a}_std", "double")]


_SET_COUNTS = [(f"pc_{x}_array_set_count", "int") for x in ("city", "prov", "coun", "ip")]

WIDE = FeatureSpec(
    "wide",
    tuple(
        [("latest_pc_visit_day", "bigint"), ("latest_pc_login_day", "bigint"),
         ("first_pc_visit_day", "bigint"), ("first_pc_login_day", "bigint"),
         ("pc_login_times", "bigint"), ("pc_login_avgtimes_m", "bigint"),
         ("pc_login_mediantimes_m", "bigint"), ("login_time_segment_avg", "bigint"),
         ("login_time_segment_median", "bigint")]
        + _days("pc_visit_week_num", "bigint") + _days("pc_login_week_num", "bigint")
        + _bands("pc_visit_hour_num", "bigint") + _bands("pc_login_hour_num", "bigint")
        + _stats("pc_login_time_segment")
        + [("latest_pc_pay_money", "double"), ("first_pc_pay_money", "double"),
           ("pc_pay_times", "bigint"), ("pc_pay_avgtimes_m", "bigint"),
           ("pc_pay_mediantimes_m", "bigint"), ("pay_time_segment_avg", "bigint"),
           ("pay_time_segment_median", "bigint")]
        + _SET_COUNTS
        + [("latest_pc_visit_in_time", "int"), ("first_pc_visit_in_time", "int"),
           ("latest_pc_pay_time", "int"), ("first_pc_pay_time", "int")]
        + _days("pc_pay_week_num", "bigint") + _days("pc_pay_week_money", "double")
        + _bands("pc_pay_hour_num", "bigint") + _bands("pc_pay_hour_money", "double")
        + [("pc_pay_game_money", "double")]
        + _stats("pc_pay_time_segment", ("max", "min"))
        + [("max_paytime_interval", "int"), ("total_paytime_interval", "int"),
           ("user_payfrequency", "int"), ("avg_pay_times_weekly", "int"),
           ("avg_login_times_weekly", "int"), ("his_charge", "double"),
           ("user_paytype", "int"), ("user_payactive", "int"),
           ("userisrepay", "int"), ("userismotion", "int"), ("user_payvariety", "int")]
    ),
)

LOGIN = FeatureSpec(
    "login",
    tuple(
        [("latest_pc_login_day", "bigint"), ("first_pc_login_day", "bigint"),
         ("pc_login_times", "bigint"), ("pc_login_avgtimes_m", "bigint"),
         ("pc_login_mediantimes_m", "bigint"), ("login_time_segment_avg", "bigint"),
         ("login_time_segment_median", "bigint")]
        + _days("pc_login_week_num", "bigint")
        + [(f"pc_login_hour_num_{h}", "bigint") for h in range(24)]
        + _stats("pc_login_time_segment")
        + _SET_COUNTS
        + [("latest_pc_visit_in_time", "int"), ("first_pc_visit_in_time", "int"),
           ("latest_pc_os", "int"), ("first_pc_os", "int")]
    ),
)

SPECS = {"wide": WIDE, "login": LOGIN}

assert WIDE.width == 104 and LOGIN.width == 50
