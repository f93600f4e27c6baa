import pytest
from oracle import assert_same, duck

from cohortkit.operators import labels as lab
from cohortkit.plans import labels as jobs

CASES = {
    "audit_id_numbers": jobs.AUDIT_ID_NUMBERS_SQL,
    "id_audit_counts": jobs.ID_AUDIT_COUNTS_SQL,
    "resolve_sex": jobs.RESOLVE_SEX_SQL,
    "epoch_birthdays": jobs.EPOCH_BIRTHDAYS_SQL,
    "resolve_birthday": jobs.RESOLVE_BIRTHDAY_SQL,
    "derive_age": jobs.DERIVE_AGE_SQL,
    "age_bands": jobs.AGE_BANDS_SQL,
    "latest_registration": jobs.LATEST_REGISTRATION_SQL,
    "build_labels": jobs.BUILD_LABELS_SQL,
    "label_coverage_report": jobs.LABEL_COVERAGE_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, name, where):
    root = request.getfixturevalue(where)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), CASES[name])


# Synthetic resident ID numbers made up for these tests (city and county digits 0000).
ID_CASES = [
    # sex, birthday, id_card -> sex, birthday, age, band (as of 2024-01-31)
    ("1", "20000101", "110000199003070028", (1, "20000101", 24, 2)),
    ("0", None, "110000199003070028", (2, "19900307", 34, 3)),
    (None, None, "110000900307001", (1, "19900307", 34, 3)),
    ("0", None, "11000019900307001x", (1, "19900307", 34, 3)),
    ("0", None, "11000019900307001X", (1, "19900307", 34, 3)),
    ("0", None, "110000199003070029", (-1, "-1", -1, -1)),
    ("0", None, "990000900307001", (-1, "-1", -1, -1)),
    ("0", None, "110000193703070013", (-1, "-1", -1, -1)),
    ("0", None, "110000199000000016", (-1, "-1", -1, -1)),
    ("0", None, "110000199002310018", (-1, "-1", -1, -1)),
    ("2", "79790101", None, (2, "-1", -1, -1)),
    ("2", "199003070", None, (2, "-1", -1, -1)),
    (" 1", None, "110000199003070028\n", (1, "-1", -1, -1)),
]


def test_small_id_cases(spark):
    rows = [(str(i), "t", s, b, None, c, "2024-01-30") for i, (s, b, c, _) in enumerate(ID_CASES)]
    reg = spark.createDataFrame(
        rows, "uid string, tenant string, sex string, birthday string, birthday_ts bigint, id_card string, ds string"
    )
    out = lab.build_labels(reg, as_of="2024-01-31", as_of_ds="2024-01-30")
    got = {r["id"]: (r["sex"], r["birthday"], r["age"], r["age_Y"]) for r in out.collect()}
    for i, (*_, want) in enumerate(ID_CASES):
        assert got[i] == want, (i, ID_CASES[i], got[i])


def test_band_edges(spark):
    df = spark.createDataFrame([(a,) for a in (-1, 0, 10, 11, 20, 21, 70, 71)], "age int")
    bands = [r[0] for r in df.select(lab.band_expr(df.age)).collect()]
    assert bands == [-1, 0, 0, 1, 1, 2, 6, 7]


def test_epoch_birthday_zone(spark):
    df = spark.createDataFrame([(-28800,), (0,), (None,), (-2208988800,)], "birthday_ts bigint")
    got = [r[0] for r in df.select(lab.epoch_birthday_expr(df.birthday_ts)).collect()]
    assert got == ["19700101", None, None, "19000101"]


def test_registration_layouts(spark):
    # made-up registrations in two other layouts: text birthday under id/real_card, epoch birthday under idcard
    a = spark.createDataFrame(
        [(7, "1", "19900307", "110000199003070028", "2024-01-30")],
        "id int, sex string, birthday string, real_card string, ds string",
    )
    b = spark.createDataFrame(
        [(8, "0", 636739200, "110000199003070028", "2024-01-30")],
        "uid int, sex string, birthday bigint, idcard string, ds string",
    )
    ra = lab.build_labels(lab.normalize_registration(a, lab.LAYOUT_STRING_BIRTHDAY), "2024-01-31", "2024-01-30").first()
    rb = lab.build_labels(lab.normalize_registration(b, lab.LAYOUT_EPOCH_BIRTHDAY), "2024-01-31", "2024-01-30").first()
    assert (ra.id, ra.sex, ra.birthday, ra.age, ra.age_Y) == (7, 1, "19900307", 34, 3)
    # 636739200 is 1990-03-07 00:00 at UTC+8; the declared 0 falls back to the ID's sex digit
    assert (rb.id, rb.sex, rb.birthday, rb.age, rb.age_Y) == (8, 2, "19900307", 34, 3)


def test_incremental_latest_equals_full(spark, sf):
    reg = spark.read.parquet(f"{sf}/registration.parquet")
    full = lab.latest_registration(reg, "2026-05-28")
    before = lab.latest_registration(reg.where("ds <= '2026-05-26'"), "2026-05-26")
    step = lab.update_latest_registration(before, reg.where("ds = '2026-05-27'"), "2026-05-27")
    step = lab.update_latest_registration(step, reg.where("ds = '2026-05-28'"), "2026-05-28")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, step.select(*full.columns).collect()))
