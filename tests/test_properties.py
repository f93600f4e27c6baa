"""Property checks over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.functions.idcard import CHECK_CHARS, CHECK_WEIGHTS, REGION_CODES
from cohortkit.operators import features as feat
from cohortkit.operators import labels as lab
from cohortkit.operators import metrics as m

HOUR_KEYS = [str(h) for h in range(25)] + [f"{h:02d}" for h in range(10)] + ["x", "25", " 1"]

maps = st.dictionaries(st.sampled_from(HOUR_KEYS), st.one_of(st.none(), st.integers(0, 1000)), max_size=12)


@settings(max_examples=30, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(maps, min_size=1, max_size=8))
def test_hour_bands_sum_to_hour_keyed_total(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "pc_visit_hour_num map<string,bigint>")
    cols = {n: c for n, c in feat.hour_band_columns().items() if n.startswith("pc_visit_hour_num")}
    got = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    valid = {str(h) for h in range(25)} | {f"{h:02d}" for h in range(10)}
    for r, row in zip(rows, got):
        assert sum(row) == sum(v for k, v in r.items() if k in valid and v is not None)


def _id_with_checksum(region: str, born: dt.date, seq: int) -> str:
    body = f"{region}0000{born:%Y%m%d}{seq:03d}"
    total = sum(int(d) * w for d, w in zip(body, CHECK_WEIGHTS))
    return body + CHECK_CHARS[total % 11]


@settings(max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(REGION_CODES), st.dates(dt.date(1938, 1, 1), dt.date(2026, 5, 29)),
                          st.integers(0, 999)), min_size=1, max_size=10))
def test_generated_ids_are_valid_and_resolve(spark, ids):
    # made-up ID numbers built from the published rules
    cards = [_id_with_checksum(r, d, s) for r, d, s in ids]
    reg = spark.createDataFrame([(str(i), "t", None, c, "2026-05-28") for i, c in enumerate(cards)],
                                "uid string, tenant string, sex string, id_card string, ds string")
    reasons = {r.reason for r in lab.audit_id_numbers(reg, "2026-05-29").collect()}
    assert reasons == {"valid"}
    out = {int(r.id): r for r in lab.build_labels(reg, "2026-05-29", "2026-05-28").collect()}
    for i, (_, born, seq) in enumerate(ids):
        assert out[i].birthday == f"{born:%Y%m%d}"
        assert out[i].sex == (1 if (seq % 10) % 2 else 2)
        assert out[i].age == 2026 - born.year


def test_metrics_survive_repartitioning(spark, sf):
    df = spark.read.parquet(f"{sf}/holdout_scores.parquet").where("task = 'sex' AND score IS NOT NULL")
    a = sorted(map(tuple, m.roc_pr_areas(df).collect()))
    b = sorted(map(tuple, m.roc_pr_areas(df.repartition(13)).collect()))
    assert [(x[0], round(x[1], 12), round(x[2], 12)) for x in a] == [(x[0], round(x[1], 12), round(x[2], 12)) for x in b]
    c = sorted(map(tuple, m.roc_points(df, buckets=3).collect()))
    d = sorted(map(tuple, m.roc_points(df.repartition(5), buckets=40).collect()))
    assert c == d


def _py_code(text):
    import decimal
    import re

    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    v = int(decimal.Decimal(t))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


CODE_TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "N/A", "1.0", " 2.7 ", "-1.5", "+3", ".5", "5.", "1e3", "2147483647", "2147483648",
                     "-2147483648", "-2147483649", "\t4\n", "0x1", "1,5"]),
    st.decimals(min_value=-10 ** 12, max_value=10 ** 12, places=3, allow_nan=False).map(str),
)


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CODE_TEXT, min_size=1, max_size=20))
def test_code_parsing_matches_python(spark, texts):
    from cohortkit.functions.codes import code_to_int

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(code_to_int(df.t)).collect()]
    assert got == [_py_code(t) for t in texts]


def _py_birth(text, max_year=2026):
    import re

    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return False
    try:
        d = dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return False
    return 1938 <= d.year <= max_year


BIRTH_TEXT = st.one_of(
    st.none(),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.text(alphabet="0123456789", min_size=7, max_size=9),
    st.sampled_from(["19900231", "19900000", "19901300", "20260530", "1990030x", " 19900307"]),
)


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(BIRTH_TEXT, min_size=1, max_size=20))
def test_birth_text_rule_matches_python(spark, texts):
    from cohortkit.functions.idcard import valid_birth_text
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(valid_birth_text(F.col("t"), 2026)).collect()]
    assert got == [_py_birth(t) for t in texts]
