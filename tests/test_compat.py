"""Small exact cases in both modes: corrected defaults and the legacy ``compat`` values."""

import pytest

from cohortkit.operators import features as feat
from cohortkit.operators import labels as lab
from cohortkit.operators import metrics as m

# Synthetic resident ID numbers made up for these tests (city and county digits 0000).
LABEL_CASES = [
    # sex, birthday, id_card, default (sex, birthday, age, band), compat, reject_future
    ("0", None, "11000019900307001X", (1, "19900307", 34, 3), (-1, "-1", -1, -1), True),
    ("0", None, "110000199000000016", (-1, "-1", -1, -1), (1, "19900000", 35, 3), True),
    ("0", None, "110000199002310018", (-1, "-1", -1, -1), (1, "19900231", 34, 3), True),
    ("2", "79790101", None, (2, "-1", -1, -1), (2, "79790101", -5955, -1), False),
    ("0", None, "11000019900307001x", (1, "19900307", 34, 3), (1, "19900307", 34, 3), True),
]


@pytest.mark.parametrize("compat", [False, True])
def test_label_cases(spark, compat):
    for i, (sex, bd, card, want, want_compat, strict) in enumerate(LABEL_CASES):
        reg = spark.createDataFrame(
            [("1", sex, bd, None, card, "2024-01-30")],
            "uid string, sex string, birthday string, birthday_ts bigint, id_card string, ds string",
        )
        reject = strict or not compat
        r = lab.build_labels(reg, "2024-01-31", "2024-01-30", reject_future=reject, compat=compat).first()
        assert (r.sex, r.birthday, r.age, r.age_Y) == (want_compat if compat else want), (i, compat)


def _maps(spark):
    return spark.createDataFrame(
        [({"00": 5, "01": 1, "03": 2, "23": 4}, {"24": 2, "1": 3, "02": 7})],
        "pc_visit_hour_num map<string,bigint>, pc_login_hour_num map<string,bigint>",
    )


def test_hour_conventions(spark):
    df = _maps(spark)
    d = df.select(*[c.alias(n) for n, c in feat.hour_band_columns().items() if n.startswith("pc_visit")]).first()
    c = df.select(*[c.alias(n) for n, c in feat.hour_band_columns(True).items() if n.startswith("pc_visit")]).first()
    assert (d.pc_visit_hour_num_0_3, d.pc_visit_hour_num_21_24) == (3, 9)
    assert (c.pc_visit_hour_num_0_3, c.pc_visit_hour_num_21_24) == (3, 4)
    h = df.select(*[c.alias(n) for n, c in feat.hourly_columns().items()]).first()
    hc = df.select(*[c.alias(n) for n, c in feat.hourly_columns(compat=True).items()]).first()
    assert [h[f"pc_login_hour_num_{i}"] for i in range(3)] == [2, 3, 7]
    assert [hc[f"pc_login_hour_num_{i}"] for i in range(3)] == [2, 3, 0]


def test_payment_min_max(spark):
    df = spark.createDataFrame([([2, 4, 4, 4, 5, 5, 7, 9], [2, 4, 4, 4, 5, 5, 7, 9])],
                               "pc_login_time_segment array<bigint>, pc_pay_time_segment array<bigint>")
    d = df.select(*[c.alias(n) for n, c in feat.array_stat_columns().items()]).first()
    c = df.select(*[c.alias(n) for n, c in feat.array_stat_columns(True).items()]).first()
    assert (d.pc_pay_time_segment_min, d.pc_pay_time_segment_max, d.pc_pay_time_segment_std) == (2, 9, 2.0)
    assert d.pc_pay_time_segment_avg == 5.0
    assert (c.pc_pay_time_segment_min, c.pc_pay_time_segment_max) == (9, 2)
    assert (c.pc_login_time_segment_min, c.pc_login_time_segment_max) == (2, 9)


def test_metric_compat(spark):
    e = spark.createDataFrame([("a", 3.0, 0.0), ("a", -5.0, 0.0)], "split string, prediction double, label double")
    assert round(m.mae(e).first().mae, 6) == 4.0
    assert round(m.mae(e, compat=True).first().mae, 6) == 2.0
    lists = spark.createDataFrame(
        [(1, 1, ["a", "b", "a"], "a", [1, 3, 6], [3, 2, 3, 0, 1, 2]), (2, 1, ["x"], "x", [1, 2], [2, 0, 0, 0, 0, 3])],
        "list_id long, user_id long, items array<string>, target string, clicked array<int>, relevance array<int>",
    )
    one = lists.where("list_id = 1")
    assert m.mean_reciprocal_rank(one).first().mrr == 1.0
    assert round(m.mean_reciprocal_rank(one, compat=True).first().mrr, 6) == 0.333333
    assert round(m.mean_average_precision(one).first().map, 6) == 0.722222
    assert round(m.mean_average_precision(one, compat=True).first().map, 6) == 0.333333
    assert round(m.mean_average_precision(lists.where("list_id = 2"), compat=True).first().map, 6) == 1.0
    nd = {r.list_id: round(r.ndcg, 6) for r in m.ndcg(lists, compat=True).collect()}
    assert nd == {1: 0.948811, 2: 0.740706}
    zeros = spark.createDataFrame([(3, 1, [0, 0])], "list_id long, user_id long, relevance array<int>")
    assert m.ndcg(zeros).first().ndcg == 0.0
    import math

    assert math.isnan(m.ndcg(zeros, compat=True).first().ndcg)
    sc = spark.createDataFrame([("a", 0.9, 2.0), ("a", 0.9, 1.0), ("a", 0.5, 2.0), ("a", 0.1, 1.0)],
                               "split string, score double, label double")
    assert round(m.trapezoid_auc(sc).first().auc, 6) == 0.625
    assert round(m.trapezoid_auc(sc, compat=True).first().auc, 6) == 0.5


def test_per_class_compat_is_weighted_f_beta(spark):
    df = spark.createDataFrame(
        [("s", 1.0, 1.0), ("s", 1.0, 1.0), ("s", 1.0, 2.0), ("s", 2.0, 2.0), ("s", 2.0, 1.0)],
        "split string, label double, prediction double",
    )
    plain = {r["class"]: r for r in m.per_class_metrics(df, (1, 2)).collect()}
    old = {r["class"]: r for r in m.per_class_metrics(df, (1, 2), compat=True).collect()}
    assert round(plain[1].f1, 6) == round(2 / 3, 6)
    # beta = 1 gives the weighted F1 (0.6 here); beta = 2 weights recall
    assert round(old[1].f1, 6) == 0.6
    p = {1: 2 / 3, 2: 1 / 2}
    r = {1: 2 / 3, 2: 1 / 2}
    w = {1: 3 / 5, 2: 2 / 5}
    want = sum(w[k] * 5 * p[k] * r[k] / (4 * p[k] + r[k]) for k in (1, 2))
    assert abs(old[2].f1 - want) < 1e-12
    assert old[1].precision == plain[1].precision and old[1].recall == plain[1].recall
