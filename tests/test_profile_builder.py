"""build_profile against a plain-Python roll-up of the same events."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.operators.features import array_stat_features
from cohortkit.operators.profile_builder import build_profile, profile_places

KINDS = ("city", "prov", "coun", "ip")
DAY = dt.date(2026, 5, 28)
END = dt.datetime(2026, 5, 29, tzinfo=dt.timezone.utc)


def _brute(rows):
    seen, users, places = set(), defaultdict(list), Counter()
    for r in rows:
        if r.event_id in seen:
            continue
        seen.add(r.event_id)
        uid = (r.uid or "").strip()
        typ = (r.event_type or "").strip().lower()
        if not uid or typ not in ("visit", "login", "pay"):
            continue
        t = r.event_time.replace(tzinfo=dt.timezone.utc) if r.event_time.tzinfo is None else r.event_time
        if t >= END:
            continue
        users[(uid, r.tenant)].append((t, typ, r.amount))
        for kind, value in zip(KINDS, (r.city, r.province, r.country, r.ip)):
            if value is not None:
                places[uid, r.tenant, kind, value] += 1
    out = {}
    for k, evs in users.items():
        prof = {}
        for typ in ("visit", "login", "pay"):
            ts = sorted(t for t, ty, _ in evs if ty == typ)
            prof[f"n_{typ}"] = len(ts)
            prof[f"first_{typ}"] = (END - ts[0]).days + 1 if ts else None
            prof[f"last_{typ}"] = (END - ts[-1]).days + 1 if ts else None
            wd = defaultdict(int)
            hr = defaultdict(int)
            for t in ts:
                wd[t.strftime("%a")] += 1
                hr[f"{t.hour or 24:02d}"] += 1
            prof[f"wd_{typ}"] = dict(wd)
            prof[f"hr_{typ}"] = dict(hr)
            prof[f"seg_{typ}"] = Counter(int((b - a).total_seconds()) for a, b in zip(ts, ts[1:]))
        money = [a for _, ty, a in evs if ty == "pay" and a is not None]
        prof["money"] = round(sum(money), 6) if prof["n_pay"] else None
        out[k] = prof
    return out, places


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_build_profile_matches_brute_force(spark, data_root, where):
    ev = spark.read.parquet(f"{data_root}/{where}/user_events.parquet")
    # half of the history is a year older
    ev = ev.withColumn("event_time", F.expr("event_time - make_interval(if(event_id % 2 = 0, 1, 0))"))
    want, places = _brute(ev.collect())
    entries = Counter()
    for (*owner, _), n in places.items():
        entries[tuple(owner)] += n
    got = {(r.uid, r.tenant): r for r in build_profile(ev, DAY).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.pc_login_times == w["n_login"]
        assert (g.pc_pay_times or 0) == w["n_pay"]
        assert g.first_pc_visit_day == w["first_visit"] and g.latest_pc_visit_day == w["last_visit"]
        assert g.first_pc_login_day == w["first_login"] and g.latest_pc_login_day == w["last_login"]
        assert dict(g.pc_visit_week_num) == w["wd_visit"]
        assert dict(g.pc_login_hour_num) == w["hr_login"]
        assert dict(g.pc_pay_hour_num) == w["hr_pay"]
        for typ, counts in (("login", g.pc_login_time_segment_counts), ("pay", g.pc_pay_time_segment_counts)):
            gaps = sorted(w[f"seg_{typ}"].elements())
            assert counts == w[f"seg_{typ}"]
            assert g[f"{typ}_time_segment_avg"] == (sum(gaps) // len(gaps) if gaps else None)
            assert g[f"{typ}_time_segment_median"] == (gaps[(len(gaps) - 1) // 2] if gaps else None)
        for kind in KINDS:
            assert g[f"pc_{kind}_array_count"] == entries[*k, kind]
        assert (None if g.his_charge is None else round(g.his_charge, 6)) == w["money"]


def test_places_are_counted_with_their_values(spark, data_root):
    ev = spark.read.parquet(f"{data_root}/odd/user_events.parquet")
    got = {(r.uid, r.tenant, r.kind, r.value): r.n for r in profile_places(ev, DAY).collect()}
    assert got == _brute(ev.collect())[1]


def test_features_are_the_same_from_counts_and_from_lists(spark):
    lists = spark.sql("""select 'a' uid, '2026-05-28' ds, array(5L, 5L, 9L, 1L) pc_login_time_segment,
        array() :: array<bigint> pc_pay_time_segment""")
    counts = spark.sql("""select 'a' uid, '2026-05-28' ds, map(1L, 1L, 5L, 2L, 9L, 1L) pc_login_time_segment_counts,
        map() :: map<bigint, bigint> pc_pay_time_segment_counts""")
    want, got = (array_stat_features(df).first().asDict() for df in (lists, counts))
    assert got == pytest.approx(want)
    assert got["pc_login_time_segment_std"] == pytest.approx(8 ** 0.5)


def test_profile_from_ingested_table_skips_dedup(spark, data_root, scratch):
    from cohortkit.streaming.ingest import ingest_events, read_clean_events

    src = f"{data_root}/sf0.001"
    ingest_events(spark, src, f"{scratch}/events", f"{scratch}/ckpt", file_pattern="user_events.parquet")
    clean = read_clean_events(spark, f"{scratch}/events")
    fast = build_profile(clean, DAY, deduplicated=True)
    assert "Exchange hashpartitioning(event_id" not in fast._jdf.queryExecution().executedPlan().toString()
    raw = spark.read.parquet(f"{src}/user_events.parquet")
    a = sorted(map(repr, build_profile(raw, DAY).collect()))
    b = sorted(map(repr, fast.collect()))
    assert a == b
