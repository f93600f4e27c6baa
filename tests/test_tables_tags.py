import pytest
from oracle import assert_same, duck

from cohortkit.plans import datasets, tables, tags

CASES = {
    (tags, "scan_tag_store"): tags.SCAN_TAG_STORE_SQL,
    (tags, "top_tags_per_source"): tags.TOP_TAGS_PER_SOURCE_SQL,
    (tags, "merge_top_tags"): tags.MERGE_TOP_TAGS_SQL,
    (tags, "merge_top_tags_full"): tags.MERGE_TOP_TAGS_FULL_SQL,
    (tags, "refresh_interest_tags"): tags.REFRESH_INTEREST_TAGS_SQL,
    (tables, "write_delimited"): tables.WRITE_DELIMITED_SQL,
    (tables, "overwrite_partition"): tables.OVERWRITE_PARTITION_SQL,
    (tables, "write_results"): tables.WRITE_RESULTS_SQL,
    (tables, "stage_parquet"): tables.STAGE_PARQUET_SQL,
    (datasets, "select_target"): datasets.SELECT_TARGET_SQL,
    (datasets, "oversample"): datasets.OVERSAMPLE_SQL,
    (datasets, "constant_tag"): datasets.CONSTANT_TAG_SQL,
    (datasets, "conform_schema"): datasets.CONFORM_SCHEMA_SQL,
}


@pytest.mark.parametrize("case", sorted(CASES, key=lambda c: c[1]), ids=lambda c: c[1])
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, case, where):
    root = request.getfixturevalue(where)
    module, name = case
    df = getattr(module, name)(spark, root)
    assert_same(df, duck(root), CASES[case])


def test_merge_options(spark):
    from cohortkit.operators import tags as tg

    t = "array<struct<tag:string,weight:double>>"
    # made-up interest cells
    news = spark.createDataFrame([(b"1", [("a", 0.9), ("b", 0.2)], None), (b"2", [("x", 0.1)], None)],
                                 f"key binary, c {t}, k {t}")
    video = spark.createDataFrame([(b"1", [("a", 0.7), ("c", 0.2)], None), (b"3", [("y", 0.5)], None)],
                                  f"key binary, c {t}, k {t}")

    def run(**kw):
        return {bytes(r.key): list(r.tags) for r in tg.merge_top_tags(news, video, **kw).collect()}

    assert run() == {b"1": ["a", "a", "b", "c"]}
    assert run(distinct=True) == {b"1": ["a", "b", "c"]}
    assert run(how="full") == {b"1": ["a", "a", "b", "c"], b"2": ["x"], b"3": ["y"]}
    assert run(how="full", distinct=True) == {b"1": ["a", "b", "c"], b"2": ["x"], b"3": ["y"]}


def test_text_and_array_cells_give_equal_rows(spark, odd):
    from cohortkit.sources.tagstore import scan_tag_store

    store = spark.read.parquet(f"{odd}/news_interest.parquet")
    text = store.selectExpr("key", "to_json(c) AS c", "to_json(k) AS k")
    rows = lambda df: sorted(map(repr, scan_tag_store(df).collect()))
    assert rows(text) == rows(store)
    broken = spark.createDataFrame([(b"1", "no list", None), (b"2", "", '[{"tag": "a", "weight": 0.5}]')], "key binary, c string, k string")
    assert [(r.c, [tuple(t) for t in r.k]) for r in scan_tag_store(broken).collect()] == [([], []), ([], [("a", 0.5)])]
