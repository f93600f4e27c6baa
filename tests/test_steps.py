import pytest
from oracle import assert_same, duck

from cohortkit.plans import steps

CASES = {
    "scan_partition": steps.SCAN_PARTITION_SQL,
    "read_delimited": steps.READ_DELIMITED_SQL,
    "join_scoring_labels": steps.JOIN_SCORING_LABELS_SQL,
    "fill_unknown_labels": steps.FILL_UNKNOWN_LABELS_SQL,
    "join_training_labels": steps.JOIN_TRAINING_LABELS_SQL,
    "filter_any_label": steps.FILTER_ANY_LABEL_SQL,
    "join_without_labels": steps.JOIN_WITHOUT_LABELS_SQL,
    "join_tag_sources": steps.JOIN_TAG_SOURCES_SQL,
    "enrich_by_hashed_key": steps.ENRICH_BY_HASHED_KEY_SQL,
    "pool_tenants": steps.POOL_TENANTS_SQL,
    "mask_features": steps.MASK_FEATURES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf", "odd"])
def test_matches_sql(spark, request, name, where):
    root = request.getfixturevalue(where)
    assert_same(getattr(steps, name)(spark, root), duck(root), CASES[name])


def test_mask_features_zeroes_payment_traits(spark, sf):
    from pyspark.sql import functions as F

    from cohortkit.config import PAYMENT_TRAITS

    df = steps.mask_features(spark, sf)
    row = df.agg(*[F.max(c).alias(c) for c in PAYMENT_TRAITS]).first()
    assert all(row[c] == 0 for c in PAYMENT_TRAITS)
    assert len(df.columns) == 105


def test_score_age_and_sex(spark, sf):
    out = steps.score_age_and_sex(spark, sf)
    n = spark.read.parquet(f"{sf}/user_profile.parquet").where("ds = '2026-05-28'").count()
    rows = out.collect()
    assert len(rows) == n
    assert {r.model_sex for r in rows} <= {1, 2} and {r.model_age for r in rows} <= set(range(8))
