from oracle import assert_same, duck

from cohortkit.operators.retirement import USER_KEYS
from cohortkit.plans import retirement
from cohortkit.sources.tables import load_table


def test_a_closed_product_is_gone_from_every_table(spark, odd, scratch):
    tables = {name: load_table(spark, odd, name) for name in USER_KEYS}
    report = retirement.close_tenant(spark, tables, "fjord", scratch)
    assert_same(report, duck(odd), retirement.RETIRE_TENANT_SQL)
    assert all(r.removed > 0 for r in report.collect() if r.table_name in ("user_events", "user_profile"))
    left = {name: load_table(spark, scratch, name) for name in USER_KEYS}
    assert all(table.schema == tables[name].schema for name, table in left.items())
    for name in ("user_events", "feature_lines"):
        assert left[name].exceptAll(tables[name]).isEmpty()
    again = retirement.close_tenant(spark, left, "fjord", f"{scratch}/again").collect()
    assert [r.removed for r in again] == [0] * 10
