from eventlens.plans import traffic
from tests.oracle import assert_same


def test_hot_items_matches_sql(spark, sf001):
    n = assert_same(traffic.run_hot_items(spark, sf001), sf001, traffic.HOT_ITEMS_SQL)
    assert n > 0
