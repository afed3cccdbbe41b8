import os

import pytest

from eventlens.plans import replays
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_urls_matches_sql(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert assert_same(replays.run_hot_urls(spark, d), d, replays.HOT_URLS_SQL) > 0
