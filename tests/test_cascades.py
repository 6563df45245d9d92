import pytest

from postflow.plans import cascades as plans
from tests.conftest import assert_same, sf_dir

CASES = [
    ("flat_posts", plans.FLAT_POSTS_SQL),
    ("current_posts", plans.CURRENT_POSTS_SQL),
    ("backfill_originals", plans.BACKFILL_ORIGINALS_SQL),
    ("deduplicated_posts", plans.DEDUPLICATED_POSTS_SQL),
    ("repost_edges", plans.REPOST_EDGES_SQL),
    ("end_markers", plans.END_MARKERS_SQL),
    ("repost_ancestors", plans.REPOST_ANCESTORS_SQL),
    ("cascade_counts", plans.CASCADE_COUNTS_SQL),
    ("cascade_summary", plans.CASCADE_SUMMARY_SQL),
    ("series_updates", plans.SERIES_UPDATES_SQL),
    ("close_signals", plans.CLOSE_SIGNALS_SQL),
    ("batch_signals", plans.BATCH_SIGNALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    assert_same(getattr(plans, name)(spark, folder), sql, folder)
