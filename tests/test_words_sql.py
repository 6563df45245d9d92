"""Word jobs compared with DuckDB SQL stating the same results."""

import pytest

from postflow.plans import words as plans
from tests.conftest import assert_same, sf_dir

CASES = [
    ("post_tokens", plans.POST_TOKENS_SQL),
    ("word_statistics", plans.WORD_STATISTICS_SQL),
    ("ingest_volume", plans.INGEST_VOLUME_SQL),
    ("word_post_counts", plans.WORD_POST_COUNTS_SQL),
    ("word_zscores", plans.WORD_ZSCORES_SQL),
    ("keyword_bursts", plans.KEYWORD_BURSTS_SQL),
    ("word_edges", plans.WORD_EDGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    assert_same(getattr(plans, name)(spark, folder), sql, folder)
