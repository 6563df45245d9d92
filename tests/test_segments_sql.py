import pytest

from postflow.plans import segments as plans
from tests.conftest import assert_same, sf_dir

CASES = [
    ("series_bounds", plans.SERIES_BOUNDS_SQL),
    ("series_range", plans.SERIES_RANGE_SQL),
    ("closed_hours", plans.CLOSED_HOURS_SQL),
    ("segments_open", plans.SEGMENTS_OPEN_SQL),
    ("segments_closed", plans.SEGMENTS_CLOSED_SQL),
    ("segment_progress", plans.SEGMENT_PROGRESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    assert_same(getattr(plans, name)(spark, folder), sql, folder)
