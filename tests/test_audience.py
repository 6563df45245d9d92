import pytest

from postflow import tables
from postflow.operators.moods import mood_tagger
from postflow.plans import audience as plans
from postflow.sources import lexicon
from tests.conftest import assert_same, rows_of, sf_dir

CASES = [
    ("audience_client", plans.AUDIENCE_CLIENT_SQL),
    ("audience_verified", plans.AUDIENCE_VERIFIED_SQL),
    ("audience_gender", plans.AUDIENCE_GENDER_SQL),
    ("audience_region", plans.AUDIENCE_REGION_SQL),
    ("audience_mood", plans.AUDIENCE_MOOD_SQL),
    ("audience_profile", plans.AUDIENCE_PROFILE_SQL),
    ("post_moods", plans.POST_MOODS_SQL),
    ("hourly_moods", plans.HOURLY_MOODS_SQL),
    ("lexicon_import", plans.LEXICON_IMPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, sf):
    folder = sf_dir(sf)
    assert_same(getattr(plans, name)(spark, folder), sql, folder)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_long_lexicons_find_the_same_moods(spark, sf):
    lexicon = plans.lexicon_import(spark, sf_dir(sf))
    posts = tables.statuses(spark, sf_dir(sf)).select("seq", "text")
    shipped = rows_of(mood_tagger(lexicon)(posts))
    assert rows_of(mood_tagger(lexicon, max_shipped=0)(posts)) == shipped
    assert any(moods for _, _, moods in shipped)


def test_read_term_file(spark, tmp_path):
    # A made-up term file with both kinds of line ends, an empty line and a trailing space.
    (tmp_path / "terms.txt").write_bytes("one\r\n\r\ntwo \nthree\r\n".encode())
    got = lexicon.read_term_file(spark, str(tmp_path / "terms.txt"))
    assert [tuple(r) for r in got.collect()] == [(1, "one"), (2, ""), (3, "two "), (4, "three")]
