"""Physical plans do each expensive step once and read only what they use."""

import pytest

from postflow.plans import archive, audience, words
from tests.conftest import sf_dir


def physical_plan(df, capsys, mode: str = "simple") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("job,marker", [
    (words.word_post_counts, "regexp_extract_all("),
    (words.word_statistics, "regexp_extract_all("),
    (words.keyword_bursts, "regexp_extract_all("),
    (archive.archive_replay, "parseJson("),
    (archive.parse_posts, "parseJson("),
    (audience.hourly_moods, "ArrowEvalPython"),
    (audience.audience_profile, "ArrowEvalPython"),
    (audience.post_moods, "ArrowEvalPython"),
])
def test_expensive_step_runs_once(spark, capsys, job, marker):
    plan = physical_plan(job(spark, sf_dir()), capsys)
    assert plan.count(marker) == 1, plan


def test_feed_scan_reads_only_the_embedded_mid(spark, capsys):
    # The formatted plan prints the scan's read schema in full.
    plan = physical_plan(audience.audience_profile(spark, sf_dir()), capsys, "formatted")
    assert "retweeted_status:struct<mid:string>>" in plan


def test_no_python_udf_in_word_jobs(spark, capsys):
    for job in (words.word_statistics, words.keyword_bursts, words.word_edges):
        plan = physical_plan(job(spark, sf_dir()), capsys)
        assert "EvalPython" not in plan
