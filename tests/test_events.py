"""Events and rankings against SQL and plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from postflow import tables
from postflow.operators import events
from postflow.plans import audience, cascades, outputs, words
from postflow.plans import events as plans
from postflow.sources.feed import flat_posts
from tests.conftest import assert_same, rows_of, sf_dir

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (cascades.hot_posts, cascades.HOT_POSTS_SQL), (cascades.key_spreaders, cascades.KEY_SPREADERS_SQL),
    (cascades.crawl_list, cascades.CRAWL_LIST_SQL), (words.burst_revisions, words.BURST_REVISIONS_SQL)])
def test_rankings_and_revisions_equal_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def test_ranks_are_bounded_before_the_shuffle(spark, capsys):
    capsys.readouterr()
    cascades.rankings.top(spark.range(9).selectExpr("id % 2 AS day", "string(id) AS mid", "id AS n"), ["day"], "n", 3).explain()
    plan = capsys.readouterr().out
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def plain_stories(topics: list[tuple]) -> set[tuple]:
    """(first_hour, event, last_hour, topics, words) by comparing all topics."""
    group = {(h, t): {(h, t)} for h, t, _ in topics}
    for h, t, some in topics:
        for i, u, others in topics:
            if i - h == HOUR and len(set(some) & set(others)) >= 2:
                both = group[h, t] | group[i, u]
                for name in both:
                    group[name] = both
    held = {(h, t): w for h, t, w in topics}
    return {(*min(g), max(g)[0], len(g), tuple(sorted({w for name in g for w in held[name]}))) for g in group.values()}


def test_stories_follow_shared_words(spark):
    start = dt.datetime(2024, 1, 1)
    made_up = [(0, "a", "abcd"), (0, "x", "xyz"), (1, "b", "bcx"), (1, "y", "yz"), (2, "c", "cbz"), (2, "w", "xw"),
               (4, "b", "bc"), (5, "q", "qr")]
    rows = [(start + h * HOUR, t, list(w)) for h, t, w in made_up]
    got = rows_of(events.event_stories(spark.createDataFrame(rows, "hour timestamp, topic string, words array<string>")))
    assert set(got) == plain_stories(rows) and sum(got.values()) == len(plain_stories(rows)) == 5


@pytest.fixture(scope="module")
def found(spark):
    """(hour, topic, words) of the odd tables, and the seqs of each topic's posts."""
    topics = [(r.hour, r.topic, r.words) for r in words.event_topics(spark, sf_dir("odd")).collect()]
    used = defaultdict(set)
    for r in words.post_tokens(spark, sf_dir("odd")).filter("hour is not null").collect():
        used[r.hour, r.seq].add(r.word)
    posts = defaultdict(list)
    by_hour = defaultdict(list)
    for hour, topic, held in topics:
        by_hour[hour].append((topic, set(held)))
    for (hour, seq), some in used.items():
        for topic, held in by_hour[hour]:
            if len(some & held) >= 2:
                posts[hour, topic].append(seq)
    return topics, posts


def test_event_stories(spark, found):
    got = rows_of(plans.event_stories(spark, sf_dir("odd")))
    assert set(got) == plain_stories(found[0]) and max(got.values()) == 1
    assert any(row[3] > 1 for row in got)


def test_event_audience(spark, found):
    rows = {r.seq: r for r in flat_posts(tables.statuses(spark, sf_dir("odd"))).collect()}
    moods = defaultdict(set)
    for r in audience.post_moods(spark, sf_dir("odd")).collect():
        moods[r.seq].add(r.mood)
    want = Counter()
    for (hour, topic), seqs in found[1].items():
        cells = Counter()
        for r in (rows[s] for s in seqs):
            place = (r.location or "").strip("".join(map(chr, range(33))))
            if r.client is not None:
                cells["client", r.client] += 1
            if r.has_user:
                cells["verified", "true" if r.verified else "false"] += 1
                cells["gender", r.gender or "u"] += 1
                cells["region", r.location.split(" ")[0].strip("".join(map(chr, range(33)))) if place else "u"] += 1
            cells.update(("mood", m) for m in moods[r.seq])
        want.update({(hour, topic, *cell, n, len(seqs)): 1 for cell, n in cells.items()})
    assert rows_of(plans.event_audience(spark, sf_dir("odd"))) == want and want


def test_event_posts(spark, found):
    folder, k = sf_dir("odd"), 3
    event = {}
    for story in plain_stories(found[0]):
        for hour, topic, held in found[0]:
            if story[0] <= hour <= story[2] and set(held) <= set(story[4]):
                event.setdefault((hour, topic), []).append(story[:2])
    events_of = {(r.hour, r.topic): (r.first_hour, r.event) for r in events.topic_events(
        spark.createDataFrame(found[0], "hour timestamp, topic string, words array<string>")).collect()}
    assert all(events_of[name] in stories for name, stories in event.items())
    mids = {r.seq: r.mid for r in tables.statuses(spark, folder).select("seq", "mid").collect()}
    reposts = Counter()
    for r in cascades.cascade_counts(spark, folder).collect():
        reposts[r.mid] += r.reposts
    texts = {r.mid: r.text for r in cascades.post_store(spark, folder).collect()}
    posts = defaultdict(set)
    for name, seqs in found[1].items():
        posts[events_of[name]] |= {mids[s] for s in seqs} - {None}
    want = Counter((*name, i + 1, mid, reposts[mid], texts[mid]) for name, held in posts.items()
                   for i, mid in enumerate(sorted(held, key=lambda m: (-reposts[m], m))[:k]))
    assert rows_of(plans.event_posts(spark, folder, k)) == want and want


def test_crawl_list_messages(spark, tmp_path):
    path = outputs.run_crawl_list(spark, sf_dir(), str(tmp_path))["messages"]
    got = spark.read.parquet(path).select("key", F.from_json("value", "mid string, reposts long, has_copy boolean").alias("v"))
    assert rows_of(got.select("v.*")) == rows_of(cascades.crawl_list(spark, sf_dir()))
    assert got.filter("key = v.mid").count() == got.count() > 0
