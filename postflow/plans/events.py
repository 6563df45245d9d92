"""Event jobs: hourly topics followed over time, who talks about them and where.

Each function takes the session and the folder holding the tables and
returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import tables
from postflow.operators import audience as aud
from postflow.operators import events
from postflow.operators.moods import mood_tagger
from postflow.operators.rankings import top, with_texts
from postflow.plans.cascades import cascade_counts
from postflow.plans.words import event_topics
from postflow.session import materialize
from postflow.sources.feed import flat_posts
from postflow.sources.lexicon import lexicon_import


def event_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly topics that continue each other, joined into events."""
    return events.event_stories(materialize(event_topics(spark, data_dir), "topics"))


def event_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, topic, dimension, value, n, posts): who talks about each topic."""
    topics = materialize(event_topics(spark, data_dir), "topics")
    statuses = tables.statuses(spark, data_dir)
    found = materialize(events.topic_posts(statuses, topics), "topic-posts")
    with_moods = mood_tagger(lexicon_import(tables.mood_lexicon(spark, data_dir)))
    # Moods are tagged once for each post, however many topics it belongs to.
    posts = with_moods(flat_posts(statuses).drop("topic").join(found.select("seq").distinct(), "seq", "left_semi"))
    counts = aud.profile(found.join(posts, "seq"), "hour", "topic")
    return counts.join(found.groupBy("hour", "topic").agg(F.count(F.lit(1)).alias("posts")), ["hour", "topic"])


def event_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(first_hour, event, rank, mid, reposts, text): each event's ``k`` most
    reposted posts."""
    topics = materialize(event_topics(spark, data_dir), "topics")
    found = events.topic_posts(tables.statuses(spark, data_dir), topics)
    mids = tables.statuses(spark, data_dir).select("seq", "mid").filter("mid is not null")
    posts = (found.join(events.topic_events(topics), ["hour", "topic"]).join(mids, "seq")
             .select("first_hour", "event", "mid").distinct())
    total = cascade_counts(spark, data_dir).groupBy("mid").agg(F.sum("reposts").alias("reposts"))
    counted = posts.join(total, "mid", "left").withColumn("reposts", F.coalesce("reposts", F.lit(0)))
    return with_texts(top(counted, ["first_hour", "event"], "reposts", k), tables.statuses(spark, data_dir, embedded=None)) \
        .select("first_hour", "event", "rank", "mid", "reposts", "text")
