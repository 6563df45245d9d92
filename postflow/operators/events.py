"""Events: hourly topics followed over time, and the posts behind them.

Topics of one hour share no word, so a word of an hour leads to one topic at
most.  Joining topics with each other, or posts with topics, by (hour, word)
therefore gives a row for each word that both sides have, and never all pairs
that some common word would make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.arrays import explode_items
from postflow.functions.time import MICROS_PER_HOUR, hour_of
from postflow.functions.tokens import words as split_words
from postflow.operators.graph import components
from postflow.session import materialize

# Words that two topics, or a post and a topic, have in common at least.
SHARED = 2
# Added to hours so that their digits sort like numbers, whatever the year.
_LATER = 10 ** 9


def topic_events(topics: DataFrame, shared: int = SHARED) -> DataFrame:
    """(hour, topic, first_hour, event) of every topic of (hour, topic, words).

    Topics of consecutive hours with ``shared`` words in common continue each
    other, and those connected by such steps are one event.  It is named for its
    first hour and the smallest topic in it."""
    hour = F.floor(F.unix_micros("hour") / MICROS_PER_HOUR)
    # As text, names sort by hour and then by topic, so the smallest is the event's.
    named = topics.select(hour.alias("x"), F.concat(F.lpad((hour + _LATER).cast("string"), 12, "0"), "topic").alias("name"),
                          "hour", "topic", "words")
    held = explode_items(named, "words", "word", "x", "name")
    before = held.select((F.col("x") + 1).alias("x"), "word", F.col("name").alias("src"))
    links = held.withColumnRenamed("name", "dst").join(before, ["x", "word"]) \
        .groupBy("src", "dst").count().filter(F.col("count") >= shared)
    # One graph over all hours, where the component operator expects one for each.
    found = components(links.select(F.lit(0).alias("hour"), "src", "dst")).select(F.col("word").alias("name"), "component")
    first = F.coalesce("component", "name")
    return named.join(found, "name", "left").select(
        "hour", "topic", F.timestamp_micros((F.substring(first, 1, 12).cast("long") - _LATER) * MICROS_PER_HOUR).alias("first_hour"),
        F.substring(first, 13, 1 << 30).alias("event"))


def event_stories(topics: DataFrame, shared: int = SHARED) -> DataFrame:
    """(first_hour, event, last_hour, topics, words), one row per event."""
    events = materialize(topic_events(topics, shared), "events")
    spans = events.groupBy("first_hour", "event").agg(F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("topics"))
    words = explode_items(topics, "words", "word", "hour", "topic").join(events, ["hour", "topic"]) \
        .groupBy("first_hour", "event").agg(F.array_sort(F.collect_set("word")).alias("words"))
    return spans.join(words, ["first_hour", "event"])


def topic_posts(posts: DataFrame, topics: DataFrame, shared: int = SHARED) -> DataFrame:
    """(hour, topic, seq) of each post that holds ``shared`` different words of a
    topic of its hour."""
    used = explode_items(
        posts.filter(F.col("created_at").isNotNull())
        .select("seq", hour_of(F.col("created_at")).alias("hour"), F.array_distinct(split_words(F.col("text"))).alias("words")),
        "words", "word", "seq", "hour")
    return used.join(explode_items(topics, "words", "word", "hour", "topic"), ["hour", "word"]) \
        .groupBy("hour", "topic", "seq").count().filter(F.col("count") >= shared).select("hour", "topic", "seq")
