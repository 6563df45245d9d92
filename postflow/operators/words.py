"""Word statistics: tokens, term and document frequencies, ingest volume.

Counting explodes each post's word array and aggregates on (word, hour);
Spark combines partial counts map-side, so common words and busy hours do
not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.arrays import explode_items
from postflow.functions.time import hour_of
from postflow.functions.tokens import words as split_words

# Stop words that are compared with every word set as a list.
AT_HAND = 1_000


def post_tokens(posts: DataFrame, tokenizer=split_words) -> DataFrame:
    """(seq, mid, hour, pos, word): every word occurrence, in text order."""
    return posts.select("seq", "mid", hour_of(F.col("created_at")).alias("hour"),
                        F.posexplode(tokenizer(F.col("text"))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_counts(posts: DataFrame, tokenizer=split_words) -> DataFrame:
    """(word, hour, n): term frequency per hour over dated posts."""
    dated = posts.filter(F.col("created_at").isNotNull())
    return (dated.select(hour_of(F.col("created_at")).alias("hour"),
                         F.explode(tokenizer(F.col("text"))).alias("word"))
            .groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n")))


def ingest_volume(posts: DataFrame) -> DataFrame:
    """(topic, hour, n): dated posts per topic and creation hour, wordless
    posts included."""
    return (posts.filter(F.col("created_at").isNotNull())
            .groupBy("topic", hour_of(F.col("created_at")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def post_sets(posts: DataFrame, tokenizer=split_words) -> DataFrame:
    """(hour, words, n): each dated post's distinct words, sorted by code point.
    ``n`` is the number of posts that a row stands for, here always 1."""
    return posts.filter(F.col("created_at").isNotNull()).select(
        hour_of(F.col("created_at")).alias("hour"),
        F.array_sort(F.array_distinct(tokenizer(F.col("text")))).alias("words"),
        F.lit(1).cast("long").alias("n"))


def merged_sets(sets: DataFrame) -> DataFrame:
    """One row for all posts of an hour with the same words, as reposts of one
    text have."""
    return sets.groupBy("hour", "words").agg(F.sum("n").alias("n"))


def drop_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``rows`` whose ``word`` is no stop word.  Spark broadcasts the list if it
    is short enough."""
    return rows.join(stop_words.select("word"), "word", "left_anti")


def without_stop_words(sets: DataFrame, stop_words: DataFrame, at_hand: int = AT_HAND) -> DataFrame:
    """``sets`` less exact stop words.  A stop word removes only itself; a set
    left without words has no row.

    Up to ``at_hand`` stop words go along with the sets, which then stay where they
    are.  With more, sets are taken apart, joined with the list and put together again."""
    listed = stop_words.select("word").distinct()
    if listed.limit(at_hand + 1).count() <= at_hand:
        stop = F.broadcast(listed.agg(F.collect_set("word").alias("stop")))
        return sets.crossJoin(stop).select("hour", F.array_except("words", "stop").alias("words"), "n") \
            .filter(F.size("words") > 0)
    # The ids tell sets apart within this one pass and are not kept.
    numbered = sets.withColumn("set_id", F.monotonically_increasing_id())
    kept = drop_stop_words(explode_items(numbered, "words", "word", "set_id", "hour", "n"), stop_words)
    return (kept.groupBy("set_id", "hour", "n")
            .agg(F.array_sort(F.collect_list("word")).alias("words")).select("hour", "words", "n"))


def word_sets(posts: DataFrame, stop_words: DataFrame, tokenizer=split_words) -> DataFrame:
    """(hour, words, n): the word sets of an hour's dated posts without stop
    words, and how many posts have each."""
    return without_stop_words(merged_sets(post_sets(posts, tokenizer)), stop_words)


def word_post_counts(sets: DataFrame) -> DataFrame:
    """(word, hour, n): document frequency, posts of the hour using the word."""
    return (explode_items(sets, "words", "word", "hour", "n")
            .groupBy("word", "hour").agg(F.sum("n").alias("n")))
