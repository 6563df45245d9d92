"""Event topics: small groups of co-occurring words, cut out round by round.

In round r (from 0) the remaining edges with weight >= min_weight + r *
weight_step are kept, their connected components found, and every component
of min_size..max_size words becomes a topic of round r; its words and their
edges leave the graph.

Raising the weight bar only splits components, and a topic is a whole
component of its round, so removing earlier topics never changes the other
components of a later round: it only drops the components lying inside an
earlier topic.  A word's topic is therefore the small component holding it
in the first round where it sits in one.  All rounds are found in one pass:
each edge is copied into every round whose bar it clears, the small
components of all (hour, round) graphs are found together, and each is kept
only in the first round its words are small in.  The work is one bounded
neighbourhood search, not ten dependent rounds of component labelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.graph import closed_groups, pairs_of, small_components
from postflow.operators.pairs import few_neighbours, near_words
from postflow.session import materialize


def extract_topics(spark: SparkSession, edges: DataFrame, rounds: int = 10,
                   min_weight: int = 1, weight_step: int = 1,
                   min_size: int = 2, max_size: int = 4,
                   first_links: DataFrame | None = None) -> DataFrame:
    """(hour, round, topic, size, words) from (hour, src, dst, weight).

    ``first_links`` may give (hour, src, dst) links with the same components
    as the round-0 edges (such as per-post stars when min_weight is 1);
    they stand in for round 0's edges, which are far more numerous.  With
    them, ``edges`` need only hold the edges of weight >= min_weight +
    weight_step, the bar of round 1."""
    bars = F.filter(F.sequence(F.lit(0), F.lit(rounds - 1)),
                    lambda r: F.col("weight") >= F.lit(min_weight) + r * F.lit(weight_step))
    # Weighted edges are pairs already, so only the first links may repeat.
    layered = edges.select("hour", F.col("src").alias("a"), F.col("dst").alias("b"), F.explode(bars).alias("round"))
    if first_links is not None:
        layered = layered.filter(F.col("round") > 0).unionByName(pairs_of(first_links, "hour").withColumn("round", F.lit(0)))
    return _first_found(small_components(layered, min_size, max_size, keys=("hour", "round")))


def _first_found(comps: DataFrame) -> DataFrame:
    """The small components of all rounds, each kept in the first round of its words only."""
    first = (comps.select("hour", "round", F.explode("words").alias("word"))
             .groupBy("hour", "word").agg(F.min("round").alias("first_round")))
    kept = comps.join(first.withColumnRenamed("word", "topic"), ["hour", "topic"]) \
        .filter(F.col("round") == F.col("first_round"))
    return kept.select("hour", F.col("round").cast("int").alias("round"), "topic", "size", "words")


def set_topics(spark: SparkSession, sets: DataFrame, rounds: int = 10, min_weight: int = 1, weight_step: int = 1,
               min_size: int = 2, max_size: int = 4) -> DataFrame:
    """The topics of :func:`extract_topics` from the word sets (hour, words, n) of posts.

    Topics are found where the sets are.  Only an hour with very many words is dealt
    over several tasks.  A word of a small component has few neighbours, so only the
    edges of such words leave these tasks and are searched together.  ``sets`` is read
    twice, so give a stored table."""
    found = materialize(near_words(sets, rounds, min_weight, weight_step, min_size, max_size), "near")
    whole = found.filter(F.col("words").isNotNull()).select(
        "hour", F.col("within").alias("round"), F.col("v").alias("topic"), F.size("words").cast("long").alias("size"), "words")
    edges = found.filter(F.col("words").isNull())
    if edges.isEmpty():
        return whole
    keys = ["hour", "round"]
    near = materialize(few_neighbours(edges, max_size - 1), "near")
    degree = near.groupBy(*keys, F.col("v").alias("u")).agg(F.count(F.lit(1)).alias("deg_u"))
    # A word that isn't listed has more neighbours.
    with_deg = near.join(degree, [*keys, "u"], "left").withColumn("deg_u", F.coalesce("deg_u", F.lit(max_size)))
    return whole.unionByName(_first_found(closed_groups(with_deg, min_size, max_size, keys)))


def burst_topics(topics: DataFrame, flagged: DataFrame) -> DataFrame:
    """Topics of hour h holding at least one word flagged in h, with those
    words (ascending)."""
    words = topics.select("hour", "topic", F.explode("words").alias("word"))
    hits = (words.join(flagged.select("word", "hour"), ["word", "hour"])
            .groupBy("hour", "topic").agg(F.sort_array(F.collect_list("word")).alias("burst_words")))
    return topics.join(hits, ["hour", "topic"]).select(
        "hour", "round", "topic", "size", "words", "burst_words")
