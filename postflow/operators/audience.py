"""Audience profiles: who spreads each post, per hour.

Rows of the retweet topic with a creation time are credited to a target
post (the original for a repost, the post itself for an original) and
counted per hour by client, verification, gender, region and mood.  All five
dimensions come out of one scan and one aggregation: each row is exploded
into its (dimension, value) pairs before a single ``groupBy``, which
combines partial counts map-side, so a viral target only costs its share of
the partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.arrays import explode_items
from postflow.functions.dims import gender_of, region_of, target_mid, verified_of
from postflow.functions.time import hour_of
from postflow.sources.feed import RETWEET, dated, flat_posts, on_topic

DIMENSIONS = ("client", "verified", "gender", "region", "mood")


def spreaders(statuses: DataFrame) -> DataFrame:
    """Dated retweet-topic rows with their target post and hour."""
    posts = dated(on_topic(flat_posts(statuses), RETWEET))
    return posts.withColumn(
        "target_mid", target_mid(F.col("mid"), F.col("id"), F.col("original_mid"),
                                 F.col("is_repost"))) \
        .withColumn("hour", hour_of(F.col("created_at")))


def dimension_value(dimension: str) -> tuple[Column, Column]:
    """(value, condition) of one dimension; rows failing the condition are
    skipped for that dimension."""
    has_user = F.col("has_user")
    if dimension == "client":
        return F.col("client"), F.col("client").isNotNull()
    if dimension == "verified":
        return verified_of(F.col("verified")), has_user
    if dimension == "gender":
        return gender_of(F.col("gender")), has_user
    if dimension == "region":
        return region_of(F.col("location")), has_user
    raise ValueError(f"unknown dimension {dimension!r}")


def audience(rows: DataFrame, dimension: str) -> DataFrame:
    """(target_mid, hour, value, n) for one dimension of :func:`spreaders`.

    For ``mood`` the rows need a ``moods`` array column."""
    if dimension == "mood":
        exploded = explode_items(rows, "moods", "value", "target_mid", "hour")
    else:
        value, keep = dimension_value(dimension)
        exploded = rows.filter(keep).select("target_mid", "hour", value.alias("value"))
    return exploded.groupBy("target_mid", "hour", "value").agg(F.count(F.lit(1)).alias("n"))


def audience_profile(rows: DataFrame) -> DataFrame:
    """All five dimensions in one pass: (target_mid, hour, dimension, value, n).

    ``rows`` come from :func:`spreaders` with a ``moods`` array column."""
    return profile(rows, "target_mid", "hour")


def profile(rows: DataFrame, *keys: str) -> DataFrame:
    """(*keys, dimension, value, n) over flat posts with a ``moods`` array column."""
    pairs = []
    for dim in DIMENSIONS[:-1]:
        value, keep = dimension_value(dim)
        pairs.append(F.when(keep, F.struct(F.lit(dim).alias("dimension"),
                                           value.alias("value"))))
    moods = F.transform(F.col("moods"), lambda m: F.struct(F.lit("mood").alias("dimension"),
                                                           m.alias("value")))
    cells = F.concat(F.filter(F.array(*pairs), lambda p: p.isNotNull()), moods)
    return (rows.select(*keys, F.inline(cells))
            .groupBy(*keys, "dimension", "value")
            .agg(F.count(F.lit(1)).alias("n")))
