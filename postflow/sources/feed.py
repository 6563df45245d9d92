"""The decoded post feed and its flat form.

The feed holds one row per message in arrival order (``seq``), with the
author, client and embedded original as nested structs.  Jobs read the flat
columns below; Parquet prunes the nested fields nobody asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETWEET = "retweet"
TWEET = "tweet"


def flat_columns() -> list[Column]:
    rs = F.col("retweeted_status")
    user = F.col("user")
    return [
        F.col("seq"), F.col("topic"), F.col("id"), F.col("mid"), F.col("created_at"),
        F.col("text"),
        F.col("source.name").alias("client"),
        user.isNotNull().alias("has_user"),
        user["verified"].alias("verified"),
        user["gender"].alias("gender"),
        user["location"].alias("location"),
        rs.isNotNull().alias("is_repost"),
        rs["mid"].alias("original_mid"),
        F.col("parent_mid"),
    ]


def flat_posts(statuses: DataFrame) -> DataFrame:
    """One flat row per message, repeated messages included."""
    return statuses.select(*flat_columns())


def dated(posts: DataFrame) -> DataFrame:
    """Drop posts with no creation time."""
    return posts.filter(F.col("created_at").isNotNull())


def on_topic(posts: DataFrame, topic: str) -> DataFrame:
    return posts.filter(F.col("topic") == topic)
