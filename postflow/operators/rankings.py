"""Rankings within groups, with the texts of the posts that make them.

Ranks are windows with a bound, which Spark applies before it shuffles: each task
sends no more than the bound for each group.  Texts are looked up last, for ranked
posts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.dims import nonempty
from postflow.operators.store import post_store
from postflow.session import materialize


def top(rows: DataFrame, group: list[str], by: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with most ``by``, equal ones by mid, with ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(by), "mid")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def with_texts(ranked: DataFrame, statuses: DataFrame) -> DataFrame:
    """``ranked`` with the text that the post store has for each mid; null if none.

    ``statuses`` needs the whole embedded originals."""
    ranked = materialize(ranked, "ranked")
    asked = ranked.select("mid").distinct()
    # Only rows that carry a ranked post, itself or embedded, go into the store.
    own = asked.select(F.col("mid").alias("_own"))
    copied = asked.select(F.col("mid").alias("_copied"))
    rows = (statuses.join(own, statuses["mid"] == own["_own"], "left")
            .join(copied, nonempty(statuses["retweeted_status.mid"]) == copied["_copied"], "left")
            .filter("_own is not null or _copied is not null").select(statuses.columns))
    return ranked.join(post_store(rows).select("mid", "text"), "mid", "left")


def daily_reposts(series: DataFrame) -> DataFrame:
    """(day, mid, reposts) from hourly (mid, hour, reposts), by UTC day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86400).cast("int"))
    return series.groupBy(day.alias("day"), "mid").agg(F.sum("reposts").alias("reposts"))


def reach(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """(original_mid, mid, reach, share) of each repost that other reposts of the
    same original came through; share is reach by all reposts of the original."""
    known = edges.filter(F.col("original_mid").isNotNull()).select("mid", "original_mid")
    # The original is its reposts' ancestor too, and mostly the commonest.
    through = (pairs.join(known, "mid").filter(F.col("ancestor_mid") != F.col("original_mid"))
               .groupBy("original_mid", F.col("ancestor_mid").alias("mid")).agg(F.count(F.lit(1)).alias("reach")))
    total = known.groupBy("original_mid").agg(F.count(F.lit(1)).alias("reposts"))
    return (through.join(known, ["mid", "original_mid"], "left_semi").join(total, "original_mid")
            .select("original_mid", "mid", "reach", (F.col("reach") / F.col("reposts")).alias("share")))


def missing_posts(statuses: DataFrame, pairs: DataFrame) -> DataFrame:
    """(mid, reposts, has_copy) of posts that reposts came from but that never
    arrived; has_copy tells whether some repost embeds a copy."""
    asked = pairs.groupBy(F.col("ancestor_mid").alias("mid")).agg(F.count(F.lit(1)).alias("reposts"))
    copies = statuses.select(nonempty(F.col("retweeted_status.mid")).alias("mid")).filter("mid is not null") \
        .distinct().withColumn("has_copy", F.lit(True))
    return (asked.join(statuses.select("mid"), "mid", "left_anti").join(copies, "mid", "left")
            .select("mid", "reposts", F.coalesce("has_copy", F.lit(False)).alias("has_copy")))
