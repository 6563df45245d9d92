"""Archive jobs: decode the JSON-lines archive, report and set aside bad lines.

Each function takes the session and the folder holding the tables and
returns the result DataFrame.  The archive's lines are stored as the
``status_lines`` table (path, line_no, line); :func:`postflow.sources.archive.read_archive`
produces the same table from a folder of raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import tables
from postflow.operators import cascades, segments
from postflow.session import materialize, scratch_removed
from postflow.sources import archive
from postflow.sources.feed import RETWEET


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts, each published on the retweet topic."""
    return archive.archive_posts(tables.status_lines(spark, data_dir))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts with their embedded original's id, time and text."""
    return archive.parse_posts(tables.status_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail to decode, exactly as stored."""
    return archive.rejected_lines(tables.status_lines(spark, data_dir))


def _archived_series(spark: SparkSession, posts: DataFrame) -> DataFrame:
    """Hourly repost series of archived posts.  Their place in the archive stands
    for the order of arrival, so nothing has to be numbered or sorted."""
    feed = posts.select(
        F.struct("path", "line_no").alias("seq"), "topic", "mid", "created_at", "parent_mid",
        F.when(F.col("is_repost"), F.struct(F.col("original_mid").alias("mid"))).alias("retweeted_status"))
    nodes = materialize(cascades.repost_nodes(feed), "repost-nodes")
    return cascades.repost_series(nodes, cascades.ancestors(spark, cascades.edges_of(nodes)))


def archive_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repost curves of an archive's posts as straight segments, all monitoring ended."""
    return segments.segments(_archived_series(spark, archive_replay(spark, data_dir)), closed=True)


def run_archive_segments(spark: SparkSession, archive_dir: str, out: str) -> dict[str, str]:
    """From raw archive files to segments, with the rejected lines and the hourly
    repost series in tables of their own.  Returns the paths written."""
    paths = {name: f"{out}/{name}" for name in ("posts", "rejects", "series", "segments")}
    with scratch_removed(spark):
        decoded = materialize(archive.decode(archive.read_archive(spark, archive_dir)), "decoded")
        decoded.filter("not accepted").select("path", "line_no", "line").write.mode("overwrite").parquet(paths["rejects"])
        decoded.filter("accepted").select("path", "line_no", *archive.flat_fields(F.col("post")), F.lit(RETWEET).alias("topic")) \
            .write.mode("overwrite").parquet(paths["posts"])
        _archived_series(spark, spark.read.parquet(paths["posts"])).write.mode("overwrite").parquet(paths["series"])
        segments.segments(spark.read.parquet(paths["series"]), closed=True).write.mode("overwrite").parquet(paths["segments"])
    return paths


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of loaded and rejected line counts."""
    return archive.load_report(tables.status_lines(spark, data_dir))
