"""Batch runs that write a job's tables.

The query functions of the other plan modules each return one DataFrame.
A production run also keeps the tables a job maintains beside its answer:
the post store and repost tree next to the repost series, the ingest volume
next to the word counts, the saved progress next to the segments.  Each
function here reads the tables of ``data_dir``, writes every output as a
Parquet table under ``out/<name>`` (replacing an earlier run's), and returns
the paths it wrote.  Tables that grow with time are partitioned by day, so
readers of recent hours prune old files.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import tables
from postflow.operators import cascades, segments, signals, store
from postflow.plans import audience, cascades as cascades_plans, words
from postflow.session import materialize, scratch_path, scratch_removed
from postflow.streaming.runner import latest_version, versions, write_version


def leaves_no_scratch(run):
    """Removes the intermediate tables of a run once its outputs are written."""
    @wraps(run)
    def wrapped(spark: SparkSession, *args, **kwargs):
        with scratch_removed(spark):
            return run(spark, *args, **kwargs)
    return wrapped


DAY = "day"
PROGRESS_SCHEMA = "mid string, segmented_until timestamp"


def _write(df: DataFrame, path: str, by_day: str | None = None,
           partition_by: tuple[str, ...] = ()) -> str:
    cols = list(partition_by)
    if by_day is not None:
        # The UTC day, whatever the session's time zone.
        days = F.floor(F.unix_seconds(F.col(by_day)) / 86400).cast("int")
        df = df.withColumn(DAY, F.date_from_unix_date(days))
        cols.append(DAY)
    writer = df.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


@leaves_no_scratch
def run_cascades(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Post store with backfilled originals, repost edges, ancestor pairs, hourly
    repost series, per-batch update signals and close signals.

    The ancestor pairs are written first and read back, so the series and
    the signals reuse them instead of walking the tree again."""
    feed = tables.statuses(spark, data_dir, embedded=None)
    progress = tables.seg_progress(spark, data_dir)
    paths = {
        "posts": _write(store.post_store(feed), f"{out}/posts"),
    }
    edges = cascades.repost_edges(feed)
    paths["edges"] = _write(edges, f"{out}/edges")
    edges = spark.read.parquet(paths["edges"])
    paths["ancestors"] = _write(cascades.ancestors(spark, edges), f"{out}/ancestors")
    pairs = spark.read.parquet(paths["ancestors"])
    paths["series"] = _write(cascades.repost_series(cascades.repost_nodes(feed), pairs),
                             f"{out}/series", by_day="hour")
    markers = signals.end_markers(feed, progress)
    updates = signals.series_updates(feed, pairs)
    paths["signals"] = _write(signals.batch_signals(updates, markers, edges),
                              f"{out}/signals", by_day="batch_hour")
    paths["closes"] = _write(signals.close_signals(markers, edges), f"{out}/closes",
                             by_day="hour")
    return paths


@leaves_no_scratch
def run_audience(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Audience counters of every post and hour, one folder per dimension."""
    profile = audience.audience_profile(spark, data_dir)
    return {"audience": _write(profile, f"{out}/audience", by_day="hour",
                               partition_by=("dimension",))}


@leaves_no_scratch
def run_word_statistics(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Hourly word counts and, as a second table, the ingest volume."""
    return {
        "words": _write(words.word_statistics(spark, data_dir), f"{out}/words", by_day="hour"),
        "volume": _write(words.ingest_volume(spark, data_dir), f"{out}/volume", by_day="hour"),
    }


@leaves_no_scratch
def run_keyword_bursts(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """The bursts table: (word, zscore, hour) of every flagged word-hour."""
    flagged = words.keyword_bursts(spark, data_dir).select("word", "zscore", "hour")
    return {"bursts": _write(flagged, f"{out}/bursts", by_day="hour")}


@leaves_no_scratch
def run_event_topics(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Each hour's topics."""
    return {"topics": _write(words.event_topics(spark, data_dir), f"{out}/topics",
                             by_day="hour")}


@leaves_no_scratch
def run_crawl_list(spark: SparkSession, data_dir: str, out: str) -> dict[str, str]:
    """Posts still to be fetched, as messages (key, value) with the mid as key."""
    wanted = cascades_plans.crawl_list(spark, data_dir)
    return {"messages": _write(wanted.select(F.col("mid").alias("key"), F.to_json(F.struct("*")).alias("value")),
                               f"{out}/crawl-list")}


@leaves_no_scratch
def run_segmentation(spark: SparkSession, data_dir: str, out: str,
                     upto_seq: int | None = None) -> dict[str, str]:
    """Deliver the segments of all signals since the last run, and save progress.

    Each run adds a folder to ``segments`` and ``progress``.  Segments are filed
    under the signal that the run before ended with, so a run repeated after a
    failure replaces its own, also if more signals have come in since.  Saved progress
    comes last and is filed under the run's own last signal.  The first run starts
    from the progress in ``data_dir``.  ``upto_seq`` ends a run before the last signal."""
    signals = tables.curve_signals(spark, data_dir)
    if upto_seq is not None:
        signals = signals.filter(F.col("seq") <= upto_seq)
    paths = {"segments": f"{out}/segments", "progress": f"{out}/progress"}
    last = signals.agg(F.max("seq")).first()[0]
    if last is None:
        return paths
    done = versions(spark, paths["progress"])
    if done and done[-1] > last:  # a later run has delivered these already
        return paths
    before = latest_version(spark, paths["progress"], last, PROGRESS_SCHEMA)
    earlier = [v for v in done if v < last]
    old = before if earlier else tables.seg_progress(spark, data_dir).select("mid", "segmented_until")
    new = signals.filter(F.col("seq") > max(earlier)) if earlier else signals
    # Written once: both the segments and the progress are read from it.
    done = materialize(segments.deliveries(tables.repost_curves(spark, data_dir), new, old), "segmentation")
    write_version(segments.explode_deliveries(done), paths["segments"], max(earlier, default=-1))
    advanced = done.select("mid", "segmented_until")
    write_version(old.join(advanced.select("mid"), "mid", "left_anti").unionByName(advanced),
                  paths["progress"], last)
    return paths


def segment_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of delivered segments, each with the seq of its signal, after a
    run over all signals of a folder."""
    paths = run_segmentation(spark, data_dir, scratch_path(spark, "deliveries"))
    return spark.read.parquet(paths["segments"]).drop("version")
