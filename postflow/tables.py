"""Loading the stored tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder
given by the caller.  Reads are lazy, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATUSES = "statuses"
STATUS_LINES = "status_lines"
REPOST_CURVES = "repost_curves"
CURVE_SIGNALS = "curve_signals"
SEG_PROGRESS = "seg_progress"
MOOD_LEXICON = "mood_lexicon"
STOP_WORDS = "stop_words"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than the
    cluster's default parallelism.

    Text decoding and tokenizing are CPU-bound per row, and a small table
    stored as one unsplittable row group would otherwise run them in one
    task.  A large table scans into many splits, so nothing is added."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan
        return df
    return df.repartition(cores) if splits < cores else df


def with_embedded(schema: T.StructType, embedded: tuple[str, ...] | None) -> T.StructType:
    """The feed schema keeping only the ``embedded`` fields of the embedded
    original (all of them when None)."""
    if embedded is None:
        return schema
    fields = []
    for f in schema.fields:
        if f.name == "retweeted_status" and isinstance(f.dataType, T.StructType):
            kept = [x for x in f.dataType.fields if x.name in embedded]
            f = T.StructField(f.name, T.StructType(kept), f.nullable)
        fields.append(f)
    return T.StructType(fields)


def statuses(spark: SparkSession, data_dir: str,
             embedded: tuple[str, ...] | None = ("mid",)) -> DataFrame:
    """The decoded feed.

    Every repost carries a full copy of its original, text included, yet
    most jobs need only the original's mid and whether there is one.
    Testing the embedded struct for null makes Spark read all of its
    fields, so the table is read with a schema holding only the
    ``embedded`` fields (None keeps all).  Parquet records a missing struct
    apart from its fields, so null tests stay exact."""
    path = table_path(data_dir, STATUSES)
    schema = with_embedded(spark.read.parquet(path).schema, embedded)
    return spread(spark.read.schema(schema).parquet(path))


def status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load(spark, data_dir, STATUS_LINES))


def repost_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly repost counts.  Rows equal in (mid, hour) are copies of one
    point; the series operators collapse them while grouping by mid."""
    return load(spark, data_dir, REPOST_CURVES)


def curve_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CURVE_SIGNALS)


def seg_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SEG_PROGRESS)


def mood_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, MOOD_LEXICON)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, STOP_WORDS)
