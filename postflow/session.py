"""Session settings and the shared folder used to cut lineage.

Iterative jobs (ancestor walks, connected components, topic rounds) write
intermediate results under the cluster's checkpoint folder, which is read
from the session (``spark.checkpoint.dir``).  Only a session on one machine may
leave it unset.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC hours, adaptive re-planning (coalescing
# small shuffles, splitting skewed join partitions) and Arrow transfer for
# the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "postflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    Taken from ``spark.checkpoint.dir``.  A session on one machine may do
    without and gets a temporary folder; on a cluster the setting is needed, as
    executors don't share local folders."""
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="postflow-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    return root.rstrip("/")


# Scratch folders made within the innermost ``scratch_removed`` block.  Each
# thread has a list of its own, so jobs that run side by side keep theirs.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    path = f"{checkpoint_root(spark)}/postflow-{label}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


def _remove(spark: SparkSession, scratch: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_removed(spark: SparkSession) -> Iterator[None]:
    """Removes, at its end, the scratch folders made within it by this thread.
    For jobs that write their results before they end."""
    made: list[str] = []
    before = _made.set(made)
    try:
        yield
    finally:
        _made.reset(before)
        for path in made:
            _remove(spark, path)


def scratch_table(spark: SparkSession, build: Callable[[], DataFrame],
                  label: str = "stage") -> tuple[DataFrame, Callable[[], None]]:
    """The rows of ``build()``, written like those of :func:`materialize`, and a
    function that removes them once nothing reads them any more.

    Scratch folders that ``build`` made on the way are removed at once.  For loops
    whose rounds replace each other."""
    path = scratch_path(spark, label)
    with scratch_removed(spark):
        df = build()
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), lambda: _remove(spark, path)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a table in the shared
    checkpoint folder and reading it back.

    Unlike ``checkpoint()`` on an unpersisted plan, which runs the plan once
    to count and again to save, the plan runs once.  The files live on
    shared storage, so a lost executor costs no recomputation of earlier
    rounds."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
