"""Running moments and z-scores of hourly word counts.

For word w and hour h with count x: k is the number of hours from w's first
hour with a count through h inclusive, S and Q the sums of x and x² over
those hours (silent hours count as zero, so they need no rows).  The score
is the population z-score ``(k·x − S) / sqrt(k·Q − S²)``, null when the root
is zero.  A word-hour bursts when ``(k·x − S)² > threshold² · (k·Q − S²)``,
decided in exact decimals so float noise never flips the test.

The window is partitioned by word over already-aggregated (word, hour) rows,
so a partition holds at most one row per hour of the word's history.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.time import hour_index

_EXACT = "decimal(38,0)"


def running_moments(counts: DataFrame) -> DataFrame:
    """Add periods, total and total_sq to (word, hour, n) rows."""
    upto = Window.partitionBy("word").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    first = F.min("hour").over(upto)
    return counts.select(
        "word", "hour", "n",
        (hour_index(F.col("hour")) - hour_index(first) + 1).alias("periods"),
        F.sum("n").over(upto).alias("total"),
        F.sum(F.col("n") * F.col("n")).over(upto).alias("total_sq"))


def _num_var(periods="periods", n="n", total="total", total_sq="total_sq"):
    k, x, s, q = ((F.col(c) if isinstance(c, str) else c).cast(_EXACT) for c in (periods, n, total, total_sq))
    return k * x - s, k * q - s * s


def word_zscores(counts: DataFrame) -> DataFrame:
    """(word, hour, n, periods, total, total_sq, zscore)."""
    moments = running_moments(counts)
    num, var = _num_var()
    z = F.when(var != 0, num.cast("double") / F.sqrt(var.cast("double")))
    return moments.withColumn("zscore", z)


def bursts(scores: DataFrame, threshold: float = 1.0, min_count: int = 1) -> DataFrame:
    """Word-hours whose |z| exceeds ``threshold`` (strict, two-sided)."""
    num, var = _num_var()
    t2 = F.lit(Decimal(repr(float(threshold))) ** 2)
    return scores.filter((num * num > t2 * var) & (F.col("n") >= min_count))


def burst_revisions(counts: DataFrame, threshold: float = 1.0) -> DataFrame:
    """(word, hour, change, early_n, n, early_zscore, zscore) of word-hours that burst
    by only one of two counts.

    ``counts`` holds (word, hour, early_n, n): posts that had arrived when the hour
    was first reported, and all that have by now.  Both views are scored in one pass.
    ``change`` is ``added`` or ``withdrawn``."""
    upto = Window.partitionBy("word").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t2 = F.lit(Decimal(repr(float(threshold))) ** 2)

    def view(name: str, score: str, flag: str) -> list[Column]:
        n = F.col(name)
        first = F.min(F.when(n > 0, F.col("hour"))).over(upto)
        num, var = _num_var(hour_index(F.col("hour")) - hour_index(first) + 1, n, F.sum(n).over(upto), F.sum(n * n).over(upto))
        return [F.when((n > 0) & (var != 0), num.cast("double") / F.sqrt(var.cast("double"))).alias(score),
                F.coalesce((n > 0) & (num * num > t2 * var), F.lit(False)).alias(flag)]

    both = counts.select("word", "hour", "early_n", "n", *view("early_n", "early_zscore", "early"), *view("n", "zscore", "now"))
    return both.filter(F.col("early") != F.col("now")).select(
        "word", "hour", F.when(F.col("now"), "added").otherwise("withdrawn").alias("change"),
        "early_n", "n", "early_zscore", "zscore")
