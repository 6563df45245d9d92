"""Mood lexicon and stop-word list.

The mood term file is positional: its line number gives the mood.  Its
normal form here is a ``(line_no, term, mood)`` table.  Empty terms are
dropped (they would match every post); terms are not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Mood classes of the term file, by 1-based line ranges (inclusive):
# joy, sadness, anger, fear, surprise, disgust, other.
MOOD_RANGES = [
    (1, 808, "快乐"),
    (809, 1173, "悲伤"),
    (1174, 1341, "愤怒"),
    (1342, 1516, "恐惧"),
    (1517, 1619, "惊奇"),
    (1620, 1974, "厌恶"),
    (1975, 2245, "其他"),
]


def _mood_of(line_no, ranges):
    expr = None
    for lo, hi, mood in ranges:
        cond = line_no.between(lo, hi)
        expr = F.when(cond, F.lit(mood)) if expr is None else expr.when(cond, F.lit(mood))
    return expr


def lexicon_import(lines: DataFrame, ranges=MOOD_RANGES) -> DataFrame:
    """(line_no, term, mood) for every non-empty term inside a mood range."""
    return (lines.filter(F.col("term") != "")
            .select(F.col("line_no").cast("int").alias("line_no"), "term",
                    _mood_of(F.col("line_no"), ranges).alias("mood"))
            .filter(F.col("mood").isNotNull()))


def read_term_file(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of a term file (one term per line, CRLF or LF).

    The file is small and read whole so its line numbers are exact."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n"))) \
        .select((F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("term"))
