"""Segmentation jobs: signal bounds, series ranges, segments and progress.

Each function takes the session and the folder holding the tables and
returns the result DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import tables
from postflow.functions.time import from_hour_index
from postflow.operators import segments as seg
from postflow.operators import signals

# Default "now" for holding back the current hour.
AS_OF = dt.datetime(2024, 3, 20, 12, 30, tzinfo=dt.timezone.utc)


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, mid, closed, lo, hi) for every update signal."""
    return signals.series_bounds(tables.curve_signals(spark, data_dir),
                                 tables.seg_progress(spark, data_dir))


def series_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, mid, hour, reposts): each signal's stored points in [lo, hi].

    Points that no signal asks for are dropped first.  The rest is grouped into one
    array per mid before the join, so a hot series is one row on its side of the join
    however many signals reach it."""
    bounds = series_bounds(spark, data_dir)
    span = bounds.groupBy("mid").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    curves = tables.repost_curves(spark, data_dir)
    pts = seg.series_points(curves.join(span, "mid").filter(F.col("hour").between(F.col("lo"), F.col("hi"))))
    joined = bounds.join(pts, "mid")
    return joined.select("seq", "mid", F.explode(
        seg.in_range(F.col("pts"), F.col("lo"), F.col("hi"))).alias("p")) \
        .select("seq", "mid", from_hour_index(F.col("p.x")).alias("hour"),
                F.col("p.y").alias("reposts"))


def closed_hours(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Signals whose hour is finished as of ``as_of``."""
    return signals.closed_hours(tables.curve_signals(spark, data_dir), as_of)


def segments_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished segments of every stored series."""
    return seg.segments(tables.repost_curves(spark, data_dir)).drop("final")


def segments_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of every series flushed as if monitoring had ended."""
    return seg.segments(tables.repost_curves(spark, data_dir), closed=True)


def segments_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """A chain of segments covering every series within the error bound."""
    return segments_closed(spark, data_dir).drop("final")


def segment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mid, segmented_until) advanced for every signalled series, up to its
    largest signal hour and flushed if its latest signal closes it."""
    return seg.signalled_segments(tables.repost_curves(spark, data_dir),
                                  tables.curve_signals(spark, data_dir),
                                  tables.seg_progress(spark, data_dir)).select("mid", "segmented_until")


def series_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments that the update signals deliver one by one, each series resumed
    from its saved progress and flushed at every close."""
    return seg.explode_deliveries(seg.deliveries(tables.repost_curves(spark, data_dir),
                                                 tables.curve_signals(spark, data_dir),
                                                 tables.seg_progress(spark, data_dir))).drop("seq")


SERIES_BOUNDS_SQL = """
SELECT s.seq, s.mid, s.closed,
       coalesce(p.segmented_until, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS lo, s.hour AS hi
FROM curve_signals s LEFT JOIN seg_progress p ON p.mid = s.mid
"""

SERIES_RANGE_SQL = """
WITH b AS (""" + SERIES_BOUNDS_SQL + """),
c AS (SELECT DISTINCT mid, hour, reposts FROM repost_curves)
SELECT b.seq, b.mid, c.hour, c.reposts
FROM b JOIN c ON c.mid = b.mid AND c.hour BETWEEN b.lo AND b.hi
"""

CLOSED_HOURS_SQL = """
SELECT seq, mid, hour, closed FROM curve_signals
WHERE hour < TIMESTAMPTZ '2024-03-20 12:00:00+00'
"""

# Greedy segmentation stated directly: from anchor a the segment breaks at the
# first point j for which some point i between them lies more than 10 from
# the line a-j (tested exactly by cross-multiplication); the next anchor is
# j - 1.  Points are numbered k = 1.. in hour order per mid.
def _segment_chain_sql(points: str) -> str:
    """Segments of the series given by ``points``, SQL yielding (mid, x, y)
    with x in hours since 1970."""
    return """
WITH RECURSIVE
pts AS (""" + points + """),
p AS (SELECT mid, x, y, row_number() OVER (PARTITION BY mid ORDER BY x) AS k,
             count(*) OVER (PARTITION BY mid) AS n
      FROM pts),
brk AS (
  SELECT pa.mid, pa.k AS a, min(pj.k) AS j
  FROM p pa
  JOIN p pj ON pj.mid = pa.mid AND pj.k > pa.k + 1
  JOIN p pi ON pi.mid = pa.mid AND pi.k > pa.k AND pi.k < pj.k
  WHERE abs((pi.y - pa.y) * (pj.x - pa.x) - (pj.y - pa.y) * (pi.x - pa.x)) > 10 * (pj.x - pa.x)
  GROUP BY 1, 2
),
chain(mid, a) AS (
  SELECT mid, 1 FROM p WHERE k = 1
  UNION ALL
  SELECT c.mid, b.j - 1 FROM chain c JOIN brk b ON b.mid = c.mid AND b.a = c.a
),
segs AS (
  SELECT c.mid, c.a AS s, b.j - 1 AS e, false AS final
  FROM chain c JOIN brk b ON b.mid = c.mid AND b.a = c.a
  UNION ALL
  SELECT c.mid, c.a, p.n, true
  FROM chain c JOIN p ON p.mid = c.mid AND p.k = c.a
  WHERE NOT EXISTS (SELECT 1 FROM brk b WHERE b.mid = c.mid AND b.a = c.a)
)
SELECT s.mid, to_timestamp(ps.x * 3600) AS start_hour, ps.y AS start_count,
       to_timestamp(pe.x * 3600) AS end_hour, pe.y AS end_count, s.final
FROM segs s
JOIN p ps ON ps.mid = s.mid AND ps.k = s.s
JOIN p pe ON pe.mid = s.mid AND pe.k = s.e
"""

_ALL_POINTS_SQL = """
SELECT DISTINCT mid, CAST(epoch(hour) // 3600 AS BIGINT) AS x, reposts AS y FROM repost_curves
"""

SEGMENTS_OPEN_SQL = f"""
SELECT mid, start_hour, start_count, end_hour, end_count
FROM ({_segment_chain_sql(_ALL_POINTS_SQL)}) WHERE NOT final
"""

SEGMENTS_CLOSED_SQL = _segment_chain_sql(_ALL_POINTS_SQL)

# Per signalled mid: points from its progress mark to its latest signal
# hour; the last segment counts only when the latest signal closes it.
_SIGNALLED_SQL = """
SELECT s.mid, max(s.hour) AS hi, arg_max(s.closed, s.seq) AS closed,
       coalesce(any_value(p.segmented_until), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS lo
FROM curve_signals s LEFT JOIN seg_progress p ON p.mid = s.mid
GROUP BY s.mid
"""

SEGMENT_PROGRESS_SQL = f"""
WITH sig AS ({_SIGNALLED_SQL}),
seg AS ({_segment_chain_sql(f"""
  SELECT DISTINCT c.mid, CAST(epoch(c.hour) // 3600 AS BIGINT) AS x, c.reposts AS y
  FROM repost_curves c JOIN ({_SIGNALLED_SQL}) g ON g.mid = c.mid
  WHERE c.hour BETWEEN g.lo AND g.hi""")})
SELECT sig.mid,
       greatest(sig.lo, coalesce(max(seg.end_hour) FILTER (WHERE NOT seg.final OR sig.closed),
                                 sig.lo)) AS segmented_until
FROM sig LEFT JOIN seg ON seg.mid = sig.mid
GROUP BY sig.mid, sig.lo
"""
