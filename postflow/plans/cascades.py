"""Cascade jobs: the post store, repost trees, repost series and signals.

Each function takes the session and the folder holding the tables and
returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow import tables
from postflow.operators import cascades, rankings, signals, store
from postflow.session import materialize
from postflow.sources.feed import flat_posts as flatten


def flat_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per message with the fields the jobs read."""
    return flatten(tables.statuses(spark, data_dir))


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store: one record per mid, the last arrival winning."""
    return store.current_posts(tables.statuses(spark, data_dir))


def backfill_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originals known only from embedded copies."""
    return store.backfill_originals(tables.statuses(spark, data_dir, embedded=None))


def post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All known posts in one table, embedded copies standing in for originals
    that never arrived."""
    return store.post_store(tables.statuses(spark, data_dir, embedded=None))


def deduplicated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated arrivals of a post collapsed to the first."""
    return store.deduplicated_posts(tables.statuses(spark, data_dir))


def repost_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which post each repost came from, and its original."""
    return cascades.repost_edges(tables.statuses(spark, data_dir))


def _nodes(spark: SparkSession, statuses: DataFrame) -> DataFrame:
    # Repost nodes feed the ancestor walk and the counts beside it; they are
    # aggregated from the feed once and written, not once per use.
    return materialize(cascades.repost_nodes(statuses), "repost-nodes")


def _pairs(spark: SparkSession, statuses: DataFrame) -> DataFrame:
    return cascades.ancestors(spark, cascades.repost_edges(statuses))


def repost_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ancestor of every repost, with its distance."""
    return _pairs(spark, tables.statuses(spark, data_dir))


def cascade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mid, hour, reposts): direct and indirect reposts per post and hour."""
    nodes = _nodes(spark, tables.statuses(spark, data_dir))
    pairs = cascades.ancestors(spark, cascades.edges_of(nodes))
    return cascades.repost_series(nodes, pairs)


def cascade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original: total and direct reposts, depth and hour span."""
    edges = cascades.edges_of(_nodes(spark, tables.statuses(spark, data_dir)))
    return cascades.cascade_summary(edges, cascades.ancestors(spark, edges))


def hot_posts(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """(day, rank, mid, reposts, text): each day's ``k`` most reposted posts."""
    ranked = rankings.top(rankings.daily_reposts(cascade_counts(spark, data_dir)), ["day"], "reposts", k)
    return rankings.with_texts(ranked, tables.statuses(spark, data_dir, embedded=None)) \
        .select("day", "rank", "mid", "reposts", "text")


def key_spreaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(original_mid, rank, mid, reach, share, text): the ``k`` reposts of each post
    through which most others came."""
    edges = cascades.edges_of(_nodes(spark, tables.statuses(spark, data_dir)))
    reach = rankings.reach(edges, cascades.ancestors(spark, edges))
    return rankings.with_texts(rankings.top(reach, ["original_mid"], "reach", k),
                               tables.statuses(spark, data_dir, embedded=None)) \
        .select("original_mid", "rank", "mid", "reach", "share", "text")


def crawl_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mid, reposts, has_copy): posts still to be fetched."""
    statuses = tables.statuses(spark, data_dir)
    return rankings.missing_posts(statuses, _pairs(spark, statuses))


def series_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update signal per touched series per arrival hour."""
    statuses = tables.statuses(spark, data_dir)
    return signals.series_updates(statuses, _pairs(spark, statuses))


def end_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Originals arriving again while their series has progress."""
    return signals.end_markers(tables.statuses(spark, data_dir),
                               tables.seg_progress(spark, data_dir))


def close_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes for each marked post and all its reposts."""
    statuses = tables.statuses(spark, data_dir)
    markers = signals.end_markers(statuses, tables.seg_progress(spark, data_dir))
    return signals.close_signals(markers, cascades.repost_edges(statuses))


def batch_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates and closes merged per series and batch, a close winning."""
    statuses = tables.statuses(spark, data_dir)
    edges = cascades.edges_of(_nodes(spark, statuses))
    updates = signals.series_updates(statuses, cascades.ancestors(spark, edges))
    markers = signals.end_markers(statuses, tables.seg_progress(spark, data_dir))
    return signals.batch_signals(updates, markers, edges)


_REPOSTS_SQL = """
WITH r AS (
  SELECT mid, arg_min(struct_pack(seq := seq, created_at := created_at,
                                  parent := nullif(parent_mid, ''),
                                  original := nullif(retweeted_status.mid, '')), seq) AS n
  FROM statuses
  WHERE topic = 'retweet' AND retweeted_status IS NOT NULL AND mid IS NOT NULL
  GROUP BY mid
)
"""

REPOST_EDGES_SQL = _REPOSTS_SQL + """
SELECT mid, coalesce(n.parent, n.original) AS parent_mid, n.original AS original_mid,
       n.created_at AS created_at
FROM r WHERE coalesce(n.parent, n.original) IS NOT NULL
"""

CURRENT_POSTS_SQL = """
SELECT mid, r.seq, r.id, r.created_at, r.text, r.client, r.is_repost, r.original_mid, r.parent_mid
FROM (
  SELECT mid, arg_max(struct_pack(seq := seq, id := id, created_at := created_at, text := text,
                                  client := source.name,
                                  is_repost := retweeted_status IS NOT NULL,
                                  original_mid := retweeted_status.mid,
                                  parent_mid := parent_mid), seq) AS r
  FROM statuses WHERE mid IS NOT NULL GROUP BY mid)
"""

BACKFILL_ORIGINALS_SQL = """
SELECT mid, r.id, r.created_at, r.text, r.client, r.from_seq
FROM (
  SELECT retweeted_status.mid AS mid,
         arg_min(struct_pack(id := retweeted_status.id, created_at := retweeted_status.created_at,
                             text := retweeted_status.text,
                             client := retweeted_status.source.name, from_seq := seq), seq) AS r
  FROM statuses
  WHERE retweeted_status IS NOT NULL AND retweeted_status.mid IS NOT NULL
    AND retweeted_status.mid <> ''
  GROUP BY 1)
WHERE mid NOT IN (SELECT mid FROM statuses WHERE mid IS NOT NULL)
"""

DEDUPLICATED_POSTS_SQL = """
SELECT mid, min(seq) AS seq, max(seq) AS last_seq, count(*) AS arrivals
FROM statuses WHERE mid IS NOT NULL GROUP BY mid
"""

FLAT_POSTS_SQL = """
SELECT seq, topic, id, mid, created_at, text, source.name AS client,
       "user" IS NOT NULL AS has_user, "user".verified AS verified, "user".gender AS gender,
       "user".location AS location, retweeted_status IS NOT NULL AS is_repost,
       retweeted_status.mid AS original_mid, parent_mid
FROM statuses
"""

END_MARKERS_SQL = """
SELECT seq, mid, date_trunc('hour', arrived_at) AS hour
FROM statuses
WHERE retweeted_status IS NULL AND mid IS NOT NULL
  AND mid IN (SELECT mid FROM seg_progress)
"""

_ANCESTORS_SQL = _REPOSTS_SQL + """,
e AS (SELECT mid, coalesce(n.parent, n.original) AS parent, n.original AS original,
             n.created_at AS created_at
      FROM r WHERE coalesce(n.parent, n.original) IS NOT NULL),
walk(mid, cur, depth, seen) AS (
  SELECT mid, parent, 1, [mid, parent] FROM e WHERE parent <> mid
  UNION ALL
  SELECT w.mid, e.parent, w.depth + 1, list_append(w.seen, e.parent)
  FROM walk w JOIN e ON e.mid = w.cur
  WHERE NOT list_contains(w.seen, e.parent)
),
anc AS (
  SELECT coalesce(w.mid, o.mid) AS mid, coalesce(w.cur, o.original) AS ancestor_mid,
         w.depth AS depth
  FROM (SELECT mid, cur, depth FROM walk) w
  FULL OUTER JOIN (SELECT mid, original FROM e
                   WHERE original IS NOT NULL AND original <> mid) o
    ON w.mid = o.mid AND w.cur = o.original
)
"""

REPOST_ANCESTORS_SQL = "WITH RECURSIVE " + _ANCESTORS_SQL.lstrip().removeprefix("WITH ") + """
SELECT mid, ancestor_mid, depth FROM anc
"""

CASCADE_COUNTS_SQL = "WITH RECURSIVE " + _ANCESTORS_SQL.lstrip().removeprefix("WITH ") + """
SELECT anc.ancestor_mid AS mid, date_trunc('hour', e.created_at) AS hour, count(*) AS reposts
FROM anc JOIN e ON anc.mid = e.mid
WHERE e.created_at IS NOT NULL
GROUP BY 1, 2
"""

CASCADE_SUMMARY_SQL = "WITH RECURSIVE " + _ANCESTORS_SQL.lstrip().removeprefix("WITH ") + """
SELECT e.original AS original_mid, count(*) AS reposts,
       count(*) FILTER (WHERE e.parent = e.original) AS direct,
       max(a.depth) AS max_depth,
       min(date_trunc('hour', e.created_at)) AS first_hour,
       max(date_trunc('hour', e.created_at)) AS last_hour
FROM e LEFT JOIN anc a ON a.mid = e.mid AND a.ancestor_mid = e.original
WHERE e.original IS NOT NULL
GROUP BY 1
"""

SERIES_UPDATES_SQL = "WITH RECURSIVE " + _ANCESTORS_SQL.lstrip().removeprefix("WITH ") + """
SELECT date_trunc('hour', s.arrived_at) AS batch_hour, anc.ancestor_mid AS mid,
       arg_max(date_trunc('hour', s.created_at), s.seq) AS hour, max(s.seq) AS seq
FROM statuses s JOIN anc ON anc.mid = s.mid
WHERE s.topic = 'retweet' AND s.retweeted_status IS NOT NULL AND s.mid IS NOT NULL
  AND s.created_at IS NOT NULL
GROUP BY 1, 2
"""

_CLOSES_SQL = _REPOSTS_SQL + """,
e AS (SELECT mid, n.original AS original FROM r
      WHERE coalesce(n.parent, n.original) IS NOT NULL),
m AS (SELECT seq, mid, date_trunc('hour', arrived_at) AS hour FROM statuses
      WHERE retweeted_status IS NULL AND mid IS NOT NULL
        AND mid IN (SELECT mid FROM seg_progress)),
c AS (SELECT mid, hour, seq FROM m
      UNION ALL
      SELECT e.mid, m.hour, m.seq FROM m JOIN e ON e.original = m.mid)
"""

CLOSE_SIGNALS_SQL = _CLOSES_SQL + """
SELECT DISTINCT mid, hour, true AS closed FROM c
"""

BATCH_SIGNALS_SQL = "WITH RECURSIVE " + _ANCESTORS_SQL.lstrip().removeprefix("WITH ") + """,
m AS (SELECT seq, mid, date_trunc('hour', arrived_at) AS hour FROM statuses
      WHERE retweeted_status IS NULL AND mid IS NOT NULL
        AND mid IN (SELECT mid FROM seg_progress)),
u AS (SELECT date_trunc('hour', s.arrived_at) AS batch_hour, anc.ancestor_mid AS mid,
             arg_max(date_trunc('hour', s.created_at), s.seq) AS hour, max(s.seq) AS seq
      FROM statuses s JOIN anc ON anc.mid = s.mid
      WHERE s.topic = 'retweet' AND s.retweeted_status IS NOT NULL AND s.mid IS NOT NULL
        AND s.created_at IS NOT NULL
      GROUP BY 1, 2),
cand AS (SELECT batch_hour, mid, hour, false AS closed, seq FROM u
         UNION ALL
         SELECT hour, mid, hour, true, seq FROM m
         UNION ALL
         SELECT m.hour, e.mid, m.hour, true, m.seq FROM m JOIN e ON e.original = m.mid)
SELECT batch_hour, mid, hour, closed FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_hour, mid ORDER BY closed DESC, seq DESC) AS rn
  FROM cand)
WHERE rn = 1
"""

# The text of every post in the store: its last arrival, else the first embedded copy.
_TEXTS_SQL = f"""
  SELECT mid, text FROM ({CURRENT_POSTS_SQL}) UNION ALL SELECT mid, text FROM ({BACKFILL_ORIGINALS_SQL})
"""

HOT_POSTS_SQL = f"""
WITH d AS (SELECT CAST(hour AT TIME ZONE 'UTC' AS DATE) AS day, mid, CAST(sum(reposts) AS BIGINT) AS reposts
           FROM ({CASCADE_COUNTS_SQL}) GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY reposts DESC, mid) AS rank FROM d)
SELECT day, rank, mid, reposts, text FROM k LEFT JOIN ({_TEXTS_SQL}) USING (mid) WHERE rank <= 50
"""

KEY_SPREADERS_SQL = "WITH RECURSIVE " + _ANCESTORS_SQL.lstrip().removeprefix("WITH ") + f""",
t AS (SELECT o.original, a.ancestor_mid AS mid, count(*) AS reach
      FROM anc a JOIN e o ON o.mid = a.mid JOIN e s ON s.mid = a.ancestor_mid AND s.original = o.original
      WHERE a.ancestor_mid <> o.original GROUP BY ALL),
n AS (SELECT original, count(*) AS reposts FROM e GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY original ORDER BY reach DESC, mid) AS rank FROM t)
SELECT original AS original_mid, rank, mid, reach, reach / reposts AS share, text
FROM k JOIN n USING (original) LEFT JOIN ({_TEXTS_SQL}) USING (mid) WHERE rank <= 10
"""

CRAWL_LIST_SQL = f"""
SELECT ancestor_mid AS mid, count(DISTINCT mid) AS reposts,
       ancestor_mid IN (SELECT mid FROM ({BACKFILL_ORIGINALS_SQL})) AS has_copy
FROM ({REPOST_ANCESTORS_SQL})
WHERE ancestor_mid NOT IN (SELECT mid FROM statuses WHERE mid IS NOT NULL)
GROUP BY 1
"""
