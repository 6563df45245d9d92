"""Word jobs: tokens, hourly word statistics, keyword bursts and topics.

Each function takes the session and the folder holding the tables and
returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow import tables
from postflow.functions.arrays import explode_items
from postflow.functions.time import hour_of
from postflow.functions.tokens import words as split_words
from postflow.operators import graph, scores, topics, words
from postflow.session import materialize

THRESHOLD = 1.0


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, mid, hour, pos, word) for every word of every message."""
    return words.post_tokens(tables.statuses(spark, data_dir))


def word_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, hour, n): term frequency across both topics."""
    return words.word_counts(tables.statuses(spark, data_dir))


def ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, hour, n): dated messages per topic and hour."""
    return words.ingest_volume(tables.statuses(spark, data_dir))


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_sets(tables.statuses(spark, data_dir), tables.stop_words(spark, data_dir))


def word_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, hour, n): posts per hour using the word, stop words removed."""
    counts = words.word_post_counts(words.post_sets(tables.statuses(spark, data_dir)))
    return words.drop_stop_words(counts, tables.stop_words(spark, data_dir))


def word_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word-hour with its running moments and z-score."""
    return scores.word_zscores(word_post_counts(spark, data_dir))


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, hour, n, zscore) of word-hours with |z| > 1, dips included."""
    return scores.bursts(word_zscores(spark, data_dir), THRESHOLD) \
        .select("word", "hour", "n", "zscore")


def burst_revisions(spark: SparkSession, data_dir: str, delay: str = "1 day") -> DataFrame:
    """Bursts to add to those first reported, or to withdraw, now that posts later
    than ``delay`` after their hour have arrived."""
    posts = tables.statuses(spark, data_dir).filter(F.col("created_at").isNotNull())
    hour = hour_of(F.col("created_at"))
    in_time = F.col("arrived_at") < hour + F.expr("interval 1 hour") + F.expr(f"interval {delay}")
    used = explode_items(posts.select(hour.alias("hour"), in_time.alias("in_time"),
                                      F.array_distinct(split_words(F.col("text"))).alias("words")),
                         "words", "word", "hour", "in_time")
    counts = used.groupBy("word", "hour").agg(F.count_if("in_time").alias("early_n"), F.count(F.lit(1)).alias("n"))
    return scores.burst_revisions(words.drop_stop_words(counts, tables.stop_words(spark, data_dir)), THRESHOLD)


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, word, vertex_id): each hour's distinct words as vertices."""
    return graph.vocabulary(_sets(spark, data_dir))


def word_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, src, dst, weight): hourly co-occurrence edges."""
    return graph.word_edges(materialize(_sets(spark, data_dir), "word-sets"))


def encoded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word edges with the vertex ids of both ends."""
    sets = _sets(spark, data_dir)
    return graph.encode_edges(materialize(sets, "word-sets"), graph.vocabulary(sets))


def word_components(spark: SparkSession, data_dir: str, min_weight: int = 1) -> DataFrame:
    """(hour, word, component) over edges of weight >= min_weight."""
    sets = _sets(spark, data_dir)
    if min_weight <= 1:
        return graph.set_components(materialize(sets, "word-sets"))
    return graph.components(graph.heavy_edges(sets, min_weight))


def small_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of 2 to 4 words as candidate topics."""
    return graph.small_set_components(materialize(_sets(spark, data_dir), "word-sets"), 2, 4)


def event_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of topic extraction per hour."""
    return topics.set_topics(spark, materialize(_sets(spark, data_dir), "word-sets"))


def burst_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event topics holding at least one bursting word of their hour.

    Topics and bursts read the same word sets, tokenized once."""
    sets = materialize(_sets(spark, data_dir), "word-sets")
    found = topics.set_topics(spark, sets)
    flagged = scores.bursts(scores.word_zscores(words.word_post_counts(sets)), THRESHOLD)
    return topics.burst_topics(found, flagged)


INGEST_VOLUME_SQL = """
SELECT topic, date_trunc('hour', created_at) AS hour, count(*) AS n
FROM statuses WHERE created_at IS NOT NULL
GROUP BY ALL
"""

# Words of each dated post: lower-case, runs of letters and digits, each run
# split into Han and non-Han pieces, Han pieces cut into overlapping
# two-character words (a lone Han character stays).
_WORDS_SQL = r"""
WITH runs AS (
  SELECT seq, mid, topic, created_at, date_trunc('hour', created_at) AS hour,
         flatten([regexp_extract_all(r, '\p{Han}+|[^\p{Han}]+')
                  FOR r IN regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+')]) AS pieces
  FROM statuses
),
p AS (
  SELECT seq, mid, topic, created_at, hour,
         flatten([CASE WHEN NOT regexp_matches(x, '^\p{Han}') THEN [x]
                       WHEN length(x) < 2 THEN [x]
                       ELSE [substr(x, i, 2) FOR i IN range(1, length(x))] END
                  FOR x IN pieces]) AS words
  FROM runs
),
stop AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL),
sets AS (
  SELECT seq, hour, unnest(list_distinct(words)) AS word FROM p WHERE created_at IS NOT NULL
),
kept AS (SELECT * FROM sets WHERE word NOT IN (SELECT word FROM stop))
"""

POST_TOKENS_SQL = _WORDS_SQL + """
SELECT seq, mid, hour, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS pos,
       unnest(words) AS word
FROM p
"""

WORD_STATISTICS_SQL = _WORDS_SQL + """
SELECT word, hour, count(*) AS n
FROM (SELECT hour, unnest(words) AS word FROM p WHERE created_at IS NOT NULL)
GROUP BY ALL
"""

WORD_POST_COUNTS_SQL = _WORDS_SQL + """
SELECT word, hour, count(*) AS n FROM kept GROUP BY ALL
"""

_MOMENTS_SQL = _WORDS_SQL + """,
x AS (SELECT word, hour, count(*) AS n FROM kept GROUP BY ALL),
m AS (
  SELECT word, hour, n,
         CAST((epoch(hour) - epoch(min(hour) OVER w)) / 3600 + 1 AS BIGINT) AS periods,
         sum(n) OVER w AS total, sum(n * n) OVER w AS total_sq
  FROM x
  WINDOW w AS (PARTITION BY word ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
z AS (
  SELECT *, CAST(periods AS HUGEINT) * n - total AS num,
         CAST(periods AS HUGEINT) * total_sq - CAST(total AS HUGEINT) * total AS var
  FROM m
)
"""

WORD_ZSCORES_SQL = _MOMENTS_SQL + """
SELECT word, hour, n, periods, CAST(total AS BIGINT), CAST(total_sq AS BIGINT),
       CASE WHEN var <> 0 THEN CAST(num AS DOUBLE) / sqrt(CAST(var AS DOUBLE)) END AS zscore
FROM z
"""

KEYWORD_BURSTS_SQL = _MOMENTS_SQL + """
SELECT word, hour, n, CAST(num AS DOUBLE) / sqrt(CAST(var AS DOUBLE)) AS zscore
FROM z WHERE num * num > var
"""

WORD_EDGES_SQL = _WORDS_SQL + """
SELECT a.hour, a.word AS src, b.word AS dst, count(*) AS weight
FROM kept a JOIN kept b ON a.seq = b.seq AND a.word < b.word
GROUP BY ALL
"""

# Both views of every word-hour, scored as in KEYWORD_BURSTS_SQL.
BURST_REVISIONS_SQL = _WORDS_SQL + """,
late AS (SELECT seq FROM statuses
         WHERE arrived_at >= date_trunc('hour', created_at) + INTERVAL 1 HOUR + INTERVAL 1 DAY),
x AS (SELECT 'final' AS view, word, hour, count(*) AS n FROM kept GROUP BY ALL
      UNION ALL
      SELECT 'early', word, hour, count(*) FROM kept WHERE seq NOT IN (SELECT seq FROM late) GROUP BY ALL),
m AS (
  SELECT view, word, hour, n, CAST((epoch(hour) - epoch(min(hour) OVER w)) / 3600 + 1 AS HUGEINT) AS k,
         CAST(sum(n) OVER w AS HUGEINT) AS s, CAST(sum(n * n) OVER w AS HUGEINT) AS q
  FROM x
  WINDOW w AS (PARTITION BY view, word ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
z AS (
  SELECT view, word, hour, n, (k * n - s) * (k * n - s) > k * q - s * s AS flagged,
         CASE WHEN k * q - s * s <> 0 THEN CAST(k * n - s AS DOUBLE) / sqrt(CAST(k * q - s * s AS DOUBLE)) END AS zscore
  FROM m)
SELECT word, hour, CASE WHEN f.flagged THEN 'added' ELSE 'withdrawn' END AS change,
       coalesce(e.n, 0) AS early_n, coalesce(f.n, 0) AS n, e.zscore AS early_zscore, f.zscore
FROM (FROM z WHERE view = 'final') f FULL JOIN (FROM z WHERE view = 'early') e USING (word, hour)
WHERE coalesce(f.flagged, false) <> coalesce(e.flagged, false)
"""
