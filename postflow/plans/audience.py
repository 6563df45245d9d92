"""Audience jobs: per-post, per-hour spreader counts by dimension.

Each function takes the session and the folder holding the tables and
returns the result DataFrame.  The SQL constants state the same results for
DuckDB over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow import tables
from postflow.functions.time import hour_of
from postflow.operators import audience as aud
from postflow.operators.moods import mood_tagger, post_moods as tag_post_moods
from postflow.sources.feed import dated, flat_posts
from postflow.sources.lexicon import lexicon_import as import_lexicon


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return import_lexicon(tables.mood_lexicon(spark, data_dir))


def lexicon_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mood term file as (line_no, term, mood)."""
    return _lexicon(spark, data_dir)


def audience_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience(aud.spreaders(tables.statuses(spark, data_dir)), "client")


def audience_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience(aud.spreaders(tables.statuses(spark, data_dir)), "verified")


def audience_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience(aud.spreaders(tables.statuses(spark, data_dir)), "gender")


def audience_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience(aud.spreaders(tables.statuses(spark, data_dir)), "region")


def _with_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    return mood_tagger(_lexicon(spark, data_dir))(aud.spreaders(tables.statuses(spark, data_dir)))


def audience_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience(_with_moods(spark, data_dir), "mood")


def audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five dimensions in one scan and one aggregation."""
    return aud.audience_profile(_with_moods(spark, data_dir))


def post_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, mid, mood) for every message and every mood it carries."""
    posts = tables.statuses(spark, data_dir).select("seq", "mid", "text")
    return tag_post_moods(posts, _lexicon(spark, data_dir))


def hourly_moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, mood, n, posts): dated messages per hour carrying each mood,
    next to the hour's total."""
    posts = dated(flat_posts(tables.statuses(spark, data_dir))) \
        .select(hour_of(F.col("created_at")).alias("hour"), "text")
    tagged = mood_tagger(_lexicon(spark, data_dir))(posts)
    # One aggregation gives both the per-mood counts and the hour's total:
    # every post contributes a total cell (mood null) plus one cell per mood.
    cells = F.concat(F.array(F.lit(None).cast("string")), F.col("moods"))
    counts = (tagged.select("hour", F.explode(cells).alias("mood"))
              .groupBy("hour", "mood").agg(F.count(F.lit(1)).alias("n")))
    # The total rides along by a window over the hour (at most eight rows
    # each), so the tagged posts are scanned once rather than once per side
    # of a join.
    total = F.max(F.when(F.col("mood").isNull(), F.col("n"))).over(Window.partitionBy("hour"))
    return (counts.withColumn("posts", total).filter(F.col("mood").isNotNull())
            .select("hour", "mood", "n", "posts"))


_SPREADERS_SQL = """
WITH s AS (
  SELECT *,
         CASE WHEN retweeted_status IS NULL THEN mid
              WHEN retweeted_status.mid IS NULL OR retweeted_status.mid = ''
                THEN CAST(id AS VARCHAR)
              ELSE retweeted_status.mid END AS target_mid,
         date_trunc('hour', created_at) AS hour
  FROM statuses
  WHERE topic = 'retweet' AND created_at IS NOT NULL
)
"""

AUDIENCE_CLIENT_SQL = _SPREADERS_SQL + """
SELECT target_mid, hour, source.name AS value, count(*) AS n
FROM s WHERE source IS NOT NULL AND source.name IS NOT NULL
GROUP BY ALL
"""

AUDIENCE_VERIFIED_SQL = _SPREADERS_SQL + """
SELECT target_mid, hour,
       CASE WHEN coalesce("user".verified, false) THEN 'true' ELSE 'false' END AS value,
       count(*) AS n
FROM s WHERE "user" IS NOT NULL
GROUP BY ALL
"""

AUDIENCE_GENDER_SQL = _SPREADERS_SQL + """
SELECT target_mid, hour,
       CASE WHEN "user".gender IS NULL OR "user".gender = '' THEN 'u'
            ELSE "user".gender END AS value,
       count(*) AS n
FROM s WHERE "user" IS NOT NULL
GROUP BY ALL
"""

AUDIENCE_REGION_SQL = _SPREADERS_SQL + """
SELECT target_mid, hour,
       CASE WHEN "user".location IS NULL
              OR regexp_full_match("user".location, '[\\x{00}-\\x{20}]*') THEN 'u'
            ELSE regexp_replace(split_part("user".location, ' ', 1),
                                '^[\\x{00}-\\x{20}]+|[\\x{00}-\\x{20}]+$', '', 'g')
       END AS value,
       count(*) AS n
FROM s WHERE "user" IS NOT NULL
GROUP BY ALL
"""

LEXICON_IMPORT_SQL = """
SELECT line_no, term,
       CASE WHEN line_no BETWEEN 1 AND 808 THEN '快乐'
            WHEN line_no BETWEEN 809 AND 1173 THEN '悲伤'
            WHEN line_no BETWEEN 1174 AND 1341 THEN '愤怒'
            WHEN line_no BETWEEN 1342 AND 1516 THEN '恐惧'
            WHEN line_no BETWEEN 1517 AND 1619 THEN '惊奇'
            WHEN line_no BETWEEN 1620 AND 1974 THEN '厌恶'
            WHEN line_no BETWEEN 1975 AND 2245 THEN '其他' END AS mood
FROM mood_lexicon
WHERE term <> '' AND line_no BETWEEN 1 AND 2245
"""

_LEXICON_CTE = "lex AS (" + LEXICON_IMPORT_SQL + ")"

POST_MOODS_SQL = "WITH " + _LEXICON_CTE + """
SELECT DISTINCT s.seq, s.mid, lex.mood
FROM statuses s JOIN lex ON contains(s.text, lex.term)
"""

AUDIENCE_MOOD_SQL = _SPREADERS_SQL + ", " + _LEXICON_CTE + """,
m AS (SELECT DISTINCT s.seq, s.target_mid, s.hour, lex.mood
      FROM s JOIN lex ON contains(s.text, lex.term))
SELECT target_mid, hour, mood AS value, count(*) AS n FROM m GROUP BY ALL
"""

HOURLY_MOODS_SQL = "WITH " + _LEXICON_CTE + """,
d AS (SELECT seq, text, date_trunc('hour', created_at) AS hour
      FROM statuses WHERE created_at IS NOT NULL),
m AS (SELECT DISTINCT d.seq, d.hour, lex.mood FROM d JOIN lex ON contains(d.text, lex.term)),
t AS (SELECT hour, count(*) AS posts FROM d GROUP BY hour)
SELECT m.hour, m.mood, count(*) AS n, any_value(t.posts) AS posts
FROM m JOIN t USING (hour) GROUP BY m.hour, m.mood
"""

AUDIENCE_PROFILE_SQL = _SPREADERS_SQL + ", " + _LEXICON_CTE + """,
cells AS (
  SELECT target_mid, hour, 'client' AS dimension, source.name AS value
  FROM s WHERE source.name IS NOT NULL
  UNION ALL
  SELECT target_mid, hour, 'verified',
         CASE WHEN coalesce("user".verified, false) THEN 'true' ELSE 'false' END
  FROM s WHERE "user" IS NOT NULL
  UNION ALL
  SELECT target_mid, hour, 'gender',
         CASE WHEN "user".gender IS NULL OR "user".gender = '' THEN 'u' ELSE "user".gender END
  FROM s WHERE "user" IS NOT NULL
  UNION ALL
  SELECT target_mid, hour, 'region',
         CASE WHEN "user".location IS NULL
                OR regexp_full_match("user".location, '[\\x{00}-\\x{20}]*') THEN 'u'
              ELSE regexp_replace(split_part("user".location, ' ', 1),
                                  '^[\\x{00}-\\x{20}]+|[\\x{00}-\\x{20}]+$', '', 'g') END
  FROM s WHERE "user" IS NOT NULL
  UNION ALL
  SELECT target_mid, hour, 'mood', mood FROM (
    SELECT DISTINCT s.seq, s.target_mid, s.hour, lex.mood
    FROM s JOIN lex ON contains(s.text, lex.term))
)
SELECT target_mid, hour, dimension, value, count(*) AS n FROM cells GROUP BY ALL
"""
