"""The JSON-lines post archive: reading, decoding and load reports.

A line is accepted when, after dropping one leading U+FEFF, it is one JSON
object (JSON white space around it allowed, a trailing carriage return
included) whose fields have the wire types of :data:`WIRE_SCHEMA`, and whose
``created_at`` values are null, absent, in the platform form
``Mon Mar 04 08:10:00 +0800 2024`` or ISO 8601 with an offset.  Everything
else, empty lines included, is rejected and kept aside with its path and
line number.  Each line is parsed once, strictly, to a variant value inside the
JVM; the types that its fields really have are checked before they are read.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

log = logging.getLogger(__name__)

_SOURCE = T.StructType([T.StructField("name", T.StringType())])
_USER = T.StructType([
    T.StructField("verified", T.BooleanType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StringType()),
])
_EMBEDDED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mid", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("parent_mid", T.StringType()),
    T.StructField("source", _SOURCE),
    T.StructField("user", _USER),
])
# The wire form of one post.  created_at stays a string here and is parsed
# below, because two layouts are allowed.
WIRE_SCHEMA = T.StructType(_EMBEDDED.fields + [T.StructField("retweeted_status", _EMBEDDED)])
# How the parser names the JSON types that stand for each field type.
_JSON_TYPES = {T.StringType: "STRING", T.LongType: "BIGINT", T.BooleanType: "BOOLEAN", T.StructType: "OBJECT<"}

# The platform layout, e.g. "Mon Mar 04 08:10:00 +0800 2024".
PLATFORM_TIME = r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"
PLATFORM_FORMAT = "MMM dd HH:mm:ss Z yyyy"
# ISO 8601 with a required offset, e.g. "2024-03-04T00:10:00Z", "2024-03-04T08:10+08:00"
# or "20240304T001000Z", and its parts: date, hour, minute, second and offset.
ISO_TIME = (r"\A(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?|\d{8}T\d{4}(\d{2}(\.\d{1,9})?)?)"
            r"(Z|[+-]\d{2}(:?\d{2})?)\z")
ISO_PARTS = r"\A(\d{4})-?(\d{2})-?(\d{2}).(\d{2}):?(\d{2}):?([\d.]*)(.*)\z"

# Files that the batch loader reads at once, and posts between two of its progress lines.
FILES_AT_ONCE, PROGRESS_EVERY = 256, 10_000


def read_archive(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every line of the archive folder, or of some files, as (path, line_no, line).

    Lines split on ``\\n`` only, so a trailing ``\\r`` stays in the line.
    Large files are split across tasks; line numbers are rebuilt from each
    split's position in its file, with one small aggregate over the splits
    instead of a pass through a single task.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("rid")))
    blocks = raw.groupBy("path", "block").agg(F.min("rid").alias("first_rid"),
                                               F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("offset", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    return (raw.join(blocks, ["path", "block"])
            .select("path",
                    (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
                    "line"))


def _parse_time(s: Column) -> Column:
    platform = F.try_to_timestamp(F.substring(s, 5, 1 << 20), F.lit(PLATFORM_FORMAT))
    # Seconds can be left out; Spark wants them.
    full = F.regexp_replace(F.regexp_replace(s, ISO_PARTS, "$1-$2-$3T$4:$5:$6$7"), ":(?=[Z+-])", ":00")
    iso = F.try_to_timestamp(full)
    return (F.when(s.rlike(PLATFORM_TIME), platform)
            .when(s.rlike(ISO_TIME), iso))


def _time_ok(raw: Column, parsed: Column) -> Column:
    return raw.isNull() | parsed.isNotNull()


def _typed(value: Column, path: str, schema: T.StructType) -> Column:
    """Whether every field of ``schema`` below ``path`` is absent, null or of its type."""
    ok = F.lit(True)
    for field in schema.fields:
        at = f"{path}.{field.name}"
        kind = F.schema_of_variant(F.try_variant_get(value, at, "variant"))
        wanted = _JSON_TYPES[type(field.dataType)]
        ok = ok & (kind.isNull() | (kind == "VOID") | kind.startswith(wanted))
        if isinstance(field.dataType, T.StructType):
            ok = ok & _typed(value, at, field.dataType)
    return ok


def decode(lines: DataFrame) -> DataFrame:
    """Decode lines into wire structs, with an ``accepted`` flag.

    Output keeps every input column plus ``post`` (the decoded struct, its
    times parsed to UTC timestamps) and ``accepted``.
    """
    # The parser stops after one value.  Inside an array that ends with a mark that
    # no line can know, whatever else the line holds is an error, adds an element or
    # keeps the mark from being the second and last one.
    mark = uuid.uuid4().hex
    body = F.concat(F.lit("["), F.regexp_replace(F.col("line"), r"\A\x{FEFF}", ""), F.lit(f',"{mark}"]'))
    parsed = lines.withColumn("_v", F.try_parse_json(body))
    v = F.col("_v")
    one = F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant")).startswith(_JSON_TYPES[T.StructType]) \
        & (F.try_variant_get(v, "$[1]", "string") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
    parsed = parsed.select(*lines.columns, F.inline(F.array(F.struct(
        F.try_variant_get(v, "$[0]", WIRE_SCHEMA.simpleString()).alias("_w"),
        (one & _typed(v, "$[0]", WIRE_SCHEMA)).alias("_ok")))))
    w = F.col("_w")
    rs = w["retweeted_status"]
    created = _parse_time(w["created_at"])
    rs_created = _parse_time(rs["created_at"])
    accepted = (F.col("_ok") & _time_ok(w["created_at"], created)
                & _time_ok(rs["created_at"], rs_created))
    post = w.withField("created_at", created) \
        .withField("retweeted_status",
                   F.when(rs.isNull(), F.lit(None))
                   .otherwise(rs.withField("created_at", rs_created)))
    # The pair is emitted by a generator: Catalyst pushes a filter on a
    # projected column below the projection, copying the JSON parse into
    # it, so filtering on ``accepted`` would parse every line twice.
    # Filters cannot be pushed below a generator's output.
    decoded = F.struct(post.alias("post"), F.coalesce(accepted, F.lit(False)).alias("accepted"))
    return parsed.select(*lines.columns, F.inline(F.array(decoded)))


def flat_fields(post: Column) -> list[Column]:
    """The flat post columns the jobs read, from a decoded wire struct."""
    rs = post["retweeted_status"]
    user = post["user"]
    return [
        post["id"].alias("id"),
        post["mid"].alias("mid"),
        post["created_at"].alias("created_at"),
        post["text"].alias("text"),
        post["source"]["name"].alias("client"),
        user.isNotNull().alias("has_user"),
        user["verified"].alias("verified"),
        user["gender"].alias("gender"),
        user["location"].alias("location"),
        rs.isNotNull().alias("is_repost"),
        rs["mid"].alias("original_mid"),
        post["parent_mid"].alias("parent_mid"),
    ]


def parse_posts(lines: DataFrame) -> DataFrame:
    """Accepted lines as flat posts with their embedded original."""
    d = decode(lines).filter("accepted")
    rs = F.col("post.retweeted_status")
    return d.select("path", "line_no", *flat_fields(F.col("post")),
                    rs["id"].alias("original_id"),
                    rs["created_at"].alias("original_created_at"),
                    rs["text"].alias("original_text"))


def archive_posts(lines: DataFrame, topic: str = "retweet") -> DataFrame:
    """Accepted lines as flat posts, each published on ``topic``.

    Every archived post goes to the retweet topic, original or not."""
    d = decode(lines).filter("accepted")
    return d.select("path", "line_no", *flat_fields(F.col("post")),
                    F.lit(topic).alias("topic"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail to decode, exactly as stored, for inspection."""
    return decode(lines).filter(~F.col("accepted")).select("path", "line_no", "line")


def load_report(lines: DataFrame) -> DataFrame:
    """One row: lines loaded as posts and lines rejected."""
    d = decode(lines)
    return d.agg(F.count_if(F.col("accepted")).alias("loaded"),
                 F.count_if(~F.col("accepted")).alias("rejected"))


def publish_posts(posts: DataFrame, path: str, topic: str = "retweet", mode: str = "overwrite") -> None:
    """Write posts as JSON messages under ``path/topic=<topic>``.

    The file sink stands in for a message topic: each message is the post's
    flat fields as one JSON object.
    """
    message = F.to_json(F.struct(*[c for c in posts.columns if c not in ("topic",)]))
    (posts.select(F.lit(topic).alias("topic"), message.alias("value"))
     .write.mode(mode).partitionBy("topic").text(path))


def replay_archive(spark: SparkSession, archive_dir: str, out_dir: str, rejects_dir: str,
                   files_at_once: int = FILES_AT_ONCE, progress_every: int = PROGRESS_EVERY) -> dict[str, int]:
    """The batch loader: read the archive, publish accepted posts, set the
    rejected lines aside and report both counts.  A rerun replaces its output.

    Files are loaded ``files_at_once`` at a time.  Progress is logged whenever the
    posts loaded so far pass a multiple of ``progress_every``."""
    files = sorted(spark.read.text(archive_dir).inputFiles())
    report = {"loaded": 0, "rejected": 0}
    for at in range(0, len(files), files_at_once):
        mode = "append" if at else "overwrite"
        decoded = decode(read_archive(spark, files[at:at + files_at_once])).persist()
        try:
            publish_posts(decoded.filter("accepted").select("path", "line_no", *flat_fields(F.col("post"))), out_dir, mode=mode)
            decoded.filter(~F.col("accepted")).select("path", "line_no", "line").write.mode(mode).parquet(rejects_dir)
            row = decoded.agg(F.count_if(F.col("accepted")).alias("loaded"),
                              F.count_if(~F.col("accepted")).alias("rejected")).first()
        finally:
            decoded.unpersist()
        before = report["loaded"]
        report = {name: n + row[name] for name, n in report.items()}
        for step in range(before // progress_every + 1, report["loaded"] // progress_every + 1):
            log.info("archive replay: %d posts loaded", step * progress_every)
    log.info("archive replay: %(loaded)d posts loaded, %(rejected)d lines rejected", report)
    return report
