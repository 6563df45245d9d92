"""Exact copies of documents, by content hash with a byte comparison.

Documents are grouped by a 128-bit hash of their text.  Where a hash repeats, the
texts themselves are compared, so two texts that share a hash stay apart.  Only
those texts are shuffled, and copies are combined before: however often a text
occurs, each task sends it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tables import DOCUMENTS
from postflow.session import materialize
from postflow.tables import load

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def content_hash(text: Column) -> Column:
    """The first 128 bits of a text's SHA-256 digest."""
    return F.substring(F.sha2(text, 256), 1, 32)


def exact_copies(docs: DataFrame, keep: str = "largest",
                 hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document.

    keep_id is the ``largest`` or ``smallest`` doc_id among the documents of
    identical text.  A missing text counts as empty; other columns of ``docs``
    play no part.  doc_id must be unique."""
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), hashed(text).alias("key"))
    best = F.max("doc_id") if keep == "largest" else F.min("doc_id")
    size = F.count(F.lit(1)).alias("group_size")
    groups = materialize(keyed.groupBy("key").agg(best.alias("keep_id"), size), "copies")
    # Written, so that Spark knows how short the lists are when it joins them.
    repeated = materialize(groups.filter("group_size > 1").select("key"), "repeated")
    shared = materialize(keyed.join(repeated, "key", "left_semi").select("key", "text").distinct()
                         .groupBy("key").count().filter("count > 1").select("key"), "shared")
    documents = keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    found = documents.join(groups, "key")
    if not shared.isEmpty():
        # Different texts under one hash.
        texts = keyed.join(shared, "key", "left_semi")
        apart = texts.join(texts.groupBy("key", "text").agg(best.alias("keep_id"), size), ["key", "text"]).select(
            "doc_id", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        found = documents.join(groups.join(shared, "key", "left_anti"), "key").unionByName(apart.select(found.columns))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of a folder; the largest doc_id stays."""
    return exact_copies(load(spark, data_dir, DOCUMENTS))
