"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the
documents table, and returns a DataFrame; all but the last keep those columns.
``run`` writes the result of each stage before the next one reads it, so a
lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.exact_copies import exact_copies
from postflow.llm.packing import document_pieces, pack
from postflow.llm.personal_data import fitted, mask_personal_data
from postflow.llm.quality import passing
from postflow.llm.simhash import near_copies
from postflow.llm.tables import DOCUMENTS, tokenizer_file
from postflow.session import scratch_table
from postflow.tables import load


def without(docs: DataFrame, dropped: Callable[[], DataFrame]) -> DataFrame:
    """``docs`` but for the doc_ids of ``dropped()``.

    The list is written first.  Spark then knows how long it is, and needn't
    shuffle the texts to join a short one."""
    gone, _ = scratch_table(docs.sparkSession, lambda: dropped().select("doc_id"), "dropped")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars following the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without the lines that
    their hosts repeat; n_chars follows the text."""
    return with_length(passing(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the largest doc_id among documents of identical text."""
    return without(docs, lambda: exact_copies(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies."""
    return without(docs, lambda: near_copies(docs).filter("doc_id != component_id"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts; n_chars follows the masked text."""
    return with_length(mask_personal_data(docs, fitted(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens."""
    return pack(document_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; one row per packed piece.

    What a stage wrote is removed once the next one has been written."""
    docs, remove = load(spark, data_dir, DOCUMENTS), None
    for _, stage in STAGES[:-1]:
        before = remove
        docs, remove = scratch_table(spark, lambda: stage(spark, docs, data_dir), "pipeline")
        if before:
            before()
    return STAGES[-1][1](spark, docs, data_dir)
