"""Reading the corpus tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.tables import load

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"


def texts(docs: DataFrame, *keep: str) -> DataFrame:
    """(doc_id, text, *keep) of every document; a missing text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep)


def documents(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return texts(load(spark, data_dir, DOCUMENTS), *keep)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``TOKENIZER_DIR`` names the folder unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
