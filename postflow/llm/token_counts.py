"""Counting the tokens of whole texts with a compiled tokenizer.

The vocabulary is a transducer whose transitions carry token counts (see
``transducer``); long words are read in chunks whose state maps compose.  White
space and closing punctuation bring it back to its start from any state, so the
state map of a whole word is a constant next state and a number.  Maps of that
kind compose by adding, and the counts of all texts of a batch come out of one
prefix sum over their words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped
from postflow.llm.tables import documents, tokenizer_file
from postflow.llm.transducer import TokenTransducer
from postflow.llm.words import PLAIN, WordTokenizer

MAX_TOKENS = 2048


class TokenCounter(WordTokenizer):
    """Keeps one number for each stem, its token count, in place of its ids."""

    def __init__(self, path: str):
        self.transducer = None
        super().__init__(path)
        self.transducer = TokenTransducer(self.model)
        added = [re.escape(t.content) for t in self.model.get_added_tokens_decoder().values()]
        self.parts = re.compile(f"({'|'.join(added) or '(?!)'})")
        self.clear()

    def _split(self, text: str) -> list[bytes]:
        """The words of a text without added tokens, as the vocabulary splits it."""
        if PLAIN.fullmatch(text):
            return [text.encode()]
        plain = self.model.normalizer.normalize_str(text) if self.model.normalizer else text
        signs = self.transducer.signs
        return [bytes(map(signs.__getitem__, w)) for w, _ in self.model.pre_tokenizer.pre_tokenize_str(plain)]

    def new_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.transducer is None:  # while the vocabulary's way of splitting is probed
            return super().new_ids(words)
        parts = [self.parts.split(word) for word in words]  # every second one is an added token
        split = [[w for part in some[::2] if part for w in self._split(part)] for some in parts]
        total = np.fromiter((len(some) // 2 for some in parts), np.int32, len(words))
        owner = np.repeat(np.arange(len(words)), [len(some) for some in split])
        np.add.at(total, owner, self.transducer.counts([w for some in split for w in some]))
        return total, np.ones(len(words), np.int64)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        values, entries = self.encode(texts)
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        ends = np.concatenate([[0], np.cumsum(entries)])
        return np.diff(total[ends])


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, one for each worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of (doc_id, text).

    Counts equal those of the tokenizers library without special tokens of its
    own; added tokens that stand in a text count once.  An empty or missing
    text has none."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"),
             pa.array(token_counter(vocabulary).counts(batch.column("text")))],
            ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return sized.mapInArrow(mapped(step), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document of a folder, and whether it exceeds one training
    sequence: doc_id, n_bytes, n_tokens, over_limit."""
    counted = count_tokens(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json", tokenizers))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
