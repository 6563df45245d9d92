"""Token-id files: documents as Huffman-coded ids, in document order.

A folder of token files holds three Parquet tables.  ``lengths`` (id, bits)
gives the canonical code.  ``blocks`` has one row per document in ascending
doc_id order, file by file: part (number of the file), doc_id, offset (ids
before it in its part), n_tokens, bits (the coded ids) and checkpoints
(little-endian unsigned 32-bit offsets into bits, one for every 256 ids).
``parts`` (part, start) places each part in the whole.  Each document is a
block of its own, so a reader can take any rows, and decode a long document
from any checkpoint.

Writing takes three steps.  Ids are written once to the shared checkpoint
folder; their counts over the whole corpus give the code; the coded documents,
smaller than their ids, are then dealt by ranges of doc_id and written.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped, starts_of
from postflow.llm.huffman import MAX_BITS, Coder, code_lengths
from postflow.llm.tables import documents, tokenizer_file
from postflow.llm.words import with_end, word_tokenizer
from postflow.session import materialize, scratch_path

CODED = "part int, doc_id long, n_tokens long, bits binary, checkpoints binary"


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut the bytes of ``data`` into values of these sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes),
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    """The bytes of all values end to end."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind) if data else np.empty(0, kind)


def token_ids(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every document, ids as little-endian unsigned 16-bit
    numbers, or 32-bit ones for a vocabulary of over 65,536 ids."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = word_tokenizer(vocabulary)
        kind = id_type(tokenizer.model.get_vocab_size())
        ids, counts = with_end(*tokenizer.encode(batch.column("text")), end_id)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), _binary(ids.astype(kind), counts * np.dtype(kind).itemsize)],
            ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(mapped(step), "doc_id long, ids binary")


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def id_counts(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; the driver gets one number per known id."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_joined(batch.column("ids"), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         ["id", "n"])

    rows = (tokens.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      max_bits: int = MAX_BITS) -> None:
    """Write the ids of (doc_id, text) rows as a folder of token files.

    An empty or missing text is its end id alone.  Rows that share a doc_id
    stay apart, next to each other."""
    spark = docs.sparkSession
    kind = id_type(word_tokenizer(vocabulary).model.get_vocab_size())
    tokens = materialize(token_ids(docs, vocabulary, end_id), "tokens")
    lengths = code_lengths(id_counts(tokens, kind), max_bits)
    used = np.flatnonzero(lengths)
    (spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, bits int")
     .coalesce(1).write.parquet(f"{path}/lengths"))

    # Ranges of doc_id with about equal numbers of documents, found from the
    # doc_ids alone: a range exchange would code every document twice to sample it.
    ranges = tokens.rdd.getNumPartitions()
    shares = [i / ranges for i in range(1, ranges)]
    edges = np.unique(tokens.approxQuantile("doc_id", shares, 0.1 / ranges) if shares else []).astype(np.int64)

    def code(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _joined(batch.column("ids"), kind)
        counts = np.asarray(pc.binary_length(batch.column("ids")), np.int64) // np.dtype(kind).itemsize
        data, n_bytes, checkpoints, marks = coder(lengths.tobytes()).encode(ids, counts)
        doc = batch.column("doc_id")
        return pa.RecordBatch.from_arrays(
            [pa.array(np.searchsorted(edges, np.asarray(doc)), pa.int32()), doc, pa.array(counts),
             _binary(data, n_bytes), _binary(checkpoints.astype("<u4"), 4 * marks)],
            ["part", "doc_id", "n_tokens", "bits", "checkpoints"])

    def number(batches):
        before = 0
        for batch in batches:
            counts = np.asarray(batch.column("n_tokens"))
            yield batch.append_column("offset", pa.array(before + starts_of(counts)))
            before += int(counts.sum())

    (tokens.mapInArrow(mapped(code, "ids", 2 << 20), CODED)
     .repartitionById(len(edges) + 1, F.col("part")).sortWithinPartitions("doc_id")
     .mapInArrow(number, f"{CODED}, offset long").write.parquet(f"{path}/blocks"))
    totals = (spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .orderBy("part").toPandas())
    places = zip(totals["part"].tolist(), starts_of(totals["n"].to_numpy(np.int64)).tolist())
    spark.createDataFrame(list(places), "part int, start long").coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder of token files: start counts
    the ids of all documents before; ids are little-endian unsigned 32-bit
    numbers in one binary value."""
    table = spark.read.parquet(f"{path}/lengths").toPandas()
    lengths = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, np.uint8)
    lengths[table["id"]] = table["bits"]

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.asarray(batch.column("n_tokens"))
        ids = coder(lengths.tobytes()).decode(
            _joined(batch.column("bits"), "u1"), np.asarray(pc.binary_length(batch.column("bits")), np.int64),
            counts, _joined(batch.column("checkpoints"), "<u4"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
             _binary(ids.astype("<u4"), 4 * counts)], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return (blocks.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens",
                          "bits", "checkpoints")
            .mapInArrow(mapped(decode, "bits", 1 << 20), "doc_id long, start long, n_tokens long, ids binary"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document of a folder as token files and read them back.

    One row per document: doc_id, start, n_tokens (with its end id), ids_crc32."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json", tokenizers), 1)
    # Spark's crc32 is the common one, as an unsigned number.
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


@lru_cache(maxsize=2)
def coder(lengths: bytes) -> Coder:
    """The code of a table of lengths, built once in each worker process."""
    return Coder(np.frombuffer(lengths, np.uint8))
