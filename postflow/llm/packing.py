"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths).  Pieces are placed longest first, each into
the open sequence that can take it under every constraint and that suits it
best: by the weighted dot product of what the piece needs and what the
sequence has left, or by the smallest norm of what would remain.

Documents longer than a sequence are cut into pieces of full length; only the
last piece may be shorter.  Text is tokenized where it is read, and only
piece lengths are shuffled.  Pieces are dealt at random into groups of about
``GROUP_PIECES``, each packed by one task, so the work spreads over a cluster
and costs at most one partly filled sequence in each group.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped, ranges
from postflow.llm.tables import documents, tokenizer_file
from postflow.llm.words import with_end, word_tokenizer
from postflow.session import materialize

MAX_TOKENS = 2048
GROUP_PIECES = 20_000
# Weights of tokens, documents and attention cost.  Tokens decide; among sequences that
# would be filled equally well, the other two do.
WEIGHTS = (1.0, 0.001, 0.001)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS,
                    end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's token ids.

    ``end_id`` follows each document, so an empty text is one piece of one
    token.  ids_crc32 is taken over little-endian unsigned 32-bit ids."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = with_end(*word_tokenizer(vocabulary).encode(batch.column("text")), end_id)
        pieces = -(-counts // max_tokens)
        piece = ranges(np.zeros_like(pieces), pieces)
        start = piece * max_tokens
        length = np.minimum(np.repeat(counts, pieces) - start, max_tokens)
        data = memoryview(ids.astype("<u4")).cast("B")
        cuts = (4 * np.concatenate([[0], np.cumsum(length)])).tolist()
        crc = [zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]
        doc = np.repeat(np.asarray(batch.column("doc_id")), pieces)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(mapped(step), PIECE_SCHEMA)


def best_fit(lengths: Sequence[int], capacity: Sequence[float],
             weights: Sequence[float] = WEIGHTS, rule: str = "norm"
             ) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of these lengths; gives each one's sequence and offset.

    ``capacity`` holds the most tokens, documents and attention cost of a
    sequence.  ``rule`` is ``norm`` (least weighted norm of the remainder) or
    ``dot`` (greatest weighted dot product of need and room).  Both measure
    each capacity as a share of its whole.  Ties go to the oldest sequence;
    a piece that fits none opens a new one.  Open sequences alike in what
    they have left are interchangeable, so they are kept by their room, and
    a piece is compared with each kind of room once."""
    size = np.asarray(lengths, dtype=np.int64)
    cap, w = np.asarray(capacity, dtype=float), np.asarray(weights, dtype=float)
    sequence, offset = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
    if len(size) and (size.max() > cap[0] or cap[1] < 1 or size.max() ** 2 > cap[2]):
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    rooms = np.empty((256, 3))  # what is left, one row for each kind of open sequence
    members: list[list[int]] = []  # sequences having that room, newest last
    kind: dict[tuple, int] = {}
    used: list[int] = []  # tokens in each sequence

    def put(which: int, room: np.ndarray) -> None:
        nonlocal rooms
        key = tuple(room)
        if key not in kind:
            kind[key] = len(members)
            members.append([])
            if len(members) > len(rooms):
                rooms = np.concatenate([rooms, np.empty_like(rooms)])
            rooms[kind[key]] = room
        members[kind[key]].append(which)

    for i in np.argsort(-size, kind="stable").tolist():
        need = np.array([size[i], 1, size[i] ** 2], dtype=float)
        left = rooms[:len(members)] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            score = ((w * (left[fits] / cap) ** 2).sum(axis=1) if rule == "norm"
                     else -(w * (need / cap) * (rooms[fits] / cap)).sum(axis=1))
            best = int(fits[score.argmin()])
            which, room = members[best].pop(), left[best].copy()
            if not members[best]:  # the last kind takes the place of an empty one
                last = len(members) - 1
                del kind[tuple(rooms[best])]
                if best != last:
                    rooms[best], members[best] = rooms[last], members[last]
                    kind[tuple(rooms[best])] = best
                members.pop()
        else:
            which, room = len(used), cap - need
            used.append(0)
        sequence[i], offset[i] = which, used[which]
        used[which] += int(size[i])
        if room[0] >= 1 and room[1] >= 1 and room[2] >= 1:
            put(which, room)
    return sequence, offset


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_documents: int | None = None,
         max_attention: int | None = None, weights: Sequence[float] = WEIGHTS,
         rule: str = "norm", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add (sequence_id, offset) to rows of PIECE_SCHEMA.

    ``max_documents`` and ``max_attention`` don't bind unless given.  A full
    piece fills a sequence by itself and skips the packing."""
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2)
    pieces = materialize(pieces, "pieces")
    groups = max(1, round(pieces.filter(F.col("length") < max_tokens).count() / group_pieces))
    dealt = pieces.withColumn("grp", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        # An order of its own makes a repeated task give the same sequences.
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, weights, rule)
        rows["sequence_id"] = sequence * groups + rows["grp"]
        rows["offset"] = offset
        return rows.drop(columns="grp")

    packed = (dealt.filter(F.col("length") < max_tokens).groupBy("grp")
              .applyInPandas(place, f"{PIECE_SCHEMA}, sequence_id long, offset long"))
    # Negative numbers can't meet those of the packed groups.
    full = pieces.filter(F.col("length") == max_tokens).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document of a folder in sequences of at most 2,048 tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset."""
    vocabulary = tokenizer_file("word_bpe_49k.json", tokenizers)
    return pack(document_pieces(documents(spark, data_dir), vocabulary))
