"""Compression of vectors to one code for each of their parts.

Vectors are cut into parts, and each part position has a codebook of entries.
A part's code is its nearest entry.  Codebooks are refined in rounds: all parts
are assigned, then every entry moves to the middle of its parts.

Most parts keep their entry from round to round.  To see that without measuring
all distances, each part remembers its closest entries with lower bounds of
their distances, in order, and one outer bound for all entries beyond (Drake and
Hamerly, "Accelerated k-means with adaptive distance bounds", 2012).  When
entries move, their bounds shrink by as much.  A part whose entry is nearer than
all bounds stays; otherwise its remembered entries are measured, and only if the
outer bound is reached too, all of them.  As entries settle, fewer are remembered:
as many as nearly all parts needed in the round before.

Bounds only rule out.  What they leave open, ties included, is settled by squared
distances in whole numbers, so the codes are those of an exhaustive search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.llm.tables import EMBEDDINGS
from postflow.llm.vectors import integer_vectors, matrix
from postflow.session import materialize, scratch_table
from postflow.tables import load

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Entries that a part remembers at first and at least, and the share of vectors
# whose search may go beyond them.
NEAR, FEWEST, BEYOND = 8, 2, 0.02
# Vectors handled at once.
SLICE = 2_000
# What a round leaves for each vector: a code byte for each part, then for all
# parts in turn the entries remembered and their bounds; how many entries the
# round looked at, and the squared distance of the vector from its code.
STATE = "code binary, near array<short>, bounds array<float>, depth int, error long"


def squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of rows from entries; whole numbers, exact up to 2 ** 53."""
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def below(bounds: np.ndarray) -> np.ndarray:
    """Bounds in single precision, rounded down."""
    small = bounds.astype(np.float32)
    return np.where(small > bounds, np.nextafter(small, np.float32(-np.inf)), small)


def assign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest entry of each row of ``x``, equal ones by lower index.

    ``near`` holds the entries that each row remembers, its own first, and
    ``bounds`` a lower bound for each and the outer one; ``moved`` is how far each
    entry has moved since.  Returns both anew, how many entries each row looked at,
    and its squared distance from the nearest."""
    width, count = near.shape[1], len(entries)
    near = near.astype(np.int64)
    bounds = bounds - np.hstack([moved[near], np.full((len(x), 1), moved.max())])
    error = ((x - entries[near[:, 0]]) ** 2).sum(1)
    bounds[:, 0] = np.sqrt(error)
    # The margin covers the rounding of square roots.
    depth = 1 + (bounds[:, 1:] <= bounds[:, :1] * (1 + 1e-9)).sum(1)

    unsure = np.flatnonzero(depth > 1)
    distance = ((x[unsure, None] - entries[near[unsure]]) ** 2).sum(2)
    order = np.lexsort((near[unsure], distance), axis=1)
    distance = np.take_along_axis(distance, order, 1)
    near[unsure] = np.take_along_axis(near[unsure], order, 1)
    bounds[unsure, :width], error[unsure] = np.sqrt(distance), distance[:, 0]

    beyond = unsure[bounds[unsure, width] <= bounds[unsure, 0] * (1 + 1e-9)]
    ranked = np.sort(squares(x[beyond], entries) * count + np.arange(count), axis=1)[:, :width + 1]
    near[beyond], distance = ranked[:, :width] % count, ranked // count
    bounds[beyond], depth[beyond] = np.inf, width + 1
    bounds[beyond, :distance.shape[1]], error[beyond] = np.sqrt(distance), distance[:, 0]
    return near, below(bounds), depth, error


class Codebooks(NamedTuple):
    """Entries by (part, entry, position in the part), and how far each moved last."""

    entries: np.ndarray
    moved: np.ndarray

    def refined(self, coded: DataFrame) -> Codebooks:
        """Move every entry to the middle of the parts assigned to it, rounded down."""
        parts, count, size = self.entries.shape

        def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # For each entry, the sum at every position and then the number of parts.
            out = np.zeros((parts, count, size + 1), np.int64)
            for batch in batches:
                x = matrix(batch.column("vector"), parts * size).reshape(-1, parts, size)
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
                for p in range(parts):
                    order = np.argsort(code[:, p], kind="stable")
                    used, first = np.unique(code[order, p], return_index=True)
                    out[p, used, :size] += np.add.reduceat(x[order, p], first)
                    out[p, used, size] += np.diff(np.append(first, len(order)))
            cells = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(out.ravel()[cells])],
                                             ["cell", "total"])

        sums = np.zeros(parts * count * (size + 1), np.int64)
        for row in (coded.select("vector", "code").mapInArrow(totals, "cell int, total long")
                    .groupBy("cell").agg(F.sum("total").alias("total")).collect()):
            sums[row.cell] = row.total
        sums = sums.reshape(parts, count, size + 1)
        held = sums[:, :, size:]
        entries = np.where(held > 0, sums[:, :, :size] // np.maximum(held, 1), self.entries).astype(float)
        return Codebooks(entries, np.sqrt(((entries - self.entries) ** 2).sum(2)) * (1 + 1e-9))


def coded(vectors: DataFrame, books: Codebooks, width: int) -> DataFrame:
    """The rows of ``vectors`` with the columns of STATE for these codebooks, each
    part remembering ``width`` entries.  Columns of an earlier round are used."""
    parts, count, size = books.entries.shape
    state = T.StructType.fromDDL(STATE)
    kept = [f for f in vectors.schema.fields if f.name not in state.names]

    def remembered(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        if "near" not in part.schema.names:
            return np.zeros((len(part), parts, width), np.int64), np.zeros((len(part), parts, width + 1))
        near = np.asarray(part.column("near").flatten()).reshape(len(part), parts, -1)
        bounds = np.asarray(part.column("bounds").flatten()).reshape(len(part), parts, -1)
        # Entries that are no longer remembered lie within the outer bound.
        return near[:, :, :width], np.concatenate([bounds[:, :, :width], bounds[:, :, width:].min(2, keepdims=True)], 2)

    def step(part: pa.RecordBatch) -> pa.RecordBatch:
        x = matrix(part.column("vector"), parts * size).reshape(-1, parts, size).astype(float)
        near, bounds = remembered(part)
        found = [assign(x[:, p], books.entries[p], books.moved[p], near[:, p], bounds[:, p]) for p in range(parts)]
        near, bounds, depth, error = (np.stack(values, 1) for values in zip(*found))
        codes = near[:, :, 0].astype(np.uint8).tobytes()
        lists = lambda values, kind: pa.ListArray.from_arrays(
            pa.array(np.arange(len(part) + 1) * (values[0].size if len(part) else 0), pa.int32()), pa.array(values.ravel(), kind))
        return pa.RecordBatch.from_arrays(
            [*(part.column(f.name) for f in kept),
             pa.array([codes[i:i + parts] for i in range(0, len(codes), parts)], pa.binary()),
             lists(near, pa.int16()), lists(bounds, pa.float32()), pa.array(depth.max(1), pa.int32()),
             pa.array(error.sum(1), pa.int64())], [*(f.name for f in kept), *state.names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                yield step(batch.slice(at, SLICE))

    return vectors.mapInArrow(run, T.StructType(kept + state.fields))


def enough(rows: DataFrame, width: int) -> int:
    """How many entries to remember, so that few vectors need more: BEYOND of all."""
    needed = sorted(tuple(r) for r in rows.groupBy("depth").count().collect())
    total, so_far = sum(n for _, n in needed), 0
    for depth, n in needed:
        so_far += n
        if so_far >= (1 - BEYOND) * total:
            return min(max(depth, FEWEST), width)
    return width


def vector_codes(embeddings: DataFrame, label: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256), one row per vector.

    Codebooks start from the vectors of the smallest vec_ids and are refined in
    ``rounds`` rounds.  ``code`` has two hex digits for each part; ``error`` is the
    squared distance of the vector from its code, and label_error its sum over all
    vectors of the same ``label``, missing labels together.  The digest is taken over
    all final entries.  Rows left out by ``integer_vectors`` have no code.  With fewer
    vectors than ``entries``, codebooks are shorter.  Vectors of one vec_id each count."""
    spark = embeddings.sparkSession
    rows, length = integer_vectors(embeddings, scale, F.col(label).alias("label"))
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    start = np.array(first, float).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.zeros(start.shape[:2]))
    width = max(1, min(NEAR, len(first) - 1))
    found, remove = scratch_table(spark, lambda: coded(rows, books, width), "codes")
    for _ in range(rounds):
        books, width = books.refined(found), enough(found, width)
        before = remove
        found, remove = scratch_table(spark, lambda: coded(found, books, width), "codes")
        before()
    # Written, so that Spark knows how short the list is when it joins it.
    totals = materialize(found.groupBy("label").agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(str(int(v)) for v in books.entries.ravel()).encode()).hexdigest()
    return found.join(totals, found["label"].eqNullSafe(totals["label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings of a folder."""
    return vector_codes(load(spark, data_dir, EMBEDDINGS))
