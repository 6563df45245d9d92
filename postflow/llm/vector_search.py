"""Exact search for the vectors of the highest inner product.

Queries are compared with all vectors, but most comparisons end early.  Vectors
are cut into segments, and of each segment its mean and deviation are kept.  They
bound the distance of two vectors from below, and with it their inner product
from above: over a segment of s components it is at most s * (mean * mean +
deviation * deviation).  Coarse segments come first.  What could still be among a
query's best goes on to finer ones, and only the survivors are multiplied in
full, in whole numbers.

All steps are matrix products over a tile of queries and candidates.  A
candidate goes on while some query of the tile needs it, and so does a query.

A query's threshold is the score that its last result must have at least.  It is
taken from a share of all vectors first, and rises as a task finds better ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.llm.tables import EMBEDDINGS
from postflow.llm.vectors import integer_vectors, matrix
from postflow.tables import load

RESULTS = 5
SCALE = 256
EVERY = 50
# Segments of a vector, from coarse to fine.
LEVELS = (2, 8, 16)
# Queries answered in one pass over the vectors, and queries and candidates of a tile.
BLOCK, TILE_QUERIES, TILE_CANDIDATES = 65_536, 256, 4_096
# One vector in so many gives the first thresholds.
SHARE = 16
# Below every inner product of exact whole numbers.
NONE = -(1 << 62)
FOUND = "query int, vec_id long, score long"

NEAREST_VECTORS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id),
ranked AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
  FROM pairs)
SELECT * FROM ranked WHERE rank <= 5
"""


def summaries(x: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two
    summaries is a bound of the inner product."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    size = np.sqrt([p.shape[1] for p in parts])
    return np.hstack([np.stack([p.mean(1) for p in parts], 1) * size, np.stack([p.std(1) for p in parts], 1) * size])


class Vectors:
    """Rows of whole numbers with their summaries at every level."""

    def __init__(self, x: np.ndarray):
        self.x = x.astype(float)
        self.levels = [summaries(self.x, n) for n in LEVELS]

    def part(self, where: slice) -> Vectors:
        out = object.__new__(Vectors)
        out.x, out.levels = self.x[where], [level[where] for level in self.levels]
        return out


def survivors(queries: Vectors, others: Vectors, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The queries and candidates of a tile that may have a pair whose product
    reaches the query's threshold."""
    rows, columns = np.arange(len(queries.x)), np.arange(len(others.x))
    for a, b in zip(queries.levels, others.levels):
        bound = a[rows] @ b[columns].T
        near = bound + 1e-6 * (1 + np.abs(bound)) >= least[rows, None]  # with a margin for rounding
        rows, columns = rows[near.any(1)], columns[near.any(0)]
        if not len(rows):
            break
    return rows, columns


def best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best rows of each query, by query and then rank."""
    order = np.lexsort((vec_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def candidates(vectors: DataFrame, length: int, ids: np.ndarray, asked: np.ndarray, thresholds: np.ndarray,
               k: int) -> DataFrame:
    """Rows of FOUND: each task's ``k`` best vectors for each query, of those that
    reach its threshold."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, asked, thresholds))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, least = shared.value
        queries, least = Vectors(asked), least.astype(float)
        tiles = [slice(at, at + TILE_QUERIES) for at in range(0, len(ids), TILE_QUERIES)]
        parts = [queries.part(tile) for tile in tiles]
        kept = [np.zeros((3, 0), np.int64) for _ in tiles]  # query, vec_id, score
        for batch in batches:
            for at in range(0, len(batch), TILE_CANDIDATES):
                some = batch.slice(at, TILE_CANDIDATES)
                found, others = np.asarray(some.column("vec_id")), Vectors(matrix(some.column("vector"), length))
                for i, (tile, part) in enumerate(zip(tiles, parts)):
                    rows, columns = survivors(part, others, least[tile])
                    score = part.x[rows] @ others.x[columns].T
                    r, c = np.nonzero((score >= least[tile][rows, None])
                                      & (ids[tile][rows, None] != found[columns]))
                    if not len(r):
                        continue
                    new = np.stack([rows[r] + tile.start, found[columns[c]], score[r, c].astype(np.int64)])
                    both = np.hstack([kept[i], new])
                    kept[i] = both[:, best(*both, k)]
                    last = np.flatnonzero(np.bincount(kept[i][0], minlength=len(ids)) == k)
                    least[last] = kept[i][2, np.searchsorted(kept[i][0], last, "right") - 1]
        query, vec_id, score = np.hstack(kept) if kept else np.zeros((3, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(vec_id), pa.array(score)],
                                         ["query", "vec_id", "score"])

    return vectors.select("vec_id", "vector").mapInArrow(search, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``found`` with ``rank``, for the ``k`` best rows of each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(embeddings: DataFrame, k: int = RESULTS, every: int = EVERY, scale: int = SCALE,
                    block: int = BLOCK, share: int = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vec_id divisible by ``every``, the
    ``k`` other vectors of the highest inner product, equal ones by vec_id.

    Queries are answered ``block`` at a time.  Rows left out by ``integer_vectors``
    take no part.  Of several vectors of one vec_id, the smallest is the query, and
    none of them is among its results; each can be among those of others."""
    spark = embeddings.sparkSession
    vectors, length = integer_vectors(embeddings, scale)
    asked = vectors.filter(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-asked.count() // block)
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for b in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        ids, x = np.asarray(rows["vec_id"]), matrix(rows["vector"].combine_chunks(), length)
        thresholds = np.full(len(ids), NONE)
        some = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0)
        first = ranked(candidates(some, length, ids, x, thresholds, k), k).filter(F.col("rank") == k)
        for row in first.collect():  # a row for each query at most
            thresholds[row["query"]] = row["score"]
        found = ranked(candidates(vectors, length, ids, x, thresholds, k), k)
        names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(ids)), pa.int32()), "query_id": ids}))
        out = out.unionByName(found.join(F.broadcast(names), "query").select("query_id", "rank", "vec_id", "score"))
    return out


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding of a folder, the five others most like it."""
    return nearest_vectors(load(spark, data_dir, EMBEDDINGS))
