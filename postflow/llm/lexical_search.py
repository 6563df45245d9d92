"""Ranked lexical search of whole texts for a stated set of queries.

Documents are read once and leave a row each: their length, and how often they
hold the terms that some query asks for.  From these rows come the weights of
the terms, and then segments of documents are searched, each in the task that
reads it and for all queries at once.

Within a segment, queries are answered by MaxScore with pair bounds.  A query's
terms are ordered from common to rare, and neighbours in that order form pairs.
Intersecting the two document lists of a pair gives the most that both terms
bring to one document, which is often much less than the sum of what each can
bring at best.  While these joint maxima add up to less than the query's
threshold, documents that hold none of the later terms can't be among the
results.  So only documents holding a later term are scored, and each is given
up once its score and the maxima of the pairs still open can't reach the threshold.

A threshold is the score that the last result must have at least.  It is taken
from a share of all documents first, and rises as a task finds better ones.  So
the number of candidates that leave the tasks doesn't grow with the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.llm.arrow import mapped
from postflow.llm.tables import BENCHMARK, DOCUMENTS
from postflow.session import materialize
from postflow.tables import load

RESULTS = 50
# Queries answered in one pass over the documents.
BLOCK = 2_000
# One document in so many gives the first thresholds.
SHARE = 16
INDEX = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"
# Bytes that part terms become spaces, and capital letters small ones.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))

RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
size AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM size),
weight AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM tf, total GROUP BY term),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scored AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // length))))::BIGINT AS score
  FROM asked JOIN weight USING (term) JOIN tf USING (term) JOIN size USING (doc_id), total
  GROUP BY ALL),
ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
  FROM scored WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 50
"""


def split_terms(texts: pa.Array) -> pa.Array:
    """The terms of each text: runs of ASCII letters and digits and of all other
    characters beyond ASCII, with A to Z in lower case.  An empty term may stand
    at either end of a list."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(ends[0], ends[-1] - ends[0]).to_pybytes()
    return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(data.translate(PLAIN))))


class Queries(NamedTuple):
    """The distinct terms of some queries, and the numbers of each query's terms."""

    vocabulary: pa.Array
    terms: list[np.ndarray]


def read_queries(texts: list[str]) -> Queries:
    lists = split_terms(pa.array(texts, pa.string()))
    coded = lists.flatten().dictionary_encode()
    of_query = np.asarray(pc.list_parent_indices(lists))
    real = np.asarray(pc.binary_length(coded.dictionary))[np.asarray(coded.indices)] > 0
    codes = np.asarray(coded.indices)[real]
    return Queries(coded.dictionary, [np.unique(codes[of_query[real] == i]) for i in range(len(texts))])


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Rows of INDEX: the number of terms of every document, and its counts of
    those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = split_terms(batch.column("text"))
        words, doc = lists.flatten().dictionary_encode(), np.asarray(pc.list_parent_indices(lists))
        codes = np.asarray(words.indices)
        real = np.asarray(pc.binary_length(words.dictionary))[codes] > 0
        term = np.asarray(pc.fill_null(pc.index_in(words.dictionary, value_set=known.value), -1))[codes]
        asked = real & (term >= 0)
        size = max(len(known.value), 1)
        cells, counts = np.unique(doc[asked].astype(np.int64) * size + term[asked], return_counts=True)
        ends = pa.array(np.searchsorted(cells, np.arange(len(batch) + 1) * size), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.bincount(doc[real], minlength=len(batch)), pa.int64()),
             pa.ListArray.from_arrays(ends, pa.array(cells % size, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(mapped(step), INDEX)


class Scoring(NamedTuple):
    """Documents with terms, all their terms, and the weight of each query term."""

    documents: int
    length: int
    weight: np.ndarray


def scoring(index: DataFrame, n_terms: int) -> Scoring:
    docs, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n  # a row for each query term at most
    weight = [math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Scoring(docs, length, np.array(weight, np.int64))


class Segment:
    """Document lists of the query terms in a batch of index rows."""

    def __init__(self, batch: pa.RecordBatch, how: Scoring):
        self.ids = np.asarray(batch.column("doc_id"))
        lists = batch.column("terms")
        doc, term = np.asarray(pc.list_parent_indices(lists)), np.asarray(lists.flatten())
        tf = np.asarray(batch.column("counts").flatten()).astype(np.int64)
        m = 50 + 50 * np.asarray(batch.column("n")) * how.documents // max(how.length, 1)
        impact = how.weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
        order = np.argsort(term, kind="stable")
        self.doc, self.impact = doc[order], impact[order]
        self.ends = np.searchsorted(term[order], np.arange(len(how.weight) + 1))
        self.most = np.zeros(len(how.weight), np.int64)
        np.maximum.at(self.most, term, impact)
        self.joint: dict[tuple[int, int], int] = {}
        self.scores = np.zeros(len(batch), np.int64)  # all zero between uses

    def listed(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, impacts) of a term, by document."""
        part = slice(self.ends[term], self.ends[term + 1])
        return self.doc[part], self.impact[part]

    def pair_bound(self, a: int, b: int) -> int:
        """The most that two terms bring to one document together."""
        if (a, b) not in self.joint:
            (doc_a, impact_a), (doc_b, impact_b) = self.listed(a), self.listed(b)
            self.scores[doc_a] = impact_a
            both = impact_b + self.scores[doc_b]
            self.scores[doc_a] = 0
            self.joint[a, b] = max(int(self.most[a]), int(both.max(initial=0)))
        return self.joint[a, b]

    def search(self, terms: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all documents that score ``threshold`` or more,
        which is at least 1.  ``terms`` come from common to rare."""
        terms = terms[self.most[terms] > 0].tolist()
        pairs = [terms[i:i + 2] for i in range(0, len(terms), 2)]
        bounds = [0]  # what the first pairs bring at most
        for pair in pairs:
            bound = bounds[-1] + (self.pair_bound(*pair) if len(pair) > 1 else int(self.most[pair[0]]))
            if bound >= threshold:
                break
            bounds.append(bound)
        first = len(bounds) - 1
        for term in (t for pair in pairs[first:] for t in pair):
            doc, impact = self.listed(term)
            self.scores[doc] += impact
        found = np.flatnonzero(self.scores >= max(threshold - bounds[-1], 1))
        score = self.scores[found]
        self.scores[:] = 0
        for i in range(first - 1, -1, -1):
            for term in pairs[i]:
                doc, impact = self.listed(term)
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                score = score + np.where(doc[at] == found, impact[at], 0)
            near = score + bounds[i] >= threshold
            found, score = found[near], score[near]
        return self.ids[found], score


def best(doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by doc_id."""
    order = np.lexsort((doc, -score))[:k]
    return doc[order], score[order]


def candidates(index: DataFrame, queries: Queries, how: Scoring, thresholds: np.ndarray, k: int) -> DataFrame:
    """Rows of FOUND: each task's ``k`` best documents for each query, of those
    that reach its threshold."""
    # Common terms first: what they weigh is the order of their bounds.
    ordered = [t[np.argsort(how.weight[t], kind="stable")] for t in queries.terms]
    shared = index.sparkSession.sparkContext.broadcast((ordered, how, thresholds))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, how, least = shared.value
        least = least.copy()
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for batch in batches:
            segment = Segment(batch, how)
            for i, terms in enumerate(asked):
                doc, score = segment.search(terms, int(least[i]))
                if len(doc):
                    kept[i] = best(*(np.concatenate(pair) for pair in zip(kept[i], (doc, score))), k)
                    if len(kept[i][1]) == k:
                        least[i] = max(least[i], kept[i][1][-1])
        sizes = [len(doc) for doc, _ in kept]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(kept)), sizes), pa.int32()),
                 *(pa.array(np.concatenate(column), pa.int64()) for column in zip(*kept))], ["query", "doc_id", "score"])

    return index.mapInArrow(search, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``found`` with ``rank``, for the ``k`` best rows of each query."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = RESULTS, block: int = BLOCK,
                  share: int = SHARE) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  Missing texts have
    no terms.  Items are answered ``block`` at a time; rows of one item_id ask for
    the terms of all their texts.  Rows of one doc_id are documents of their own,
    and documents without a doc_id are left out.  Equal scores rank by doc_id.  An
    item that no document matches gives no row."""
    spark = docs.sparkSession
    docs = docs.filter(F.col("doc_id").isNotNull())
    asked = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    blocks = -(-asked.count() // block)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for b in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        queries = read_queries([r.text for r in rows])
        index = materialize(term_counts(docs, queries.vocabulary), "index")
        how = scoring(index, len(queries.vocabulary))
        thresholds = np.ones(len(rows), np.int64)
        some = index.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
        first = ranked(candidates(some, queries, how, thresholds, k), k).filter(F.col("rank") == k)
        for row in first.collect():  # a row for each query at most
            thresholds[row["query"]] = row["score"]
        found = ranked(candidates(index, queries, how, thresholds, k), k)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query int, item_id long")
        out = out.unionByName(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents of a folder that match each benchmark item best."""
    return ranked_search(load(spark, data_dir, DOCUMENTS), load(spark, data_dir, BENCHMARK))
