"""Ranked and nearest results against SQL, and vector codes against an exhaustive search."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from postflow.llm import lexical_search, vector_codes, vector_search


def answer(sql: str, **tables: tuple[str, list[tuple]]) -> Counter:
    con = duckdb.connect()
    for name, (columns, rows) in tables.items():
        con.execute(f"CREATE TABLE {name} ({columns})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(rows[0]))})", rows)
    return Counter(con.execute(sql).fetchall())


def made_up_texts(n: int) -> list[str | None]:
    """Random words, some far more common than others, and odd texts."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" if i % 3 else f"W{i}é" for i in range(80)]
    texts = [" ".join(words[i] for i in np.minimum(rng.zipf(1.3, rng.integers(1, 60)) - 1, 79)) for _ in range(n)]
    # Copies tie; then nothing, signs only, other spaces, a long text, letters beyond ASCII.
    return texts + texts[:70] + [None, "", "--- !\x7f", "w1 w2\tw4-w5", "w4 " * 5000, "É W4", "w1_w2"]


def test_ranked_search_equals_sql(spark):
    docs = [(i, text) for i, text in enumerate(made_up_texts(300))]
    items = [(1, "w1 w2 W4 w5 w7 w8 w10 w11 W3é"), (2, "w4"), (3, None), (4, "nowhere"), (5, "w79, w1"), (None, "w2 w2"), (6, "")]
    want = answer(lexical_search.RANKED_SEARCH_SQL, documents=("doc_id BIGINT, text VARCHAR", docs),
                  benchmark=("item_id BIGINT, text VARCHAR", items))
    # An extra column with a name of the result, and a document without an id.
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs] + [(None, None, 0)], "doc_id long, text string, score int")
    asked = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for block in (100, 3):
        found = lexical_search.ranked_search(frame.repartition(3), asked, block=block, share=4)
        assert Counter(map(tuple, found.collect())) == want
    assert {row[0] for row in want} == {None, 1, 2, 5} and max(row[1] for row in want) == 50


def test_pairs_tighten_bounds_and_miss_nothing():
    rng = np.random.default_rng(1)
    n, terms = 400, 12
    held = [np.flatnonzero(rng.random(terms) < np.linspace(0.7, 0.02, terms)) for _ in range(n)]
    held = [h[1:] if {0, 1} <= set(h.tolist()) else h for h in held]  # two common terms that never meet
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n), pa.int64()), pa.array([50] * n, pa.int64()), pa.array(held, pa.list_(pa.int32())),
         pa.array([rng.integers(1, 5, len(h)) for h in held], pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])
    segment = lexical_search.Segment(batch, lexical_search.Scoring(n, 50 * n, np.arange(1, terms + 1)))
    total = np.zeros(n, np.int64)
    for t in range(terms):
        doc, impact = segment.listed(t)
        total[doc] += impact
    for threshold in np.quantile(total[total > 0], [0, 0.5, 0.9, 1]).astype(int):
        doc, score = segment.search(np.arange(terms), max(1, int(threshold)))
        assert dict(zip(doc.tolist(), score.tolist())) == {i: s for i, s in enumerate(total.tolist()) if s >= max(1, threshold)}
    assert segment.joint[0, 1] == max(segment.most[:2]) < sum(segment.most[:2])


def test_searches_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_search(docs, items).count() == 0
    assert lexical_search.ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    vectors = spark.createDataFrame([], VECTORS)
    assert vector_search.nearest_vectors(vectors).count() == vector_codes.vector_codes(vectors).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int"


def made_up_vectors(n: int, length: int = 8) -> list[tuple]:
    """Vectors around a few centres, many equal ones, and rows that can't be used."""
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(7, length))[rng.integers(0, 7, n)] + 0.2 * rng.normal(size=(n, length))).astype(np.float32)
    x[n // 2:n // 2 + 40] = x[3]
    rows = [(3 * i + 1, v.tolist(), i % 3 if i % 5 else None) for i, v in enumerate(x)]
    bad = [None, [], [0.5] * (length - 1) + [None], [0.5] * (length - 1) + [float("nan")], [float("inf")] * length]
    return rows + [(3 * (n + i) + 50, v, 0) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up_vectors(700), VECTORS).repartition(3)


def test_nearest_vectors_equal_sql(vectors):
    rows = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding != []]
    want = answer(vector_search.NEAREST_VECTORS_SQL, embeddings=("vec_id BIGINT, embedding FLOAT[]", rows))
    for block in (1000, 4):
        assert Counter(map(tuple, vector_search.nearest_vectors(vectors, block=block, share=5).collect())) == want
    assert len(want) == 5 * 14


def exhaustive_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> Counter:
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(1024 * np.array([r[1] for r in rows])).astype(np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)
    books = x[:, :entries].copy()
    for again in range(rounds + 1):
        distance = ((x[:, :, None] - books[:, None]) ** 2).sum(3)
        codes = distance.argmin(2)
        for p, e in np.ndindex(books.shape[:2]) if again < rounds else ():
            if len(held := x[p, codes[p] == e]):
                books[p, e] = held.sum(0) // len(held)
    error = distance.min(2).sum(0).tolist()
    label = Counter()
    for row, e in zip(rows, error):
        label[row[2]] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return Counter((row[0], bytes(codes[:, i].tolist()).hex(), error[i], label[row[2]], digest) for i, row in enumerate(rows))


@pytest.mark.parametrize("entries,rounds", [(256, 4), (20, 12), (1, 2), (1000, 1)])
def test_codes_equal_exhaustive_search(vectors, entries, rounds):
    rows = [tuple(r) for r in vectors.collect()]
    if entries > 256:  # fewer vectors than entries
        rows = rows[:60]
    frame = vectors.sparkSession.createDataFrame(rows, VECTORS)
    got = vector_codes.vector_codes(frame, entries=min(entries, 256), rounds=rounds)
    assert Counter(map(tuple, got.collect())) == exhaustive_codes(rows, 4, min(entries, 256), rounds)


def test_bounds_spare_measurements():
    """Once entries hardly move, most rows keep theirs without a look at others."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-900, 900, (30, 6)).astype(float)
    x = centres[rng.integers(0, 30, 500)] + rng.integers(-20, 20, (500, 6))
    near, bounds = np.zeros((500, 4), int), np.zeros((500, 5))
    near, bounds, depth, _ = vector_codes.assign(x, centres, np.zeros(30), near, bounds)
    assert (depth == 5).all()
    moved = centres + rng.integers(-3, 3, centres.shape)
    near, bounds, depth, error = vector_codes.assign(x, moved, np.sqrt(((moved - centres) ** 2).sum(1)), near, bounds)
    assert (depth == 1).mean() > 0.9
    assert (error == ((x[:, None] - moved) ** 2).sum(2).min(1)).all()
