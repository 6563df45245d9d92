"""Exact and near copies against SQL and brute force."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm import exact_copies, simhash

# Made-up texts: repeats, white space, nothing at all.
TEXTS = ["a b c d", "a b c d", None, "", " \n", "A b c D", "a b c d", "x", "one two three four five six",
         "one two three four five six ", "word " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i + 1, t, "h", 0) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, key string, fp int").repartition(3)


@pytest.mark.parametrize("hashed", [exact_copies.content_hash, lambda text: F.length(text) % 2])
def test_exact_copies_even_when_hashes_collide(docs, hashed):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [(i + 1, t) for i, t in enumerate(TEXTS)])
    want = sorted(con.execute(exact_copies.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_copies.exact_copies(docs, hashed=hashed).collect())) == want
    kept = exact_copies.exact_copies(docs, "smallest").filter("kept").collect()
    assert {r.doc_id for r in kept} == {1, 3, 5, 6, 8, 9, 10, 11}


def groups(fps: list[int]) -> list[int]:
    """For each fingerprint, the first one that it reaches over steps of at most three bits."""
    fp, parent = np.array(fps, np.uint64), list(range(len(fps)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(fp)):
        for j in np.flatnonzero(np.bitwise_count(fp ^ fp[i]) <= 3).tolist():
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [root(i) for i in range(len(fp))]


def test_links_connect_just_what_is_close(spark):
    random = np.random.default_rng(5)
    flip = lambda n: np.uint64(sum(1 << int(b) for b in random.choice(64, n, replace=False)))
    base = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    fps = np.unique(np.concatenate([base, [b ^ flip(int(random.integers(1, 6))) for b in base for _ in range(8)]]))
    signed = fps.view(np.int64).tolist()
    links = simhash.close_links(spark.createDataFrame([(f,) for f in signed], "fp long"), len(fps)).collect()
    want, at = groups(fps.tolist()), {f: i for i, f in enumerate(signed)}
    assert all(want[at[a]] == want[at[b]] for a, b in links)
    label = list(range(len(fps)))
    for _ in label:
        for a, b in links:
            label[at[a]] = label[at[b]] = min(label[at[a]], label[at[b]])
    assert [want.index(w) for w in want] == [label.index(x) for x in label]


def test_near_copies(docs, spark):
    rows = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    want = groups([int(rows[i + 1].fingerprint, 16) for i in range(len(TEXTS))])
    assert [rows[i + 1].component_id for i in range(len(TEXTS))] == [w + 1 for w in want]
    assert rows[3].fingerprint == "0" * 16 and rows[1].fingerprint == rows[6].fingerprint
    assert simhash.near_copies(docs.limit(0)).count() == 0
