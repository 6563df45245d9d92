"""Word jobs checked against plain-Python versions on small tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from postflow.functions.tokens import words as split_words
from postflow.plans import words as plans
from tests.conftest import assert_same, rows_of, sf_dir

HAN_RUN = regex.compile(r"[\p{Han}&&[\p{L}\p{N}]]+|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)


def tokens(text):
    if text is None:
        return []
    out = []
    for run in HAN_RUN.findall(text.lower()):
        if regex.match(r"\p{Han}", run):
            out.extend([run] if len(run) < 2 else [run[i:i + 2] for i in range(len(run) - 1)])
        else:
            out.append(run)
    return out


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def statuses(folder):
    return pq.read_table(f"{folder}/statuses.parquet",
                         columns=["seq", "mid", "topic", "created_at", "text"]).to_pylist()


def stop_words(folder):
    return {r["word"] for r in pq.read_table(f"{folder}/stop_words.parquet").to_pylist()
            if r["word"] is not None}


def word_sets(folder):
    stop = stop_words(folder)
    return [(hour(r["created_at"]), sorted(set(tokens(r["text"])) - stop))
            for r in statuses(folder) if r["created_at"] is not None]


def test_example(spark):
    df = spark.createDataFrame([("hold住 今天开心",)], "t string")
    assert df.select(split_words(df.t)).first()[0] == ["hold", "住", "今天", "天开", "开心"]


def test_odd_text(spark):
    # Made-up text mixing scripts, marks, full-width letters and spaces.
    text = "Ｆｕｌｌ café a b 〇二三 x​y 1,5 #话题#"
    df = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(split_words(df.t)).collect()]
    assert got == [tokens(text), [], []]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_post_tokens(spark, sf):
    folder = sf_dir(sf)
    want = Counter()
    for r in statuses(folder):
        h = hour(r["created_at"]) if r["created_at"] else None
        for i, w in enumerate(tokens(r["text"])):
            want[(r["seq"], r["mid"], h, i, w)] += 1
    assert rows_of(plans.post_tokens(spark, folder)) == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_word_statistics_and_volume(spark, sf):
    folder = sf_dir(sf)
    want = Counter()
    for r in statuses(folder):
        if r["created_at"] is not None:
            for w in tokens(r["text"]):
                want[(w, hour(r["created_at"]))] += 1
    got = {(w, h): n for (w, h, n) in rows_of(plans.word_statistics(spark, folder))}
    assert got == dict(want)
    assert_same(plans.ingest_volume(spark, folder), plans.INGEST_VOLUME_SQL, folder)


def brute_scores(folder):
    x = Counter()
    for h, ws in word_sets(folder):
        for w in ws:
            x[(w, h)] += 1
    by_word = defaultdict(dict)
    for (w, h), n in x.items():
        by_word[w][h] = n
    out = {}
    for w, hours in by_word.items():
        first = min(hours)
        s = q = 0
        for h in sorted(hours):
            n = hours[h]
            s += n
            q += n * n
            k = int((h - first).total_seconds() // 3600) + 1
            var = k * q - s * s
            z = (k * n - s) / math.sqrt(var) if var else None
            out[(w, h)] = (n, k, s, q, z, (k * n - s) ** 2 > var)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_counts_scores_bursts(spark, sf):
    folder = sf_dir(sf)
    want = brute_scores(folder)
    got = {(r.word, r.hour): (r.n, r.periods, r.total, r.total_sq, r.zscore)
           for r in plans.word_zscores(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (n, k, s, q, z, _) in want.items():
        assert got[key][:4] == (n, k, s, q)
        assert (got[key][4] is None) == (z is None)
        if z is not None:
            assert got[key][4] == pytest.approx(z, rel=1e-12)
    posts = {(w, h): n for (w, h, n) in rows_of(plans.word_post_counts(spark, folder))}
    assert posts == {key: v[0] for key, v in want.items()}
    flagged = {(r.word, r.hour) for r in plans.keyword_bursts(spark, folder).collect()}
    assert flagged == {key for key, v in want.items() if v[5]}


def brute_edges(folder):
    edges = Counter()
    for h, ws in word_sets(folder):
        for i in range(len(ws)):
            for j in range(i + 1, len(ws)):
                edges[(h, ws[i], ws[j])] += 1
    return edges


def brute_components(edges):
    parent = {}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for (h, a, b) in edges:
        for v in ((h, a), (h, b)):
            parent.setdefault(v, v)
        ra, rb = find((h, a)), find((h, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v[1])
    return {(v[0], w): min(groups[find(v)]) for v in parent for w in [v[1]]}


def brute_topics(edges, rounds=10):
    remaining = dict(edges)
    topics = {}
    for r in range(rounds):
        kept = {e: w for e, w in remaining.items() if w >= 1 + r}
        comp = brute_components(kept)
        members = defaultdict(list)
        for (h, w), c in comp.items():
            members[(h, c)].append(w)
        taken = set()
        for (h, c), ws in members.items():
            if 2 <= len(ws) <= 4:
                topics[(h, c)] = (r, len(ws), tuple(sorted(ws)))
                taken.update((h, w) for w in ws)
        remaining = {(h, a, b): w for (h, a, b), w in kept.items()
                     if (h, a) not in taken and (h, b) not in taken}
    return topics


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_graph_jobs(spark, sf):
    folder = sf_dir(sf)
    edges = brute_edges(folder)
    got = {(h, s, d): w for (h, s, d, w) in rows_of(plans.word_edges(spark, folder))}
    assert got == dict(edges)
    vocab = plans.word_vocabulary(spark, folder).collect()
    want_vocab = {(h, w) for h, ws in word_sets(folder) for w in ws}
    assert {(r.hour, r.word) for r in vocab} == want_vocab
    ids = Counter((r.hour, r.vertex_id) for r in vocab)
    assert max(ids.values()) == 1
    enc = plans.encoded_edges(spark, folder).collect()
    id_of = {(r.hour, r.word): r.vertex_id for r in vocab}
    assert len(enc) == len(edges)
    comps = {(h, w): c for (h, w, c) in rows_of(plans.word_components(spark, folder))}
    assert comps == brute_components(edges)
    topics = brute_topics(edges)
    got_topics = {(r.hour, r.topic): (r.round, r.size, tuple(r.words))
                  for r in plans.event_topics(spark, folder).collect()}
    assert got_topics == topics
    members = defaultdict(list)
    for (h, w), c in comps.items():
        members[(h, c)].append(w)
    small = {(h, c): (len(ws), tuple(sorted(ws))) for (h, c), ws in members.items()
             if 2 <= len(ws) <= 4}
    assert {(r.hour, r.topic): (r.size, tuple(r.words))
            for r in plans.small_topics(spark, folder).collect()} == small
    assert all(id_of[(r.hour, r.src)] == r.src_id and id_of[(r.hour, r.dst)] == r.dst_id
               for r in enc)


def test_topics_two_rounds(spark):
    from postflow.operators import graph, topics
    from postflow.operators.words import word_sets as sets_of
    h = dt.datetime(2024, 3, 4, 10)
    texts = ["a b", "a b c", "d e f", "d e f", "f g", "g h", "g h", "z"]
    posts = spark.createDataFrame([(i, h, t) for i, t in enumerate(texts)],
                                  "seq long, created_at timestamp, text string")
    sets = sets_of(posts, spark.createDataFrame([], "word string"))
    got = {(r.round, tuple(r.words)) for r in
           topics.extract_topics(spark, graph.word_edges(sets),
                                 first_links=graph.star_edges(sets)).collect()}
    assert got == {(0, ("a", "b", "c")), (1, ("d", "e", "f")), (1, ("g", "h"))}


@pytest.mark.parametrize("group_words", [1000, 6])
def test_pairs_are_counted_where_the_sets_are(spark, monkeypatch, group_words):
    from postflow.operators import graph, pairs, topics
    monkeypatch.setattr(pairs, "GROUP_WORDS", group_words)  # 6: an hour is dealt over several groups
    monkeypatch.setattr(pairs, "CHUNK", 3)
    h = dt.datetime(2024, 3, 4, 10)
    # Made-up word sets and the numbers of posts having them.
    rows = [("ab", 1), ("abc", 1), ("def", 2), ("fg", 1), ("gh", 2), ("z", 1), ("klmnop", 1), ("kl", 3)]
    sets = spark.createDataFrame([(h, list(ws), n) for ws, n in rows], "hour timestamp, words array<string>, n long")
    got = {(r.round, tuple(r.words)) for r in topics.set_topics(spark, sets).collect()}
    assert got == {(0, ("a", "b", "c")), (1, ("d", "e", "f")), (1, ("g", "h")), (1, ("k", "l"))}
    small = {tuple(r.words) for r in graph.small_set_components(sets, 2, 4).collect()}
    assert small == {("a", "b", "c")}
    vocab = graph.vocabulary(sets)
    ids = {r.word: r.vertex_id for r in vocab.collect()}
    want = {(r.src, r.dst, ids[r.src], ids[r.dst], r.weight) for r in graph.word_edges(sets).collect()}
    edges = graph.encode_edges(sets, vocab)
    assert sorted(tuple(r)[1:] for r in edges.collect()) == sorted(want)


def test_topics_are_found_where_the_sets_are(spark):
    import random

    from postflow.operators import graph, pairs, topics
    # Made-up word sets, with chains, hubs and components that split as edges get lighter.
    draw = random.Random(3)
    rows = [(dt.datetime(2024, 3, 4, h), sorted(draw.sample("abcdefghijklmnopqrstuvwxyz", draw.choice((1, 2, 2, 2, 3)))),
             draw.randrange(1, 9)) for h in range(12) for _ in range(h + 6)]
    sets = spark.createDataFrame(rows, "hour timestamp, words array<string>, n long").persist()
    got = topics.set_topics(spark, sets)
    want = topics.extract_topics(spark, graph.word_edges(sets))
    assert rows_of(got) == rows_of(want.select(got.columns)) and want.filter("round > 1").count() > 5
    # No edge leaves the task that holds an hour.
    assert pairs.near_words(sets, 10, 1, 1, 2, 4).filter("words is null").isEmpty()


def test_word_edges_shuffle_no_pairs(spark, capsys, monkeypatch):
    from postflow.operators import graph, pairs
    monkeypatch.setattr(pairs, "GROUP_WORDS", 6)  # so an hour is dealt over several groups
    h = dt.datetime(2024, 3, 4, 10)
    # Made-up word sets and the numbers of posts having them.
    rows = [("abcdef", 1), ("abg", 2), ("z", 4), ("fg", 1)]
    sets = spark.createDataFrame([(h, list(ws), n) for ws, n in rows], "hour timestamp, words array<string>, n long")
    edges = graph.word_edges(sets)
    want = Counter()
    for ws, n in rows:
        want.update({(a, b): n for a in ws for b in ws if a < b})
    assert Counter({(r.src, r.dst): r.weight for r in edges.collect()}) == want
    assert edges.count() == len(want)
    capsys.readouterr()
    edges.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(hour" in plan and "src" not in "".join(x for x in plan.splitlines() if "Exchange" in x)


@pytest.mark.parametrize("group_words", [1000, 5])
def test_words_are_connected_where_the_sets_are(spark, monkeypatch, group_words):
    from postflow.operators import graph, pairs
    monkeypatch.setattr(pairs, "GROUP_WORDS", group_words)  # 5: the first hour is dealt over several groups
    # Made-up word sets: a chain from end to start, two sets that meet late, a word alone, and an hour of its own.
    sets = [(10, ws) for ws in ("yz", "xy", "wx", "vw", "av", "bd", "ce", "de", "q", "")] + [(11, "az")]
    rows = [(dt.datetime(2024, 3, 4, h), list(ws), 1) for h, ws in sets]
    found = graph.set_components(spark.createDataFrame(rows, "hour timestamp, words array<string>, n long"))
    want = {(10, w, "a") for w in "avwxyz"} | {(10, w, "b") for w in "bcde"} | {(11, "a", "a"), (11, "z", "a")}
    assert sorted((r.hour.hour, r.word, r.component) for r in found.collect()) == sorted(want)


def test_merged_sets_weigh_like_posts(spark):
    from postflow.operators import graph
    from postflow.operators import words as ops
    h = dt.datetime(2024, 3, 4, 10)
    # Made-up posts: copies, copies but for a stop word, no words, no date.
    texts = ["a b c", "c b a a", "a b c the", "the", "", None, "a b", "b z"]
    posts = spark.createDataFrame([(h, t) for t in texts] + [(None, "a b")], "created_at timestamp, text string")
    stop = spark.createDataFrame([("the",), ("the",), (None,)], "word string")
    sets = ops.word_sets(posts, stop)
    want = {("a", "b"): 4, ("a", "c"): 3, ("b", "c"): 3, ("b", "z"): 1}
    assert {(r.src, r.dst): r.weight for r in graph.word_edges(sets).collect()} == want
    assert {(r.src, r.dst): r.weight for r in graph.heavy_edges(sets, 2).collect()} == \
        {pair: n for pair, n in want.items() if n > 1}
    assert {r.word: r.n for r in ops.word_post_counts(sets).collect()} == {"a": 4, "b": 5, "c": 3, "z": 1}


def test_stop_words_leave_word_sets_in_place(spark, capsys):
    from postflow.operators import words as ops
    h = dt.datetime(2024, 3, 4, 10)
    # Made-up word sets: a stop word among others, alone, in another case, and a set without words.
    sets = spark.createDataFrame([(h, ["a", "b", "the"], 2), (h, ["the"], 1), (None, ["The", "b"], 3), (h, [], 1)],
                                 "hour timestamp, words array<string>, n long")
    stop = spark.createDataFrame([("the",), ("the",), (None,)], "word string")
    capsys.readouterr()
    ops.without_stop_words(sets, stop).explain()
    assert "set_id" not in capsys.readouterr().out
    rows = lambda df: sorted((r.n, r.words) for r in df.collect())
    for at_hand in (0, 1_000):  # a list that is too long is joined
        assert rows(ops.without_stop_words(sets, stop, at_hand)) == [(2, ["a", "b"]), (3, ["The", "b"])]
        assert rows(ops.without_stop_words(sets, stop.limit(0), at_hand)) == [(1, ["the"]), (2, ["a", "b", "the"]), (3, ["The", "b"])]


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_burst_topics(spark, sf):
    folder = sf_dir(sf)
    flagged = {key for key, v in brute_scores(folder).items() if v[5]}
    want = {}
    for (h, topic), (_, _, ws) in brute_topics(brute_edges(folder)).items():
        hits = tuple(w for w in ws if (w, h) in flagged)
        if hits:
            want[h, topic] = hits
    got = {(r.hour, r.topic): tuple(r.burst_words) for r in plans.burst_topics(spark, folder).collect()}
    assert got == want
