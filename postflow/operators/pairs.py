"""Counting word pairs in the tasks that hold their posts.

The pairs of an hour outnumber its words by far, so pairs are never shuffled: the
word sets of an hour go to one group, which counts their pairs and returns only
what is asked for.  An hour with very many words is dealt over several groups by
the hash of the words.  Each of its pairs lies in one of them, so every count is
complete where it is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of posts that a group holds, about.
GROUP_WORDS = 4_000_000
# Pairs of posts that are counted at once.
CHUNK = 4_000_000
GROUP = ["hour", "parts", "i", "j"]


def dealt(sets: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """The rows of ``sets`` (hour, words, n) by group, with only the words that it needs.

    Group (i, j) pairs words of part i with those of part j, which come first and
    last in ``words``; ``first`` is the number of the former.  ``vertices``
    (hour, word, vertex_id) go to the groups that hold their word."""
    total = F.sum(F.size("words")) / GROUP_WORDS
    parts = sets.groupBy("hour").agg(F.when(total <= 1, 1).otherwise(F.ceil(2 * total)).cast("int").alias("parts"))
    rows = sets.select("hour", "words", "n", F.lit(None).cast("long").alias("vertex_id"))
    if vertices is not None:
        rows = rows.unionByName(vertices.select("hour", F.array("word").alias("words"), F.lit(0).cast("long").alias("n"), "vertex_id"))
    part = lambda which: F.filter("words", lambda w: F.pmod(F.xxhash64(w), F.col("parts")) == F.col(which))
    grouped = (rows.join(F.broadcast(parts), "hour")
               .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .withColumn("j", F.explode(F.sequence(F.col("i"), F.col("parts") - 1)))
               .withColumn("mine", F.when(F.col("parts") == 1, F.col("words")).otherwise(part("i")))
               .withColumn("others", F.when(F.col("i") == F.col("j"), F.array().cast("array<string>")).otherwise(part("j"))))
    pairs = F.when(F.col("i") == F.col("j"), F.size("mine") > 1).otherwise((F.size("mine") > 0) & (F.size("others") > 0))
    named = F.col("vertex_id").isNotNull() & (F.size("mine") + F.size("others") > 0)
    # The number is given, as Spark would join groups of few bytes whose pairs take long to count.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return grouped.filter(pairs | named).select(
        *GROUP, F.concat("mine", "others").alias("words"), F.size("mine").alias("first"), "n", "vertex_id") \
        .repartition(tasks, *GROUP)


def coded(words: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of these sets in code-point order, the place there of each
    word of each set, and the sizes of the sets."""
    words = words.combine_chunks()
    words = words if isinstance(words, pa.Array) else words.chunk(0)
    found = words.flatten().dictionary_encode()
    order = pc.array_sort_indices(found.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return found.dictionary.take(order), place[found.indices.to_numpy()], pc.list_value_length(words).to_numpy().astype(np.int64)


def connected(words: int, ids: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each of so many words the smallest one that sets connect it to.  ``ids`` are
    the words of all sets, one set after the other, and ``size`` their numbers."""
    start = np.cumsum(size) - size
    root, before = np.arange(words), None
    while len(ids) and (before is None or (root != before).any()):
        before = root.copy()
        # The words of a set, and those that led to its roots, go to the smallest of them.
        least = np.repeat(np.minimum.reduceat(root[ids], start), size)
        np.minimum.at(root, before[ids], least)
        np.minimum.at(root, ids, least)
        root = root[root]
    return root


class Pairs:
    """The pairs of one group: ``names`` are its words in code-point order, by whose
    places ``counted`` gives them."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches)
        self.hour, self.shared = rows["hour"][0], rows["parts"][0].as_py() > 1
        self.names, self.ids, size = coded(rows["words"])
        self.n = rows["n"].to_numpy()
        first = rows["first"].to_numpy().astype(np.int64)
        end = np.cumsum(size)
        start = end - size
        self.row = np.repeat(np.arange(len(size)), size)
        # Each of the first words is paired with those from ``after`` to the end of its row.
        at = np.arange(len(self.ids))
        self.after = np.where((first == size)[self.row], at + 1, (start + first)[self.row])
        self.partners = np.where(at < (start + first)[self.row], end[self.row] - self.after, 0)
        given = rows["vertex_id"].is_valid().to_numpy()
        self.vertex_ids = np.zeros(len(self.names), np.int64)
        self.vertex_ids[self.ids[start[given]]] = rows["vertex_id"].drop_null().to_numpy()

    def counted(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(a, b, weight) with a < b, in chunks.  A pair is in one chunk only."""
        words = len(self.names)
        by_word = np.argsort(self.ids, kind="stable")
        ends = np.searchsorted(self.ids[by_word], np.arange(words), side="right")
        done = np.concatenate([[0], np.cumsum(self.partners[by_word])])
        at = 0
        while at < len(by_word):
            # Whole words up to CHUNK pairs, one word at least.
            word = self.ids[by_word[at]]
            last = max(word, np.searchsorted(done[ends], done[at] + CHUNK, side="right") - 1)
            mine = by_word[at:ends[last]]
            at = ends[last]
            count = self.partners[mine]
            other = np.repeat(self.after[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
            pair = np.repeat(self.ids[mine] * words, count) + self.ids[other]
            if not len(pair):
                continue
            order = np.argsort(pair)
            pair = pair[order]
            new = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
            a, b = np.divmod(pair[new], words)
            yield np.minimum(a, b), np.maximum(a, b), np.add.reduceat(np.repeat(self.n[self.row[mine]], count)[order], new)


def linked(sets: DataFrame) -> DataFrame:
    """(hour, shared, src, dst) linking each word dst that a set has with others to the
    smallest word src that sets of its group connect it to, itself included.

    ``shared`` says that the hour was dealt over several groups, whose links together
    connect its words.  ``sets`` is read twice, so give a stored table."""
    sets = sets.filter(F.size("words") > 1)
    parts = sets.groupBy("hour").agg(F.ceil(F.sum(F.size("words")) / GROUP_WORDS).cast("int").alias("parts"))
    grouped = sets.join(F.broadcast(parts), "hour").select(
        "hour", "parts", F.pmod(F.xxhash64("words"), F.col("parts")).alias("i"), "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        names, ids, size = coded(rows["words"])
        root = connected(len(names), ids, size)
        yield pa.RecordBatch.from_pydict({
            "hour": pa.repeat(rows["hour"][0], len(names)), "shared": pa.repeat(rows["parts"][0].as_py() > 1, len(names)),
            "src": names.take(pa.array(root)), "dst": names})

    return grouped.groupBy("hour", "parts", "i").applyInArrow(run, "hour timestamp, shared boolean, src string, dst string")


def weighed(sets: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """(hour, src, dst, weight) of every pair of words, and with ``vertices`` the ids of both."""
    numbered = vertices is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Pairs(batches)
        for a, b, weight in pairs.counted():
            for k in range(0, len(a), 100_000):
                src, dst = a[k:k + 100_000], b[k:k + 100_000]
                ids = {"src_id": pairs.vertex_ids[src], "dst_id": pairs.vertex_ids[dst]} if numbered else {}
                yield pa.RecordBatch.from_pydict({
                    "hour": pa.repeat(pairs.hour, len(src)), "src": pairs.names.take(pa.array(src)),
                    "dst": pairs.names.take(pa.array(dst)), **ids, "weight": weight[k:k + 100_000]})

    ids = "src_id long, dst_id long, " if numbered else ""
    return dealt(sets, vertices).groupBy(*GROUP).applyInArrow(run, f"hour timestamp, src string, dst string, {ids}weight long")


def small_groups(v: np.ndarray, u: np.ndarray, within: np.ndarray, full: np.ndarray, rounds: int, min_size: int,
                 max_size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(round, words, roots): the words of each round's components of min_size..max_size
    words, and the smallest word of each one's.  A component whose smallest word was in
    one of an earlier round is left out.

    ``u`` are the neighbours of words ``v`` that have fewer than ``max_size`` of them,
    which word w has from round ``full[w]`` on.  An edge is in the first ``within`` rounds."""
    taken = np.zeros(len(full), bool)
    for r in range(rounds):
        now = (full[v] <= r) & (r < within)
        a, b = v[now], u[now]
        ends = full[b] <= r  # otherwise b has more neighbours, and the component is a large one
        root = connected(len(full), np.stack([a[ends], b[ends]], axis=1).ravel(), np.full(ends.sum(), 2))
        words = np.unique(a)
        size = np.bincount(root[words], minlength=len(full))
        small = (size >= min_size) & (size <= max_size)
        small[root[a[~ends]]] = False
        words = words[small[root[words]]]
        new = words[~taken[root[words]]]
        taken[words] = True
        new = new[np.argsort(root[new], kind="stable")]
        yield r, new, root[new]


def near_words(sets: DataFrame, rounds: int, min_weight: int, weight_step: int, min_size: int, max_size: int) -> DataFrame:
    """(hour, v, u, within, words): the topics of each hour that one group holds, and for
    the others the edges of words with few neighbours.

    A topic has its smallest word as ``v``, its round as ``within`` and its ``words``.  An
    edge has no ``words``; it is in round r if its weight is min_weight + r * weight_step
    at least, which holds in the first ``within`` rounds.  A word of a topic has fewer than
    ``max_size`` neighbours.  So of a word's edges only the heaviest ``max_size`` decide,
    and a group returns no more."""
    few = max_size - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Pairs(batches)
        words = len(pairs.names)
        seen = np.zeros((words, rounds + 1), np.int64)  # edges by the number of rounds that they are in
        kept = []
        for a, b, weight in pairs.counted():
            within = np.clip((weight - min_weight) // weight_step + 1, 0, rounds)
            a, b, within = (x[within > 0] for x in (a, b, within))
            v, u, within = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([within, within])
            seen += np.bincount(v * (rounds + 1) + within, minlength=seen.size).reshape(seen.shape)
            degree = seen[:, ::-1].cumsum(axis=1)[:, ::-1]
            light = degree[v, within] <= few
            kept.append((v[light], u[light], within[light]))
        if not kept:
            return
        v, u, within = (np.concatenate(x) for x in zip(*kept))
        light = degree[v, within] <= few
        v, u, within = v[light], u[light], within[light]
        full = (degree[:, 1:] > few).sum(axis=1)  # the word has more neighbours in so many first rounds
        named = lambda ids: pairs.names.take(pa.array(ids))
        if not pairs.shared:
            for r, members, root in small_groups(v, u, within, full, rounds, min_size, max_size):
                topics, start = np.unique(root, return_index=True)
                yield pa.RecordBatch.from_pydict({
                    "hour": pa.repeat(pairs.hour, len(topics)), "v": named(topics), "u": pa.nulls(len(topics), pairs.names.type),
                    "within": np.full(len(topics), r, np.int32),
                    "words": pa.ListArray.from_arrays(np.append(start, len(root)).astype(np.int32), named(members))})
            return
        # The rest of a word's few + 1 heaviest edges are in just its ``full`` rounds; which they are doesn't matter.
        more = np.repeat(np.arange(words), np.where(full > 0, few + 1 - np.bincount(v, minlength=words), 0))
        yield pa.RecordBatch.from_pydict({
            "hour": pa.repeat(pairs.hour, len(v) + len(more)), "v": named(np.concatenate([v, more])),
            "u": pa.concat_arrays([named(u), pa.nulls(len(more), pairs.names.type)]),
            "within": np.concatenate([within, full[more]]).astype(np.int32),
            "words": pa.nulls(len(v) + len(more), pa.list_(pairs.names.type))})

    return dealt(sets).groupBy(*GROUP).applyInArrow(run, "hour timestamp, v string, u string, within int, words array<string>")


def few_neighbours(edges: DataFrame, few: int) -> DataFrame:
    """(hour, round, v, u): the neighbours u of each word v, in the rounds in which it
    has 1 to ``few`` of them, from the edges of :func:`near_words`."""
    heaviest = edges.groupBy("hour", "v").agg(F.sort_array(F.collect_list(F.struct("within", "u")), asc=False).alias("edges"))
    full = F.coalesce(F.get("edges", F.lit(few))["within"], F.lit(0))
    return heaviest.select("hour", "v", full.alias("full"), F.explode("edges").alias("e")).filter("e.within > full") \
        .select("hour", F.explode(F.sequence("full", F.col("e.within") - 1)).alias("round"), "v", "e.u")
