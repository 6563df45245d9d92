"""Hourly word graphs and their connected components.

Vertices are (hour, word); an edge joins two distinct words used in the same
post, weighted by the number of posts of the hour holding both.  All hours
are processed together: ``hour`` is part of every key.

Components use the large-star / small-star alternation of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each step is a
``groupBy`` and a join over edges, converging in a logarithmic number of
rounds rather than the graph diameter.  Every round is checkpointed so the
plan stays small; a component is named by its smallest word (code-point
order, which is Spark's binary string order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.arrays import explode_items
from postflow.operators.pairs import linked, weighed
from postflow.session import materialize

MAX_ROUNDS = 64


def word_edges(sets: DataFrame) -> DataFrame:
    """(hour, src, dst, weight): posts of the hour containing both words, for
    each pair src < dst.  ``sets`` holds (hour, words, n): sorted distinct words
    and the number of posts having them.

    Pairs are counted in the tasks that hold the posts, so none is shuffled.
    ``sets`` is read twice, so give a stored table."""
    return weighed(sets)


def heavy_edges(sets: DataFrame, min_weight: int) -> DataFrame:
    """(hour, src, dst, weight) for the edges of weight >= min_weight only.

    Such an edge joins two words that each occur in at least min_weight
    posts of the hour, so every set first drops its words used by fewer
    posts; only pairs of the remaining words are formed.  Rare words, most
    of a long post's words, then cost one token row each instead of a row
    per pair."""
    if min_weight <= 1:
        return word_edges(sets)
    # The ids tell sets apart within one pass and are not kept.
    tokens = explode_items(sets.withColumn("set_id", F.monotonically_increasing_id()),
                           "words", "word", "set_id", "hour", "n")
    common = (tokens.groupBy("hour", "word").agg(F.sum("n").alias("posts"))
              .filter(F.col("posts") >= min_weight).select("hour", "word"))
    kept = (tokens.join(common, ["hour", "word"], "left_semi")
            .groupBy("set_id", "hour", "n").agg(F.array_sort(F.collect_list("word")).alias("words"))
            .filter(F.size("words") > 1))
    return word_edges(materialize(kept, "kept-sets")).filter(F.col("weight") >= min_weight)


def star_edges(sets: DataFrame) -> DataFrame:
    """(hour, src, dst) linking each post's smallest word to its other words.

    The words of one post form a clique in the co-occurrence graph; for
    connectivity at weight >= 1 a star through the smallest word is
    equivalent, and it has one edge per word instead of one per pair.  A
    link repeats once per set it comes from; the component operators drop
    repeats in their first shuffle."""
    others = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    # get() is null for a post without words, which has no links anyway.
    return explode_items(sets.select("hour", F.get("words", 0).alias("src"), others.alias("others")),
                         "others", "dst", "hour", "src")


def vocabulary(sets: DataFrame) -> DataFrame:
    """(hour, word, vertex_id): the hour's distinct words with ids unique in
    the hour.  Ids are assigned once and checkpointed, so every reader of the
    result sees the same ids."""
    words = explode_items(sets, "words", "word", "hour").distinct()
    return materialize(words.withColumn("vertex_id", F.monotonically_increasing_id()))


def encode_edges(sets: DataFrame, vocab: DataFrame) -> DataFrame:
    """(hour, src, dst, src_id, dst_id, weight): the edges of :func:`word_edges` with the
    vertex ids of both ends.

    Ids meet their words where the pairs are counted, so edges are never joined.
    ``sets`` is read twice, so give a stored table."""
    return weighed(sets, vocab)


def _large_star(e: DataFrame) -> DataFrame:
    # Link every strictly larger neighbour of u to the smallest vertex of
    # u's closed neighbourhood.
    sym = e.select("hour", F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select("hour", F.col("b").alias("u"), F.col("a").alias("v")))
    mins = sym.groupBy("hour", "u").agg(F.min("v").alias("m"))
    return (sym.filter(F.col("v") > F.col("u")).join(mins, ["hour", "u"])
            .select("hour", F.col("v").alias("a"), F.least("m", "u").alias("b"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # Point u and all its smaller neighbours at the smallest of them.
    down = e.select("hour", F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    mins = down.groupBy("hour", "u").agg(F.min("v").alias("m"))
    linked = down.join(mins, ["hour", "u"])
    out = linked.select("hour", F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        mins.select("hour", F.col("u").alias("a"), F.col("m").alias("b")))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _same(x: DataFrame, y: DataFrame) -> bool:
    diff = x.join(y.withColumn("_y", F.lit(True)), ["hour", "a", "b"], "full_outer") \
        .filter(F.col("_y").isNull() | F.col("_x").isNull())
    return diff.isEmpty()


def components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(hour, word, component) for every end of an edge of (hour, src, dst)."""
    e = materialize(edges.select("hour", F.col("src").alias("a"), F.col("dst").alias("b"))
                    .filter(F.col("a") != F.col("b")).distinct())
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(e)))
        if _same(e.withColumn("_x", F.lit(True)), nxt):
            e = nxt
            break
        e = nxt
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # e is now a set of stars: every edge points a vertex at its component root.
    leaves = e.select("hour", F.col("a").alias("word"), F.col("b").alias("component"))
    roots = e.select("hour", F.col("b").alias("word"), F.col("b").alias("component"))
    return leaves.unionByName(roots).distinct()


def set_components(sets: DataFrame) -> DataFrame:
    """(hour, word, component) of the words that a set has with others, as
    :func:`components` gives them for all edges.

    Words are connected where the sets are.  Only an hour with very many words is
    dealt over several tasks, and then their links, at most one a word each, are
    joined up.  ``sets`` is read twice, so give a stored table."""
    links = materialize(linked(sets), "links")
    whole = links.filter(~F.col("shared")).select("hour", F.col("dst").alias("word"), F.col("src").alias("component"))
    return whole.unionByName(components(links.filter("shared").select("hour", "src", "dst")))


def pairs_of(edges: DataFrame, *keys: str) -> DataFrame:
    """(*keys, a, b) with a < b, once for each pair of different words that an edge joins."""
    return (edges.select(*keys, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def small_components(pairs: DataFrame, min_size: int, max_size: int,
                     keys: tuple[str, ...] = ("hour",)) -> DataFrame:
    """(*keys, topic, size, words) for the components of min_size..max_size
    words of each graph (one graph per value of ``keys``), without labelling
    the large components.  ``pairs`` are those of :func:`pairs_of`.

    A component of at most k words has every degree below k and diameter at
    most k - 1.  So a vertex of degree >= k, or next to one, is settled at
    once as lying in a large component; only the edges between the other
    vertices (all of degree below k) take part in the search.  There each
    vertex keeps the sorted set of words it has reached (at most k + 1) and
    a ``full`` flag; k rounds of merging the neighbours' sets give every
    vertex of a small component exactly its component, while every vertex
    of a larger one reaches k + 1 words or a settled vertex and is flagged.
    Every group in the search holds fewer than k rows, so a hub word never
    concentrates work in one task, and the rounds touch only the sparse
    remainder of the graph."""
    keys = list(keys)
    pairs = materialize(pairs)
    sym = pairs.select(*keys, F.col("a").alias("v"), F.col("b").alias("u")).unionByName(
        pairs.select(*keys, F.col("b").alias("v"), F.col("a").alias("u")))
    degree = materialize(sym.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("deg")))
    few = degree.filter(F.col("deg") < max_size).select(*keys, "v")
    # Hub words leave here: only the few neighbours of low-degree vertices are
    # looked up and written, once for the vertex states and the search links.
    return closed_groups(sym.join(few, [*keys, "v"], "left_semi").join(
        degree.select(*keys, F.col("v").alias("u"), F.col("deg").alias("deg_u")), [*keys, "u"]), min_size, max_size, keys)


def closed_groups(with_deg: DataFrame, min_size: int, max_size: int, keys: list[str]) -> DataFrame:
    """The search of :func:`small_components` over (*keys, v, u, deg_u): all neighbours
    u of every vertex v of degree below ``max_size``, and the degree of u."""
    cap = max_size + 1
    with_deg = materialize(with_deg)
    # Low-degree vertices, flagged when a neighbour has degree >= k.  One with
    # no other neighbours is settled and leaves the search.
    low = materialize(
        with_deg.groupBy(*keys, "v").agg(F.max("deg_u").alias("nb_max"), F.min("deg_u").alias("nb_min"))
        .filter(F.col("nb_min") < max_size)
        .select(*keys, "v", F.array("v").alias("reach"), (F.col("nb_max") >= max_size).alias("full")))
    links = materialize(with_deg.filter(F.col("deg_u") < max_size).select(*keys, "v", "u"))
    state = low
    none = F.array().cast("array<string>")
    for _ in range(max_size):
        seen = links.join(state.select(*keys, F.col("v").alias("u"),
                                       F.col("reach").alias("r"), F.col("full").alias("f")),
                          [*keys, "u"])
        merged = seen.groupBy(*keys, "v").agg(
            F.flatten(F.collect_list("r")).alias("nr"), F.max("f").alias("nf"))
        grown = state.join(merged, [*keys, "v"], "left").select(
            *keys, "v",
            F.array_sort(F.array_distinct(F.concat("reach", F.coalesce("nr", none)))).alias("reach"),
            (F.col("full") | F.coalesce("nf", F.lit(False))).alias("full"))
        state = materialize(grown.select(
            *keys, "v", F.slice("reach", 1, cap).alias("reach"),
            (F.col("full") | (F.size("reach") >= cap)).alias("full")))
    small = state.filter(~F.col("full") & F.size("reach").between(min_size, max_size))
    return (small.select(*keys, F.col("reach")[0].alias("topic"),
                         F.size("reach").cast("long").alias("size"), F.col("reach").alias("words"))
            .dropDuplicates([*keys, "topic"]))


def small_set_components(sets: DataFrame, min_size: int, max_size: int) -> DataFrame:
    """The components of min_size..max_size words over all edges, as of :func:`small_components`.

    No word of one lies in a larger set.  So only small sets are linked, and a
    component found there is dropped if a larger set has one of its words.
    ``sets`` is read twice, so give a stored table."""
    found = materialize(small_components(pairs_of(star_edges(sets.filter(F.size("words") <= max_size)), "hour"), min_size, max_size))
    larger = explode_items(sets.filter(F.size("words") > max_size), "words", "word", "hour").distinct()
    joined = found.select("hour", "topic", F.explode("words").alias("word")).join(larger, ["hour", "word"], "left_semi")
    return found.join(joined.select("hour", "topic").distinct(), ["hour", "topic"], "left_anti")
