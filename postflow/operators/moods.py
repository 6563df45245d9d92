"""Mood tagging: the set of moods whose lexicon terms occur in a text.

Matching is a case-sensitive substring test without word boundaries, so a
term inside a longer word matches.  A naive plan tests every term against
every post (posts x terms substring scans).  Here a lexicon of up to
``MAX_SHIPPED`` terms is shipped once to each Python worker and compiled into
an Aho-Corasick automaton, so each text is scanned once; texts travel to Python
in Arrow batches.  A longer lexicon stays a table, and the pieces of each text
that are as long as some term are joined with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.arrays import explode_items
from postflow.session import materialize

# Most terms shipped to the workers.
MAX_SHIPPED = 500_000


def mood_tagger(lexicon: DataFrame, max_shipped: int = MAX_SHIPPED) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``moods`` to rows with a ``text``: the distinct moods
    of the text, sorted; [] for null text or no match.

    The lexicon is read here, once."""
    terms = lexicon.select("term", "mood").filter(
        F.col("term").isNotNull() & (F.col("term") != "") & F.col("mood").isNotNull()).distinct()
    if terms.limit(max_shipped + 1).count() > max_shipped:
        lengths = [row[0] for row in terms.select(F.length("term")).distinct().collect()]
        return lambda rows: _joined_moods(rows, terms, lengths)
    by_term: dict[str, set[str]] = {}
    for row in terms.collect():
        by_term.setdefault(row["term"], set()).add(row["mood"])
    if not by_term:
        return lambda rows: rows.withColumn("moods", F.array().cast("array<string>"))
    moods = _automaton_moods(lexicon.sparkSession, by_term)
    return lambda rows: rows.withColumn("moods", moods(F.col("text")))


def _automaton_moods(spark: SparkSession, by_term: dict[str, set[str]]) -> Callable[[Column], Column]:
    n_moods = len(set().union(*by_term.values()))
    shipped = spark.sparkContext.broadcast(sorted((t, tuple(sorted(m))) for t, m in by_term.items()))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # One automaton per task, built from the shipped lexicon.
        auto = ahocorasick.Automaton()
        for term, moods in shipped.value:
            auto.add_word(term, moods)
        auto.make_automaton()
        for texts in batches:
            out = []
            for s in texts:
                found: set[str] = set()
                if isinstance(s, str) and s:
                    for _, moods in auto.iter(s):
                        found.update(moods)
                        if len(found) == n_moods:
                            break
                out.append(sorted(found))
            yield pd.Series(out)

    return tag


def _joined_moods(rows: DataFrame, terms: DataFrame, lengths: list[int]) -> DataFrame:
    # Rows are numbered and stored first, so that both uses see the same numbers.
    numbered = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()), "mood-rows")
    pieces = numbered.select("row_id", "text", F.explode(F.array(*map(F.lit, lengths))).alias("k")) \
        .filter(F.length("text") >= F.col("k")) \
        .select("row_id", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("text") - F.col("k") + 1),
            lambda i: F.col("text").substr(i, F.col("k")))).alias("term"))
    found = pieces.join(terms, "term").groupBy("row_id") \
        .agg(F.array_sort(F.collect_set("mood")).alias("moods"))
    return numbered.join(found, "row_id", "left").drop("row_id") \
        .withColumn("moods", F.coalesce("moods", F.array().cast("array<string>")))


def post_moods(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per (seq, mood) for each post and each mood it carries."""
    return explode_items(mood_tagger(lexicon)(posts), "moods", "mood", "seq", "mid")
