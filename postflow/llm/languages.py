"""Language identification by cross-parsing.

A text is parsed against labelled text of each language: the longest phrase
that occurs there is taken off, then the next, to the end.  Text of the same
language needs the fewest phrases (Ziv and Merhav, "A measure of relative
entropy between individual sequences with application to universal
classification", 1993).

The labelled text of a language is held as a suffix automaton, whose paths are
just its phrases, so a phrase ends where the automaton has no transition.
Phrases are normalised by the logarithm of the length of the labelled text, as
longer text holds longer phrases.  Texts are parsed in stretches of ``STRETCH``
characters, all stretches of a batch in step, which costs each language the
same extra phrases.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped, ranges, starts_of
from postflow.llm.tables import DOCUMENTS
from postflow.tables import load

UNKNOWN = "und"
# The model is fitted on at most this many documents a language, on the first
# MAX_CHARS characters of each, and on TRAIN_CHARS characters in all.
TRAIN_DOCUMENTS = 64
MAX_CHARS = 10_000
TRAIN_CHARS = 40_000
ALPHABET = 64  # the commonest characters of the labelled text; the rest is one
STRETCH = 256


def suffix_automaton(codes: list[int], size: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``codes``: a table of
    (state, code) with -1 where no substring goes on.  State 0 is its start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[p] + 1 < length[q]:  # split off the shorter strings of q
                clone = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = clone
                    p = link[p]
                link[q] = q = clone
            link[new] = q
        last = new
    table = np.full((len(steps), size), -1, np.int32)
    for state, known in enumerate(steps):
        for c, to in known.items():
            table[state, c] = to
    return table


class LanguageModel:
    """Automata of several languages over one alphabet; picklable and bounded by
    TRAIN_CHARS for each language."""

    def __init__(self, labelled: dict[str, str]):
        """``labelled``: text of each language."""
        self.languages = sorted(labelled)
        plain = {name: self._plain(labelled[name]) for name in self.languages}
        codes, counts = np.unique(np.concatenate([*plain.values(), np.zeros(1, np.uint32)]), return_counts=True)
        self.bits = np.array([np.log2(len(plain[name]) + 2) for name in self.languages])
        self.codes = np.zeros(0x110000, np.uint8)
        common = codes[np.argsort(-counts, kind="stable")[:ALPHABET - 1]]
        self.codes[common] = np.arange(1, len(common) + 1)
        self.tables = [self._phrases(suffix_automaton(self.codes[plain[name]].tolist(), ALPHABET))
                       for name in self.languages]

    @staticmethod
    def _plain(text: str) -> np.ndarray:
        """Code points in lower case, with runs of other characters than letters as one space."""
        return np.frombuffer(" ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
                             .encode("utf-32-le"), np.uint32)

    @staticmethod
    def _phrases(table: np.ndarray) -> np.ndarray:
        """Transitions that begin a new phrase where none goes on; such steps are odd."""
        restart = np.where(table[0] < 0, 0, table[0])
        return np.where(table < 0, 2 * restart + 1, 2 * table).astype(np.int32)

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(letters of each text, normalised phrases of each text in each language)."""
        lower = pc.utf8_lower(texts.cast(pa.large_string()))
        words = pc.replace_substring_regex(lower, r"[^\pL]+", " ")
        chars = np.asarray(pc.utf8_length(words), dtype=np.int64)
        codes = self.codes[np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)]
        letters = np.asarray(pc.count_substring_regex(words, r"\pL"), dtype=np.int64)
        stretches = -(-chars // STRETCH)
        number = ranges(np.zeros_like(stretches), stretches)
        at = np.repeat(starts_of(chars), stretches) + STRETCH * number
        left = np.minimum(np.repeat(chars, stretches) - STRETCH * number, STRETCH)
        owner = np.repeat(np.arange(len(chars)), stretches)
        order = np.argsort(-left, kind="stable")  # finished stretches drop off the end
        at, left, owner = at[order], left[order], owner[order]
        going = np.searchsorted(-left, -np.arange(STRETCH), side="left")
        steps = [codes[at[:n] + i] for i, n in enumerate(going[:int(left.max(initial=0))])]
        out = np.zeros((len(chars), len(self.languages)))
        for k, table in enumerate(self.tables):
            flat, width = table.ravel(), table.shape[1]
            state, found = np.zeros(len(at), np.int64), np.ones(len(at), np.int64)
            for code in steps:
                n = len(code)
                to = flat[state[:n] * width + code]
                found[:n] += to & 1
                state[:n] = to >> 1
            out[:, k] = np.bincount(owner, found, len(chars))
        return letters, out * self.bits

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1: how much fewer
        phrases it needs than the next.  Of languages that need equally few, the
        first by name is taken.  Texts without a letter are UNKNOWN."""
        letters, phrases = self.phrases(pc.fill_null(texts, ""))
        if not self.languages:
            return [UNKNOWN] * len(letters), np.zeros(len(letters))
        best = phrases.argmin(axis=1)
        ranked = np.sort(phrases, axis=1)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(self.languages) > 1 else np.ones(len(letters))
        return ([self.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), letters.tolist())],
                np.where(letters > 0, score, 0.0))


def held_out(doc_id: Column) -> Column:
    """Documents that a model never learns from: a quarter, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, test: Callable[[Column], Column] = held_out) -> LanguageModel:
    """Learn from the text and lang of documents that aren't held out.

    Of each language, one document is drawn for each of TRAIN_DOCUMENTS buckets
    of a hash, so the driver gets a bounded sample however large the table."""
    order = F.xxhash64("doc_id")
    some = docs.filter(F.col("lang").isNotNull() & ~test(F.col("doc_id"))
                       & (F.col("text") != ""))
    drawn = (some.groupBy("lang", F.pmod(order, F.lit(TRAIN_DOCUMENTS)).alias("bucket"))
             .agg(F.min_by("doc_id", order).alias("doc_id")))
    rows = some.join(F.broadcast(drawn), ["lang", "doc_id"]).select(
        "lang", F.substring("text", 1, MAX_CHARS).alias("text"), "bucket").orderBy("lang", "bucket")
    labelled: dict[str, str] = {}
    for row in rows.toLocalIterator():
        so_far = labelled.get(row.lang, "")
        labelled[row.lang] = (so_far + " " + row.text)[:TRAIN_CHARS] if so_far else row.text[:TRAIN_CHARS]
    return LanguageModel(labelled)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score = shared.value.predict(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                          ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(mapped(step), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of a folder: doc_id, held_out, lang_pred, score."""
    docs = load(spark, data_dir, DOCUMENTS)
    return identify_languages(docs, fit(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
