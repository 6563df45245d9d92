"""Quality rules for documents, and removal of lines that a host repeats.

Two rules look at a document alone: it needs ``MIN_WORDS`` words, and runs of
eight words found more than once may cover at most ``MAX_REPEATED`` percent of
them.

The third looks across documents.  Lines are normalised and hashed, and the
distinct documents of each host that hold a line are counted.  A line held by
more than ``MAX_LINE_DOCUMENTS`` is boilerplate and is removed; a document
left with under ``MIN_LEFT`` percent of its words is depleted and rejected.

Copies of a document say nothing about boilerplate, as every line of theirs
repeats.  So for the lines above the limit, documents are counted once more by
their family: what they say in lines of their own.  A line isn't a document's
own if it is above the limit or an edited form of such a line, which shows in a
shared mark, one of the smallest hashes among its word pairs.  Near copies have
no line of their own and count once; pages with the same menu around different
texts count one by one, however short these are.

Only hashes and counts leave the texts.  They are combined before each
shuffle, so a line that stands in a third of all documents costs one row for
each task and family.  To take the lines out of the texts, the list of common
lines goes to the workers if it is short enough, and otherwise each text is joined
with the lines that it loses.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped, starts_of
from postflow.llm.tables import documents
from postflow.session import materialize

MIN_WORDS = 20
MAX_REPEATED = 30  # percent
WINDOW = 8
MAX_LINE_DOCUMENTS = 50
MIN_LEFT = 20  # percent
# Most common lines sent to every worker, at 8 bytes each.
MAX_SHIPPED = 1_000_000
SYMBOLS = "[#*$%&|<>]"
MARKS = ["mark_a", "mark_b", "mark_c", "mark_d"]
VERDICT = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
           "n_removed_words"]
STATS = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         f"n_repeat_words long, lines array<struct<hash: bigint, words: int, {', '.join(f'{m}: int' for m in MARKS)}>>")


def _per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, values, n).astype(np.int64)


def repeated_words(codes: np.ndarray, text: np.ndarray, n: int, window: int = WINDOW) -> np.ndarray:
    """For each of ``n`` texts, its words inside runs of ``window`` words (a power
    of two) that it holds twice or more.  Words come as numbers, in order."""
    runs, span = codes.astype(np.int64), 1
    while span < window and len(runs) > span:  # number the runs of 2, 4, 8 words
        runs = pd.factorize(runs[:-span] * (runs.max() + 1) + runs[span:])[0].astype(np.int64)
        span *= 2
    covered = np.zeros(len(codes) + 1, np.int64)
    if span == window:
        inside = np.flatnonzero(text[:len(runs)] == text[window - 1:])
        found = pd.factorize(text[inside] * (runs.max() + 1) + runs[inside])[0]
        twice = inside[np.bincount(found)[found] > 1] if len(inside) else inside
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + window, -1)
    return _per_text(np.cumsum(covered[:-1]) > 0, text, n)


def _marks(words: pa.Array, line: np.ndarray, n: int) -> list[np.ndarray]:
    """For each of ``n`` lines, the smallest of its word pairs by four hashes; the
    last word pairs with the end of the line.  Words come in order."""
    encoded = words.dictionary_encode()
    first = _hashes(encoded.dictionary)[np.asarray(encoded.indices)]
    second = np.append(first[1:], np.uint64(0))[:len(first)]
    second[np.flatnonzero(line[:-1] != line[1:])] = 0
    mixed = (first * np.uint64(3) + second) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    starts = starts_of(np.bincount(line, minlength=n))  # no line is without words
    return [(np.minimum.reduceat(mixed * np.uint64(factor), starts) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            if n else np.zeros(0, np.int32)
            for factor in (1, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(v) for v in values.cast(pa.large_binary()).to_pylist()),
                       np.uint64, len(values))


def normalised(lines: pa.Array) -> pa.Array:
    """Lines in lower case, with digits as 0 and outer white space trimmed."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.ascii_trim_whitespace(lines)), "[0-9]+", "0")


def text_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of STATS for a batch of (doc_id, host, text)."""
    texts, n = batch.column("text").cast(pa.large_string()), len(batch)
    split = pc.ascii_split_whitespace(texts)
    words, text = split.flatten().dictionary_encode(), np.asarray(pc.list_parent_indices(split))
    codes, distinct = np.asarray(words.indices), words.dictionary
    sizes = np.asarray(pc.utf8_length(distinct))
    real = sizes[codes] > 0  # white space at either end leaves an empty word
    codes, text = codes[real], text[real]

    lists = pc.split_pattern(texts, "\n")
    lines, owner = lists.flatten().dictionary_encode(), np.asarray(pc.list_parent_indices(lists))
    plain = normalised(lines.dictionary)
    parts = pc.ascii_split_whitespace(plain)  # an empty line has one empty part
    marks = _marks(parts.flatten(), np.asarray(pc.list_parent_indices(parts)), len(plain))
    line_words = np.where(np.asarray(pc.binary_length(plain)) > 0, np.asarray(pc.list_value_length(parts)), 0)
    held = np.asarray(lines.indices)
    owner, held = owner[line_words[held] > 0], held[line_words[held] > 0]
    again = pd.Series(owner * (len(line_words) + 1) + held).duplicated().to_numpy()

    # Each normalised line once for each text, with all the words that it has there.
    kept = pd.DataFrame({"owner": owner, "hash": _hashes(plain).view(np.int64)[held], "words": line_words[held]}
                        | {name: mark[held] for name, mark in zip(MARKS, marks)})
    kept = kept.groupby(["owner", "hash"], as_index=False).agg({"words": "sum"} | dict.fromkeys(MARKS, "first"))
    ends = np.concatenate([[0], np.cumsum(np.bincount(kept["owner"], minlength=n))])
    per_text = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(kept["hash"], pa.int64()), *(pa.array(kept[c], pa.int32()) for c in ["words", *MARKS])],
        ["hash", "words", *MARKS]))
    columns = {
        "doc_id": batch.column("doc_id"), "host": batch.column("host"),
        "n_words": np.bincount(text, minlength=n), "word_chars": _per_text(sizes[codes], text, n),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
        "n_dup_lines": _per_text(again, owner, n), "n_repeat_words": repeated_words(codes, text, n),
        "lines": per_text}
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in columns.values()],
                                      list(columns))


def boilerplate(stats: DataFrame, max_line_documents: int = MAX_LINE_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """(host, hash) of all lines to remove, and (doc_id, hash, words) of the documents
    that hold them, from rows of STATS."""
    lines = stats.select("doc_id", "host", F.explode("lines").alias("line")).select("doc_id", "host", "line.*")
    # Both lists are written, so that Spark knows they are short and needn't shuffle all lines to join them.
    frequent = materialize(lines.groupBy("host", "hash")
                           .agg(F.count(F.lit(1)).alias("documents"), *(F.min(m).alias(m) for m in MARKS))
                           .filter(F.col("documents") > max_line_documents).drop("documents"), "lines")
    known = frequent.select("host", F.explode(F.array(*MARKS)).alias("mark")).distinct().withColumn("known", F.lit(1))
    families = (lines.select("doc_id", "host", "hash", MARKS[0], F.explode(F.array(*MARKS)).alias("mark"))
                .join(known, ["host", "mark"], "left")
                .groupBy("doc_id", "hash").agg(F.count("known").alias("known"), F.min(MARKS[0]).alias("mark"))
                .groupBy("doc_id").agg(F.min(F.when(F.col("known") == 0, F.col("mark"))).alias("own"),
                                       F.min("mark").alias("any"))
                .select("doc_id", F.coalesce("own", "any").alias("family")))
    held = lines.select("doc_id", "host", "hash", "words").join(frequent.select("host", "hash"), ["host", "hash"])
    common = materialize(held.join(families, "doc_id").groupBy("host", "hash", "family").agg(F.lit(1).alias("one"))
                         .groupBy("host", "hash").agg(F.count("one").alias("families"))
                         .filter(F.col("families") > max_line_documents).select("host", "hash"), "lines")
    return common, held.join(common, ["host", "hash"]).select("doc_id", "hash", "words")


def _judged(docs: DataFrame, host: str, max_line_documents: int, min_words: int, min_left: int
            ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of ``quality_rules``, and both results of ``boilerplate``."""
    rows = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce("text", F.lit("")).alias("text"))
    stats = materialize(rows.mapInArrow(mapped(text_statistics, limit=4 << 20), STATS), "quality")
    common, held = boilerplate(stats, max_line_documents)
    removed = held.groupBy("doc_id").agg(F.sum("words").alias("n_removed_words"))
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    gone = F.coalesce("n_removed_words", F.lit(0))
    found = (stats.drop("lines", "host").join(removed, "doc_id", "left")
             .withColumn("n_removed_words", gone).withColumn("base_failed", base_failed)
             .withColumn("kept", ~F.col("base_failed")
                         & (100 * (F.col("n_words") - F.col("n_removed_words")) >= min_left * F.col("n_words"))))
    return found.select(VERDICT), common, held


def quality_rules(docs: DataFrame, host: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS,
                  min_words: int = MIN_WORDS, min_left: int = MIN_LEFT) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, n_removed_words.

    A missing text has no words.  Documents without a host count as one host.
    doc_id must be unique.  All columns describe the text as it came, before lines
    are removed."""
    return _judged(docs, host, max_line_documents, min_words, min_left)[0]


def _line_keys(lines: pa.Array, hosts: np.ndarray) -> np.ndarray:
    """One number for each line and the host that it stands in, given its hash."""
    return _hashes(normalised(lines.dictionary)).view(np.int64)[np.asarray(lines.indices)] ^ hosts


def without_lines(docs: DataFrame, common: DataFrame, held: DataFrame, host: str = "source",
                  max_shipped: int = MAX_SHIPPED) -> DataFrame:
    """The same rows and columns without the lines of ``boilerplate`` in ``text``."""
    names = docs.columns
    # The key of a line in its host, as _line_keys has it.
    key = F.col("hash").bitwiseXOR(F.xxhash64("host"))
    extra = "lines"
    while extra in names:
        extra += "_"
    own = F.xxhash64(F.coalesce(docs[host].cast("string"), F.lit("")))
    found = common.select(key.alias("key")).distinct().limit(max_shipped + 1).toArrow()["key"].combine_chunks()
    if len(found) <= max_shipped:
        shared = docs.sparkSession.sparkContext.broadcast(np.sort(np.asarray(found)))
        rows = docs.withColumn(extra, own)
    else:
        lost = held.groupBy(F.col("doc_id").alias(extra + "id")).agg(F.collect_list("hash").alias(extra))
        shared = None
        rows = docs.join(lost, docs["doc_id"] == lost[extra + "id"], "left").select(*(docs[c] for c in names), extra)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        column, told = batch.column("text"), batch.column(extra)
        batch = batch.drop_columns([extra])
        lists = pc.split_pattern(pc.fill_null(column, "").cast(pa.large_string()), "\n")
        lines, owner = lists.flatten().dictionary_encode(), np.asarray(pc.list_parent_indices(lists))
        if shared is not None:
            gone = np.isin(_line_keys(lines, np.asarray(told)[owner]), shared.value)
        else:
            # A document's number keeps its lines apart from those of others.
            size = np.asarray(pc.fill_null(pc.list_value_length(told), 0))
            mine = np.arange(len(batch), dtype=np.int64) << 40
            gone = np.isin(_line_keys(lines, mine[owner]), np.asarray(told.flatten()) ^ np.repeat(mine, size))
        some = np.unique(owner[gone])
        if not len(some):
            return batch
        texts, ends = column.to_pylist(), np.searchsorted(owner, np.arange(len(batch) + 1))
        for i in some.tolist():
            kept = np.flatnonzero(~gone[ends[i]:ends[i + 1]]).tolist()
            parts = texts[i].split("\n")
            texts[i] = "\n".join([parts[j] for j in kept])
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, column.type))

    return rows.mapInArrow(mapped(step), docs.schema)


def passing(docs: DataFrame, host: str = "source", max_line_documents: int = MAX_LINE_DOCUMENTS,
            min_words: int = MIN_WORDS, min_left: int = MIN_LEFT, max_shipped: int = MAX_SHIPPED) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, without the lines that
    their hosts repeat.  Missing texts stay missing."""
    found, common, held = _judged(docs, host, max_line_documents, min_words, min_left)
    # Written, so that Spark knows how short the list is and needn't shuffle the texts to join it.
    rejected = materialize(found.filter("not kept").select("doc_id"), "rejected")
    return without_lines(docs.join(rejected, "doc_id", "left_anti").select(docs.columns), common, held, host, max_shipped)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document of a folder."""
    return quality_rules(documents(spark, data_dir, "source"))
