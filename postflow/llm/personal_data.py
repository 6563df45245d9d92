"""Finding personal data: patterns, and a skip-chain random field beyond them.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  People
repeat such data in other forms: a phone number without its country code, a
card number with dots, an address with ``(at)``.  A conditional random field
over a document's mentions finds these.

* Nodes are mentions: what the patterns found, with its kind as observed, and
  other long numbers and disguised addresses, whose kind is open.
* Each open mention has a potential for every kind, by its form: an address, or
  a number of so many digits; neighbours in the text have one for their pair of kinds.  Both are
  log-frequencies fitted on a bounded sample of documents.
* Skip edges join distant mentions that repeat each other, by their last seven
  digits or by the letters and digits of an address; their potential favours
  equal kinds.  Each mention is joined to the one before it that is alike, so
  edges grow with the mentions, not with their pairs.

Loopy belief propagation passes messages along all edges of a document, and an
open mention is reported when its belief in one kind reaches ``BELIEF``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped
from postflow.llm.tables import documents, texts

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the label of mentions that aren't personal data
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Open mentions: numbers of seven digits or more in any writing, and disguised addresses.
NUMBER = re.compile(r"(?<![A-Za-z0-9])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])")
DISGUISED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[{]at[)\]}] ?[A-Za-z0-9-]+(?:(?:\.| ?[(\[{]dot[)\]}] ?)[A-Za-z0-9-]+)+", re.I)
SIGNS = re.compile(r" ?[(\[{](?:at|dot)[)\]}] ?|[^a-z0-9]+")

SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 20_000
SKIP_WEIGHT = 8.0
PRIOR = 5.0
BELIEF = 0.9
ROUNDS = 20
# Forms of a mention besides its number of digits, which is 20 at most.
ADDRESS, IP_ADDRESS = 0, 21
COUNTS = ["n_email", "n_ip", "n_card", "n_phone"]


class Span(NamedTuple):
    """Characters start .. end - 1 of a text, and the kind of data there."""

    kind: int
    start: int
    end: int


def luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _byte(digits: str) -> bool:
    """Whether a number is at most 255; it may be longer than ``int`` reads."""
    short = digits.lstrip("0")
    return len(short) < 4 and int(short or "0") <= 255


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield Span(0, start, end)
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and then by start; kinds may overlap."""
    found = list(_emails(text))
    found += (Span(1, *m.span()) for m in IP.finditer(text) if all(_byte(p) for p in m[0].split(".")))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(Span(2, *m.span()))
    found += (Span(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15)
    return found


class Mention(NamedTuple):
    """A node of the field: ``key`` is equal for mentions that repeat each other;
    ``form`` is its number of digits, ADDRESS or IP_ADDRESS."""

    span: Span
    form: int
    key: str


def mentions(text: str, found: list[Span]) -> list[Mention]:
    """Pattern spans and open mentions of a text by position; the latter have kind OTHER."""
    taken = sorted((s.start, s.end) for s in found)
    spans, i, last = list(found), 0, 0
    for start, end in sorted(m.span() for p in (NUMBER, DISGUISED) for m in p.finditer(text)):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start >= last and not (i < len(taken) and taken[i][0] < end):
            spans.append(Span(OTHER, start, end))
            last = end
    out = []
    for span in sorted(spans, key=lambda s: (s.start, s.end, s.kind)):
        plain = SIGNS.sub("", text[span.start:span.end].lower())
        number = plain.isdigit() and span.kind != 1
        form = min(len(plain), 20) if number else IP_ADDRESS if span.kind == 1 else ADDRESS
        out.append(Mention(span, form, plain[-7:] if number else plain))
    return out


class Field(NamedTuple):
    """Log-potentials: ``own`` by (form, label), ``next`` by (label, label)."""

    own: np.ndarray
    next: np.ndarray

    def beliefs(self, nodes: list[Mention]) -> np.ndarray:
        """Each mention's probability of every label, by loopy belief propagation."""
        unary = np.stack([self.own[m.form] if m.span.kind == OTHER
                          else np.where(np.arange(OTHER + 1) == m.span.kind, 0.0, -50.0) for m in nodes])
        edges, weights, latest = [], [], {}
        same = SKIP_WEIGHT * np.eye(OTHER + 1)
        for i, m in enumerate(nodes):
            if i:
                edges.append((i - 1, i))
                weights.append(self.next)
            if m.key in latest:
                edges.append((latest[m.key], i))
                weights.append(same)
            latest[m.key] = i
        if edges:
            a, b = np.array(edges).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            pair = np.concatenate([weights, np.transpose(weights, (0, 2, 1))])
            back = np.roll(np.arange(len(source)), len(a))
            sent = np.zeros((len(source), OTHER + 1))
            for _ in range(ROUNDS):
                total = unary.copy()
                np.add.at(total, target, sent)
                before = total[source] - sent[back]
                new = np.logaddexp.reduce(before[:, :, None] + pair, axis=1)
                new -= new.max(axis=1, keepdims=True)
                if np.abs(new - sent).max() < 1e-4:
                    break
                sent = (sent + new) / 2  # damped, so that loops settle
            np.add.at(unary, target, sent)
        unary -= np.logaddexp.reduce(unary, axis=1, keepdims=True)
        return np.exp(unary)


def _label(mention: Mention, known: dict[str, int]) -> int:
    """The kind of a mention of the sample, given the kinds of what the patterns found."""
    if mention.span.kind != OTHER:
        return mention.span.kind
    return known.get(mention.key, 0 if mention.form == ADDRESS else OTHER)


def fit(sample: list[str]) -> Field:
    """Potentials from the kinds of the mentions of a sample.

    Open mentions that repeat a pattern span have its kind, and disguised
    addresses are addresses.  Other numbers count as no personal data, but as
    nobody checked them, they don't make a kind less likely than it is without
    any sample.  So a repeat is found however many numbers there are."""
    # Without evidence, a number is no personal data, and a disguised address is an address.
    own, pairs = np.full((IP_ADDRESS + 1, OTHER + 1), 0.1), np.ones((OTHER + 1, OTHER + 1))
    own[:, OTHER] = PRIOR
    own[ADDRESS, [0, OTHER]] = PRIOR, 0.1
    for text in sample:
        nodes = mentions(text, pattern_spans(text))
        known = {m.key: m.span.kind for m in nodes if m.span.kind != OTHER}
        kinds = [(m.form, _label(m, known)) for m in nodes]
        for form, kind in kinds:
            own[form, kind] += 1
        for (_, a), (_, b) in zip(kinds, kinds[1:]):
            pairs[a, b] += 1
    own[:, :OTHER] = np.maximum(own[:, :OTHER], own[:, OTHER:] * (0.1 / PRIOR))
    # A pair counts for what it says beyond the frequencies of its two kinds.
    share = pairs / pairs.sum()
    gain = np.log(share / (share.sum(axis=1, keepdims=True) * share.sum(axis=0)))
    return Field(np.log(own / own.sum(axis=1, keepdims=True)), np.clip(gain, -1, 1))


def fitted(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit on at most ``sample_documents`` documents that hold digits or an
    address, one for each bucket of a hash, of up to SAMPLE_CHARS characters."""
    some = texts(docs).filter(F.col("text").rlike("[0-9@]{2}") & (F.length("text") <= SAMPLE_CHARS))
    order = F.xxhash64("doc_id")
    rows = (some.groupBy(F.pmod(order, F.lit(sample_documents)).alias("bucket"))
            .agg(F.min_by("doc_id", order).alias("doc_id")))
    return fit([r.text for r in some.join(F.broadcast(rows), "doc_id").select("text").toLocalIterator()])


def personal_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """(pattern spans, further spans of the field), each by kind and start."""
    base = pattern_spans(text)
    nodes = mentions(text, base)
    more = []
    if any(m.span.kind == OTHER for m in nodes):
        for m, belief in zip(nodes, field.beliefs(nodes)):
            if m.span.kind == OTHER and belief[:OTHER].max() >= BELIEF:
                more.append(Span(int(belief.argmax()), m.span.start, m.span.end))
    return base, sorted(more)


def written(spans: list[Span]) -> str:
    """kind:start:end of each span by kind, then start, joined by commas."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


def _found(column: pa.Array, field: Field) -> list[tuple[str, list[Span], list[Span]]]:
    """(text, pattern spans, further spans) of each text that may hold any."""
    column = pc.fill_null(column, "")
    some = pc.match_substring_regex(column, "[0-9@]|(?i:[(\\[{]at[)\\]}])").to_pylist()
    return [(text, *personal_spans(text, field)) if hit else (text, [], [])
            for text, hit in zip(column.to_pylist(), some)]


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every row
    of (doc_id, text).

    Counts and the digest are those of the pattern spans; ``spans`` lists all.
    Positions count code points, ends exclusive.  An empty text has none."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _found(batch.column("text"), field)
        counts = [pa.array([sum(s.kind == k for s in base) for _, base, _ in found], pa.int64()) for k in range(OTHER)]
        digests = pa.array([hashlib.sha256(written(base).encode()).hexdigest() for _, base, _ in found])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, digests, pa.array([written(base + more) for _, base, more in found])],
            ["doc_id", *COUNTS, "base_sha256", "spans"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(mapped(step), schema)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; spans
    that overlap become one, named for the first."""
    out, end = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= end:
            out += text[end:s.start], f"<{KINDS[s.kind].upper()}>"
        end = max(end, s.end)
    return "".join(out) + text[end:]


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked; missing
    texts stay missing."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("text")
        plain = [masked(text, base + more) for text, base, more in _found(column, field)]
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, "text", pa.array(plain, column.type, mask=np.asarray(column.is_null())))

    return docs.mapInArrow(mapped(step), docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of a folder."""
    docs = documents(spark, data_dir)
    return find_personal_data(docs, fitted(docs))
