"""Near copies of documents by SimHash fingerprints and ball hashing.

Fingerprints at most three bits apart are linked, and linked documents form
groups.  The search meets in the middle: every fingerprint emits its variants
within half the distance, and fingerprints that share a variant are close.
Variants of even parity suffice.  A fingerprint of even parity emits itself
and its 2,016 variants at two flipped bits, one of odd parity its 64 variants
at one, and any two fingerprints within three bits have one in common.

* Fingerprints that documents share are searched once.
* Variants are not shuffled one by one.  Their leading bits name a bucket; a
  fingerprint is sent once to each bucket with the flips it took to get there,
  and makes the variants of its other bits there.
* At one variant, all fingerprints are linked to the smallest of those that
  lie within one bit of it.  All these links hold, as 1 + 2 bits are within
  the distance, and they connect whatever the pairs at the variant would, so a
  group of many near copies costs one link for each, not one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.arrow import mapped, starts_of
from postflow.llm.tables import DOCUMENTS
from postflow.operators.graph import components
from postflow.session import materialize
from postflow.tables import load

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints of two flipped bits are spread over this many tasks in each bucket.
SALTS = 4
VARIANTS_AT_ONCE = 1 << 18


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, in ASCII lower case; of the whole
    sequence if it is shorter.  Words are parted by ASCII white space."""
    found = text.lower().split()
    if not found:
        return []
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    return [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in over half of them; 0 for none."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, starts_of(counts)[full], axis=0, dtype=np.int32)
        most = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little")
        out[full] = most.view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row of (doc_id, text): the 64-bit SimHash as a
    signed number.  A missing text or one without words has fingerprint 0."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
        found = [shingle_hashes(text.as_py(), words) for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        hashes = np.fromiter((h for run in found for h in run), np.uint64, int(counts.sum()))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(majority(hashes, counts).view(np.int64))], ["doc_id", "fp"])

    # A text takes many times its size here, hence smaller slices.
    return docs.select("doc_id", "text").mapInArrow(mapped(step, limit=1 << 20), "doc_id long, fp long")


def flips(low: int, high: int, bits: int) -> np.ndarray:
    """The masks with exactly ``bits`` (0 to 2) bits set among low .. high - 1."""
    one = np.uint64(1) << np.arange(low, high, dtype=np.uint64)
    if bits == 0:
        return np.zeros(1, np.uint64)
    if bits == 1:
        return one
    a, b = np.triu_indices(len(one), 1)
    return one[a] | one[b]


def _to_buckets(lead: int):
    """Send each fingerprint to the buckets of its variants: (bucket, salt, rest,
    fp), where ``rest`` flips are still to be made below the leading bits."""
    masks = {(parity, bits): flips(64 - lead, 64, bits) for parity in (0, 1) for bits in range(3 - parity)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.asarray(batch.column("fp")).view(np.uint64)
            parity = np.bitwise_count(fps) & 1
            for (odd, bits), mask in masks.items():
                own = fps[parity == odd]
                at_most = 1 if odd else 2
                for rest in {at_most - bits} | ({0} if not odd and not bits else set()):
                    # Fingerprints within a bit of a variant go to all salts of its bucket.
                    near = odd or bits + rest == 0
                    fp = np.repeat(own, len(mask))
                    bucket = ((own[:, None] ^ mask).ravel() >> np.uint64(64 - lead)).astype(np.int64)
                    salt = np.arange(SALTS) if near else None
                    if near:
                        fp, bucket, salt = np.repeat(fp, SALTS), np.repeat(bucket, SALTS), np.tile(salt, len(fp))
                    else:
                        salt = (fp * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % SALTS
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(salt, pa.int32()), pa.array(np.full(len(fp), rest), pa.int32()),
                         pa.array(np.full(len(fp), not near)), pa.array(fp.view(np.int64))],
                        ["bucket", "salt", "rest", "far", "fp"])
    return run


def _variants(bucket: np.ndarray, rest: np.ndarray, fp: np.ndarray, lead: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(variants, their fingerprints) of rows made by ``_to_buckets``, piecemeal."""
    low = np.uint64((1 << (64 - lead)) - 1)
    base = bucket.astype(np.uint64) << np.uint64(64 - lead) | fp & low
    for bits in range(3):
        mask = flips(0, 64 - lead, bits)
        at = np.flatnonzero(rest == bits)
        size = max(1, VARIANTS_AT_ONCE // len(mask))
        for i in range(0, len(at), size):
            some = at[i:i + size]
            yield (base[some, None] ^ mask).ravel(), np.repeat(fp[some], len(mask))


def _link(lead: int):
    """Links between the fingerprints that meet at a variant; a partition's rows
    come with the near ones first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: list[tuple[np.ndarray, np.ndarray]] = []
        variant = center = None

        def links(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for z, fp in found:
                at = np.minimum(np.searchsorted(variant, z), len(variant) - 1)
                hit = variant[at] == z
                a, b = fp[hit], center[at[hit]]
                pairs = np.unique(np.stack([a, b], axis=1)[(a != b) & (np.bitwise_count(a ^ b) <= MAX_BITS)], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)], ["src", "dst"])

        for batch in batches:
            far = np.asarray(batch.column("far").cast(pa.int8()), dtype=bool)
            rows = [np.asarray(batch.column(c)) for c in ("bucket", "rest", "fp")]
            rows[2] = rows[2].view(np.uint64)
            if not far.all():
                near += _variants(*(x[~far] for x in rows), lead)
            if far.any() and near:
                if variant is None:
                    variant, center = _centers(near)
                yield from links(_variants(*(x[far] for x in rows), lead))
        if near:
            if variant is None:
                variant, center = _centers(near)
            yield from links(near)
    return run


def _centers(near: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct variants in order, and the smallest fingerprint near each."""
    variant, fp = (np.concatenate(x) for x in zip(*near))
    order = np.lexsort((fp, variant))
    variant, fp = variant[order], fp[order]
    first = np.concatenate([[True], variant[1:] != variant[:-1]])
    return variant[first], fp[first]


def close_links(fps: DataFrame, count: int) -> DataFrame:
    """(src, dst) links that connect all fingerprints of ``fps`` (distinct, in
    column fp, ``count`` of them) within three bits of each other, directly or
    over others, and none that aren't."""
    lead = min(28, max(6, round(math.log2(count + 1)) - 7))
    tasks = max(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), count >> 14)
    return (fps.select("fp").mapInArrow(_to_buckets(lead), "bucket long, salt int, rest int, far boolean, fp long")
            .repartition(tasks, "bucket", "salt").sortWithinPartitions("far")
            .mapInArrow(_link(lead), "src long, dst long").distinct())


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of (doc_id, text).

    fingerprint is the SimHash over runs of ``words`` words in 16 hex digits;
    component_id is the smallest doc_id that can be reached over documents
    whose fingerprints differ in at most three bits.  Other columns play no
    part; doc_id must be unique."""
    found = materialize(fingerprints(docs, words), "fingerprints")
    distinct = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = close_links(distinct, distinct.count()).select(F.lit(0).alias("hour"), "src", "dst")
    linked = materialize(components(links).select(F.col("word").alias("fp"), "component"), "components")
    named = linked.join(distinct, "fp").groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fp = (distinct.join(linked.join(named, "component"), "fp", "left")
             .select("fp", F.coalesce("component_id", "first_id").alias("component_id")))
    return found.join(of_fp, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a folder."""
    return near_copies(load(spark, data_dir, DOCUMENTS))
