"""Segmentation checked against a direct computation of the error bound."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow import tables
from postflow.plans import segments as plans
from tests.conftest import rows_of, sf_dir

EPOCH = dt.datetime(1970, 1, 1)


def error(points, a, b):
    (xa, ya), (xb, yb) = points[a], points[b]
    worst = Fraction(0)
    for x, y in points[a + 1:b]:
        line = Fraction(ya) + Fraction(yb - ya, xb - xa) * (x - xa)
        worst = max(worst, abs(Fraction(y) - line))
    return worst


def brute_segments(points, max_error=10, closed=False):
    out, anchor = [], 0
    for j in range(1, len(points)):
        if error(points, anchor, j) > max_error:
            out.append((points[anchor], points[j - 1], False))
            anchor = j - 1
    if closed and points:
        out.append((points[anchor], points[-1], True))
    return out


HAND = [
    ([(0, 5), (1, 15), (2, 25), (3, 35), (4, 105), (5, 65), (6, 25), (7, 23)],
     [((0, 5), (3, 35)), ((3, 35), (4, 105)), ((4, 105), (6, 25))], ((6, 25), (7, 23))),
    ([(0, 1), (1, 11), (2, 1)], [], ((0, 1), (2, 1))),
    ([(0, 1), (1, 12), (2, 1)], [((0, 1), (1, 12))], ((1, 12), (2, 1))),
    ([(0, 7)], [], ((0, 7), (0, 7))),
]


def curves_by_mid(folder):
    series = defaultdict(set)
    for r in pq.read_table(f"{folder}/repost_curves.parquet").to_pylist():
        h = int(r["hour"].timestamp() // 3600)
        series[r["mid"]].add((h, r["reposts"]))
    return {m: sorted(p) for m, p in series.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_segments_match_direct_error(spark, sf):
    folder = sf_dir(sf)
    want = set()
    for mid, pts in curves_by_mid(folder).items():
        for (a, b, final) in brute_segments(pts, closed=True):
            want.add((mid, a[0], a[1], b[0], b[1], final))
    got = set()
    for r in plans.segments_closed(spark, folder).collect():
        got.add((r.mid, int(r.start_hour.timestamp() // 3600), r.start_count,
                 int(r.end_hour.timestamp() // 3600), r.end_count, r.final))
    assert got == want
    opened = {(r.mid, int(r.start_hour.timestamp() // 3600))
              for r in plans.segments_open(spark, folder).collect()}
    assert opened == {(m, s) for m, s, _, _, _, f in want if not f}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_segment_progress(spark, sf):
    folder = sf_dir(sf)
    series = curves_by_mid(folder)
    progress = {r["mid"]: r["segmented_until"]
                for r in pq.read_table(f"{folder}/seg_progress.parquet").to_pylist()}
    signals = defaultdict(list)
    for r in pq.read_table(f"{folder}/curve_signals.parquet").to_pylist():
        signals[r["mid"]].append(r)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = {}
    for mid, sig in signals.items():
        lo = progress.get(mid, epoch)
        hi = max(s["hour"] for s in sig)
        closed = max(sig, key=lambda s: s["seq"])["closed"]
        pts = [(x, y) for x, y in series.get(mid, [])
               if lo.timestamp() <= x * 3600 <= hi.timestamp()]
        segs = brute_segments(pts, closed=closed)
        ends = [b[0] for _, b, _ in segs]
        until = max([lo.timestamp()] + [e * 3600 for e in ends])
        want[mid] = until
    got = {r.mid: r.segmented_until.replace(tzinfo=dt.timezone.utc).timestamp()
           for r in plans.segment_progress(spark, folder).collect()}
    assert got == want


def test_bounded_segments_keep_every_point_within_the_error(spark):
    points = {}
    for r in tables.repost_curves(spark, sf_dir()).distinct().collect():
        points.setdefault(r.mid, {})[r.hour] = r.reposts
    chains = {}
    for r in plans.segments_bounded(spark, sf_dir()).collect():
        chains.setdefault(r.mid, []).append(r)
    assert set(chains) == set(points)
    for mid, chain in chains.items():
        chain.sort(key=lambda r: (r.start_hour, r.end_hour))
        assert chain[0].start_hour == min(points[mid]) and chain[-1].end_hour == max(points[mid])
        assert all(a.end_hour == b.start_hour for a, b in zip(chain, chain[1:]))
        for r in chain:
            hours = (r.end_hour - r.start_hour).total_seconds() or 1
            for hour, n in points[mid].items():
                if r.start_hour <= hour <= r.end_hour:
                    line = r.start_count + (r.end_count - r.start_count) * (hour - r.start_hour).total_seconds() / hours
                    assert abs(n - line) <= 10 + 1e-6
