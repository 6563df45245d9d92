"""Archive decoding checked line by line against a strict Python decoder."""

import datetime as dt
import logging
import json
import re

import pyarrow.parquet as pq
import pytest

from postflow.plans import archive as plans
from postflow.sources import archive
from tests.conftest import sf_dir

PLATFORM = re.compile(r"[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}")


def parse_time(v):
    if PLATFORM.fullmatch(v):
        return dt.datetime.strptime(v, "%a %b %d %H:%M:%S %z %Y")
    t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    if t.tzinfo is None:
        raise ValueError(v)
    return t


def valid_post(o, top=True):
    if not isinstance(o, dict):
        return False
    for k, v in o.items():
        if v is None:
            continue
        if k == "id" and (isinstance(v, bool) or not isinstance(v, int)):
            return False
        if k in ("mid", "text", "parent_mid") and not isinstance(v, str):
            return False
        if k == "created_at":
            try:
                parse_time(v)
            except (TypeError, ValueError):
                return False
        if k == "source" and (not isinstance(v, dict) or
                              not isinstance(v.get("name"), (str, type(None)))):
            return False
        if k == "user":
            if not isinstance(v, dict) or not isinstance(v.get("verified"), (bool, type(None))):
                return False
            if any(not isinstance(v.get(f), (str, type(None))) for f in ("gender", "location")):
                return False
        if k == "retweeted_status" and top and not valid_post(v, False):
            return False
    return True


def decode(line):
    body = line[1:] if line.startswith("﻿") else line
    try:
        o = json.loads(body)
    except ValueError:
        return None
    return o if valid_post(o) else None


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_accept_reject_split(spark, sf):
    folder = sf_dir(sf)
    lines = pq.read_table(f"{folder}/status_lines.parquet").to_pylist()
    want_ok = {(r["path"], r["line_no"]) for r in lines if decode(r["line"]) is not None}
    posts = plans.parse_posts(spark, folder).collect()
    rejected = plans.rejected_lines(spark, folder).collect()
    assert {(r.path, r.line_no) for r in posts} == want_ok
    assert len(posts) + len(rejected) == len(lines)
    report = plans.load_report(spark, folder).first()
    assert (report.loaded, report.rejected) == (len(posts), len(rejected))
    decoded = {(r["path"], r["line_no"]): decode(r["line"]) for r in lines}
    for r in posts:
        o = decoded[(r.path, r.line_no)]
        assert r.mid == o.get("mid") and r.id == o.get("id") and r.text == o.get("text")
        if o.get("created_at"):
            assert r.created_at == parse_time(o["created_at"]).astimezone(
                dt.timezone.utc).replace(tzinfo=None)
        assert r.is_repost == (o.get("retweeted_status") is not None)
    topics = {r.topic for r in plans.archive_replay(spark, folder).collect()}
    assert topics <= {"retweet"}


def test_hand_cases(spark):
    # Made-up archive lines, some deliberately broken.
    lines = ['{"mid":"1"}', "{}", "{oops", "", '{"mid":"1","id":"x"}', '﻿{"id":7}\r',
             '  {"mid":"2"}  ', '{"mid":"1"} tail', '{"created_at":"yesterday"}',
             '{"created_at":"Mon Mar 04 08:10:00 +0800 2024"}',
             '{"created_at":"2024-03-04T08:10:00+08:00"}', "<html></html>"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                               "path string, line_no long, line string")
    ok = {r.line_no for r in archive.parse_posts(df).collect()}
    assert ok == {1, 2, 6, 7, 10, 11}
    wrong = ['{"id":1,"mid":123}', '{"mid":["a"]}', '{"text":{"a":1}}', '{"text":true}', '{"source":{"name":5}}',
             '{"retweeted_status":{"mid":7}}', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1} trailing }',
             "{'id':1}", '{"id":1.0}', '[{"id":1}]', '{"user":{"verified":"true"}}',
             '{"created_at":"Xxx Mar 04 08:10:00 +0800 2024"}', '{"id":1}]', '{"id":1}],[{"id":2}', '{"id":1},null',
             '{"created_at":"2024-03-04T08:10"}', '{"created_at":"2024-0304T08:10Z"}', '{"created_at":"20240304T99Z"}']
    bad = spark.createDataFrame([("f", i, s) for i, s in enumerate(wrong)], df.schema)
    assert archive.parse_posts(bad).count() == 0 and archive.rejected_lines(bad).count() == len(wrong)
    times = {r.created_at for r in archive.parse_posts(df).collect() if r.created_at}
    assert times == {dt.datetime(2024, 3, 4, 0, 10)}
    written = ["2024-03-04T00:10Z", "20240304T001000Z", "20240304T0810+0800", "2024-03-04 08:10:00.000+08", "2024-03-04T08:10+08:00"]
    same = spark.createDataFrame([("f", i, f'{{"created_at":"{t}"}}') for i, t in enumerate(written)], df.schema)
    assert [r.created_at for r in archive.parse_posts(same).collect()] == [dt.datetime(2024, 3, 4, 0, 10)] * len(written)


def test_read_archive_numbers_lines(spark, tmp_path):
    # Made-up archive files; the second has a byte-order mark and CRLF ends.
    (tmp_path / "a.jsonl").write_text('{"mid":"1"}\n{"mid":"2"}\n\n{"mid":"3"}\n')
    (tmp_path / "b.jsonl").write_bytes('﻿{"mid":"4"}\r\n{oops\r\n'.encode())
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.line)
                 for r in archive.read_archive(spark, str(tmp_path)).collect())
    assert got[:4] + got[5:] == [("a.jsonl", 1, '{"mid":"1"}'), ("a.jsonl", 2, '{"mid":"2"}'),
                   ("a.jsonl", 3, ""), ("a.jsonl", 4, '{"mid":"3"}'),
                   ("b.jsonl", 2, "{oops\r")]
    # The text reader drops the byte-order mark itself.
    assert got[4] in [("b.jsonl", 1, '{"mid":"4"}\r'), ("b.jsonl", 1, '﻿{"mid":"4"}\r')]


def test_replay_archive_can_run_again(spark, tmp_path):
    # Made-up archive with one broken line.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text('{"mid":"1"}\n{oops\n{"mid":"2"}\n')
    for _ in range(2):
        report = archive.replay_archive(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "bad"))
        assert report == {"loaded": 2, "rejected": 1}
        assert spark.read.text(str(tmp_path / "out")).count() == 2
        assert spark.read.parquet(str(tmp_path / "bad")).count() == 1


def test_replay_archive_logs_progress(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    for i in range(5):
        (tmp_path / "in" / f"{i}.jsonl").write_text("".join(f'{{"mid":"{i}{j}"}}\n' for j in range(7)))
    with caplog.at_level(logging.INFO, logger="postflow.sources.archive"):
        report = archive.replay_archive(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "bad"),
                                        files_at_once=2, progress_every=10)
    assert report == {"loaded": 35, "rejected": 0} and spark.read.text(str(tmp_path / "out")).count() == 35
    assert [r.getMessage() for r in caplog.records][:3] == [f"archive replay: {n} posts loaded" for n in (10, 20, 30)]
