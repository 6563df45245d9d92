"""Batch runs write tables that read back as the jobs' results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from postflow import tables
from postflow.session import checkpoint_root
from postflow.plans import audience, cascades, outputs, segments, words
from tests.conftest import rows_of, sf_dir


def read(spark, path, cols):
    return spark.read.parquet(path).select(*cols)


def same(spark, path, df):
    assert rows_of(read(spark, path, df.columns)) == rows_of(df)


def test_run_cascades(spark, tmp_path):
    folder = sf_dir()
    paths = outputs.run_cascades(spark, folder, str(tmp_path))
    same(spark, paths["posts"], cascades.post_store(spark, folder))
    stored = spark.read.parquet(paths["posts"])
    arrived = cascades.current_posts(spark, folder)
    assert rows_of(stored.filter("not backfilled").select(arrived.columns)) == rows_of(arrived)
    copies = cascades.backfill_originals(spark, folder)
    assert rows_of(stored.filter("backfilled").select("mid", "text", "seq")) == rows_of(
        copies.select("mid", "text", "from_seq"))
    same(spark, paths["edges"], cascades.repost_edges(spark, folder))
    same(spark, paths["ancestors"], cascades.repost_ancestors(spark, folder))
    same(spark, paths["series"], cascades.cascade_counts(spark, folder))
    same(spark, paths["signals"], cascades.batch_signals(spark, folder))
    same(spark, paths["closes"], cascades.close_signals(spark, folder))


def test_run_counters(spark, tmp_path):
    folder = sf_dir()
    paths = {**outputs.run_audience(spark, folder, str(tmp_path)),
             **outputs.run_word_statistics(spark, folder, str(tmp_path)),
             **outputs.run_keyword_bursts(spark, folder, str(tmp_path)),
             **outputs.run_event_topics(spark, folder, str(tmp_path))}
    same(spark, paths["audience"], audience.audience_profile(spark, folder))
    same(spark, paths["words"], words.word_statistics(spark, folder))
    same(spark, paths["volume"], words.ingest_volume(spark, folder))
    same(spark, paths["bursts"],
         words.keyword_bursts(spark, folder).select("word", "zscore", "hour"))
    same(spark, paths["topics"], words.event_topics(spark, folder))


def test_segmentation_runs_continue_each_other(spark, tmp_path):
    folder = sf_dir()
    seqs = sorted(r.seq for r in tables.curve_signals(spark, folder).select("seq").collect())
    want = rows_of(segments.series_segmentation(spark, folder))
    assert sum(want.values()) > 0
    whole = outputs.run_segmentation(spark, folder, str(tmp_path / "whole"))
    in_one = rows_of(spark.read.parquet(whole["segments"]).drop("version"))
    out = str(tmp_path / "cut")
    for at in (len(seqs) // 5, len(seqs) // 2, len(seqs) // 2, len(seqs) - 1):  # one run is repeated
        cut = outputs.run_segmentation(spark, folder, out, upto_seq=seqs[at])
    assert rows_of(spark.read.parquet(cut["segments"]).drop("version")) == in_one
    assert rows_of(spark.read.parquet(whole["segments"]).drop("version", "seq")) == want
    last = f"{{}}/version={seqs[-1]}"
    assert rows_of(spark.read.parquet(last.format(cut["progress"]))) == rows_of(
        spark.read.parquet(last.format(whole["progress"])))
    # Series without a signal keep their mark, and no mark goes back.
    old = {r.mid: r.segmented_until for r in tables.seg_progress(spark, folder).collect()}
    new = {r.mid: r.segmented_until for r in spark.read.parquet(last.format(whole["progress"])).collect()}
    signalled = {r.mid for r in tables.curve_signals(spark, folder).select("mid").collect()}
    assert set(new) == set(old) | signalled
    assert all(new[m] == t if m not in signalled else new[m] >= t for m, t in old.items())


def test_segmentation_repeated_after_a_failure(spark, tmp_path, monkeypatch):
    folder = sf_dir()
    seqs = sorted(r.seq for r in tables.curve_signals(spark, folder).select("seq").collect())
    want = rows_of(spark.read.parquet(outputs.run_segmentation(spark, folder, str(tmp_path / "whole"))["segments"]).drop("version"))
    out, write = str(tmp_path / "cut"), outputs.write_version

    def broken(df, path, version):
        if path.endswith("progress"):
            raise OSError("made up")
        write(df, path, version)

    for at in (len(seqs) // 3, len(seqs) // 2):  # the run fails between its two writes, then more signals come
        monkeypatch.setattr(outputs, "write_version", broken)
        with pytest.raises(OSError):
            outputs.run_segmentation(spark, folder, out, upto_seq=seqs[at])
        monkeypatch.setattr(outputs, "write_version", write)
        outputs.run_segmentation(spark, folder, out, upto_seq=seqs[at + 10])
    paths = outputs.run_segmentation(spark, folder, out)
    outputs.run_segmentation(spark, folder, out, upto_seq=seqs[5])  # delivered long ago
    assert rows_of(spark.read.parquet(paths["segments"]).drop("version")) == want


def test_jobs_side_by_side_keep_their_scratch(spark, tmp_path):
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(outputs.run_cascades, spark, sf_dir(), str(tmp_path / "cascades")),
                pool.submit(outputs.run_event_topics, spark, sf_dir(), str(tmp_path / "topics"))]
        paths = {name: path for run in runs for name, path in run.result().items()}
    same(spark, paths["series"], cascades.cascade_counts(spark, sf_dir()))
    same(spark, paths["topics"], words.event_topics(spark, sf_dir()))


def test_runs_leave_no_scratch(spark, tmp_path):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    outputs.run_cascades(spark, sf_dir(), str(tmp_path / "cascades"))
    outputs.run_event_topics(spark, sf_dir(), str(tmp_path / "topics"))
    assert set(os.listdir(root)) == before
