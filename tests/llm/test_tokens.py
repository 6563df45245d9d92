"""Encoders, counters and token files against the tokenizer libraries."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm import huffman, packing, pieces, token_counts, token_files, transducer, words
from postflow.llm.tables import tokenizer_file

# Made-up texts with odd white space, signs, scripts and special strings.
TEXTS = ["", None, "One two.", "<|endoftext|>", "a<|endoftext|>.", "<|ENDOFTEXT|>!", "İstanbul. ΣΑΣ, ΑΣ.",
         "don't!! 'S x'. ''s á.  b c d\x00e ​'ll' <|endoftext|", "x" * 3000 + ".", "１２ ½.³ ٣٤, नि.",
         "BELEDİYESİ. HABERLERİ: son", "\u095c. \u09df, \u09df!",  # letters that become a letter and a mark
         "\x85a\x1cb. ﻿q", "   a   b  ", "▁▁a ▁", "中文。\n\n\n   漢字😀😀  ж  ", "One two.", "word " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 19, t, "other", i) for i, t in enumerate(TEXTS)]
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


@pytest.fixture(scope="module")
def known():
    model = words.word_tokenizer(tokenizer_file("word_bpe_49k.json")).model
    found = model.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {i * 3 % 19: e.ids for i, e in enumerate(found)}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_small_store_gives_the_same_ids(known):
    small = words.WordTokenizer(tokenizer_file("word_bpe_49k.json"), max_words=8)
    for _ in range(2):
        for i, text in enumerate(TEXTS):
            assert small.encode(pa.array([text], pa.string()))[0].tolist() == known[i * 3 % 19]


def test_token_files_round_trip(spark, docs, known, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file("word_bpe_49k.json"), 1)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect())
    before = 0
    for r in rows:
        ids = known[r.doc_id] + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (before, len(ids), ids)
        before += len(ids)
    assert [r.doc_id for r in rows] == sorted(known)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    vocabulary = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(none, str(tmp_path / "t"), vocabulary, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
    assert packing.pack(packing.document_pieces(none, vocabulary)).count() == 0
    assert token_counts.count_tokens(none, vocabulary).count() == 0


def test_token_counts(docs, known):
    rows = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {d: len(ids) for d, ids in known.items()}
    assert {r.doc_id: r.n_bytes for r in rows} == {i * 3 % 19: len((t or "").encode()) for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("chunk,block,steps", [(1, 3, 50), (3, 5, 10 ** 6), (7, 10 ** 4, 10 ** 6)])
def test_state_maps_of_chunks_compose_to_the_count_of_the_word(monkeypatch, chunk, block, steps):
    for name, value in (("CHUNK", chunk), ("BLOCK", block), ("MAX_STEPS", steps)):
        monkeypatch.setattr(transducer, name, value)
    draw = np.random.default_rng(7)
    # Made-up words: drawn letters, and repeats whose encoding depends on where it began.
    runs = ["".join(draw.choice(list(letters), size)) for letters in ("aehinorst", "ab", "acgt")
            for size in (1, 2, 8, 300)] + ["a" * 500, "ababc" * 90, "thequickbrownfox" * 20]
    counter = token_counts.TokenCounter(tokenizer_file("word_bpe_49k.json"))
    known = [len(counter.model.encode(w, add_special_tokens=False).ids) for w in runs]
    assert counter.counts(pa.array(runs)).tolist() == known


def test_pieces_equal_the_library(docs):
    path = tokenizer_file("piece_bpe_32k.model")
    model = pieces.piece_encoder(path).model
    for r in pieces.encode_pieces(docs, path).collect():
        text = next(t or "" for i, t in enumerate(TEXTS) if i * 3 % 19 == r.doc_id)
        assert r.ids == model.encode(text) + [model.eos_id()] and r.decoded == model.decode(r.ids)


def test_huffman_lengths_are_optimal_and_limited():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 0, 34])
    free, short = (huffman.code_lengths(counts, bits).astype(int) for bits in (16, 4))
    assert free.tolist() == [8, 8, 7, 6, 5, 4, 3, 2, 0, 1]
    assert short.max() == 4 and short[8] == 0 and (2.0 ** -short[short > 0]).sum() == 1
    with pytest.raises(ValueError):
        huffman.code_lengths(counts, 3)


def test_packing_keeps_every_token_and_constraint(docs, known):
    pieces_of = packing.document_pieces(docs, tokenizer_file("word_bpe_49k.json"), max_tokens=64)
    for limits in ({}, {"max_documents": 2, "max_attention": 3000 + 64 ** 2, "weights": (1, 1, 1), "rule": "dot"}):
        rows = packing.pack(pieces_of, max_tokens=64, **limits).toPandas().sort_values(["sequence_id", "offset"])
        for r in rows.itertuples():
            ids = (known[r.doc_id] + [0])[r.start:r.start + r.length]
            assert len(ids) == r.length and crc(ids) == r.ids_crc32
        assert rows.groupby("doc_id")["length"].sum().to_dict() == {d: len(i) + 1 for d, i in known.items()}
        lengths = rows.groupby("sequence_id")["length"]
        assert (rows["offset"] == lengths.cumsum() - rows["length"]).all() and lengths.sum().max() <= 64
        assert lengths.count().max() <= limits.get("max_documents", 64)


def test_best_fit_is_tight():
    sizes = np.random.default_rng(1).integers(1, 1000, 3000)
    sequence, _ = packing.best_fit(sizes, (2048, 2048, 2048 ** 2))
    assert sequence.max() + 1 <= np.ceil(sizes.sum() / 2048) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("capacity", [(64, 64, 64 ** 2), (64, 5, 64 ** 2), (64, 64, 3000)])
def test_every_piece_goes_where_it_fits_best(rule, capacity):
    lengths = np.random.default_rng(4).integers(1, 50, 400)
    sequence, offset = packing.best_fit(lengths, capacity, rule=rule)
    cap, weights = np.array(capacity, float), np.array(packing.WEIGHTS)
    rooms: dict[int, np.ndarray] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        score = lambda room: ((weights * ((room - need) / cap) ** 2).sum() if rule == "norm"
                              else -(weights * (need / cap) * (room / cap)).sum())
        scores = {s: score(room) for s, room in rooms.items() if (room >= need).all()}
        assert (sequence[i] in rooms) == bool(scores)  # a new one only if none fits
        if scores:
            assert scores[sequence[i]] <= min(scores.values()) + 1e-12
        room = rooms.get(sequence[i], cap)
        assert offset[i] == cap[0] - room[0]
        rooms[sequence[i]] = room - need
