"""SentencePiece encoding of merge-type vocabularies by an agenda of pairs.

Text starts as single characters.  An agenda holds every adjacent pair whose
join is a piece; the best-scored pair, the leftmost of equals, is joined
first, and its new neighbours enter the agenda.  What is no piece in the end
falls back to its bytes.

No piece goes from another character to a space, so words, each with the
spaces before it, are encoded on their own, as is closing punctuation that no
piece joins to a letter.  Words repeat, and a worker encodes
each once.  For every Arrow batch, the words that are new to the worker are
also encoded with the sentencepiece library and must come out the same.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from postflow.llm.arrow import mapped
from postflow.llm.tables import documents, tokenizer_file
from postflow.llm.words import MAX_WORDS, SIGNS, WordStore, with_end

SPACE = "▁"  # the sign that stands for a space in pieces


class PieceEncoder(WordStore):
    """ids of whole texts, equal to ``SentencePieceProcessor.encode(text)``."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{path} has pieces of several words")
        # Signs that no piece joins to a letter or digit before them.
        joined = {b for piece in self.ids for a, b in zip(piece, piece[1:]) if a.isalnum()}
        super().__init__("".join(sorted(set(SIGNS) - joined)), max_words=max_words)

    def agenda(self, word: str) -> list[int]:
        """The ids of one word of normalized text."""
        pieces: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        scores, queue = self.scores, []

        def propose(left: int, right: int) -> None:
            joined = pieces[left] + pieces[right]
            if joined in scores:
                heapq.heappush(queue, (-scores[joined], left, right, joined))

        for i in range(len(word) - 1):
            propose(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            # Either side may have been joined to something else meanwhile.
            if pieces[left] is None or pieces[right] is None or pieces[left] + pieces[right] != joined:
                continue
            pieces[left], pieces[right] = joined, None
            after[left] = nxt = after[right]
            if nxt < len(word):
                before[nxt] = left
                propose(left, nxt)
            if before[left] >= 0:
                propose(before[left], left)
        out: list[int] = []
        for piece in pieces:
            if piece is not None:
                known = self.ids.get(piece)
                out += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def new_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = list(map(self.agenda, words))
        # The library puts a space before each text itself.  What follows a
        # letter has none, so it is tried after a line break, which joins nothing;
        # so is a lone space, as the library gives an empty text no ids.
        begins = [len(w) > 1 and w.startswith(SPACE) for w in words]
        tried = [w[1:] if b else "\n" + w for w, b in zip(words, begins)]
        tried = [t.replace(SPACE, " ") for t in tried]
        for word, own, theirs, begin in zip(words, found, self.model.encode(tried, num_threads=1), begins):
            if own != (theirs if begin else theirs[2:]):
                raise ValueError(f"encoding differs from the library's for {word!r}")
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum())), counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        plain = pc.replace_substring(pa.array(self.model.normalize(texts), pa.large_string()), SPACE, " " + SPACE)
        while pc.any(pc.match_substring(plain, f"{SPACE} {SPACE}")).as_py():  # several spaces in a row
            plain = pc.replace_substring(plain, f"{SPACE} {SPACE}", SPACE * 2)
        return self.text_ids(pc.split_pattern(plain, " "))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, one for each worker process."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def _digits(size: int) -> list[str]:
    return [str(i) for i in range(size)]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) of every row of (doc_id, text): the ids with the
    model's end id, and the text that the library decodes from them.

    An empty or missing text is its end id alone and decodes to nothing."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists, decoded = _round_trip(piece_encoder(model), batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lists, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
            ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(mapped(step), "doc_id long, ids array<int>, decoded string")


def _round_trip(encoder: PieceEncoder, column: pa.Array) -> tuple[list[list[int]], list[str]]:
    texts = pc.fill_null(column, "").to_pylist()
    ids, counts = with_end(*encoder.encode(texts), encoder.model.eos_id())
    ends = np.cumsum(counts).tolist()
    flat = ids.tolist()
    lists = [flat[a:b] for a, b in zip([0, *ends], ends)]
    return lists, encoder.model.decode(lists)


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): ``encode_pieces`` with
    digests in place of ids and texts, for comparing corpora."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = piece_encoder(model)
        lists, decoded = _round_trip(encoder, batch.column("text"))
        digit = _digits(encoder.model.get_piece_size()).__getitem__
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(list(map(len, lists)), pa.int64()),
             pa.array([sha(" ".join(map(digit, x))) for x in lists]), pa.array(list(map(sha, decoded)))],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        mapped(step), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document of a folder and decode it again: doc_id, n_tokens
    (with the end id), ids_sha256, decoded_sha256."""
    return piece_digests(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model", tokenizers))
