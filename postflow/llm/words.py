"""Encoding whole texts word by word with the tokenizers library.

Tokenizers that drop white space and part letters from punctuation give the
same ids for a text as for its words taken one after another, and for a word
as for its stem and its closing punctuation.  Texts repeat most of their
stems, so only those that a worker hasn't met yet go through the library; the
ids of a text are gathered from those of its words.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from postflow.llm.arrow import ranges, starts_of

# Words kept by a worker; beyond it the later half goes, as common words come early.
MAX_WORDS = 600_000
# Closing punctuation: printable ASCII signs but the apostrophe, which can join letters.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Words of lower-case Latin-1 letters, which no normalizer or splitting rule changes.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
AT_ONCE = 2_000  # words in one call of the library, which slows down with more
PROBES = ["plain words für été ærø ßÿ",
          "One two,\t3\n four's", "word.) Ends?! it's... 7% x-", "\u00e9t\u00e9, \u4e2d\u6587! a\u0301;"]


class WordStore:
    """Remembers the ids of words that a worker has met, about ``max_words``.

    Closing ``signs`` are parted from the letters before them, so a word has the
    same entry whatever follows it.  Words that hold one of the ``whole`` strings
    stay as they are, and so do those with one of the letters ``bound`` before the
    signs."""

    def __init__(self, signs: str, whole: Sequence[str] = (), lower: bool = False, max_words: int = MAX_WORDS,
                 bound: str = ""):
        self.signs, self.whole, self.lower, self.max_words = signs, whole, lower, max_words
        unbound = "".join(f"\\x{{{ord(c):X}}}" for c in bound)
        self.unparted = rf"(?:^|[^\pL\pN]{f'|[{unbound}]' if bound else ''})$"
        self.clear()

    def clear(self, keep: int = 0) -> None:
        """Forget all but the first ``keep`` words."""
        known = self.place.items() if keep else ()
        self.place: dict[str, int] = dict(islice(known, keep))
        self.start = self.start[:keep] if keep else np.empty(0, np.int64)
        self.length = self.length[:keep] if keep else np.empty(0, np.int64)
        self.pool = self.pool[:self.start[-1] + self.length[-1]].copy() if keep else np.empty(0, np.int32)

    def new_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of unknown words end to end, and the number of ids of each."""
        raise NotImplementedError

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the store holds each of these words."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)  # faster than a list of scalars
        if len(self.place) + len(distinct) > self.max_words:
            self.clear(min(len(self.place), self.max_words // 2))
        known = len(self.place)
        found = np.fromiter(map(self.place.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            new = distinct[unknown].tolist()
            found[unknown] = np.arange(known, known + len(new))
            ids, counts = self.new_ids(new)
            self.place.update(zip(new, range(known, known + len(new))))
            self.start = np.concatenate([self.start, len(self.pool) + starts_of(counts)])
            self.length = np.concatenate([self.length, counts])
            self.pool = np.concatenate([self.pool, ids])
        return found[np.asarray(coded.indices)]

    def gather(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places end to end, and how many each has."""
        lengths = self.length[place]
        return self.pool[ranges(self.start[place], lengths)], lengths

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words end to end, and the number of ids of each."""
        plain = pc.ascii_lower(words) if self.lower else words
        stems = pc.ascii_rtrim(plain, characters=self.signs)
        kept = pc.match_substring_regex(stems, self.unparted)
        for part in self.whole:
            kept = pc.or_(kept, pc.match_substring(plain, part))
        stems = pc.if_else(kept, words, stems)
        # What follows the stem; only trimmed words have any.
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        cut = ends[:-1] + np.asarray(pc.binary_length(stems))
        tails = strings(np.frombuffer(words.buffers()[2] or b"", np.uint8)[ranges(cut, ends[1:] - cut)], ends[1:] - cut)
        place = self.places(pa.concat_arrays([stems, tails]))
        ids, lengths = self.gather(place.reshape(2, -1).T.ravel())  # each stem, then its tail
        return ids, lengths.reshape(-1, 2).sum(axis=1)

    def text_ids(self, split: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text,
        for texts given as lists of words."""
        coded = split.flatten().dictionary_encode()
        pool, sizes = self.word_ids(coded.dictionary)
        word = np.asarray(coded.indices)
        lengths = sizes[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.asarray(split.offsets, dtype=np.int64)
        return pool[ranges(starts_of(sizes)[word], lengths)], np.diff(total[ends - ends[0]])


def strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut UTF-8 bytes into strings of these sizes."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data)))


class WordTokenizer(WordStore):
    """ids of whole texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        self.model = Tokenizer.from_file(path)
        # The strings of added tokens are found before a text is split or lowered.
        added = [t.content.lower() for t in self.model.get_added_tokens_decoder().values()]
        super().__init__(SIGNS, added, lower=True, max_words=max_words, bound=self._bound())
        # The same without steps that leave a plain word as it is.
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for probe in PROBES:
            whole = self.model.encode(probe, add_special_tokens=False).ids
            if WordTokenizer.encode(self, pa.array([probe]))[0].tolist() != whole:
                raise ValueError(f"{path} doesn't split texts at white space and punctuation")

    def _bound(self) -> str:
        """The letters that the normalizer turns into a letter and a mark, such as a
        capital I with a dot.  Marks are split like signs, so they go with them."""
        letters = [c for c in map(chr, range(128, 0x110000)) if c.isalnum()]
        plain = self.model.normalizer.normalize_str(" ".join(letters)).split(" ") if self.model.normalizer else letters
        return "".join(c for c, p in zip(letters, plain, strict=True) if not p[-1:].isalnum())

    def new_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        order = np.argsort(~plain, kind="stable")
        cut = int(plain.sum())
        runs = [(self.merges if i < cut else self.model, order[i:min(i + AT_ONCE, cut if i < cut else len(words))])
                for i in (*range(0, cut, AT_ONCE), *range(cut, len(words), AT_ONCE))]
        ids, counts = [], np.zeros(len(words), np.int64)
        for model, some in runs:
            found = model.encode([words[i] for i in some], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.asarray(found.ids, dtype=np.int32))
            counts[some] = np.bincount(np.asarray(found.word_ids, dtype=np.int64), minlength=len(some))
        starts = np.empty_like(counts)
        starts[order] = starts_of(counts[order])
        return np.concatenate(ids)[ranges(starts, counts)], counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        return self.text_ids(pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string())))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, one for each worker process."""
    return WordTokenizer(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same with ``end_id`` after each text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
