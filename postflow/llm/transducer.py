"""A byte-pair vocabulary compiled into a deterministic transducer.

The transducer reads a word symbol by symbol.  Each transition carries the
number of tokens by which the encoding of what has been read grows, so the
sum along a word's path is its token count, and no merge is carried out.

Byte-pair encoding has two properties that make this possible (van Antwerpen
and Neubeck, "So many tokens, so little time", 2024): every prefix of an
encoding encodes its own text, and two tokens may stand side by side exactly
if they are the encoding of their joined text.  So the last token of each
prefix is settled by the last tokens of shorter prefixes.  A state holds just
what can still matter: for every earlier position from which some token could
yet reach the present one, the text since, the last token there, and the
count there compared with now.  Positions further back than the longest token
drop out, hence the states are finite in number.  States and transitions are
compiled when a text first needs them.

Words are cut into chunks that are read side by side.  What a chunk does is a
state map: from each state in which it may be entered, the state it leaves and
the tokens it emits.  A later chunk of a long word is first read from the start
state, then from every state in which the chunk before it was seen to end, until
no new ones turn up; as encodings soon fall into step, that is mostly one more.
The maps of a word's chunks then compose by a parallel scan that doubles their
reach in every step.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from postflow.llm.arrow import starts_of

# Symbols of a word's last byte are shifted, as tokens that end a word differ
# from those that don't.
END = 256
SYMBOLS = 2 * END
CHUNK = 64  # symbols; most words are one chunk
BLOCK = 1 << 14  # chunks whose maps are held at once
# Compiled transitions kept; beyond it the transducer starts anew.
MAX_STEPS = 1_000_000
STATES = 1 << 32  # more than there are, to number pairs of chunk and state


def byte_signs() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: itself if it
    is printable Latin-1, otherwise the next sign from code point 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


START = (("", "", 0),)


class TokenTransducer:
    """Token counts of pre-tokenized words under a byte-level BPE vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("only plain byte-pair vocabularies can be compiled")
        self.signs = byte_signs()
        self.suffix = model["end_of_word_suffix"] or ""
        self.tokens = {self._symbols(token) for token in model["vocab"]}
        self.heads = {token[:n] for token in self.tokens for n in range(len(token))}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(self._symbols(a), self._symbols(b)): rank for rank, (a, b) in enumerate(pairs)}
        if max(map(len, self.tokens)) >= END:
            raise ValueError(f"only tokens of less than {END} bytes can be compiled")
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states and transitions."""
        self.adjacent: dict[tuple[str, str], bool] = {}
        # A state: (text since, last token, count there less the count now), longest first.
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        # State and symbol, as state * SYMBOLS + symbol, to next state and tokens
        # emitted, as state * SYMBOLS + END + tokens; these may be less than none.
        self.steps: dict[int, int] = {}
        self._numbered(START)

    def _numbered(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
        return self.number[state]

    def _symbols(self, token: str) -> str:
        last = bool(self.suffix) and token.endswith(self.suffix)
        codes = [self.signs[c] for c in (token.removesuffix(self.suffix) if last else token)]
        if last and codes:
            codes[-1] += END
        return "".join(map(chr, codes))

    def _merge(self, symbols: str) -> list[str]:
        parts = list(symbols)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i)
                          for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str, token: str) -> bool:
        pair = before, token
        if pair not in self.adjacent:
            self.adjacent[pair] = self._merge(before + token) == [x for x in pair if x]
        return self.adjacent[pair]

    def _compile(self, step: int) -> int:
        """The transition for a state and symbol, both as numbered in ``steps``."""
        state, symbol = divmod(step, SYMBOLS)
        grown = [(text + chr(symbol), last, count) for text, last, count in self.states[state]]
        token, emitted = next((text, count + 1) for text, last, count in grown
                              if text in self.tokens and self._may_follow(last, text))
        after = tuple((text, last, count - emitted) for text, last, count in grown if text in self.heads)
        self.steps[step] = self._numbered((*after, ("", token, 0))) * SYMBOLS + END + emitted
        return self.steps[step]

    def _read(self, symbols: np.ndarray, at: np.ndarray, length: np.ndarray,
              state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read chunks side by side, each from its state: the states they leave and
        the tokens they emit."""
        order = np.argsort(-length, kind="stable")
        at, length, state = at[order], length[order], state[order]
        tokens = np.zeros(len(at), np.int64)
        for i in range(length[0]):
            n = np.searchsorted(-length, -i)  # chunks longer than i
            steps, which = np.unique(state[:n] * SYMBOLS + symbols[at[:n] + i], return_inverse=True)
            found = np.fromiter((self.steps.get(s) or self._compile(s) for s in steps.tolist()), np.int64, len(steps))
            state[:n], emitted = np.divmod(found[which], SYMBOLS)
            tokens[:n] += emitted - END
        back = np.argsort(order)
        return state[back], tokens[back]

    def _compose(self, symbols: np.ndarray, at: np.ndarray, length: np.ndarray, more: np.ndarray,
                 state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each chunk, entered in its ``state``, to the last chunk of its word:
        the state left there and the tokens emitted on the way.  ``more`` tells
        which chunks are followed by another of the same word."""
        asked = pending = np.arange(len(at)) * STATES + state
        entries = leaves = tokens = np.empty(0, np.int64)
        while len(pending):
            chunk, entry = np.divmod(pending, STATES)
            left, emitted = self._read(symbols, at[chunk], length[chunk], entry)
            entries, leaves, tokens = (np.concatenate(x) for x in
                                       ((entries, pending), (leaves, left), (tokens, emitted)))
            pending = np.setdiff1d(((chunk + 1) * STATES + left)[more[chunk]], entries)
        order = np.argsort(entries)
        entries, leaves, tokens = entries[order], leaves[order], tokens[order]
        chunk = entries // STATES
        # Where each entry of a map leads: an entry of the next chunk's map, or itself at the end.
        leads = np.where(more[chunk], np.searchsorted(entries, (chunk + 1) * STATES + leaves), np.arange(len(entries)))
        passed = np.where(more[chunk], tokens, 0)
        while (leads != leads[leads]).any():
            passed, leads = passed + passed[leads], leads[leads]
        first = np.searchsorted(entries, asked)
        return leaves[leads[first]], (passed + tokens[leads])[first]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word, as the pre-tokenizer gives them; none may be empty."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.uint16)
        if self.suffix:
            symbols[np.cumsum(sizes) - 1] += END
        chunks = -(-sizes // CHUNK)
        word = np.repeat(np.arange(len(words)), chunks)
        offset = CHUNK * (np.arange(len(word)) - starts_of(chunks)[word])
        at, length = starts_of(sizes)[word] + offset, np.minimum(CHUNK, sizes[word] - offset)
        total = np.zeros(len(words), np.int64)
        carried = START
        for low in range(0, len(word), BLOCK):
            if len(self.steps) > MAX_STEPS:
                self.clear()
            part = slice(low, low + BLOCK)
            heads = offset[part] == 0
            state = np.zeros(len(heads), np.int64)
            if not heads[0]:  # a word that began in the block before
                heads[0], state[0] = True, self._numbered(carried)
            left, tokens = self._compose(symbols, at[part], length[part], np.append(~heads[1:], False), state)
            total[word[part][heads]] += tokens[heads]
            carried = self.states[left[heads][-1]]
        return total
