"""Token ids of whole texts by a public byte-level BPE file, encoding each distinct word once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelguard.llm.bytescan import Texts, byte_class, prefix_hashes, span_hashes, text_runs

#: Distinct words that a task remembers before it starts afresh.
CACHE_WORDS = 200_000
#: Bytes of text encoded together.
RUN_BYTES = 1 << 19

#: How a byte-level BPE cuts text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First bytes of characters outside ASCII that are or may be white space.
_MAYBE_SPACE = byte_class(b"\xc2\xe1\xe2\xe3")
_ASCII_SPACE = byte_class(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")


class Encoded(NamedTuple):
    """Token ids of neighbouring rows: row first_row + r has ids[offsets[r]:offsets[r + 1]]."""

    first_row: int
    ids: np.ndarray
    offsets: np.ndarray


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_names() -> dict[str, int]:
    """The printable characters by which a byte-level vocabulary file writes the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_starts(texts: Texts) -> np.ndarray:
    """Where texts can be cut so that the pieces' ids, joined, are the ids of the whole.

    No token reaches across a single space between two visible characters; the
    space belongs to the word behind it.
    """
    data = texts.data
    at = np.flatnonzero(data == 32)
    at = at[(at > 0) & (at < len(data) - 1)]
    before, after = data[at - 1], data[at + 1]
    two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    blank = _ASCII_SPACE[before] | _ASCII_SPACE[after] | _MAYBE_SPACE[after] | (two == 0xC2) | ((before >= 0x80) & (three >= 0xE1) & (three <= 0xE3))
    cut = np.zeros(len(data), bool)
    cut[at[~blank]] = True
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts; where a text holds the name of an added token, it has that token's id."""

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)
        added, names = {t["content"]: t["id"] for t in model["added_tokens"]}, _byte_names()
        ranks = {bytes(names[c] for c in word): i for word, i in model["model"]["vocab"].items() if word not in added}
        self._added = {word.encode(): i for word, i in added.items()}
        self._added_names = re.compile(b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or b"(?!)")
        self._bpe = tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._at, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = [[self._added[w]] if w in self._added else self._bpe.encode_ordinary(w.decode()) for w in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        at = len(self._pool) + np.cumsum(sizes) - sizes
        self._pool = np.concatenate([self._pool, np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))])
        place = np.searchsorted(self._hashes, hashes)
        self._hashes, self._at, self._sizes = (np.insert(a, place, b) for a, b in ((self._hashes, hashes), (self._at, at), (self._sizes, sizes)))

    def _piece_starts(self, texts: Texts) -> np.ndarray:
        """Piece starts with every added token as a piece of its own, without pieces that begin inside one."""
        starts, data = piece_starts(texts), texts.data.tobytes()
        if not self._added_names.search(data):
            return starts
        rows = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
        spans = np.array([m.span() for low, high in rows for m in self._added_names.finditer(data, low, high)], np.int64).reshape(-1, 2)
        within = np.searchsorted(spans[:, 0], starts, "left") > np.searchsorted(spans[:, 1], starts, "right")
        return np.union1d(starts[~within], spans[spans < len(data)])

    def encode_run(self, texts: Texts) -> Encoded:
        starts = self._piece_starts(texts)
        ends = np.append(starts[1:], len(texts.data))[: len(starts)]
        hashes = span_hashes(prefix_hashes(texts.data), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > CACHE_WORDS:
            self._forget()
        place = np.searchsorted(self._hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self._hashes)
        new[inside] = self._hashes[place[inside]] != distinct[inside]
        if new.any():
            data = texts.data.tobytes()
            self._learn(distinct[new], [data[starts[i] : ends[i]] for i in first[new]])
            place = np.searchsorted(self._hashes, distinct)
        word = place[which]
        sizes = self._sizes[word]
        total = np.append(0, np.cumsum(sizes))
        ids = self._pool[np.repeat(self._at[word] - total[:-1], sizes) + np.arange(total[-1])]
        return Encoded(texts.first_row, ids, total[np.searchsorted(starts, texts.offsets)])

    def encode(self, column: pa.Array):
        """Yield the ids of a string column in runs of rows; nulls and empty texts have none."""
        for run in text_runs(column, RUN_BYTES):
            yield self.encode_run(run)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python worker, kept between batches."""
    return Encoder(definition)
