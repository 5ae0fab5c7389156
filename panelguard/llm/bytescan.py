"""Vectorised scans of text columns: words, word hashes and rolling hashes.

Tasks receive text as Arrow batches. The functions here look at the UTF-8 bytes
of many texts at once, so that a word or a window costs a few array operations
instead of a Python object. Hashes are 64-bit polynomials of the bytes; they
depend on nothing but the bytes, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are scanned together until they reach this many bytes; a longer text is scanned alone.
SCAN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """Neighbouring rows of a batch: their bytes in one array, row r at offsets[r]:offsets[r + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of Texts: byte spans, and the words of row r at rows[r]:rows[r + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_runs(column: pa.Array, limit: int = SCAN_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``limit`` bytes; nulls are empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield Texts(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def byte_class(members: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


#: Every byte but the ASCII space and the controls from tab to carriage return.
NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: ASCII letters and digits and all bytes of other characters.
WORD_BYTE = byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
#: Upper-case ASCII letters mapped to lower case, all else to itself.
LOWER = np.arange(256, dtype=np.uint8) + np.uint8(32) * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
LOWER_CODES = _BYTE_CODES[LOWER]


def find_words(texts: Texts, members: np.ndarray) -> Words:
    """The longest runs of member bytes; a run ends with its text."""
    inside = members[texts.data]
    if not len(inside):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts.offsets), np.int64))
    edges = texts.offsets[1:-1]
    before = np.empty(len(inside), bool)
    before[0], before[1:] = False, inside[:-1]
    before[edges[edges < len(inside)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = before
    after[-1], after[:-1] = False, inside[1:]
    after[edges[edges > 0] - 1] = False
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, texts.offsets))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SCAN_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value; one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power(len(sums))[1][starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` bytes, equal to those of ``span_hashes``."""
    n = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:n]) * _power(len(sums))[1][:n])
