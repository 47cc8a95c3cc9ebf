"""Words and word n-grams of Arrow text columns as NumPy arrays of 64-bit hashes.

Texts are never turned into Python strings here: the bytes of an Arrow string
column are classified with a table look-up, word borders follow from where the
class changes, and the hash of any stretch of bytes comes from one running sum
(a polynomial hash), so the cost per text is a few passes of NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, size=256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A random number per byte; the second table gives A-Z the numbers of a-z.
CASED_CODES = _CODES
FOLDED_CODES = _CODES[_LOWER]

#: Letters, digits and every non-ASCII character.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Everything but ASCII white space.
INK_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _power_table(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _power_table(base, max(BLOCK_BYTES * 2, 1 << int(n).bit_length()))


class TextBlock:
    """Some consecutive texts: their bytes, where each begins, and their words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int, word_bytes: np.ndarray,
                 codes: np.ndarray):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.size = len(offsets) - 1
        inside = word_bytes[data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
        begin[heads] = inside[heads]
        end[tails] = inside[tails]
        self.inside = inside
        self.starts = np.flatnonzero(begin)
        self.ends = np.flatnonzero(end) + 1
        #: words of text i: first[i] up to first[i + 1]
        self.first = np.searchsorted(self.starts, offsets)
        self._codes, self._sums = codes, None

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash per stretch of bytes; equal bytes give equal hashes."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(self._codes[self.data] * _powers(_BASE, n)[:n], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, n + 1)[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.first))

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``(positions, hashes)`` of the n-grams that lie inside one text."""
        m = len(hashes) - n + 1
        if m <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        ends = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n, m + n) <= ends[:m])
        return at, ngram_hashes(hashes, n)[at]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive word hashes."""
    m = len(hashes) - n + 1
    out = np.full(max(m, 0), n, dtype=np.uint64)
    for j in range(n if m > 0 else 0):
        out = out * np.uint64(_BASE) + hashes[j:j + m]
    return mix(out)


def text_blocks(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = WORD_BYTES,
                codes: np.ndarray = FOLDED_CODES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of about a megabyte; a longer text is a
    block of its own.  Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    at = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, side="right")) - 1)
        stop = min(stop, n)
        yield TextBlock(raw[at[row]:at[stop]], at[row:stop + 1] - at[row], row, word_bytes, codes)
        row = stop


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``TextBlock`` gives them."""
    out = np.zeros(len(words), dtype=np.uint64)
    for block in text_blocks(pa.array(words, type=pa.string()), np.ones(256, dtype=bool)):
        out[block.first_row:block.first_row + block.size] = block.span_hashes(block.offsets[:-1], block.offsets[1:])
    return out
