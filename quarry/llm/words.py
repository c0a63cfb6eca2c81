"""Words and word n-grams of Arrow string columns as 64-bit hashes, without a Python object per word.

A batch of texts is one UTF-8 byte buffer with offsets. Words are runs of bytes of a given class,
found with vector operations; a word's hash is a polynomial over its bytes modulo 2**64 followed by
a bit mixer, and an n-gram's hash is the same over the hashes of its words. All bytes of non-ASCII
characters are at least 0x80, so a class that treats them alike never cuts a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 512 << 10  # text handled at once; the arrays below take about 40 times as much


def _class(inside) -> np.ndarray:
    return np.array([bool(inside(b)) for b in range(256)])


# Words as runs of anything but ASCII white space.
NOT_SPACE = _class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words as runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = _class(lambda b: b >= 0x80 or chr(b).isalnum())

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


# One odd random-looking number per byte value.
_BYTE = mix(np.arange(1, 257, dtype=U64)) | U64(1)
_BASES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)  # odd, so they have inverses modulo 2**64


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _scaled(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse for positions 0 to n."""
    size = 1 << max(16, int(n).bit_length())
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``, the same wherever the range lies."""
    up, down = _scaled(base, len(values))
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of word hashes ``words[start:end]``."""
    return _ranges(words, starts, ends, _BASES[1])


@dataclass
class Words:
    """The words of some texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray     # bytes of all texts, after folding
    offsets: np.ndarray  # of the texts in ``data``
    starts: np.ndarray   # of the words in ``data``
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, hash) of every run of ``n`` words within one text."""
        total = len(self.hashes)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, U64)
        last = np.repeat(self.first[1:], np.diff(self.first))  # end of each word's text
        at = np.flatnonzero(np.arange(total) + n <= last)
        return at, sequence_hashes(self.hashes, at, at + n)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte buffer and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes, never across two texts."""
    full = offsets[1:] > offsets[:-1]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][full]] = False
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][full] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def split(column: pa.Array, inside: np.ndarray = NOT_SPACE, fold: np.ndarray = AS_IS) -> Words:
    """Find and hash the words of every text of ``column``."""
    data, offsets = text_bytes(column)
    if fold is not AS_IS:
        data = fold[data]
    starts, ends = runs(inside[data], offsets)
    hashes = _ranges(_BYTE[data], starts, ends, _BASES[0])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = size = 0
    for i, n in enumerate(sizes.tolist()):
        if i > start and size + n > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)
