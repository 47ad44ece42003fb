"""Words, characters and their hashes over whole columns of texts, in numpy.

A column arrives from Spark as an Arrow array: all its texts in one buffer of UTF-8 bytes. The
functions here work on that buffer in blocks of a quarter of a megabyte, without a Python object for each
text or word, so their memory doesn't depend on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Block(NamedTuple):
    """Some successive texts, with a space before each one and after the last."""

    first: int  #: place of the first text in its column
    data: np.ndarray  #: the bytes of all texts
    starts: np.ndarray  #: where the space before each text stands, and the last space

    @property
    def n(self) -> int:
        return len(self.starts) - 1


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]


def slices(column: pa.Array, max_bytes: int, max_texts: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Cuts a column into parts of whole texts: the first text of each and how many it has. A text above
    ``max_bytes`` is a part of its own."""
    if not len(column):
        return
    offsets, i = _offsets(column.cast(pa.large_string())), 0
    while i < len(column):
        j = int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1
        j = min(max(j, i + 1), i + max_texts, len(column))
        yield i, j - i
        i = j


def blocks(column: pa.Array, max_bytes: int = 1 << 18, max_texts: int = 1 << 30) -> Iterator[Block]:
    """Cuts a column into blocks of whole texts; NULL counts as empty. A text above ``max_bytes``
    has a block of its own."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = _offsets(column)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for i, n in slices(column, max_bytes, max_texts):
        at = offsets[i: i + n + 1] - offsets[i]
        yield Block(i, np.insert(data[offsets[i]: offsets[i + n]], at, 32), at + np.arange(n + 1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the differences between 64-bit values over all bits (the splitmix64 finaliser)."""
    h = h + U64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


BASE = 0x2545F4914F6CDD1D
BYTE_VALUES = mix(LOWER.astype(U64)) | U64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse, modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([[1], np.full(size - 1, x)]).astype(U64), dtype=U64)
                 for x in (BASE, inverse))


class Words(NamedTuple):
    """The words of a block: longest runs without a separator."""

    text: np.ndarray  #: place of the word's text in the block
    hash: np.ndarray  #: 64-bit hash of the word with A-Z in lower case
    begin: np.ndarray  #: first byte
    end: np.ndarray  #: byte after the last


def words(block: Block, between: np.ndarray = SPACES) -> Words:
    """``between`` marks the bytes that separate words."""
    space = between[block.data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edges[0::2], edges[1::2]
    power, inverse = _powers(1 << max(19, len(block.data).bit_length()))
    sums = np.zeros(len(block.data) + 1, U64)
    np.cumsum(BYTE_VALUES[block.data] * power[: len(block.data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverse[begin])
    return Words(np.searchsorted(block.starts, begin, "right") - 1, hashes, begin, end)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` successive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, U64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total = total * U64(BASE) + hashes[k: n + k]
    return mix(total)


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """One number for each character, A-Z in lower case and all spaces alike, and where the texts
    start among them."""
    head = (block.data & 0xC0) != 0x80
    at = np.flatnonzero(head)
    chars = LOWER[np.where(SPACES[block.data], 32, block.data)][at].astype(np.uint32)
    many = np.flatnonzero(chars >= 0xC0)
    for k in (1, 2, 3):  # the other bytes of a longer character; the last byte of a block is a space
        many = many[~head[at[many] + k]]
        chars[many] = chars[many] * np.uint32(256) + block.data[at[many] + k]
    return chars, np.searchsorted(at, block.starts)


def buckets(chars: np.ndarray, sizes: range, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each size n, the hashed n-grams of characters by their first character."""
    h = np.zeros(len(chars), np.uint32)
    for n in range(1, sizes.stop):
        if n > len(chars):
            return
        h = h[: len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
        if n in sizes:
            mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
            yield n, mixed >> np.uint32(32 - bits)
