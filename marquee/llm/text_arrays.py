"""Whole text columns as numpy arrays: words, their hashes and word n-grams without a Python loop.

The helpers work on the UTF-8 bytes of an Arrow string column. Word separators are ASCII in every
rule used here, so a rule on bytes gives the same words as one on code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Some consecutive rows of a column: row numbers first..last-1, their bytes and row offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block in text order: byte range, row within the block and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES, rows: int = 1 << 20) -> Iterator[Block]:
    """Cut a string column into blocks of about ``size`` bytes and at most ``rows`` rows, whole rows
    each; null counts as empty."""
    if len(column) == 0:
        return
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = min(max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1), first + rows)
        low = offsets[first]
        yield Block(first, last, data[low : offsets[last]], offsets[first : last + 1] - low)
        first = last


def byte_table(pattern_bytes: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Space and the control characters from tab to carriage return.
WHITE_SPACE = byte_table(b" \t\n\v\f\r")
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte; with ``fold_case`` A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def powers(n: int) -> np.ndarray:
    """1, p, p^2 ... of an odd number, modulo 2^64."""
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, _ODD | np.uint64(1), np.uint64))))


def words(block: Block, separators: np.ndarray, fold_case: bool = True) -> Words:
    """The words of a block: longest runs of bytes that are no separators, within a row. With
    ``fold_case`` the hashes ignore the case of A-Z."""
    data, offsets = block.data, block.offsets
    inside = ~separators[data]
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    length = end - start
    longest = 1 << int(length.max()).bit_length()
    spans = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, spans)
    codes = _byte_codes(fold_case)[data[start[0] :]]
    codes[~inside[start[0] :]] = 0
    codes *= powers(longest)[np.minimum(place, longest)]
    return Words(start, end, row, mix(np.add.reduceat(codes, start - start[0]) + length.astype(np.uint64)))


def word_ngrams(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every n consecutive words of a row; a row with fewer words, but not none,
    gives one n-gram of all its words."""
    if not len(hashes):
        return hashes, row
    first = np.flatnonzero(np.diff(row, prepend=-1))
    count = np.diff(first, append=len(row))
    power, total = powers(max(n, 16)), np.zeros(len(hashes), np.uint64)
    for j in range(min(n, len(hashes))):
        same = row[j:] == row[: len(row) - j]
        total[: len(total) - j] += np.where(same, hashes[j:] * power[j], np.uint64(0))
    left = np.repeat(first + count, count) - np.arange(len(row))
    keep = left >= n
    keep[first] = True
    size = np.minimum(left, n).astype(np.uint64)
    return mix(total + size)[keep], row[keep]


def characters(block: Block, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """A number for each code point of a block (its UTF-8 bytes) and the row offsets to them.
    ``fold_case`` lower-cases the letters of Latin-1."""
    data = block.data.astype(np.uint32)
    lead = (block.data & 0xC0) != 0x80
    offsets = np.concatenate(([0], np.cumsum(lead)))[block.offsets]
    at = np.flatnonzero(lead)
    codes = data[at]
    if fold_case:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    for j in (1, 2, 3):
        place = np.minimum(at + j, len(data) - 1)
        more = (at + j < len(data)) & ~lead[place] & ((np.diff(at, append=len(data)) > j))
        codes = np.where(more, codes << 8 | data[place], codes) if more.any() else codes
    if fold_case:
        codes = np.where((codes >= 0xC380) & (codes <= 0xC39E) & (codes != 0xC397), codes + 32, codes)
    return codes.astype(np.uint32), offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1 ... start + length - 1 of every range, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def ngram_counts(block: Block, buckets: int, fold_case: bool) -> np.ndarray:
    """How often character 1-, 2- and 3-grams occur in each row, hashed to ``buckets`` columns."""
    codes, offsets = characters(block, fold_case)
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows, dtype=np.int64) * buckets, np.diff(offsets))
    gram, found, shift = np.zeros(len(codes), np.uint32), [], np.uint32(32 - (buckets - 1).bit_length())
    for n in range(1, 4):
        last = len(codes) - n + 1
        if last <= 0:
            break
        gram = (gram[:last] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        gram ^= gram >> np.uint32(15)
        same = row[:last] == row[n - 1 :]
        found.append((row[:last] + ((gram * np.uint32(0x85EBCA6B)) >> shift))[same])
    keys = np.concatenate(found) if found else np.zeros(0, np.int64)
    return np.bincount(keys, minlength=rows * buckets).astype(np.float32).reshape(rows, buckets)


def joined_words(block: Block, found: Words, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by single spaces. Separators must be single bytes."""
    start, end, row = found.start[kept], found.end[kept], found.row[kept]
    inside = np.zeros(len(block.data) + 1, np.int8)
    inside[start] = 1
    inside[end] -= 1
    taken = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    between = end[:-1][row[1:] == row[:-1]]
    data = block.data.copy()
    data[between] = ord(" ")
    taken[between] = True
    offsets = np.concatenate(([0], np.cumsum(taken)))[block.offsets]
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[taken]))
