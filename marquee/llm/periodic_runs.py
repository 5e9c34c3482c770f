"""Periodic runs of words: stretches that repeat a pattern at least three times.

A run of period p that starts at word s is a pair of positions s and s + p from which the text goes on
alike for length - p words, but not one word longer and not from one word earlier: a maximal pair whose
distance is small against its match. So all runs come out of an enumeration of maximal pairs.

1. Texts in which no ``LEAST_MATCH`` words occur twice can hold no run and are done.
2. The suffixes of all other texts of a block are sorted together by prefix doubling. The ranks of each
   doubling give the common prefix (LCP) of neighbours in that order.
3. The tree of LCP intervals is walked from the leaves up. A node keeps its positions in lists by the word
   on their left. Where two children meet, positions of different lists are maximal pairs; only those within
   the distance that the match allows are looked up.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.map_text import with_columns_from_text
from marquee.llm.text_arrays import WHITE_SPACE, Block, joined_words, mix, powers, words

#: Words and repetitions of the shortest run.
LEAST_WORDS, LEAST_REPEATS = 24, 3
#: A run matches itself, one period on, for at least so many words.
LEAST_MATCH = LEAST_WORDS - LEAST_WORDS // LEAST_REPEATS
RUNS = "array<struct<start:long,length:long,period:long>>"


class Node:
    """Positions that share a prefix: all in order, and in order for each word on their left."""

    __slots__ = ("all", "by_left")

    def __init__(self, position: int, left: int):
        self.all = [position]
        self.by_left = {left: [position]}

    def others(self, left: int, low: int, high: int) -> list[int]:
        """Positions from ``low`` to ``high`` with another word than ``left`` before them."""
        first, last = bisect_left(self.all, low), bisect_right(self.all, high)
        if first == last:
            return []
        same = self.by_left.get(left, ())
        if bisect_right(same, high) - bisect_left(same, low) == last - first:
            return []
        if len(self.by_left) > last - first:
            inside = set(same[bisect_left(same, low) : bisect_right(same, high)])
            return [x for x in self.all[first:last] if x not in inside]
        return [x for key, at in self.by_left.items() if key != left for x in at[bisect_left(at, low) : bisect_right(at, high)]]

    def take(self, other: Node) -> None:
        for x in other.all:
            insort(self.all, x)
        for left, at in other.by_left.items():
            own = self.by_left.setdefault(left, [])
            for x in at:
                insort(own, x)


def meet(one: Node, two: Node, match: int, found: dict[tuple[int, int], int]) -> Node:
    """Unite two children of an interval of ``match`` common words. Adds the runs between them to
    ``found``: the smallest period for each start and end."""
    small, large = (one, two) if len(one.all) < len(two.all) else (two, one)
    nearest, farthest = max(1, LEAST_WORDS - match), match // (LEAST_REPEATS - 1)
    for left, positions in small.by_left.items():
        for x in positions:
            for low, high in ((x - farthest, x - nearest), (x + nearest, x + farthest)):
                for y in large.others(left, low, high):
                    start, period = min(x, y), abs(x - y)
                    key = start, start + period + match
                    found[key] = min(period, found.get(key, period))
    large.take(small)
    return large


def maximal_pairs(order: list[int], common: list[int], left: list[int]) -> dict[tuple[int, int], int]:
    """The runs among sorted suffixes: {(start, end): period}. ``common[i]`` is the length of the prefix
    that suffixes i - 1 and i of the order share, ``left[p]`` the word before position p."""
    found: dict[tuple[int, int], int] = {}
    above: list[tuple[int, Node]] = []  # open intervals, each with the children that are complete
    last = None
    for position, match in zip(order, common):
        if last is not None:
            while above and above[-1][0] > match:
                depth, node = above.pop()
                last = meet(node, last, depth, found)
            if match >= LEAST_MATCH:
                if above and above[-1][0] == match:
                    last = meet(above.pop()[1], last, match, found)
                above.append((match, last))
        last = Node(position, left[position])
    while above:
        depth, node = above.pop()
        last = meet(node, last, depth, found)
    return found


def rows_with_repeats(hashes: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Rows in which some n consecutive words occur more than once."""
    if len(hashes) < n:
        return np.zeros(0, np.int64)
    total, power = np.zeros(len(hashes) - n + 1, np.uint64), powers(max(n, 16))
    for j in range(n):
        total += hashes[j : j + len(total)] * power[j]
    within = row[n - 1 :] == row[: len(total)]
    row = row[: len(total)][within]
    keys = mix(total[within]) + mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    return np.unique(row[order[1:][np.diff(keys[order]) == 0]])


def sorted_suffixes(symbols: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order and the length of the prefix each shares with the one before. A suffix goes from
    its position to ``end`` there; texts have no symbol in common."""
    rank, levels, at = symbols.astype(np.int64), [], np.arange(len(symbols))
    order, width = np.argsort(rank, kind="stable"), 1
    while True:
        levels.append(rank)
        if width >= (end - at).max():
            break
        after = np.where(at + width < end, rank[np.minimum(at + width, len(at) - 1)] + 1, 0)
        key = rank * (len(symbols) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        width *= 2
        if rank[order[-1]] == len(rank) - 1:
            break
    one, two, common = order[:-1], order[1:], np.zeros(len(order), np.int64)
    for k in reversed(range(len(levels))):
        a, b = one + common[1:], two + common[1:]
        inside = (a < end[one]) & (b < end[two])
        a, b = np.minimum(a, len(at) - 1), np.minimum(b, len(at) - 1)
        common[1:] += np.where(inside & (levels[k][a] == levels[k][b]), 1 << k, 0)
    return order, common


def find_runs(hashes: np.ndarray, row: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each row that has some: (start, length, period) in order."""
    rows = rows_with_repeats(hashes, row, LEAST_MATCH)
    if not len(rows):
        return {}
    chosen = np.isin(row, rows)
    hashes, row = hashes[chosen], row[chosen]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(first, append=len(row))
    start, end = np.repeat(first, size), np.repeat(first + size, size)
    word = np.unique(hashes, return_inverse=True)[1]
    symbols = np.unique(start * (len(row) + 1) + word, return_inverse=True)[1]
    order, common = sorted_suffixes(symbols, end)
    left = np.concatenate(([-1], word[:-1]))
    left[first] = -1
    repeated = common >= LEAST_MATCH
    repeated[:-1] |= repeated[1:]
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for (begin, stop), period in maximal_pairs(order[repeated].tolist(), common[repeated].tolist(), left.tolist()).items():
        runs.setdefault(int(row[begin]), []).append((int(begin - start[begin]), stop - begin, period))
    return {r: sorted(found) for r, found in runs.items()}


def _columns(block: Block) -> list:
    rows = len(block.offsets) - 1
    found = words(block, WHITE_SPACE, fold_case=False)
    first = np.searchsorted(found.row, np.arange(rows + 1))
    runs = find_runs(found.hash, found.row)
    kept = np.ones(len(found.hash), bool)
    for row, own in runs.items():
        for start, length, period in own:
            kept[first[row] + start + period : first[row] + start + length] = False
    as_rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs.get(r, ())] for r in range(rows)]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return [np.diff(first), pa.array(as_rows, kind), joined_words(block, found, kept)]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``; ``runs``, the periodic runs of ``text``; and ``collapsed``, the text
    with only the first period of each run, its words joined by single spaces.

    A run is a stretch of words with a smallest period q, at least ``LEAST_WORDS`` words and
    ``LEAST_REPEATS`` periods long, that can't be extended on either side. Words are separated by white
    space and compared as they are, by 64-bit hashes. Runs may overlap; a word goes if any run holds it
    after its first period. Null, empty and blank texts have no words and collapse to an empty text. Rows
    are independent of each other, so repeated rows and ids need no rule. Columns of the three names are
    replaced; others stay.
    """
    return with_columns_from_text(documents, lambda: _columns, f"n_words long, runs {RUNS}, collapsed string")
