"""Benchmark decontamination: find, and remove, test passages in training texts.

The windows of a benchmark (13 consecutive words, or a whole shorter item) form a broadcast hash set.
Every document's word windows are looked up in it, hits are verified on the words themselves, and the
words inside any hit are counted. A benchmark over the size bound is broadcast part by part, each part
in a scan of its own.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.map_text import set_apart, with_columns_from_text
from marquee.llm.scratch import Scratch
from marquee.llm.text_arrays import NOT_ALPHANUMERIC, Block, blocks, powers, words

#: Characters of benchmark text that are broadcast at once.
MAX_BROADCAST_CHARS = 16_000_000
PASSAGES = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normalised(text: bytes) -> list[bytes]:
    """The lower-cased (A-Z) words of digits, letters and characters beyond ASCII."""
    return _WORD.findall(text.lower())


class WindowSet:
    """The windows of some benchmark items, by length and hash. Each is kept as its place in the items' text."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids, self.text = [item for item, _ in items], "".join(text or "" for _, text in items).encode()
        found, at = defaultdict(list), 0
        for block in blocks(pa.array([text for _, text in items], pa.large_string())):
            held = words(block, NOT_ALPHANUMERIC)
            first = np.searchsorted(held.row, np.arange(len(block.offsets)))
            sizes = np.minimum(np.diff(first), window)
            for length in np.unique(sizes[sizes > 0]).tolist():
                hashes = window_hashes(held.hash, length)
                inside = held.row[: len(hashes)] == held.row[length - 1 :]
                places = np.flatnonzero(inside & (sizes[held.row[: len(hashes)]] == length))
                found[length].append((hashes[places], held.start[places] + at, held.end[places + length - 1] + at, held.row[places] + block.first))
            at += len(block.data)
        self.windows = {}
        for length, parts in found.items():
            hashes, *where = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(hashes)
            self.windows[length] = hashes[order], *(column[order] for column in where)
        self.known: dict[tuple[int, int], dict[bytes, set[str]]] = {}

    def items(self, length: int, place: int) -> dict[bytes, set[str]]:
        """The windows that share the hash at ``place``, the first of its kind, with the items that hold them."""
        if (length, place) not in self.known:
            hashes, start, end, item = self.windows[length]
            held = self.known[length, place] = defaultdict(set)
            for i in range(place, int(np.searchsorted(hashes, hashes[place], "right"))):
                name = self.ids[item[i]]
                held[b" ".join(normalised(self.text[start[i] : end[i]]))].update([] if name is None else [name])
        return self.known[length, place]

    def find(self, block: Block) -> list:
        """For each row: its number of words, its hit passages and the items found there."""
        rows = len(block.offsets) - 1
        found = words(block, NOT_ALPHANUMERIC)
        first = np.searchsorted(found.row, np.arange(rows + 1))
        inside, items = np.zeros(len(found.hash) + 1, np.int64), defaultdict(set)
        for length, (known, *_) in self.windows.items():
            if length > len(found.hash):
                continue
            hashes = window_hashes(found.hash, length)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in np.flatnonzero((known[place] == hashes) & (found.row[: len(hashes)] == found.row[length - 1 :])):
                text = b" ".join(normalised(block.data[found.start[i] : found.end[i + length - 1]].tobytes()))
                held = self.items(length, int(place[i])).get(text)
                if held is not None:
                    inside[i] += 1
                    inside[i + length] -= 1
                    items[int(found.row[i])].update(held)
        hit = np.cumsum(inside)[:-1] > 0
        begins, ends = hit.copy(), hit.copy()
        same = found.row[1:] == found.row[:-1]
        begins[1:] &= ~(hit[:-1] & same)
        ends[:-1] &= ~(hit[1:] & same)
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        row, counts = found.row[begins], np.zeros(rows + 1, np.int32)
        np.add.at(counts, row + 1, 1)
        letters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80))) if len(begins) else np.zeros(1, np.int64)
        base = letters[block.offsets[row]] if len(begins) else 0
        columns = begins - first[row], ends + 1 - first[row], letters[found.start[begins]] - base, letters[found.end[ends]] - base
        if not len(begins):
            columns = [np.zeros(0)] * 4
        passages = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["first_word", "end_word", "start", "end"])
        return [np.diff(first), pa.ListArray.from_arrays(np.cumsum(counts).astype(np.int32), passages), pa.array([sorted(items[r]) if r in items else [] for r in range(rows)], pa.list_(pa.string()))]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words."""
    total, power = np.zeros(len(hashes) - length + 1, np.uint64), powers(max(16, length))
    for j in range(length):
        total += hashes[j : j + len(total)] * power[j]
    return total


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with what they share with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``passages``, the hit runs of words (word numbers and code points, ends exclusive);
    ``items``, the sorted ids, as strings, of items with a window in the text; ``n_hit``, the words in
    passages; and ``contaminated``: some are hit, and they are at least a twentieth of all. Null texts
    have no words. Items without words match nothing; those without an id count, but aren't listed.
    """
    scratch = Scratch(documents.sparkSession, "decontaminate")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // MAX_BROADCAST_CHARS))
    found = documents
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select(F.col("item_id").cast("string"), "text").distinct().collect()
        shared = documents.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in rows], window))
        now = with_columns_from_text(found, lambda shared=shared: shared.value.find, f"n_words long, new_passages {PASSAGES}, new_items array<string>")
        if part:
            now = now.withColumns({"passages": F.concat("passages", "new_passages"), "items": F.concat("items", "new_items")})
        else:
            now = now.withColumns({"passages": F.col("new_passages"), "items": F.col("new_items")})
        now = now.drop("new_passages", "new_items")
        found = scratch.keep(now) if parts > 1 else now
    found = found.withColumns({"passages": F.array_sort("passages"), "items": F.array_sort(F.array_distinct("items"))})
    found = found.withColumn("n_hit", _covered("passages"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def _covered(passages: str) -> Column:
    """The words in a sorted list of passages, which may overlap."""
    start = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("n"))
    step = lambda s, p: F.struct(
        F.greatest(s["at"], p["end_word"]).alias("at"), (s["n"] + F.greatest(F.lit(0), p["end_word"] - F.greatest(s["at"], p["first_word"]))).alias("n")
    )
    return F.aggregate(passages, start, step, lambda s: s["n"])


def without_passages(text: str, passages: str) -> Column:
    """A text with its found passages cut out."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    step = lambda s, p: F.struct(
        F.greatest(s["at"], p["end"]).alias("at"),
        F.concat(s["kept"], F.substring(text, s["at"] + 1, F.greatest(F.lit(0), p["start"] - s["at"]))).alias("kept"),
    )
    return F.aggregate(passages, start, step, lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text))))


def decontaminate(documents: DataFrame, benchmark: DataFrame, cut: bool = False, window: int = 13) -> DataFrame:
    """``documents`` without the contaminated ones or, with ``cut``, all of them with every found
    passage cut out. Other rows and columns stay as they are."""
    texts, restored = set_apart(documents, "text")
    found = find_passages(texts, benchmark, window)
    if cut:
        kept = F.when(F.size("passages") > 0, without_passages("text", "passages")).otherwise(F.col("text"))
        return restored(found.withColumn("text", kept))
    return restored(found.where("not contaminated"))
