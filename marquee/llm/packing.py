"""Packing tokenised documents into training sequences with a bounded number of open windows.

Each task reads its documents once. It keeps a fixed number of open windows, puts every document (or
what is left of it after full windows) into the one it fits best, and closes the fullest when none has
room, topped up with the head of the document. What remains open at the end of the tasks is merged in
groups of tasks, and the last tokens of a group are cut into sequences whose lengths are powers of two,
so that no sequence needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import Scratch
from marquee.llm.text_arrays import WHITE_SPACE, Block, blocks, ranges, words

#: Words whose ids a Python worker remembers.
MAX_KNOWN_WORDS = 1_500_000
#: Tasks whose last windows are merged with each other.
TASKS_MERGED = 64
FIELDS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Token ids of whole texts from the ids of their words.

    For tokenizers that drop white space, so that no token spans two words: a text's ids are then those
    of its words in a row, and each different word needs to be encoded only once.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end_id], np.uint32)
        self.clear()

    def clear(self) -> None:
        self.known, self.start, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.used = np.resize(self.end, 1 << 16), 1

    def learn(self, texts: list[str], hashes: np.ndarray) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        length = np.array([len(x) for x in ids], np.int64)
        total = int(length.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        self.flat[self.used : self.used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        place = np.searchsorted(self.known, hashes)
        self.start = np.insert(self.start, place, self.used + np.cumsum(length) - length)
        self.length = np.insert(self.length, place, length)
        self.known = np.insert(self.known, place, hashes)
        self.used += total

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in a row, each row closed by the end id, and the row offsets."""
        found = words(block, WHITE_SPACE, fold_case=False)
        unique, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(unique) > MAX_KNOWN_WORDS:
            self.clear()
        place = np.searchsorted(self.known, unique)
        new = np.ones(len(unique), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != unique[inside]
        if new.any():
            data = block.data.tobytes()
            spans = zip(found.start[first[new]].tolist(), found.end[first[new]].tolist())
            self.learn([data[a:b].decode("utf-8", "replace") for a, b in spans], unique[new])
            place = np.searchsorted(self.known, unique)
        place = place[which]
        ends = np.searchsorted(found.row, np.arange(1, len(block.offsets)))  # an end id after each row's words
        start, length = np.insert(self.start[place], ends, 0), np.insert(self.length[place], ends, 1)
        totals = np.concatenate(([0], np.cumsum(length)))
        return self.flat[ranges(start, length)], totals[np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str, end_id: int) -> WordTokenizer:
    """One for each worker, which keeps what it knows from task to task."""
    return WordTokenizer(definition, end_id)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Windows:
    """Open windows of one task; ``closed`` gathers finished sequences as lists of pieces."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open, self.closed = size, most, [], []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            self.closed.append([head])
        while len(piece.ids):
            room = [(self.size - used, i) for i, (used, _) in enumerate(self.open)]
            fits = min((x for x in room if x[0] >= len(piece.ids)), default=None)
            if fits is None and len(self.open) < self.most:
                self.open.append((len(piece.ids), [piece]))
                return
            free, i = fits or min(room)
            head, piece = piece.cut(min(free, len(piece.ids)))
            used, pieces = self.open[i]
            self.open[i] = (used + len(head.ids), [*pieces, head])
            if self.open[i][0] == self.size:
                self.closed.append(self.open.pop(i)[1])

    def merge(self) -> list[Piece]:
        """Pour the open windows together; returns the pieces of the last, unfilled one."""
        rest = Windows(self.size, 1)
        for _, pieces in sorted(self.open, key=lambda x: -x[0]):
            for piece in pieces:
                rest.add(piece)
        self.closed += rest.closed
        self.open = []
        return rest.open[0][1] if rest.open else []


def _rows(sequences: list[tuple[int | None, list[Piece]]]) -> pa.RecordBatch:
    flat = [(s, o, p) for s, pieces in sequences for o, p in zip(np.cumsum([0] + [len(p.ids) for p in pieces]).tolist(), pieces)]
    columns = {
        "doc_id": pa.array([p.doc_id for _, _, p in flat], pa.int64()),
        "start": pa.array([p.start for _, _, p in flat], pa.int64()),
        "length": pa.array([len(p.ids) for _, _, p in flat], pa.int64()),
        "ids": pa.array([p.ids.astype("<u4").tobytes() for _, _, p in flat], pa.binary()),
        "doc_tokens": pa.array([p.doc_tokens for _, _, p in flat], pa.int64()),
        "sequence_id": pa.array([s for s, _, _ in flat], pa.int64()),
        "offset": pa.array([o for _, o, _ in flat], pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _merge(size: int):
    def merge(key: tuple, table: pa.Table) -> pa.Table:
        """Fill sequences with the leftovers of some tasks; the last tokens go to powers of two."""
        windows = Windows(size, 1)
        for r in table.sort_by([("task", "ascending"), ("offset", "ascending")]).to_pylist():
            windows.add(Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]))
        rest, last = windows.merge(), []
        left = sum(len(p.ids) for p in rest)
        while left:
            free, pieces = 1 << (left.bit_length() - 1), []
            left -= free
            while free:
                head, piece = rest.pop(0).cut(free)
                pieces.append(head)
                free -= len(head.ids)
                rest = [piece, *rest] if len(piece.ids) else rest
            last.append(pieces)
        first = (1 << 62) + (key[0].as_py() << 32)
        return pa.Table.from_batches([_rows([(first + i, pieces) for i, pieces in enumerate(windows.closed + last)])])

    return merge


def pack(documents: DataFrame, tokenizer: str, end_id: int, size: int = 4096, open_windows: int = 16) -> DataFrame:
    """Pack the texts of ``documents`` (``doc_id``, ``text``) into sequences of up to ``size`` tokens.

    ``tokenizer`` is the definition (JSON) of a tokenizer that drops white space. A document is its
    token ids and ``end_id``; a null or empty text is ``end_id`` alone. Returns a row for each piece of
    a document: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset`` (place in
    the sequence). Each id is in exactly one piece, also where rows or doc_ids repeat. All sequences are
    full, except that up to twelve for every 64 tasks have a smaller power of two as their length.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, count = word_tokenizer(shared.value, end_id), TaskContext.get().partitionId(), 0
        windows = Windows(size, open_windows)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for block in blocks(batch["text"]):
                tokens, offsets = encoder.encode(block)
                for doc_id, a, b in zip(ids[block.first : block.last], offsets[:-1].tolist(), offsets[1:].tolist()):
                    windows.add(Piece(doc_id, 0, tokens[a:b], b - a))
                if windows.closed:
                    yield _rows([((task << 32) + count + i, pieces) for i, pieces in enumerate(windows.closed)])
                    count, windows.closed = count + len(windows.closed), []
                windows.open = [(n, [p._replace(ids=p.ids.copy()) for p in pieces]) for n, pieces in windows.open]
        rest = windows.merge()
        yield _rows([*(((task << 32) + count + i, pieces) for i, pieces in enumerate(windows.closed)), (-1 - task, rest)])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    packed = Scratch(spark, "packing").keep(texts.mapInArrow(run, FIELDS))
    left = packed.where("sequence_id < 0").withColumn("task", -1 - F.col("sequence_id"))
    merged = left.groupBy(F.floor(F.col("task") / TASKS_MERGED).alias("tasks")).applyInArrow(_merge(size), FIELDS)
    return packed.where("sequence_id >= 0").union(merged)
