"""Removal of passages that occur earlier in the corpus, by fixed-block anchors.

A window of ``2 * BLOCK_WORDS`` words holds a whole block of ``BLOCK_WORDS``, wherever the blocks of its text
begin. So the non-overlapping blocks of all texts serve as references, and every run of ``BLOCK_WORDS``
words is a probe for them.

1. Texts are kept in chunks of some megabytes. References and probes leave a chunk as sorted sets of hashes,
   cut by hash range, not as a row for each word.
2. Each range is searched for blocks that also occur elsewhere: the hits.
3. Around its hits, each chunk takes the windows that hold one: only these can repeat. They are compared with
   those of all other chunks, and overlapping repeated windows make up the maximal repeats.
4. Words in a window that starts earlier in the corpus are removed.

A passage that a large part of the corpus shares counts once for each chunk. The texts stay in place between
the steps, as their table is bucketed by chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.chunks import in_chunks
from marquee.llm.scratch import Scratch
from marquee.llm.text_arrays import WHITE_SPACE, blocks, joined_words, mix, powers, words

#: Words of a block; a window has twice as many.
BLOCK_WORDS = 10
#: Bytes of text in a chunk, about, and chunks whose hashes fit in one task.
CHUNK_BYTES, CHUNKS_IN_A_RANGE = 4 << 20, 4
#: Bits of a block's hash that are compared; two more bits hold flags.
_HASH_BITS = 44
_LAST = np.iinfo(np.int64).max


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes of equal weight side by side, without the leading zeros that all have."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").reshape(-1)


def packed_in_order(values: np.ndarray) -> bytes:
    """Sorted numbers by their differences."""
    return packed(np.diff(values, prepend=np.uint64(0)))


def unpacked_in_order(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


class Chunk:
    """The words of a chunk's texts, these in the order of the corpus, and the hashes of its windows."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("row", "ascending")])  # a missing doc_id comes last
        self.ids = table["doc_id"].combine_chunks()
        (self.block,) = blocks(table["text"], 1 << 40, 1 << 40)
        self.words = words(self.block, WHITE_SPACE, fold_case=False)
        row, n = self.words.row, BLOCK_WORDS
        self.first = np.searchsorted(row, np.arange(len(table) + 1))
        power, count = powers(16), max(0, len(row) - n + 1)
        total = np.zeros(count, np.uint64)
        for j in range(n):
            total += self.words.hash[j : j + count] * power[j]
        self.total = total
        #: Where a block, and a window, can start.
        self.starts = np.flatnonzero(row[:count] == row[n - 1 :]) if count else np.zeros(0, np.int64)
        count = max(0, len(row) - 2 * n + 1)
        self.window_starts = np.flatnonzero(row[:count] == row[2 * n - 1 :]) if count else np.zeros(0, np.int64)

    def block_hashes(self) -> np.ndarray:
        return mix(self.total[self.starts]) >> np.uint64(64 - _HASH_BITS)

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        return mix(self.total[starts] * np.uint64(0xA24BAED4963EE407) + mix(self.total[starts + BLOCK_WORDS]))


def _cut(values: np.ndarray, bits: int, n_ranges: int) -> np.ndarray:
    """The bounds of ``n_ranges`` equal ranges of hashes in sorted ``values``."""
    return np.searchsorted(values, np.array([(i << bits) // n_ranges for i in range(n_ranges)], np.uint64)).tolist() + [len(values)]


def _probes(n_ranges: int):
    def probe(table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        hashes = chunk.block_hashes()
        reference = (chunk.starts - chunk.first[chunk.words.row[chunk.starts]]) % BLOCK_WORDS == 0
        keys = np.sort(hashes << np.uint64(1) | reference)
        hashes = keys >> np.uint64(1)
        last = np.flatnonzero(np.diff(hashes, append=~hashes[-1:]) != 0)  # of equal hashes, with the flag if any has it
        repeated = np.diff(last, prepend=-1) > 1
        values = keys[last] << np.uint64(1) | repeated
        bounds = _cut(hashes[last], _HASH_BITS, n_ranges)
        some = [i for i in range(n_ranges) if bounds[i] < bounds[i + 1]]
        return pa.table({
            "range": pa.array(some, pa.int32()),
            "chunk": pa.array([table["chunk"][0].as_py()] * len(some), pa.int64()),
            "hashes": pa.array([packed_in_order(values[bounds[i] : bounds[i + 1]]) for i in some], pa.binary()),
        })

    return probe


def _by_chunk(table: pa.Table, hit: np.ndarray, place: np.ndarray, values: np.ndarray) -> pa.Table:
    """The marked values of each row of ``table``, as a row for its chunk."""
    hit = np.flatnonzero(hit)
    order = hit[np.lexsort((values[hit], place[hit]))]
    rows, first = np.unique(place[order], return_index=True)
    bounds = np.append(first, len(order)).tolist()
    return pa.table({
        "chunk": table["chunk"].combine_chunks().take(pa.array(rows)),
        "hashes": pa.array([packed_in_order(values[order[a:b]]) for a, b in zip(bounds, bounds[1:])], pa.binary()),
    })


def _hits(table: pa.Table) -> pa.Table:
    """The hashes of one range that are a reference somewhere and occur more than once."""
    found = [unpacked_in_order(x) for x in table["hashes"].to_pylist()]
    keys, place = np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
    hashes = keys >> np.uint64(2)
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    reference, repeated = np.zeros(len(count), bool), count > 1
    reference[group[keys & np.uint64(2) != 0]] = True
    repeated[group[keys & np.uint64(1) != 0]] = True
    return _by_chunk(table, (reference & repeated)[group], place, hashes)


def _all_hashes(table: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([unpacked_in_order(x) for x in table["hashes"].to_pylist()] or [np.zeros(0, np.uint64)]))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _windows(n_ranges: int):
    def windows(texts: pa.Table, hits: pa.Table) -> pa.Table:
        schema = pa.schema([("range", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("checks", pa.binary()), ("ids", pa.binary())])
        if not texts.num_rows or not hits.num_rows:
            return schema.empty_table()
        chunk = Chunk(texts)
        before = np.zeros(len(chunk.words.row) + 1, np.int64)
        before[chunk.starts[_is_in(chunk.block_hashes(), _all_hashes(hits))] + 1] = 1
        before = np.cumsum(before)
        starts = chunk.window_starts
        starts = starts[before[starts + BLOCK_WORDS + 1] > before[starts]]
        hashes, first = np.unique(chunk.window_hashes(starts), return_index=True)
        starts = starts[first]
        checks = mix(chunk.total[starts] + mix(chunk.total[starts + BLOCK_WORDS] + np.uint64(1))) >> np.uint64(32)
        ids = chunk.ids.fill_null(_LAST).to_numpy()[chunk.words.row[starts]].view(np.uint64)
        bounds = _cut(hashes, 64, n_ranges)
        parts = [(i, slice(bounds[i], bounds[i + 1])) for i in range(n_ranges) if bounds[i] < bounds[i + 1]]
        columns = [[i for i, _ in parts], [texts["chunk"][0].as_py()] * len(parts), [packed_in_order(hashes[s]) for _, s in parts]]
        return pa.table([*columns, [packed(checks[s]) for _, s in parts], [packed(ids[s]) for _, s in parts]], schema=schema)

    return windows


def _later(table: pa.Table) -> pa.Table:
    """For each chunk its windows of one range that an earlier document, or another chunk's part of the
    same one, has as well."""
    found = [unpacked_in_order(x) for x in table["hashes"].to_pylist()]
    hashes, place = np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
    checks, ids = (np.concatenate([unpacked(x) for x in table[name].to_pylist()]) for name in ("checks", "ids"))
    chunk = table["chunk"].to_numpy()[place]
    order = np.lexsort((chunk, ids.view(np.int64), checks, hashes))
    later = np.zeros(len(order), bool)
    later[order[1:]] = (np.diff(hashes[order]) == 0) & (np.diff(checks[order]) == 0)
    return _by_chunk(table, later, place, hashes)


def _without_repeats(texts: pa.Table, later: pa.Table) -> pa.Table:
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    if not texts.num_rows:
        return schema.empty_table()
    chunk = Chunk(texts)
    starts = chunk.window_starts
    hashes = chunk.window_hashes(starts)
    repeated = np.ones(len(starts), bool)
    repeated[np.unique(hashes, return_index=True)[1]] = False
    repeated |= _is_in(hashes, _all_hashes(later))
    covered = np.zeros(len(chunk.words.row) + 1, np.int64)
    covered[starts[repeated]] += 1
    covered[starts[repeated] + 2 * BLOCK_WORDS] -= 1
    kept = np.cumsum(covered)[:-1] == 0
    removed = np.bincount(chunk.words.row[~kept], minlength=len(chunk.ids))
    return pa.table([chunk.ids, np.diff(chunk.first), removed, joined_words(chunk.block, chunk.words, kept)], schema=schema)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Texts without the words that stand in a window of ``2 * BLOCK_WORDS`` words which also starts earlier:
    in a document of smaller ``doc_id`` (long) or earlier in the same one.

    Returns a row for each row: ``doc_id``; ``n_words``; ``n_removed``; ``text``, the other words joined by
    single spaces. Words are separated by white space and compared as they are. Every window is judged on
    the texts as they come in, so what is removed of one document doesn't save another.

    Null and empty texts have no words. Rows without a doc_id come after all others; those that share one are
    in the order of the table. Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "repeated-passages")
    texts = scratch.keep_by(in_chunks(documents, CHUNK_BYTES), "chunk")
    n_chunks = texts.select("chunk").distinct().count()
    n_ranges = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_chunks // CHUNKS_IN_A_RANGE))

    probes = texts.groupBy("chunk").applyInArrow(_probes(n_ranges), "range int, chunk long, hashes binary")
    hits = probes.groupBy("range").applyInArrow(_hits, "chunk long, hashes binary")
    windows = (
        texts.groupBy("chunk").cogroup(hits.groupBy("chunk"))
        .applyInArrow(_windows(n_ranges), "range int, chunk long, hashes binary, checks binary, ids binary")
    )
    later = windows.groupBy("range").applyInArrow(_later, "chunk long, hashes binary")
    return texts.groupBy("chunk").cogroup(later.groupBy("chunk")).applyInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, text string")
