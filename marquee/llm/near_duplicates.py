"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

1. Each text becomes a set of word shingles. Its SuperMinHash signature has one register for each
   position of a permutation: every shingle visits the registers in a random order of its own and
   leaves its rank there; a register keeps the smallest rank. The ranks of one shingle are all
   different, which gives a lower variance than independent hashes, and no shingle needs to go on
   once every register of its document holds a smaller rank than it could still leave.
2. Documents with equal sets form a class with one representative.
3. Representatives that share a band of registers are candidates. Candidates are gathered into
   neighbourhoods (connected through shared bands), and texts are compared only within one.
4. Pairs are verified on their whole sets, unless they are known to belong together already. A large
   neighbourhood is dealt out in blocks, each with the neighbourhood's first document, to which most near
   copies link. Only documents that still share a band with another group are compared across blocks.
5. The verified links are grouped into connected components.

No pair of documents is ever a row: what leaves a task is a spanning forest of the links it found. Only texts
that are compared leave their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.chunks import in_chunks, with_texts
from marquee.llm.components import connected_components
from marquee.llm.scratch import Scratch
from marquee.llm.text_arrays import WHITE_SPACE, blocks, mix, ranges, word_ngrams, words

#: Registers of a signature. With 32 bands of 6, documents at a similarity of 0.8 share a band with
#: a probability of 0.99994, at 0.9 of all but 1e-10.
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Documents of a neighbourhood that one task compares with each other, about.
BLOCK_DOCUMENTS = 1000
#: Rows of a block and bits of a shingle's hash fit in one 64-bit key, which sorts fast.
SET_ROWS, _HASH_BITS = 1000, 54
#: Bytes of text that are kept together, and shingles that are ranked at once.
CHUNK_BYTES, RANKED = 4 << 20, 1 << 16


def shingle_sets(block, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row of a block (``SET_ROWS`` at most): hashes, sorted within each
    row, and row offsets."""
    found = words(block, WHITE_SPACE)
    hashes, row = word_ngrams(found.hash, found.row, shingle_words)
    keys = np.sort(row.astype(np.uint64) << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS))
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    offsets = np.searchsorted(keys, np.arange(len(block.offsets), dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64((1 << _HASH_BITS) - 1), offsets


def signatures(hashes: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash signatures of sets, one row of registers each; those of empty sets are infinite. Long
    sets are ranked in pieces, as a register keeps the smallest rank of all."""
    least = np.full((len(offsets) - 1, registers), np.inf)
    for first in range(0, len(hashes), RANKED):
        piece = hashes[first : first + RANKED]
        np.minimum(least, _ranked(piece, np.clip(offsets - first, 0, len(piece)), registers), out=least)
    return least


def _ranked(hashes: np.ndarray, offsets: np.ndarray, registers: int) -> np.ndarray:
    """Level by level, every shingle of every unfinished document swaps the next step of its own
    Fisher-Yates shuffle and leaves rank + fraction in the register that comes up.
    """
    sizes = np.diff(offsets)
    least = np.full((len(sizes), registers), np.inf)
    document = np.repeat(np.arange(len(sizes)), sizes)
    order = np.tile(np.arange(registers, dtype=np.uint8 if registers <= 256 else np.uint32), (len(hashes), 1))
    at = np.arange(len(hashes))
    for level in range(registers):
        if not len(hashes):
            break
        random = mix(hashes + np.uint64((level + 1) * 0xD1342543DE82EF95 % 2**64))
        other = level + ((random >> np.uint64(32)) * np.uint64(registers - level) >> np.uint64(32)).astype(np.int64)
        register = order[at, other]
        order[at, other] = order[at, level]
        rank = level + (random & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32
        np.minimum.at(least.reshape(-1), document * registers + register, rank)
        open_ = (least >= level + 1).any(axis=1)[document]
        if not open_.all():
            hashes, document, at = hashes[open_], document[open_], at[open_]
    return least


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` registers; equal keys mean equal registers."""
    bits = np.ascontiguousarray(least).view(np.uint64).reshape(len(least), -1, rows)
    keys = np.arange(bits.shape[1], dtype=np.uint64)[None, :] + np.uint64(1)
    for j in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, j])
    return keys.view(np.int64)


def _sketch(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], rows=SET_ROWS):
                hashes, offsets = shingle_sets(block, shingle_words)
                sizes = np.diff(offsets)
                keys = band_keys(signatures(hashes, offsets), ROWS)
                sums = np.zeros((2, len(sizes)), np.uint64)
                if len(hashes):
                    filled = sizes > 0
                    for k, seed in enumerate((7, 11)):
                        sums[k, filled] = np.add.reduceat(mix(hashes + np.uint64(seed)), offsets[:-1][filled])
                some = np.repeat(sizes > 0, BANDS)
                bands = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))).astype(np.int32), pa.array(keys.reshape(-1)[some])
                )
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), bands],
                    [*batch.schema.names, "n_shingles", "key1", "key2", "bands"],
                )

    return sketch


def _band_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connects the documents of a task that share a band to the smallest of them, which alone goes on to
    represent the band: its row has no ``to``. So a band of many documents has one row for each task."""
    found = [(b["bands"].flatten().to_numpy(), np.repeat(b["first_id"].to_numpy(), b["bands"].value_lengths().to_numpy())) for b in batches]
    if not found:
        return
    bands, ids = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, bands))
    bands, ids = bands[order], ids[order]
    first = np.diff(bands, prepend=~bands[:1]) != 0
    pairs = np.unique(np.stack((ids, ids[first][np.cumsum(first) - 1]))[:, ~first], axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(bands[first]), pa.array(ids[first]), pa.nulls(first.sum(), pa.int64())], ["band", "a", "to"])
    yield pa.RecordBatch.from_arrays([pa.array(mix(pairs[0].view(np.uint64)).view(np.int64)), pa.array(pairs[0]), pa.array(pairs[1])], ["band", "a", "to"])


def links_within(
    hashes: np.ndarray, offsets: np.ndarray, percent: int, split: int = 0, known: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets: pairs (i, j) that have
    100 * intersection >= percent * union.

    Every set is compared with all later ones that other links don't connect with it already. With
    ``split``, only pairs of a set before that position and one from it on are compared. ``known`` has a
    number for each set, the same for those that are connected already.
    """
    sizes = np.diff(offsets)
    values, place = np.unique(hashes, return_inverse=True)
    group = np.arange(len(sizes)) if known is None else np.unique(known, return_inverse=True)[1]
    found, marked = [], np.zeros(len(values), bool)
    for i in range(split or len(sizes) - 1):
        rest = np.arange(max(i + 1, split), len(sizes))
        rest = rest[(group[rest] != group[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        if not len(rest) or not sizes[i]:
            continue
        own = place[offsets[i] : offsets[i + 1]]
        marked[own] = True
        members = ranges(offsets[rest], sizes[rest])
        common = np.add.reduceat(marked[place[members]], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        marked[own] = False
        for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                found.append((i, int(j)))
    return found


def _link(shingle_words: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        hashes, sizes = zip(*(shingle_sets(block, shingle_words) for block in blocks(table["text"], rows=SET_ROWS)))
        offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(x) for x in sizes]))))
        split = 0
        if table["low"][0] != table["high"][0]:  # a cell of two blocks; one of them may be empty
            split = int((table["block"].to_numpy() == table["low"][0].as_py()).sum())
            if split in (0, len(table)):
                return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        ids = table["doc_id"].to_numpy()
        pairs = np.array(links_within(np.concatenate(hashes), offsets, percent, split, table["group"].to_numpy()), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return link


def _in_blocks(documents: DataFrame, key: str) -> DataFrame:
    """Deal the documents of each group out to ``n_blocks`` blocks of about ``BLOCK_DOCUMENTS``."""
    sizes = documents.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("n_blocks"))
    return documents.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns a row for each row:
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest doc_id reachable
    through links, itself included) and ``kept`` (whether that is the document itself).

    Words are separated by white space and compared without the case of A-Z. A text of fewer words
    than a shingle has one shingle of all of them; a null, empty or blank text has none and is linked
    with nothing. Rows that share a doc_id are one document, linked wherever one of its texts is. Rows
    without a doc_id are kept, with a null component_id.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    added = "n_shingles long, key1 long, key2 long, bands array<long>"
    rows = scratch.keep_by(in_chunks(documents, CHUNK_BYTES, _sketch(shingle_words), added), "chunk")
    sketches = rows.select("doc_id", "n_shingles", "key1", "key2")
    sets = rows.where("doc_id is not null and n_shingles > 0")
    classes = sets.groupBy("key1", "key2", "n_shingles").agg(F.min(F.struct("doc_id", "chunk", "row")).alias("first"), F.first("bands").alias("bands"))
    classes = scratch.keep(classes.select("key1", "key2", "n_shingles", F.col("first.doc_id").alias("first_id"), "first.chunk", "first.row", "bands"))
    members = sets.select("doc_id", "key1", "key2", "n_shingles").join(classes.select("key1", "key2", "n_shingles", "first_id"), ["key1", "key2", "n_shingles"])
    members = members.select("doc_id", "first_id").distinct()

    stars = classes.select("first_id", "bands").mapInArrow(_band_edges, "band long, a long, to long")
    edges = stars.select("a", F.coalesce("to", F.min("a").over(Window.partitionBy("band"))).alias("b"))
    near = connected_components(edges, scratch)

    placed = classes.select(F.col("first_id").alias("doc_id"), "chunk", "row", "bands").join(near, F.col("doc_id") == F.col("node")).drop("node")
    placed = _in_blocks(placed, "component")
    own = F.when(F.col("doc_id") == F.col("component"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array("block"))
    # The first document is in every block; there it counts as one of the block.
    blocks_ = placed.withColumn("low", F.explode(own)).select("chunk", "row", "doc_id", "component", F.col("low").alias("block"), "low", F.col("low").alias("high"), F.col("doc_id").alias("group"))
    link = _link(shingle_words, percent)
    linked = scratch.keep(with_texts(blocks_, rows).groupBy("component", "low", "high").applyInArrow(link, "a long, b long"))

    large = placed.where("n_blocks > 1").drop("n_blocks", "block")
    if large.limit(1).count():
        groups = connected_components(linked, scratch).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
        large = large.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
        banded = large.select("doc_id", "group", F.explode("bands").alias("band"))
        mixed = banded.groupBy("band").agg(F.min("group").alias("one"), F.max("group").alias("two")).where("one <> two").select("band")
        open_ = banded.join(mixed, "band", "left_semi").select("doc_id").distinct()
        left = _in_blocks(large.drop("bands").join(open_, "doc_id", "left_semi"), "component")
        cells = left.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        cells = cells.select("chunk", "row", "doc_id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "group")
        linked = linked.union(with_texts(cells, rows).groupBy("component", "low", "high").applyInArrow(link, "a long, b long"))

    several = members.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a <> b")
    same = several.join(members, "doc_id").select("a", F.col("first_id").alias("b"))
    groups = connected_components(linked.union(same), scratch)

    component = classes.join(groups, F.col("first_id") == F.col("node"), "left")
    component = component.select("key1", "key2", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return sketches.join(component, ["key1", "key2", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
