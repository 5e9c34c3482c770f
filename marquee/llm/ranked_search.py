"""Ranked lexical search of a set of queries over all documents, by bit-sliced Bloom signatures.

Documents are taken in blocks. Each block has one bitmap for each position of a Bloom signature (a slice),
with one bit for each document. A query term may occur in the documents that are set in all of its slices:
no document that holds it is missing, some others are there by chance. So the weights of a query's terms,
summed over these bitmaps and multiplied by the most that a term can score in the document, bound its score
from above. A document whose bound is below the k-th best score found so far can't be in the result; all
others are counted and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text_arrays import NOT_ALPHANUMERIC, Block, blocks, mix, words

#: Slices of a signature, slices set by a term, and documents in a bitmap.
SLICES, SLICES_OF_A_TERM, BLOCK_DOCUMENTS = 1 << 14, 2, 1024
#: Characters of queries that are searched in one pass over the documents.
MAX_QUERY_CHARS = 2_000_000
_NO_ID = np.iinfo(np.int64).max


class Queries:
    """Some queries as term numbers, and the hashes of these terms in order."""

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").encode() for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in encoded]))).astype(np.int64)
        found = words(Block(0, len(texts), np.frombuffer(b"".join(encoded), np.uint8), offsets), NOT_ALPHANUMERIC)
        self.hashes, number = np.unique(found.hash, return_inverse=True)
        bounds = np.searchsorted(found.row, np.arange(len(texts) + 1))
        #: For each query its different terms and how often it has them.
        self.terms = [np.unique(number[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for those of no query."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)


def count_terms(documents: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms of all documents, and the documents that hold each query term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_terms = np.zeros(len(queries.hashes) + 1, np.int64), 0
        for batch in batches:
            for block in blocks(batch["text"]):
                found = words(block, NOT_ALPHANUMERIC)
                held[-1] += len(np.unique(found.row))
                n_terms += len(found.row)
                term = queries.numbers(found.hash)
                pairs = np.unique((found.row * len(queries.hashes) + term)[term >= 0])
                held[:-1] += np.bincount(pairs % len(queries.hashes), minlength=len(queries.hashes))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(held[some], n_terms))], ["term", "n"])

    found = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(found.collect())  # a row for each query term at most
    held = np.array([counts.get(i, 0) for i in range(len(queries.hashes) + 1)], np.int64)
    return int(held[-1]), int(counts.get(-1, 0)), held[:-1]


def term_presence(found, rows: int, hashes: np.ndarray) -> np.ndarray:
    """Bitmaps of a block's documents, one for each of the terms ``hashes``: set where the term may occur.
    ``found`` has the words of ``rows`` documents."""
    slices = np.zeros((SLICES, rows), bool)
    may = None
    for k in range(SLICES_OF_A_TERM):
        at = lambda x, k=k: (mix(x + np.uint64(k)) % np.uint64(SLICES)).astype(np.int64)
        slices[at(found.hash), found.row] = True
    packed = np.packbits(slices, axis=1)
    for k in range(SLICES_OF_A_TERM):
        own = packed[(mix(hashes + np.uint64(k)) % np.uint64(SLICES)).astype(np.int64)]
        may = own if may is None else may & own
    return np.unpackbits(may, axis=1, count=rows)


class Searcher:
    """The best documents of each query among the blocks seen so far."""

    def __init__(self, queries: Queries, n_documents: int, n_terms: int, held: np.ndarray, k: int):
        self.queries, self.k, self.n_documents, self.n_terms = queries, k, n_documents, n_terms
        self.weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
        weights = np.zeros((len(queries.terms), len(self.weight)))
        for q, (terms, times) in enumerate(queries.terms):
            weights[q, terms] = self.weight[terms] * times
        # sums of integers below 2^24 are exact in single precision
        self.weights = weights.astype(np.float32 if weights.sum(1).max() < 1 << 24 else np.float64)
        none = np.zeros(0, np.int64)
        self.best = [(none, none)] * len(queries.terms)
        self.least = np.ones(len(queries.terms))
        self.scored = self.seen = 0

    def search(self, block: Block, ids: np.ndarray) -> None:
        rows = len(ids)
        found = words(block, NOT_ALPHANUMERIC)
        if not len(found.row):
            return
        size = np.bincount(found.row, minlength=rows)
        length = 75 + 25 * size * self.n_documents // self.n_terms
        most = 1_000_000_000 * size // (1000 * size + 12 * length)
        bound = (self.weights @ term_presence(found, rows, self.queries.hashes).astype(self.weights.dtype)).astype(np.float64) * most
        open_ = bound >= self.least[:, None]
        self.seen += open_.size
        documents = np.flatnonzero(open_.any(0))
        if not len(documents):
            return
        place = np.full(rows, -1)
        place[documents] = np.arange(len(documents))
        chosen = place[found.row] >= 0
        term = self.queries.numbers(found.hash[chosen])
        keys = (place[found.row[chosen]] * len(self.weight) + term)[term >= 0]
        times = np.bincount(keys, minlength=len(documents) * len(self.weight)).reshape(len(documents), -1)
        for q in np.flatnonzero(open_.any(1)):
            own = np.flatnonzero(open_[q])
            self.scored += len(own)
            terms, repeats = self.queries.terms[q]
            tf = times[place[own]][:, terms]
            score = (1_000_000_000 * tf // (1000 * tf + 12 * length[own, None])) @ (self.weight[terms] * repeats)
            some = score >= self.least[q]
            scores, names = np.concatenate((self.best[q][0], score[some])), np.concatenate((self.best[q][1], ids[own[some]]))
            first = np.lexsort((names, -scores))[: self.k]
            self.best[q] = scores[first], names[first]
            if len(first) == self.k:
                self.least[q] = scores[first[-1]]


def ranked_search(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (``doc_id`` long, ``text``) for each of the ``queries`` (``item_id``,
    ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, without the case of A-Z. With N documents
    that have terms, L terms in all and df documents that hold a term, the term weighs
    floor(1000 ln((2N + 2) / (2df + 1))). It occurs tf times in a document of n terms, whose length counts as
    m = 75 + 25nN/L, and adds its weight times 10^9 tf / (1000 tf + 12m), rounded down, for each time the
    query has it. Only scores above 0 are returned, equal ones by doc_id; a missing doc_id comes last.

    Null and empty texts match nothing and aren't counted. Repeated rows are documents, or queries, of their
    own. Other columns are ignored. Long query sets are searched part by part, each in a pass of its own.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // MAX_QUERY_CHARS))
    results = []
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", "text").collect()
        asked = Queries([row.text for row in rows])
        named = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        n_documents, n_terms, held = count_terms(documents, asked) if len(asked.hashes) else (0, 0, None)
        results.append(_best_of_each(documents, asked, n_documents, n_terms, held, k).join(F.broadcast(named), "item"))
    best = results[0]
    for more in results[1:]:
        best = best.union(more)
    return best.select("item_id", "rank", "doc_id", "score")


def _best_of_each(documents: DataFrame, queries: Queries, n_documents: int, n_terms: int, held: np.ndarray | None, k: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast((queries, n_documents, n_terms, held))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, n_documents, n_terms, held = shared.value
        if not n_documents:
            return
        searcher = Searcher(queries, n_documents, n_terms, held, k)
        for batch in batches:
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for block in blocks(batch["text"], 4 << 20, BLOCK_DOCUMENTS):
                searcher.search(block, ids[block.first : block.last])
        item = np.repeat(np.arange(len(searcher.best)), [len(s) for s, _ in searcher.best])
        scores, names = (np.concatenate([best[i] for best in searcher.best]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int32)), pa.array(names, mask=names == _NO_ID), pa.array(scores)], ["item", "doc_id", "score"]
        )

    found = documents.mapInArrow(search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
