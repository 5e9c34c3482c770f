"""Scores of whole texts under a subword language model whose probabilities come from the corpus.

A text's probability is that of its words and one end mark. Words are counted over the corpus; each
different word goes through the lattice once, however often it occurs, and the documents look up what
they need: the most frequent words in a broadcast table of fixed size, all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.lattice import Lattice
from marquee.llm.scratch import Scratch
from marquee.llm.text_arrays import WHITE_SPACE, blocks, words

#: The most frequent words that are broadcast; 24 bytes each.
MAX_BROADCAST_WORDS = 1 << 18
_WORD_BYTES = 1 << 21


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each block, with their hash, text and numbers in all and in training."""
    for batch in batches:
        train = batch["train"].to_numpy(zero_copy_only=False)
        for block in blocks(batch["text"], _WORD_BYTES):
            found = words(block, WHITE_SPACE)
            unique, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
            used = train[block.first : block.last][found.row]
            data = block.data.tobytes().lower()  # of bytes: A-Z only
            texts = [data[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist())]
            columns = [unique.view(np.int64), pa.array(texts, pa.binary()).cast(pa.string()), np.bincount(which, minlength=len(unique)), np.bincount(which, used, len(unique)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["hash", "word", "n", "c"])


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches: the lattice is faster with many words of one length at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows or sum(b.nbytes for b in held) >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def fit_pieces(counts: DataFrame, ends: int, pieces: list[str], scores: np.ndarray, rounds: int = 2) -> tuple[Lattice, float]:
    """A lattice for ``pieces`` and the log probability of the end mark.

    ``scores`` are the vocabulary's log weights. They start the model; each round then replaces
    them by the pieces' expected share of the counted words (``word``, ``c``), with a tenth of a count
    spread over the vocabulary by its own weights.
    """
    prior = np.append(np.exp(scores - np.max(scores)), np.exp(np.min(scores) - np.max(scores)))
    prior /= prior.sum()
    share, spark = prior, counts.sparkSession
    for turn in range(rounds + 1):
        total = ends + 1 + share.sum() if turn else 1.0 + ends * 0
        logs = np.log(share / total)
        lattice = Lattice(pieces, logs[:-1], float(logs[-1] - np.log(256)))
        if turn == rounds:
            return lattice, float(np.log((ends + 1) / total))
        shared = spark.sparkContext.broadcast(lattice)

        def expect(batches, shared=shared):
            total = 0
            for batch in _gathered(batches):
                total = total + shared.value.expected_counts(batch["word"].to_pylist(), batch["c"].to_numpy())
            if not isinstance(total, int):
                some = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

        found = counts.where("c > 0").select("word", "c").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        share = prior * max(1.0, 0.1 * len(pieces))
        share[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy()


def score_texts(documents: DataFrame, train: Column, pieces: list[str], scores: np.ndarray) -> DataFrame:
    """The likelihood of every text of ``documents`` (``doc_id``, ``text``), learned from the rows
    where ``train`` is true.

    Returns a row for each row: ``doc_id``; ``n_tokens``, its words (separated by white space,
    lower-cased in A-Z) and one end mark; ``n_known``, those that occur in training; ``train_tokens``,
    the tokens of the training texts; ``base_score``, the log10 probability under word counts with
    one added to each, ``(c + 1) / (tokens + different tokens + 1)``; and ``score``, the log10 probability
    under the subword lattice. A null or empty text is its end mark alone. Of a word longer than
    ``lattice.SECTION`` characters, the segmentations with a boundary after each so many count.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "likelihood")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counted = texts.select("text", "train").mapInArrow(_count_words, "hash long, word string, n long, c long")
    counts = scratch.keep(counted.groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
    ends = texts.where("train").count()
    known = counts.agg(F.sum("c").alias("tokens"), F.count_if(F.col("c") > 0).alias("kinds")).first()
    tokens, kinds = (known["tokens"] or 0) + ends, known["kinds"] + (ends > 0)
    lattice, end_score = fit_pieces(counts, ends, pieces, scores)
    shared_lattice = spark.sparkContext.broadcast(lattice)

    def weigh(batches):
        for batch in _gathered(batches):
            score = shared_lattice.value.log_probabilities(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["hash"], batch["n"], batch["c"], pa.array(score)], ["hash", "n", "c", "score"])

    weighed = scratch.keep(counts.mapInArrow(weigh, "hash long, n long, c long, score double"))
    frequent = weighed.orderBy(F.desc("n"), "hash").limit(MAX_BROADCAST_WORDS).select("hash", "c", "score").toArrow().sort_by("hash")
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("hash", "c", "score")])

    def look_up(batches):
        hashes, c, score = shared.value
        logs = np.log10(c + 1.0)
        for batch in batches:
            for block in blocks(batch["text"]):
                found, rows = words(block, WHITE_SPACE), block.last - block.first
                own = found.hash.view(np.int64)
                place = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                hit = hashes[place] == own if len(hashes) else np.zeros(len(own), bool)
                row, place = found.row[hit], place[hit]
                rare = np.bincount(found.row[~hit], minlength=rows)
                sums = [np.bincount(row, x[place], rows) for x in (c > 0, logs, score)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][block.first : block.last],
                        pa.array(np.bincount(found.row, minlength=rows) + 1),
                        pa.array(sums[0].astype(np.int64)),
                        *map(pa.array, sums[1:]),
                        pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(rare))).astype(np.int32), pa.array(own[~hit])),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base", "score", "rare"],
                )

    fields = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"
    found = texts.select("doc_id", "text").mapInArrow(look_up, fields).withColumn("row", F.monotonically_increasing_id())
    found = scratch.keep(found)
    rare = found.select("row", F.explode("rare").alias("hash")).join(weighed, "hash")
    nothing = F.lit(None).cast("long")
    rare = rare.select("row", nothing.alias("doc_id"), nothing.alias("n_tokens"), (F.col("c") > 0).cast("long").alias("n_known"), F.log10(F.col("c") + 1.0).alias("base"), "score")
    summed = found.drop("rare").select(rare.columns).union(rare).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score"))
    )
    return summed.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        ((F.col("score") + end_score) / float(np.log(10))).alias("score"),
    )


def vocabulary(model: bytes) -> tuple[list[str], np.ndarray]:
    """The text pieces of a SentencePiece model and their log weights.

    A unigram model's scores are log probabilities. The scores of a merge-based model are
    negative ranks; a piece of rank r gets the weight 1 / (r + 1), as word frequencies fall.
    """
    import sentencepiece

    read = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(read.get_piece_size()) if not (read.is_control(i) or read.is_unknown(i) or read.is_byte(i) or read.is_unused(i))]
    pieces, scores = [read.id_to_piece(i) for i in ids], np.array([read.get_score(i) for i in ids])
    return pieces, -np.log1p(-scores) if (scores == np.round(scores)).all() else scores
