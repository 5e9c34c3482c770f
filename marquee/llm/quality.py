"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors.

Character n-gram counts, weighted by TF-IDF over the whole corpus, are projected on the leading
singular directions of a labelled sample. Every document then meets every labelled vector: blocks of
documents times the broadcast matrix give exact cosines, and the nearest neighbours vote with the
weight of their similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.language import ROWS, document_frequencies, rarity, tfidf
from marquee.llm.map_text import with_columns_from_text
from marquee.llm.text_arrays import ngram_counts

BUCKETS = 1 << 12


class QualityModel(NamedTuple):
    idf: np.ndarray
    directions: np.ndarray  # bucket x dimension
    vectors: np.ndarray  # labelled text x dimension, of unit length
    labels: np.ndarray
    neighbours: int

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of neighbours labelled 1."""
        cosines = unit(tfidf(counts, self.idf) @ self.directions) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 1e-6).astype(np.float64) ** 8
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def leading_directions(x: np.ndarray, dimensions: int, rounds: int = 4) -> np.ndarray:
    """The leading right singular vectors of ``x``, by subspace iteration."""
    start = np.random.default_rng(0).standard_normal((x.shape[1], min(dimensions, *x.shape))).astype(np.float32)
    basis = np.linalg.qr(start)[0]
    for _ in range(rounds):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    return basis


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 3000, dimensions: int = 48, neighbours: int = 15
) -> QualityModel | None:
    """Fit on ``documents`` (``doc_id``, ``text``) with the 0/1 ``label`` of ``labels`` (``doc_id``).

    N-gram frequencies come from all documents. Of the labelled ones at most ``max_examples`` are
    used, half of them of each label as far as there are so many, chosen by a hash of doc_id; the rows of a
    doc_id labelled more than once count as its more frequent label (1 in a tie). None without any.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    half = [labels.where(F.col("label") == k).orderBy(*order).limit(max_examples // 2) for k in (0, 1)]
    chosen = F.broadcast(half[0].union(half[1]))
    idf = rarity(*document_frequencies(documents, BUCKETS, False))

    def prepare():
        return lambda block: [[r.tobytes() for r in tfidf(ngram_counts(block, BUCKETS, False), idf).astype(np.float16)]]

    texts = documents.select("doc_id", "text").join(chosen, "doc_id")
    rows = with_columns_from_text(texts, prepare, "weights binary", ROWS).groupBy("doc_id").agg(F.min("weights").alias("weights"), F.first("label").alias("label")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r["doc_id"])
    x = np.frombuffer(b"".join(r["weights"] for r in rows), np.float16).reshape(len(rows), BUCKETS).astype(np.float32)
    directions = leading_directions(x, dimensions)
    return QualityModel(idf, directions, unit(x @ directions), np.array([r["label"] for r in rows]), neighbours)


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: the label 1 is likelier) and ``predicted`` (1 from
    0.5 on). A null text counts as empty. Without a model every score is 0.5."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value

        def score(block):
            if model is None:
                return [np.full(block.last - block.first, 0.5)]
            return [np.clip(model.scores(ngram_counts(block, BUCKETS, False)), 0, 1)]

        return score

    return with_columns_from_text(documents, prepare, "score double", ROWS).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
