"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (proximal form): each coordinate has its
own learning rate, and the elastic-net penalty sets most weights to exactly zero. A temperature fitted
on examples that the training left out then turns scores into calibrated probabilities.
"""

from __future__ import annotations

from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.map_text import with_columns_from_text
from marquee.llm.text_arrays import WHITE_SPACE, Block, ngram_counts, words

BUCKETS = 1 << 13
#: Texts whose n-grams are counted at once: bounds the count matrix.
ROWS = 256
#: A text of n n-grams may be rarer by this, divided by n: a few words can be unusual in any language.
SHORT_TEXT = 15.0


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax((tfidf(counts, self.idf) @ self.weights + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of unit length with damped counts, weighted by rarity."""
    x = np.log1p(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def document_frequencies(texts: DataFrame, buckets: int, fold_case: bool) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram bucket occurs, and how many texts there are; over all rows."""
    import pyarrow as pa

    from marquee.llm.text_arrays import blocks

    def count(batches):
        total, rows = np.zeros(buckets, np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0), rows=ROWS):
                total += (ngram_counts(block, buckets, fold_case) > 0).sum(axis=0)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, buckets)), pa.array(np.concatenate(([rows], total)))], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    values = np.zeros(buckets + 1, np.int64)
    values[found["bucket"].to_numpy() + 1] = found["n"].to_numpy()
    return values[1:], int(values[0])


def rarity(frequencies: np.ndarray, texts: int) -> np.ndarray:
    return (np.log((1 + texts) / (1 + frequencies)) + 1).astype(np.float32)


def train_ftrl(
    x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, buckets: int, epochs: int = 3, alpha: float = 0.5, l1: float = 0.02, l2: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket x class) and class biases from sparse rows (places, values), one at a time."""
    z, n = np.zeros((buckets + 1, classes)), np.zeros((buckets + 1, classes))

    def weights(places):
        some = z[places]
        return -np.sign(some) * np.maximum(np.abs(some) - l1, 0) / ((1 + np.sqrt(n[places])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(y)):
            places, values = np.append(x[i][0], buckets), np.append(x[i][1], 1.0)
            w = weights(places)
            error = softmax(values @ w)
            error[y[i]] -= 1
            gradient = values[:, None] * error
            more = n[places] + gradient**2
            z[places] += gradient - (np.sqrt(more) - np.sqrt(n[places])) / alpha * w
            n[places] = more
    w = weights(slice(None))
    return w[:-1].astype(np.float32), w[-1].astype(np.float32)


def calibrate(scores: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least negative log-likelihood."""
    tried = np.geomspace(0.1, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))]) if len(y) else 1.0


def train_language_model(examples: DataFrame, per_language: int = 1200) -> LanguageModel | None:
    """Fit a model on rows with ``text`` and ``lang``; null where there is none to learn from.

    N-gram frequencies come from all examples. The weights are fitted on ``per_language``
    different texts of each language, or all it has, the first by a hash of the text; every fifth of them
    only sets the temperature. There should be no more than a few hundred languages.
    """
    examples = examples.where("text is not null and lang is not null").select("text", "lang")
    examples = examples.withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["n"] for r in examples.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    idf = rarity(*document_frequencies(examples, BUCKETS, True))
    # Somewhat more than needed, as the number below a hash varies; the rest is cut off below.
    some = per_language + 8 * per_language**0.5 + 8
    share = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, some / n))))
    sample = examples.where(F.pmod("hash", F.lit(1 << 52)) < share[F.col("lang")] * (1 << 52)).dropDuplicates(["lang", "hash"])

    def prepare():
        def features(block):
            x = tfidf(ngram_counts(block, BUCKETS, True), idf)
            rows = [np.flatnonzero(r) for r in x]
            return [[p.astype(np.uint16).tobytes() for p in rows], [r[p].tobytes() for r, p in zip(x, rows)]]

        return features

    rows = with_columns_from_text(sample, prepare, "places binary, weights binary", ROWS).select("lang", "hash", "places", "weights").collect()
    rows.sort(key=lambda r: (r["lang"], r["hash"] % (1 << 52), r["hash"]))
    rows = [r for _, own in groupby(rows, key=lambda r: r["lang"]) for r in islice(own, per_language)]
    languages = sorted(sizes)
    x = [(np.frombuffer(r["places"], np.uint16).astype(np.int64), np.frombuffer(r["weights"], np.float32)) for r in rows]
    y = np.array([languages.index(r["lang"]) for r in rows])
    held = np.arange(len(y)) % 5 == 4
    weights, bias = train_ftrl([v for v, h in zip(x, held) if not h], y[~held], len(languages), BUCKETS)
    scores = np.array([v @ weights[p] + bias for (p, v), h in zip(x, held) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, weights, bias, idf, calibrate(scores, y[held]))


def without_numbers(block: Block) -> Block:
    """The block without words that hold a digit: numbers, keys and addresses are in no language."""
    found = words(block, WHITE_SPACE)
    digits = np.concatenate(([0], np.cumsum((block.data >= ord("0")) & (block.data <= ord("9")))))
    numbers = digits[found.end] > digits[found.start]
    change = np.zeros(len(block.data) + 1, np.int64)
    change[found.start[numbers]] += 1
    change[found.end[numbers]] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return Block(block.first, block.last, block.data[kept], np.concatenate(([0], np.cumsum(kept)))[block.offsets])


def identify_language(documents: DataFrame, model: LanguageModel | None, rarity: bool = False) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the probability of that language.

    The language is one of those learned. A null text, a text without a letter and, where the model
    is None, any text gets ``und`` with a score of 0. With ``rarity``, words with digits don't count, and
    there is a column of that name: how rare the n-grams of the text are in the texts learned from, on
    average; see ``rarity_limit``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value

        def predict(block):
            if model is None:
                none = np.zeros(block.last - block.first)
                return [["und"] * len(none), none, none][: 2 + rarity]
            counts = ngram_counts(without_numbers(block) if rarity else block, BUCKETS, True)
            p = model.probabilities(counts).astype(np.float64)
            best = p.argmax(axis=1)
            found = [[model.languages[i] for i in best], np.minimum(p[np.arange(len(p)), best], 1.0)]
            if rarity:
                found.append((counts @ model.idf - SHORT_TEXT).astype(np.float64) / np.maximum(counts.sum(axis=1), 1))
            return found

        return predict

    found = with_columns_from_text(documents, prepare, "lang_pred string, score double" + ", rarity double" * rarity, ROWS)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"), "score": F.when(letters, F.col("score")).otherwise(0.0)}
    )


def rarity_limit(examples: DataFrame, model: LanguageModel | None) -> float | None:
    """The ``rarity`` above which a text is in none of the learned languages; null without examples.

    ``examples`` (``text``, ``lang``) are texts of known languages that the model has not seen. The limit
    is one and a half times their median, in the language where that is highest: far enough for clean
    texts full of signs and names, and not raised by wrong labels.
    """
    known = identify_language(examples.where("lang is not null").select("text", "lang"), model, rarity=True).where("lang_pred <> 'und'")
    usual = known.groupBy("lang").agg(F.percentile_approx("rarity", 0.5, 1000).alias("rarity")).agg(F.max("rarity")).first()[0]
    return None if usual is None else 1.5 * usual
