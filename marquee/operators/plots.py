"""Titles found by what they are about: descriptions ranked by how well they fit a few words (BM25)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import composed

#: A word: letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def search_words(text: str) -> list[str]:
    """The different words of a search text, in the form in which descriptions are compared."""
    folded = unicodedata.normalize("NFC", text).lower()
    kinds = map(unicodedata.category, folded)
    return sorted(set("".join(c if k[0] in "LM" or k == "Nd" else " " for c, k in zip(folded, kinds)).split()))


def plot_search(listings: DataFrame, text: str, k: int = 20) -> DataFrame:
    """``platform, rank, show_id, title, score``: each platform's ``k`` titles whose descriptions fit ``text`` best.

    A word counts more the fewer descriptions hold it, and less in a long description. Rows with
    equal title, show id and description count once; those without any of the words are not returned.
    """
    wanted = search_words(text)
    described = listings.where(F.col("description").isNotNull())
    texts = described.select(
        "platform", "show_id", "title", F.sha2(F.to_json("description"), 256).alias("digest"), F.lower(composed(F.array_join("description", "\n"))).alias("text")
    )
    split = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    held = [(F.size("words") - F.size(F.array_remove("words", own))).alias(f"held_{i}") for i, own in enumerate(wanted)]
    # Only counts go through the shuffle; they follow from the description, for which its digest stands.
    plots = split.select("platform", "show_id", "title", "digest", F.size("words").alias("n_words"), *held).distinct()
    corpus = plots.agg(
        F.count("*").alias("n_plots"), F.avg("n_words").alias("usual"), *(F.count_if(F.col(f"held_{i}") > 0).alias(f"plots_{i}") for i in range(len(wanted)))
    )
    score = F.lit(0.0)
    for i in range(len(wanted)):
        rarity = F.log(1 + (F.col("n_plots") - F.col(f"plots_{i}") + 0.5) / (F.col(f"plots_{i}") + 0.5))
        score += rarity * 2.2 * F.col(f"held_{i}") / (F.col(f"held_{i}") + 0.3 + 0.9 * F.try_divide(F.col("n_words"), F.col("usual")))
    # The corpus is one row. A filter on the plots alone would move below their shuffle, which then ran twice.
    scored = plots.crossJoin(F.broadcast(corpus)).withColumn("score", F.round(score, 6)).where("score > 0")
    best = Window.partitionBy("platform").orderBy(F.desc("score"), F.asc_nulls_last("show_id"), F.asc_nulls_last("title"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= int(k)).select("platform", "rank", "show_id", "title", "score")
