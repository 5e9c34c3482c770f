"""Help for lookups that found nothing: who else carries the title or director, and what was meant.

Two texts are at most d edits apart only if some text remains when up to d characters are deleted from each.
So names are indexed by what is left after deletions, missed terms are looked up by the same keys, and only
texts that share a key have their distance computed. Only the first ``INDEXED`` characters take part in the keys:
if the texts are that close, some text also remains of these beginnings after as many deletions. That bounds
the keys of a very long title.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marquee.functions.text import compose
from marquee.operators.requests import distinct_requests, with_platform

KINDS = ("title", "director")
INDEXED = 40
_BASE = 0x9E3779B97F4A7C15  # odd, so it can be divided by modulo 2^64
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def plain(text: Column) -> Column:
    """A text without outer spaces, its Unicode form and the case of A-Z."""
    return F.translate(F.trim(compose(text)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _deletions(codes: np.ndarray, most: int) -> list[np.ndarray]:
    """Hashes of all texts that are left when up to ``most`` characters are deleted."""
    places = np.cumprod(np.full(len(codes) + 1, _BASE, np.uint64))
    before = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * places[:-1], dtype=np.uint64)))
    found = [before[-1:]]
    if most and len(codes):
        found.append(before[:-1] + (before[-1] - before[1:]) * _INVERSE)  # what follows the gap moves up
    if most > 1:
        for i in range(len(codes)):
            found += _deletions(np.delete(codes, i), most - 1)
    return found


def deletion_keys(text: Column, most: int) -> Column:
    """The different hashes of a text's beginning with up to ``most`` characters deleted."""

    @pandas_udf(T.ArrayType(T.LongType()))
    def keys(texts: pd.Series) -> pd.Series:
        codes = (np.frombuffer(t[:INDEXED].encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1) for t in texts)
        return pd.Series([np.unique(np.concatenate(_deletions(c, most))).view(np.int64) for c in codes])

    return keys(text)


def platform_names(listings: DataFrame) -> DataFrame:
    """``platform, kind, name``: the different titles and directors of each platform."""
    titles = listings.select("platform", F.lit("title").alias("kind"), F.col("title").alias("name"))
    directors = listings.select("platform", F.lit("director").alias("kind"), F.explode("director").alias("name"))
    return titles.union(directors).where(F.col("name").isNotNull()).distinct()


def missed_lookup_help(requests: DataFrame, platforms: DataFrame, listings: DataFrame, max_distance: int = 1) -> DataFrame:
    """``platform_id, kind, term, n_requests, elsewhere, suggestion, distance`` for each title or director
    that was looked up on a known platform and not found there.

    ``elsewhere`` lists the other platforms that have exactly this name. ``suggestion`` is the platform's own
    name closest to the term, at most ``max_distance`` edits away; of equally close ones the first in
    code-point order. Outer spaces, Unicode form and the case of A-Z cost nothing.
    """
    names = platform_names(listings)
    asked = with_platform(distinct_requests(requests.where(F.col("kind").isin(*KINDS))), platforms).where(F.col("platform").isNotNull())
    asked = asked.groupBy("platform_id", "platform", "kind", "term").agg(F.count("*").alias("n_requests"))
    carried = names.groupBy("kind", "name").agg(F.array_sort(F.collect_set("platform")).alias("carriers"))  # a few platforms at most
    missed = asked.join(carried.withColumnRenamed("name", "term"), ["kind", "term"], "left").where(~F.coalesce(F.array_contains("carriers", F.col("platform")), F.lit(False)))
    missed = missed.withColumn("plain", plain(F.col("term")))

    # Texts are compared once, whatever platforms have them or were asked: only texts and their keys are shuffled.
    sought = missed.where(F.col("term").isNotNull()).select("kind", "plain").distinct().withColumn("key", F.explode(deletion_keys(F.col("plain"), max_distance)))
    index = names.select("kind", plain(F.col("name")).alias("near")).distinct().withColumn("key", F.explode(deletion_keys(F.col("near"), max_distance)))
    close = sought.join(index, ["kind", "key"]).withColumn("distance", F.levenshtein("plain", "near", max_distance))
    close = close.where(F.col("distance").between(0, max_distance)).select("kind", "plain", "near", "distance").distinct()
    # No name is NULL. Said so, no row is filtered for it, and both joins with the carried names use one shuffle of them.
    near = F.coalesce(plain(F.col("name")), F.lit(""))
    suggested = carried.withColumn("near", near).join(close, ["kind", "near"]).withColumn("platform", F.explode("carriers"))
    best = suggested.groupBy("platform", "kind", "plain").agg(F.min(F.struct("distance", "name")).alias("best"))

    codes = platforms.agg(F.collect_set("code").alias("codes"))
    found = missed.join(best, ["platform", "kind", "plain"], "left").crossJoin(F.broadcast(codes))  # one row
    elsewhere = F.coalesce(F.array_remove(F.array_intersect("carriers", "codes"), F.col("platform")), F.array().cast("array<string>"))
    return found.select("platform_id", "kind", "term", "n_requests", elsewhere.alias("elsewhere"), F.col("best.name").alias("suggestion"), F.col("best.distance").alias("distance"))
