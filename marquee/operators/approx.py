"""Approximate answers in one bounded-memory pass: sketches and sampling.

* distinct titles per platform: a HyperLogLog sketch (``hll_sketch_agg``) with 2^lg_k buckets,
  relative standard error about 1.04 / sqrt(2^lg_k) (0.8% at lg_k = 14), exact for small counts;
* most frequent genres: a frequent-items sketch (``approx_top_k``) tracking at most
  ``max_tracked`` items per group, whose count error is at most a small fraction of the group's
  rows;
* yearly share from a Bernoulli sample of rows;
* shared distinct titles per platform pair: theta sketches per platform, intersected per pair,
  instead of joining the catalogs.

Every sketch is a partial aggregate: each task folds its rows into a fixed-size sketch and only
sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.compare import platform_pairs
from marquee.operators.search import platform_rows


def _marked_title() -> Column:
    """A title behind a constant character: sketches leave out empty strings, which are titles."""
    return F.concat(F.lit("="), F.col("title"))


def approx_distinct_titles(listings: DataFrame, lg_k: int = 14) -> DataFrame:
    """``platform, n_titles_est``: estimated distinct non-NULL titles of every platform."""
    sketches = listings.groupBy("platform").agg(F.hll_sketch_agg(_marked_title(), int(lg_k)).alias("sketch"))
    return sketches.select("platform", F.hll_sketch_estimate("sketch").cast("long").alias("n_titles_est"))


def approx_top_genres(listings: DataFrame, k: int = 3, max_tracked: int = 10_000) -> DataFrame:
    """``platform, rank, genre, n_est``: the estimated k most frequent genres of every platform."""
    sketch = F.expr(f"approx_top_k(listed_in, {int(k)}, {int(max_tracked)})")
    tops = listings.where(F.col("listed_in").isNotNull()).groupBy("platform").agg(sketch.alias("top"))
    ordered = F.array_sort(
        "top",
        lambda a, b: F.when(a["count"] > b["count"], -1)
        .when(a["count"] < b["count"], 1)
        .when(a["item"] < b["item"], -1)
        .when(a["item"] > b["item"], 1)
        .otherwise(0),
    )
    ranked = tops.select("platform", F.posexplode(ordered).alias("pos", "g"))
    return ranked.select(
        "platform",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("g.item").alias("genre"),
        F.col("g.count").alias("n_est"),
    )


def sampled_year_share(
    listings: DataFrame, platform: str, content_type: str, year: int, fraction: float = 0.1, seed: int = 20210104
) -> DataFrame:
    """``pct_est``: the share of a type's rows released in ``year`` with a title, estimated from
    a Bernoulli sample keeping each row with probability ``fraction``; NULL when nothing is kept."""
    rows = platform_rows(listings, platform).where(F.col("type") == F.lit(content_type))
    kept = rows.sample(withReplacement=False, fraction=float(fraction), seed=int(seed))
    counts = kept.agg(
        F.count(F.when((F.col("release_year") == F.lit(int(year))) & F.col("title").isNotNull(), 1)).alias("num"),
        F.count("*").alias("den"),
    )
    return counts.select(F.when(F.col("den") > 0, F.lit(100.0) * F.col("num") / F.col("den")).alias("pct_est"))


def approx_shared_titles(listings: DataFrame, platforms: DataFrame, lg_nom_entries: int = 16) -> DataFrame:
    """``left_platform, right_platform, n_titles_est``: estimated distinct titles both platforms
    of every unordered pair carry, from the intersection of per-platform theta sketches."""
    sketches = (
        listings.where(F.col("title").isNotNull())
        .groupBy("platform")
        .agg(F.theta_sketch_agg(_marked_title(), int(lg_nom_entries)).alias("sketch"))
    )
    pairs = platform_pairs(platforms).select("left_platform", "right_platform")
    left = sketches.select(F.col("platform").alias("left_platform"), F.col("sketch").alias("ls"))
    right = sketches.select(F.col("platform").alias("right_platform"), F.col("sketch").alias("rs"))
    joined = pairs.join(left, "left_platform", "left").join(right, "right_platform", "left")
    estimate = F.theta_sketch_estimate(F.theta_intersection("ls", "rs"))
    both = F.col("ls").isNotNull() & F.col("rs").isNotNull()
    return joined.select(
        "left_platform",
        "right_platform",
        F.when(both, F.greatest(F.round(estimate).cast("long"), F.lit(0).cast("long")))
        .otherwise(F.lit(0).cast("long"))
        .alias("n_titles_est"),
    )
