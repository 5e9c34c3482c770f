"""Genre frequencies and rankings.

A genre is the whole ``listed_in`` string, compared exactly and never split at commas. The NULL
genre forms its own group whose count is 0, because each group counts its own non-NULL values.
Rankings order by count descending, then genre ascending in code-point order with NULL last.

Top-k per group is a ``row_number`` window with a ``rank <= k`` filter over already aggregated
counts; Spark plans it with a partial group limit before the shuffle, so each task sends at most
k rows per group and no task sorts all genres of a platform.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.search import platform_rows


def genre_counts(listings: DataFrame, platform: str) -> DataFrame:
    """``genre, n`` for one platform."""
    return (
        platform_rows(listings, platform)
        .groupBy(F.col("listed_in").alias("genre"))
        .agg(F.count("listed_in").alias("n"))
    )


def genre_counts_by_platform(listings: DataFrame) -> DataFrame:
    """``platform, genre, n`` for every platform in one pass."""
    return listings.groupBy("platform", F.col("listed_in").alias("genre")).agg(F.count("listed_in").alias("n"))


def rank_within(counts: DataFrame, group: list[str], k: int, value: str = "genre", score: str = "n") -> DataFrame:
    """The first ``k`` rows of each group by ``score`` descending, then ``value`` ascending with
    NULL last, numbered 1..k in ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(value).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(k))


def top_genres_by_platform(listings: DataFrame, k: int = 3) -> DataFrame:
    """``platform, rank, genre, n``: the k most frequent genres of every platform."""
    ranked = rank_within(genre_counts_by_platform(listings), ["platform"], k)
    return ranked.select("platform", "rank", "genre", "n")


def top_genres(listings: DataFrame, platform: str, k: int = 3) -> DataFrame:
    """``rank, genre, n``: the k most frequent genres of one platform."""
    ranked = rank_within(genre_counts(listings, platform).withColumn("platform", F.lit(platform)), ["platform"], k)
    return ranked.select("rank", "genre", "n")


def trending_genres_by_month(listings: DataFrame, k: int = 3) -> DataFrame:
    """``platform, month, rank, genre, n``: the top genres among titles added in each month."""
    added = listings.where(F.col("date_added").isNotNull() & F.col("listed_in").isNotNull())
    counts = added.groupBy(
        "platform", F.trunc("date_added", "month").alias("month"), F.col("listed_in").alias("genre")
    ).agg(F.count("*").alias("n"))
    return rank_within(counts, ["platform", "month"], k).select("platform", "month", "rank", "genre", "n")


def genre_share_by_year(listings: DataFrame) -> DataFrame:
    """``platform, release_year, genre, n, pct``: each whole genre string's share of a platform's
    rows released in a year, rounded half up to 2 decimals on the exact fraction.

    Year totals are their own aggregation joined back on (platform, release_year), so no task
    holds all genres of a year. Rows with a NULL year or genre are left out; the total counts
    every row of the year.
    """
    from marquee.functions.shares import pct_half_up

    dated = listings.where(F.col("release_year").isNotNull())
    totals = dated.groupBy("platform", "release_year").agg(F.count("*").alias("den"))
    per_genre = (
        dated.where(F.col("listed_in").isNotNull())
        .groupBy("platform", "release_year", F.col("listed_in").alias("genre"))
        .agg(F.count("*").alias("n"))
    )
    joined = per_genre.join(totals, ["platform", "release_year"])
    return joined.select(
        "platform", "release_year", "genre", "n", pct_half_up(F.col("n"), F.col("den")).alias("pct")
    )


def genre_trend_by_year(listings: DataFrame, k: int = 3, span: int = 3) -> DataFrame:
    """``platform, rank, genre, slope, latest_pct``: per platform, the ``k`` genres whose yearly
    share rose most over the platform's last ``span`` release years.

    The window ends at the platform's latest non-NULL release year. A genre's share of a year is
    100 * (its rows) / (all rows released that year), unrounded; years in the window where the
    genre has no rows count as 0. ``slope`` is the least-squares slope of share on year, in
    percentage points per year, and ``latest_pct`` the share in the last year. Only genres with
    rows in the window take part; ranking is by slope descending, then genre ascending.

    With constant years the slope is a weighted sum of shares, sum((x - mean) * p) / sum((x -
    mean)^2), so it is one more aggregation over the (platform, year, genre) counts: no pivot,
    and missing years need no rows. Year totals are summed from those same counts (the NULL
    genre included), so the rows are scanned and aggregated once; the per-platform latest year
    is a one-row-per-platform aggregate joined back.
    """
    span = int(span)
    offsets = [float(x) for x in range(span)]
    x_mean = sum(offsets) / span
    sxx = sum((x - x_mean) ** 2 for x in offsets)

    dated = listings.where(F.col("release_year").isNotNull())
    latest = dated.groupBy("platform").agg(F.max("release_year").alias("latest"))
    recent = dated.join(F.broadcast(latest), "platform").where(F.col("release_year") > F.col("latest") - F.lit(span))
    counts = recent.groupBy("platform", "release_year", "latest", F.col("listed_in").alias("genre")).agg(
        F.count("*").alias("n")
    )
    totals = counts.groupBy("platform", "release_year").agg(F.sum("n").alias("den"))
    per_genre = counts.where(F.col("genre").isNotNull())
    shares = per_genre.join(totals, ["platform", "release_year"]).select(
        "platform",
        "genre",
        (F.col("release_year") - F.col("latest") + F.lit(span - 1)).alias("x"),
        (F.col("n").cast("double") * F.lit(100.0) / F.col("den")).alias("p"),
    )
    trend = shares.groupBy("platform", "genre").agg(
        (F.sum((F.col("x") - F.lit(x_mean)) * F.col("p")) / F.lit(sxx)).alias("slope"),
        F.sum(F.when(F.col("x") == F.lit(span - 1), F.col("p")).otherwise(F.lit(0.0))).alias("latest_pct"),
    )
    ranked = rank_within(trend, ["platform"], k, score="slope")
    return ranked.select("platform", "rank", "genre", "slope", "latest_pct")
