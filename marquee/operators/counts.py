"""Counts, shares and comparisons over the stored catalogs.

Two kinds of count are kept apart on purpose: row counts (``count(*)``) for the content-type
tallies and comparisons, and non-NULL title counts (``count(title)``) for the year, date and month
questions. Platform-wide results are one aggregation over the catalog with conditional counts, so
every row is read once and the shuffle carries one partial row per group and task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.shares import pct_half_up
from marquee.operators.search import platform_rows
from marquee.schema import CONTENT_TYPES, MOVIE, TV_SHOW


def _is(col: str, value) -> Column:
    return F.col(col) == F.lit(value)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; NULL counts as false. Always a bigint, never NULL."""
    return F.count(F.when(cond, F.lit(1)))


def count_type(listings: DataFrame, platform: str, content_type: str) -> DataFrame:
    """One row, ``n``: the platform's rows whose type equals ``content_type`` exactly."""
    return platform_rows(listings, platform).where(_is("type", content_type)).agg(F.count("*").alias("n"))


def count_by_type_year(listings: DataFrame, platform: str, content_type: str, year: int) -> DataFrame:
    """One row, ``n``: non-NULL titles of a type released in a year."""
    return (
        platform_rows(listings, platform)
        .where(_is("type", content_type) & _is("release_year", int(year)))
        .agg(F.count("title").alias("n"))
    )


def count_added_after(listings: DataFrame, platform: str, content_type: str, date: str) -> DataFrame:
    """One row, ``n``: non-NULL titles of a type added strictly after ``date`` (yyyy-MM-dd)."""
    return (
        platform_rows(listings, platform)
        .where(_is("type", content_type) & (F.col("date_added") > F.to_date(F.lit(date))))
        .agg(F.count("title").alias("n"))
    )


def count_released_after(listings: DataFrame, platform: str, content_type: str, year: int) -> DataFrame:
    """One row, ``n``: non-NULL titles of a type released strictly after ``year``."""
    return (
        platform_rows(listings, platform)
        .where(_is("type", content_type) & (F.col("release_year") > F.lit(int(year))))
        .agg(F.count("title").alias("n"))
    )


def year_share(listings: DataFrame, platform: str, content_type: str, year: int) -> DataFrame:
    """One row, ``pct``: share of a type's rows released in ``year`` with a title, in percent.

    The denominator is every row of the type in any year, NULL titles and years included; the
    result is rounded half up on the exact fraction and is NULL when the type has no rows.
    """
    counts = (
        platform_rows(listings, platform)
        .where(_is("type", content_type))
        .agg(
            count_if(_is("release_year", int(year)) & F.col("title").isNotNull()).alias("num"),
            F.count("*").alias("den"),
        )
    )
    return counts.select(pct_half_up(F.col("num"), F.col("den")).alias("pct"))


def avg_releases_per_year(
    listings: DataFrame,
    platform: str,
    content_type: str,
    spans: Sequence[tuple[int, int]] = ((2018, 2021), (2019, 2021), (2019, 2020)),
) -> DataFrame:
    """One row with ``avg_<a>_<b>`` per inclusive span: rows of the type released in the span
    divided by its number of years, empty years included."""
    rows = platform_rows(listings, platform).where(_is("type", content_type))
    return rows.agg(
        *[
            (count_if(F.col("release_year").between(a, b)) / F.lit(float(b - a + 1))).alias(f"avg_{a}_{b}")
            for a, b in spans
        ]
    )


def count_by_months(listings: DataFrame, platform: str, months: Iterable[int] = (9, 10, 11)) -> DataFrame:
    """One row, ``n``: non-NULL titles added in any of the given months of any year."""
    return (
        platform_rows(listings, platform)
        .where(F.month("date_added").isin([int(m) for m in months]))
        .agg(F.count("title").alias("n"))
    )


def yearly_release_counts(listings: DataFrame) -> DataFrame:
    """Rows (``n``) and non-NULL titles (``n_titles``) per platform, type and release year."""
    return listings.groupBy("platform", "type", "release_year").agg(
        F.count("*").alias("n"), F.count("title").alias("n_titles")
    )


def _per_platform(platforms: DataFrame, totals: DataFrame, zero_columns: Sequence[str]) -> DataFrame:
    """Attach per-platform totals to every platforms row, zero where a platform has no rows."""
    joined = platforms.select(F.col("code").alias("platform")).join(totals, "platform", "left")
    return joined.select("platform", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in zero_columns])


def compare_total(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """Row count of every platform, whatever the type; platforms without rows give 0."""
    totals = listings.groupBy("platform").agg(F.count("*").alias("n"))
    return _per_platform(platforms, totals, ["n"])


def platform_type_counts(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """TV-show, movie and total row counts of every platform in one pass."""
    totals = listings.groupBy("platform").agg(
        count_if(_is("type", TV_SHOW)).alias("n_tv"),
        count_if(_is("type", MOVIE)).alias("n_movie"),
        F.count("*").alias("n_total"),
    )
    return _per_platform(platforms, totals, ["n_tv", "n_movie", "n_total"])


def compare_counts(
    listings: DataFrame, platforms: DataFrame, content_type: str | None, codes: Sequence[str]
) -> DataFrame:
    """``platform, n`` for each named platform in order: rows of ``content_type`` (all rows when
    None). A platform without such rows gives 0; naming a platform twice gives two rows."""
    cond = F.lit(True) if content_type is None else _is("type", content_type)
    totals = listings.where(F.col("platform").isin(list(codes))).groupBy("platform").agg(count_if(cond).alias("n"))
    per_platform = _per_platform(platforms.where(F.col("code").isin(list(codes))), totals, ["n"])
    order = F.array(*[F.lit(c) for c in codes])
    # Keep one output row per named position, so naming a platform twice yields two rows.
    positions = F.filter(F.sequence(F.lit(1), F.lit(len(codes))), lambda i: F.element_at(order, i) == F.col("platform"))
    picks = per_platform.select("platform", "n", F.explode(positions).alias("pos"))
    return picks.orderBy("pos").select("platform", "n")


def released_after_by_platform(listings: DataFrame, platforms: DataFrame, year: int) -> DataFrame:
    """Per platform and type (TV Show, Movie): non-NULL titles released strictly after ``year``."""
    after = F.col("release_year") > F.lit(int(year))
    has_title = F.col("title").isNotNull()
    names = [f"n_{i}" for i, _ in enumerate(CONTENT_TYPES)]
    totals = listings.groupBy("platform").agg(
        *[count_if(_is("type", t) & after & has_title).alias(c) for t, c in zip(CONTENT_TYPES, names)]
    )
    wide = _per_platform(platforms, totals, names)
    pairs = F.array(*[F.struct(F.lit(t).alias("type"), F.col(c).alias("n")) for t, c in zip(CONTENT_TYPES, names)])
    return wide.select("platform", F.inline(pairs))


def year_share_by_year(listings: DataFrame) -> DataFrame:
    """Per platform, type (TV Show, Movie) and non-NULL release year: that year's share of the
    type's rows with a title, rounded half up to 2 decimals on the exact fraction."""
    yearly = yearly_release_counts(listings.where(F.col("type").isin(list(CONTENT_TYPES))))
    dens = yearly.groupBy("platform", "type").agg(F.sum("n").alias("den"))
    return (
        yearly.where(F.col("release_year").isNotNull())
        .join(dens, ["platform", "type"])
        .select("platform", "type", "release_year", pct_half_up(F.col("n_titles"), F.col("den")).alias("pct"))
    )


def platform_summary(listings: DataFrame, platforms: DataFrame) -> DataFrame:
    """One row per platform: sizes, type mix, distinct titles, most common genre and the span of
    addition dates. Platforms without rows get zero counts and NULLs elsewhere."""
    sizes = listings.groupBy("platform").agg(
        F.count("*").alias("n_total"),
        count_if(_is("type", TV_SHOW)).alias("n_tv"),
        count_if(_is("type", MOVIE)).alias("n_movie"),
        F.count_distinct("title").alias("n_distinct_titles"),
        F.min("date_added").alias("first_added"),
        F.max("date_added").alias("last_added"),
    )
    genre_n = (
        listings.where(F.col("listed_in").isNotNull())
        .groupBy("platform", "listed_in")
        .agg(F.count("*").alias("n"))
    )
    top = genre_n.groupBy("platform").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("listed_in"))).alias("best")
    ).select("platform", F.col("best.listed_in").alias("top_genre"))
    counts = ["n_total", "n_tv", "n_movie", "n_distinct_titles"]
    base = platforms.select(F.col("code").alias("platform")).join(sizes, "platform", "left").join(top, "platform", "left")
    return base.select(
        "platform",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts],
        "top_genre",
        "first_added",
        "last_added",
    )
