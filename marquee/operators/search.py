"""Lookups in one platform's catalog: by title, release year or director, plus scans and previews.

Each lookup is a filter on the stored catalog. Title, platform and year predicates reach the
Parquet scan as pushed filters; the director test is an ``array_contains`` on the array column.
Values are passed as literals, never pasted into SQL text, so quotes and apostrophes are plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import LISTING_COLUMNS


class UnknownPlatformError(ValueError):
    """A platform code that is not in the platforms table."""


def require_platform(platforms: DataFrame, code: str) -> str:
    """Check a platform code against the platforms table before anything reads the catalog.

    Reads at most one row of the platforms table; raises UnknownPlatformError for an unknown
    code, including a menu number or a code in another case.
    """
    if not isinstance(code, str) or not platforms.where(F.col("code") == F.lit(code)).limit(1).collect():
        raise UnknownPlatformError(f"unknown platform: {code!r}")
    return code


def platform_rows(listings: DataFrame, platform: str) -> DataFrame:
    """All stored rows of one platform."""
    return listings.where(F.col("platform") == F.lit(platform))


def catalog_scan(listings: DataFrame, platforms: DataFrame, platform: str) -> DataFrame:
    """Every row of a known platform's catalog, columns as stored; unknown codes are rejected."""
    require_platform(platforms, platform)
    return platform_rows(listings, platform).select(*LISTING_COLUMNS)


def search_title(listings: DataFrame, platform: str, title: str) -> DataFrame:
    """Rows whose title equals ``title`` exactly: case-sensitive, no trimming or normalisation."""
    return platform_rows(listings, platform).where(F.col("title") == F.lit(title)).select(*LISTING_COLUMNS)


def search_year(listings: DataFrame, platform: str, year: int) -> DataFrame:
    """Rows released in ``year``; a NULL release year never matches."""
    return (
        platform_rows(listings, platform)
        .where(F.col("release_year") == F.lit(int(year)))
        .select(*LISTING_COLUMNS)
    )


def credits_director(director: Column, name: Column) -> Column:
    """True when the director array has an element exactly equal to ``name``."""
    return F.coalesce(F.array_contains(director, name), F.lit(False))


def search_director(listings: DataFrame, platform: str, director: str) -> DataFrame:
    """Rows whose director array has an element exactly equal to ``director``."""
    return (
        platform_rows(listings, platform)
        .where(credits_director(F.col("director"), F.lit(director)))
        .select(*LISTING_COLUMNS)
    )


def most_frequent_director(listings: DataFrame, platform: str) -> DataFrame:
    """One row, ``director``: the platform's most frequent director element, ties to the
    smallest in code-point order. Every element occurrence counts once."""
    names = platform_rows(listings, platform).select(
        F.explode("director").alias("director")
    )
    counts = names.where(F.col("director").isNotNull()).groupBy("director").agg(F.count("*").alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("director"))).alias("best"))
    return best.select(F.col("best.director").alias("director"))


def search_top_director(listings: DataFrame, platform: str) -> DataFrame:
    """``search_director`` for the platform's most frequent director.

    The chosen name is a one-row aggregate, so joining it to the catalog is a broadcast of one row.
    """
    top = most_frequent_director(listings, platform)
    rows = platform_rows(listings, platform)
    return rows.join(
        F.broadcast(top), credits_director(rows["director"], top["director"]), "left_semi"
    ).select(*LISTING_COLUMNS)


def titles_released_after(listings: DataFrame, platform: str, year: int) -> DataFrame:
    """The title of every row released strictly after ``year``, duplicates and NULL titles kept."""
    return platform_rows(listings, platform).where(F.col("release_year") > F.lit(int(year))).select("title")


def preview(listings: DataFrame, platform: str, n: int = 20, order_by: str = "show_id") -> DataFrame:
    """The first ``n`` rows of a platform in a stated order (ascending, NULL last).

    Sorting with a limit plans as a top-k: each task keeps only its first ``n`` rows.
    """
    return (
        platform_rows(listings, platform)
        .orderBy(F.col(order_by).asc_nulls_last())
        .limit(int(n))
        .select(*LISTING_COLUMNS)
    )


def director_counts(listings: DataFrame) -> DataFrame:
    """``platform, director, n``: rows crediting each director element on each platform; a name
    listed twice in one row counts that row once. Names are exact, leading spaces kept."""
    names = listings.select("platform", F.explode(F.array_distinct("director")).alias("director"))
    return names.where(F.col("director").isNotNull()).groupBy("platform", "director").agg(F.count("*").alias("n"))
