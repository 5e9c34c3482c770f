"""Projections of the yearly TV-show (or movie) share.

Two methods:

* ``fixed`` — a fixed line per platform, pct = (year + shift) / divisor, the lines the console
  has always answered with. The coefficients are a small table whose defaults are kept exactly;
  the hulu line adds 2016 where the others subtract, which looks like a sign slip but is kept so
  answers stay the same.
* ``fitted`` — from the data: p_y = 100 * (rows of the type released in y with a title) / (all
  rows of the type), for a few recent years, and the ordinary least-squares line of p_y on y is
  evaluated at a target year. Years without rows give p_y = 0. Nothing is rounded or clamped.

The fitted line over fixed years has a closed form, so it is a handful of column expressions
over one aggregation per platform and type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.counts import count_if
from marquee.schema import CONTENT_TYPES, TV_SHOW

# The fixed projection lines: platform code, shift added to the year, divisor.
FIXED_LINES = (
    ("netflix", -2004, 1.01),
    ("hulu", 2016, 0.306),
    ("disney", -2003, 1.75),
)
FIT_YEARS = (2019, 2020, 2021)


def fixed_lines(spark: SparkSession, lines=FIXED_LINES) -> DataFrame:
    """The projection coefficients as a table: ``platform, shift, divisor``."""
    return spark.createDataFrame(list(lines), "platform string, shift int, divisor double")


def fixed_pct(year: Column, shift: Column, divisor: Column) -> Column:
    return (year + shift) / divisor


def projection_fixed(listings: DataFrame, lines: DataFrame) -> DataFrame:
    """``platform, release_year, pct`` for every distinct platform and non-NULL release year of
    the platforms that have a line; other platforms give no rows."""
    years = listings.where(F.col("release_year").isNotNull()).select("platform", "release_year").distinct()
    scored = years.join(F.broadcast(lines), "platform")
    return scored.select(
        "platform", "release_year", fixed_pct(F.col("release_year"), F.col("shift"), F.col("divisor")).alias("pct")
    )


def least_squares_at(points: Sequence[tuple[int, Column]], target: Column) -> Column:
    """Value at ``target`` of the least-squares line through (x, y) points with constant x."""
    xs = [float(x) for x, _ in points]
    x_mean = sum(xs) / len(xs)
    sxx = sum((x - x_mean) ** 2 for x in xs)
    y_mean = sum((y for _, y in points), F.lit(0.0)) / F.lit(float(len(xs)))
    slope = sum((F.lit(x - x_mean) * y for x, (_, y) in zip(xs, points)), F.lit(0.0)) / F.lit(sxx)
    return y_mean + slope * (target - F.lit(x_mean))


def yearly_shares(listings: DataFrame, types: Sequence[str], years: Sequence[int] = FIT_YEARS) -> DataFrame:
    """Per platform and type: ``den`` (rows of the type) and ``p_<year>`` (unrounded percent of
    them released in that year with a title). Platforms without rows of a type have no row."""
    rows = listings.where(F.col("type").isin(list(types)))
    has_title = F.col("title").isNotNull()
    counts = rows.groupBy("platform", "type").agg(
        F.count("*").alias("den"),
        *[count_if((F.col("release_year") == F.lit(y)) & has_title).alias(f"c_{y}") for y in years],
    )
    return counts.select(
        "platform", "type", "den", *[(F.lit(100.0) * F.col(f"c_{y}") / F.col("den")).alias(f"p_{y}") for y in years]
    )


def fitted_pct(years: Sequence[int], target: Column) -> Column:
    return least_squares_at([(y, F.col(f"p_{y}")) for y in years], target)


def projection_fitted(
    listings: DataFrame, content_type: str = TV_SHOW, years: Sequence[int] = FIT_YEARS, target_year: int = 2022
) -> DataFrame:
    """``platform, pct``: the fitted share at ``target_year`` for platforms with rows of the type."""
    shares = yearly_shares(listings, [content_type], years)
    return shares.select("platform", fitted_pct(years, F.lit(float(target_year))).alias("pct"))


def share_forecast_grid(
    listings: DataFrame,
    platforms: DataFrame,
    targets: Sequence[int] = (2022, 2023, 2024, 2025),
    years: Sequence[int] = FIT_YEARS,
    types: Sequence[str] = CONTENT_TYPES,
) -> DataFrame:
    """``platform, type, target_year, pct`` for every platforms row, type and target year; NULL
    where a platform has no rows of the type."""
    shares = yearly_shares(listings, types, years)
    grid = platforms.select(F.col("code").alias("platform")).select(
        "platform",
        F.explode(F.array(*[F.lit(t) for t in types])).alias("type"),
    ).select("platform", "type", F.explode(F.array(*[F.lit(int(t)) for t in targets])).alias("target_year"))
    joined = grid.join(shares, ["platform", "type"], "left")
    return joined.select(
        "platform", "type", "target_year", fitted_pct(years, F.col("target_year").cast("double")).alias("pct")
    )


def projection_backtest(listings: DataFrame, lines: DataFrame, content_type: str = TV_SHOW, span: int = 3) -> DataFrame:
    """``platform, release_year, actual_pct, fitted_pct, fixed_pct``: for each year with rows of the type, its
    share, what the least-squares line through the ``span`` years before it gives, and what the
    platform's fixed line gives (NULL without one). Years without rows count as a share of 0.

    The line over a sliding range needs only the range's sum of counts and of count times year; years that
    are missing add nothing to either. Both sums are whole numbers, so nothing is lost in them.
    """
    rows = listings.where(F.col("type") == content_type)
    yearly = rows.groupBy("platform", "release_year").agg(F.count("*").alias("n"), F.count("title").alias("c"))
    whole, before = Window.partitionBy("platform"), Window.partitionBy("platform").orderBy("release_year").rangeBetween(-span, -1)
    yearly = yearly.withColumn("n", F.sum("n").over(whole)).where(F.col("release_year").isNotNull())
    summed = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    yearly = yearly.select("platform", "release_year", "n", "c", summed(F.col("c")).alias("s"), summed(F.col("c") * F.col("release_year")).alias("sy"))
    # With the years t - span .. t - 1 around their mean, t itself lies (span + 1) / 2 above it.
    above, spread = (span + 1) / 2, span * (span * span - 1) / 12
    moment = F.col("sy") - F.col("s") * F.col("release_year") + F.col("s") * F.lit(above)
    fitted = F.col("s") / F.lit(float(span)) + moment * F.lit(above / spread)
    pct = lambda count: F.lit(100.0) * count / F.col("n")
    return yearly.join(F.broadcast(lines), "platform", "left").select(
        "platform", "release_year", pct(F.col("c")).alias("actual_pct"), pct(fitted).alias("fitted_pct"),
        fixed_pct(F.col("release_year"), F.col("shift"), F.col("divisor")).alias("fixed_pct"),
    )
