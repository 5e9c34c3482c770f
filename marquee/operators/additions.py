"""When titles were added: per calendar month and per season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.counts import count_if

# Seasons by month of date_added, over all years.
SEASONS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (12, 1, 2),
}


def additions_by_month(listings: DataFrame) -> DataFrame:
    """``platform, month, n``: non-NULL titles per platform and month added (first day of month).

    Months exist wherever a row has a date, so a month whose titles are all NULL shows 0.
    """
    return (
        listings.where(F.col("date_added").isNotNull())
        .groupBy("platform", F.trunc("date_added", "month").alias("month"))
        .agg(F.count("title").alias("n"))
    )


def season_additions(listings: DataFrame) -> DataFrame:
    """``platform, season, n`` for every platform in the catalog and all four seasons.

    One aggregation counts all seasons side by side, then each platform row is unfolded into four
    rows, so seasons without additions show 0 without any join.
    """
    month = F.month("date_added")
    has_title = F.col("title").isNotNull()
    wide = listings.groupBy("platform").agg(
        *[count_if(month.isin(list(ms)) & has_title).alias(name) for name, ms in SEASONS.items()]
    )
    seasons = F.array(*[F.struct(F.lit(name).alias("season"), F.col(name).alias("n")) for name in SEASONS])
    return wide.select("platform", F.inline(seasons))
