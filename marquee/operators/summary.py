"""One small table of counts that answers the console's count, share and genre questions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.shares import pct_half_up

_COLUMNS = ["platform", "type", "release_year", "date_added", "listed_in"]
#: What each level groups by.
LEVELS = {
    "platform": ["platform"],
    "type": ["platform", "type"],
    "type_year": ["platform", "type", "release_year"],
    "type_added": ["platform", "type", "date_added"],
    "genre": ["platform", "listed_in"],
}


def count_summary(listings: DataFrame) -> DataFrame:
    """``level, platform, type, release_year, date_added, genre, n_rows, n_titles``: rows and non-NULL titles at
    every level, from one pass. Columns that a level doesn't group by are NULL; a NULL value is a group too."""
    sets = [[F.col(c) for c in columns] for columns in LEVELS.values()]
    grouped = listings.groupingSets(sets, *(F.col(c) for c in _COLUMNS))
    counted = grouped.agg(F.grouping_id().alias("left_out"), F.count("*").alias("n_rows"), F.count("title").alias("n_titles"))
    level = F.lit(None)
    for name, columns in LEVELS.items():
        left_out = sum(1 << i for i, c in enumerate(reversed(_COLUMNS)) if c not in columns)
        level = F.when(F.col("left_out") == left_out, name).otherwise(level)
    return counted.select(level.alias("level"), *_COLUMNS[:4], F.col("listed_in").alias("genre"), "n_rows", "n_titles")


class StoredCounts:
    """Answers from a summary alone, each from the smallest level that can give it. The methods return what the
    functions of the same names in ``operators.counts`` and ``operators.genres`` return from a catalog."""

    def __init__(self, summary: DataFrame):
        self.summary = summary

    def _groups(self, level: str, platform: str, content_type: str | None = None) -> DataFrame:
        rows = self.summary.where((F.col("level") == level) & (F.col("platform") == platform))
        return rows if content_type is None else rows.where(F.col("type") == content_type)

    @staticmethod
    def _total(column: str, where: Column | None = None) -> Column:
        value = F.col(column) if where is None else F.when(where, F.col(column))
        return F.coalesce(F.sum(value), F.lit(0).cast("long"))

    def genre_counts(self, platform: str) -> DataFrame:
        known = F.when(F.col("genre").isNotNull(), F.col("n_rows")).otherwise(F.lit(0).cast("long"))
        return self._groups("genre", platform).select("genre", known.alias("n"))

    def compare_total(self, platforms: DataFrame) -> DataFrame:
        totals = self.summary.where("level = 'platform'").select("platform", F.col("n_rows").alias("n"))
        return platforms.select(F.col("code").alias("platform")).join(totals, "platform", "left").fillna(0, ["n"])

    def count_by_type_year(self, platform: str, content_type: str, year: int) -> DataFrame:
        return self._groups("type_year", platform, content_type).agg(self._total("n_titles", F.col("release_year") == year).alias("n"))

    def count_released_after(self, platform: str, content_type: str, year: int) -> DataFrame:
        return self._groups("type_year", platform, content_type).agg(self._total("n_titles", F.col("release_year") > year).alias("n"))

    def count_added_after(self, platform: str, content_type: str, date: str) -> DataFrame:
        after = F.col("date_added") > F.to_date(F.lit(date))
        return self._groups("type_added", platform, content_type).agg(self._total("n_titles", after).alias("n"))

    def count_by_months(self, platform: str, months: Iterable[int] = (9, 10, 11)) -> DataFrame:
        return self._groups("type_added", platform).agg(self._total("n_titles", F.month("date_added").isin(list(months))).alias("n"))

    def year_share(self, platform: str, content_type: str, year: int) -> DataFrame:
        counts = self._groups("type_year", platform, content_type).agg(
            self._total("n_titles", F.col("release_year") == year).alias("num"), self._total("n_rows").alias("den")
        )
        return counts.select(pct_half_up(F.col("num"), F.col("den")).alias("pct"))

    def avg_releases_per_year(
        self, platform: str, content_type: str, spans: Sequence[tuple[int, int]] = ((2018, 2021), (2019, 2021), (2019, 2020))
    ) -> DataFrame:
        average = lambda a, b: self._total("n_rows", F.col("release_year").between(a, b)) / F.lit(float(b - a + 1))
        return self._groups("type_year", platform, content_type).agg(*(average(a, b).alias(f"avg_{a}_{b}") for a, b in spans))
