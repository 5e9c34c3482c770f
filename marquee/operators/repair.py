"""Repair of stored catalogs that the naive comma split damaged, where the export files are gone.

A title with a comma was delivered in double quotes and cut at that comma: its rest became the director and
every later field moved one column to the right. What moved into a column of another type (the country into
the date) is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA


def is_shifted() -> Column:
    """Whether a row's title was cut at a comma: it opens a quote that its only director closes."""
    quotes = F.length("title") - F.length(F.replace("title", F.lit('"'), F.lit("")))
    cut = F.col("title").startswith('"') & (quotes % 2 == 1) & (F.size("director") == 1) & F.get("director", F.lit(0)).endswith('"')
    return F.coalesce(cut, F.lit(False))


def repaired_catalog(listings: DataFrame) -> DataFrame:
    """The catalog rows with shifted fields moved back, without header lines, equal rows once.

    In a repaired row the country, the date added and the description are NULL.
    """
    rest = F.get("director", F.lit(0))
    year = F.when(F.col("rating").rlike(r"^[0-9]+\z"), F.col("rating").try_cast("int"))
    moved = {
        "title": F.concat(F.substring("title", 2, 1 << 30), F.lit(","), F.left(rest, F.length(rest) - 1)),
        "director": F.col("cast"),
        "cast": F.col("country"),
        "country": F.lit(None),
        "date_added": F.lit(None),
        "release_year": year,
        "rating": F.col("duration"),
        "duration": F.col("listed_in"),
        "listed_in": F.get("description", F.lit(0)),
        "description": F.lit(None),
    }
    rows = listings.where(~F.col("show_id").eqNullSafe("show_id")).withColumn("shifted", is_shifted())
    value = lambda name: F.when(F.col("shifted"), moved[name].cast(LISTINGS_SCHEMA[name].dataType)).otherwise(F.col(name)).alias(name)
    return rows.select(*(value(c) if c in moved else c for c in LISTING_COLUMNS)).distinct()
