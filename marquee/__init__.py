"""marquee: analytics over video-streaming catalogs, written as Spark DataFrame jobs.

The package loads delivered catalog export lines into typed tables, searches them, counts and ranks
their content, compares platforms, projects release shares and answers logged console requests.
Every operator is a function from DataFrames to a lazy DataFrame, so the same code runs on a laptop
or on a cluster; actions and sinks are left to the caller or to the jobs in ``marquee.plans``.
"""

from marquee.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, LISTING_COLUMNS, MOVIE, TV_SHOW

__all__ = ["CATALOG_COLUMNS", "CATALOG_SCHEMA", "LISTING_COLUMNS", "MOVIE", "TV_SHOW"]
