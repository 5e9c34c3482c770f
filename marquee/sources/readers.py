"""Readers for the tables the jobs consume, each with an explicit schema.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Reading with a
declared schema keeps column types fixed whatever the files hold and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import (
    CATALOG_LINES_SCHEMA,
    LISTINGS_SCHEMA,
    PLATFORMS_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    SHARE_REQUESTS_SCHEMA,
)

TABLE_SCHEMAS = {
    "listings": LISTINGS_SCHEMA,
    "platforms": PLATFORMS_SCHEMA,
    "catalog_lines": CATALOG_LINES_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "share_requests": SHARE_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
