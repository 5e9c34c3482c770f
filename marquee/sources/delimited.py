"""Catalog export files as delimited text: read them into the typed catalog, write a catalog out.

The format: twelve comma-separated fields in catalog order, ``|`` between array items, ``\\N``
for NULL, dates as ``yyyy-MM-dd``. Reading uses Spark's text source (files are split across
tasks; ``\\n``, ``\\r\\n`` and ``\\r`` end lines) and the same field rules as the ingest of
delivered lines, naive or quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import NULL_MARKER, naive_fields, quoted_raw_fields, typed_catalog_columns
from marquee.schema import ARRAY_COLUMNS, CATALOG_COLUMNS, LISTING_COLUMNS


def read_catalog_text(spark: SparkSession, path: str, platform: str, quoted: bool = False) -> DataFrame:
    """The typed catalog rows of the export files at ``path`` (a file, folder or glob), tagged
    with ``platform``, plus ``source_file``. Header, empty and junk lines are ordinary rows."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file")
    )
    fields = quoted_raw_fields(F.col("line")) if quoted else naive_fields(F.col("line"))
    split = lines.select("source_file", fields.alias("fields"))
    return split.select(
        F.lit(platform).alias("platform"), *typed_catalog_columns(F.col("fields"), quoted), "source_file"
    )


def _text(column: str) -> Column:
    if column in ARRAY_COLUMNS:
        items = F.transform(F.col(column), lambda x: F.coalesce(x, F.lit(NULL_MARKER)))
        return F.coalesce(F.array_join(items, "|"), F.lit(NULL_MARKER))
    if column == "date_added":
        return F.coalesce(F.date_format(column, "yyyy-MM-dd"), F.lit(NULL_MARKER))
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_MARKER))


def catalog_lines_text(catalog: DataFrame) -> DataFrame:
    """One ``value`` line per catalog row in the delimited export format."""
    return catalog.select(F.concat_ws(",", *[_text(c) for c in CATALOG_COLUMNS]).alias("value"))


def write_catalog_text(catalog: DataFrame, path: str) -> None:
    """Write catalog rows as delimited export files, replacing the folder.

    Values holding a comma, a pipe or a line break cannot be told apart in this format; the
    reader then cuts them as the naive load does.
    """
    catalog_lines_text(catalog).write.mode("overwrite").text(path)


def read_written_catalog(spark: SparkSession, path: str, platform: str) -> DataFrame:
    """Rows written by ``write_catalog_text``, read back in the listings column order."""
    return read_catalog_text(spark, path, platform).select(*LISTING_COLUMNS)
