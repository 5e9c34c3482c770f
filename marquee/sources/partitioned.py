"""A catalog stored partitioned by content type.

Each row goes to the partition of its own ``type`` value, exactly as written; NULL goes to the
default partition. The table is registered in the session catalog, so its partitions can be
listed from metadata, and a filter on ``type`` reads only the matching partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA


def store_by_type(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Store catalog rows partitioned by type as table ``name`` at ``path``, replacing it, and
    return the stored table with the catalog column order restored."""
    rows.select(*LISTING_COLUMNS).write.mode("overwrite").partitionBy("type").option("path", path).saveAsTable(name)
    return read_by_type(rows.sparkSession, name)


def read_by_type(spark: SparkSession, name: str) -> DataFrame:
    """A type-partitioned catalog table with the catalog column order and types."""
    table = spark.table(name)
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTINGS_SCHEMA.fields])


def _label() -> Column:
    """A partition by the value as written, which folder names escape."""
    return F.concat(F.lit("type="), F.coalesce(F.col("type"), F.lit("__HIVE_DEFAULT_PARTITION__")))


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """``partition``: one row per stored partition, as ``type=<value>``."""
    return spark.table(name).select(_label().alias("partition")).distinct()


def partition_counts(spark: SparkSession, name: str) -> DataFrame:
    """``partition, n``: rows stored in each partition."""
    table = spark.table(name)
    return table.groupBy(_label().alias("partition")).agg(F.count("*").alias("n"))


def count_partition(spark: SparkSession, name: str, platform: str, content_type: str) -> DataFrame:
    """One row, ``n``: rows of a platform in one type partition; only that partition is read."""
    table = spark.table(name)
    return (
        table.where((F.col("type") == F.lit(content_type)) & (F.col("platform") == F.lit(platform)))
        .agg(F.count("*").alias("n"))
    )
