"""Catalogs stored so that a title is found without reading them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import LISTING_COLUMNS, LISTINGS_SCHEMA
from marquee.sources.versions import TableVersions


class TitleStore:
    """All platforms' catalogs below ``root``, in the order of their titles.

    Equal titles lie together, so the smallest and largest title that Parquet keeps for each row group tell
    most groups apart, and a Bloom filter on the title excludes nearly all others. A lookup reads the groups
    that are left. The rows of a very frequent title are spread over several files next to each other.
    """

    def __init__(self, spark: SparkSession, root: str, row_group_bytes: int = 8 << 20):
        self.versions, self.row_group_bytes = TableVersions(spark, root), row_group_bytes

    def replace(self, listings: DataFrame) -> None:
        """Store the catalogs of the platforms in ``listings``; those of other platforms stay as they are."""
        order = ["platform", "title", F.xxhash64(*LISTING_COLUMNS)]
        partitions = int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = listings.select(LISTING_COLUMNS).repartitionByRange(partitions, *order).sortWithinPartitions("platform", "title")
        options = {"parquet.block.size": str(self.row_group_bytes), "parquet.bloom.filter.enabled#title": "true"}
        folder = self.versions.write(rows, **options)
        stored = listings.sparkSession.read.schema(LISTINGS_SCHEMA).parquet(f"{self.versions.root}/{folder}")
        self.versions.commit({("titles", r.platform): folder for r in stored.select("platform").distinct().collect()})

    def lookup(self, title: str) -> DataFrame:
        """The rows of every platform whose title is exactly this one."""
        return self.versions.read("titles", LISTINGS_SCHEMA).where(F.col("title") == F.lit(title))
