"""Intermediate tables of a job, written once and read back, so that no later step repeats the
work before them and a lost executor costs no more than the step it was in."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.storage import new_run_dir

#: Spark's own limit, spark.sql.sources.bucketing.maxBuckets, unless raised.
_MOST_BUCKETS = 100_000


class Scratch:
    """A new folder of one run below the session's shared folder (``spark.checkpoint.dir``)."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)
        self.count = 0

    def _path(self) -> str:
        self.count += 1
        return f"{self.folder}/{self.count:03d}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table of its own and return the table."""
        path = self._path()
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_by(self, df: DataFrame, key: str) -> DataFrame:
        """Like ``keep``, but bucketed by a column, so that grouping by it or joining on it leaves the
        table's rows where they are. There are as many buckets as shuffle partitions."""
        name = f"scratch_{uuid4().hex}"
        buckets = min(int(self.spark.conf.get("spark.sql.shuffle.partitions")), _MOST_BUCKETS)
        writer = df.write.format("parquet").option("compression", "zstd").option("path", self._path())
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
        table = self.spark.table(name)
        table.schema  # resolved now; the name is not needed any more, the files stay
        self.spark.sql(f"DROP TABLE {name}")
        return table
