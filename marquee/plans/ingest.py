"""Loading delivered export lines into typed catalog tables.

A catalog table is a Parquet dataset partitioned by ``platform``; each platform's partition is
that platform's catalog, and a load replaces only the partitions it writes. Parsing is a narrow
projection next to the scan, so ingest never shuffles, except where a snapshot load must count a
re-delivered line once.

* ``ingest_lines``: every line, naive comma rule (or quoted fields), one row per input row.
* ``refresh_snapshot``: each platform's latest full export only, each (file, line) once.
* ``DeliveryLoader``: incremental appends, each delivery (file, received_at) loaded exactly once
  across runs, cut points and restarts, through a ledger of committed loads.
* ``read_platform_catalog``: one platform's catalog, reading only its partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions.parsing import export_date, naive_fields, quoted_raw_fields, typed_catalog_columns
from marquee.schema import CATALOG_COLUMNS, INGESTED_COLUMNS, INGESTED_SCHEMA
from marquee.sources.storage import path_exists, replace_partitions

SNAPSHOT_COLUMNS = ["platform", "source_file", "line_no"] + CATALOG_COLUMNS


def parse_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Typed catalog rows from export lines, keeping platform, file, line number and arrival."""
    fields = quoted_raw_fields(F.col("line")) if quoted else naive_fields(F.col("line"))
    # The field array is its own projection, so the split runs once per line, not once per field.
    split = lines.select("platform", "source_file", "line_no", "received_at", fields.alias("fields"))
    return split.select(
        "platform", "source_file", "line_no", "received_at", *typed_catalog_columns(F.col("fields"), quoted)
    )


def ingest_lines(lines: DataFrame, catalog_path: str, quoted: bool = False) -> DataFrame:
    """Rebuild each delivered platform's catalog from all of its lines and return the table.

    Running it again on the same lines leaves the same table, because each platform's partition
    is replaced whole.
    """
    replace_partitions(parse_lines(lines, quoted), catalog_path, "platform")
    return read_catalog(lines.sparkSession, catalog_path, INGESTED_COLUMNS)


def read_catalog(spark: SparkSession, catalog_path: str, columns) -> DataFrame:
    """A stored catalog table with its columns in catalog order, read with the catalog schema."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(catalog_path).select(*columns)


def read_platform_catalog(spark: SparkSession, catalog_path: str, platform: str) -> DataFrame:
    """One platform's catalog table: only that platform's partition is read."""
    table = spark.read.schema(INGESTED_SCHEMA).parquet(catalog_path)
    return table.where(F.col("platform") == F.lit(platform)).select(*INGESTED_COLUMNS)


def latest_snapshot_lines(lines: DataFrame) -> DataFrame:
    """The lines of each platform's most recent export, each (source_file, line_no) once."""
    dated = lines.withColumn("export_date", export_date(F.col("source_file")))
    latest = dated.groupBy("platform").agg(F.max("export_date").alias("export_date"))
    current = dated.join(F.broadcast(latest), ["platform", "export_date"], "left_semi")  # one row per platform
    return current.dropDuplicates(["source_file", "line_no"])


def refresh_snapshot(lines: DataFrame, catalog_path: str) -> DataFrame:
    """Replace each platform's catalog with its latest full export and return the table."""
    parsed = parse_lines(latest_snapshot_lines(lines)).select(*SNAPSHOT_COLUMNS)
    replace_partitions(parsed, catalog_path, "platform")
    return read_catalog(lines.sparkSession, catalog_path, SNAPSHOT_COLUMNS)


class DeliveryLoader:
    """Appends new deliveries to a catalog table exactly once.

    Layout below ``root``: ``data/load=<id>/platform=<p>/...`` holds the rows of one load and
    ``ledger/load=<id>/`` lists the deliveries (source_file, received_at) that load committed. A
    load writes its data first and its ledger entry last; readers and later loads only trust
    loads that have a ledger entry. A load cut short leaves data no ledger names, which nothing
    reads, and the next run loads those deliveries again under a new id. Duplicates within the
    input are kept: a re-delivered file is a new delivery and is appended again.
    """

    LEDGER_SCHEMA = "source_file string, received_at timestamp, load string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_path = f"{self.root}/data"
        self.ledger_path = f"{self.root}/ledger"

    def _ledger(self) -> DataFrame | None:
        if not path_exists(self.spark, self.ledger_path):
            return None
        return self.spark.read.schema(self.LEDGER_SCHEMA).parquet(self.ledger_path)

    def pending(self, lines: DataFrame, up_to=None) -> DataFrame:
        """Lines of deliveries received up to ``up_to`` (inclusive) that no load has committed."""
        if up_to is not None:
            lines = lines.where(F.col("received_at") <= F.lit(up_to).cast("timestamp"))
        ledger = self._ledger()
        if ledger is not None:
            lines = lines.join(ledger.select("source_file", "received_at"), ["source_file", "received_at"], "left_anti")
        return lines

    def load(self, lines: DataFrame, up_to=None, fail_before_commit: bool = False) -> str | None:
        """Append the pending deliveries as one load; returns its id, or None if nothing was new.

        ``fail_before_commit`` stops after the data is written and before the ledger entry, as an
        interrupted run would.
        """
        load_id = uuid.uuid4().hex
        load_path = f"{self.data_path}/load={load_id}"
        parse_lines(self.pending(lines, up_to)).write.mode("append").partitionBy("platform").parquet(load_path)
        written = self.spark.read.schema(INGESTED_SCHEMA).parquet(load_path)
        deliveries = written.select("source_file", "received_at").distinct()
        if deliveries.limit(1).count() == 0:
            return None
        if fail_before_commit:
            raise InterruptedError("load stopped before its commit")
        # The ledger entry of one load lists files, not lines; one file keeps the commit whole.
        deliveries.withColumn("load", F.lit(load_id)).repartition(1).write.mode("append").parquet(
            f"{self.ledger_path}/load={load_id}"
        )
        return load_id

    def catalog(self) -> DataFrame:
        """The committed catalog rows."""
        ledger = self._ledger()
        if ledger is None:
            return self.spark.createDataFrame([], INGESTED_SCHEMA).select(*INGESTED_COLUMNS)
        committed = ledger.select("load").distinct()
        with_load = StructType(list(INGESTED_SCHEMA.fields) + [StructField("load", StringType())])
        data = (
            self.spark.read.schema(with_load)
            .option("basePath", self.data_path)
            .parquet(f"{self.data_path}/load=*")
        )
        return data.join(committed, "load", "left_semi").select(*INGESTED_COLUMNS)
