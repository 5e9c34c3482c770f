"""Stored results that are kept current from new deliveries, without reading old ones again.

A delivery is one arrival of one export file: (source_file, received_at). Each update names a target folder,
takes in the deliveries that no earlier run on the target did, and commits its results together with the
list of deliveries taken in (``sources.versions``). So a run may be cut short or repeated at any point.

What counts of the deliveries taken in is the same everywhere: each platform's latest export and, of a file
delivered again, its last delivery. An old export that arrives late changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import export_date
from marquee.operators.curation import curated_and_rejected
from marquee.plans.ingest import parse_lines
from marquee.schema import INGESTED_SCHEMA, MOVIE, TV_SHOW
from marquee.sources.versions import TableVersions

DELIVERY = ["platform", "source_file", "received_at"]
_DELIVERIES = "platform string, source_file string, received_at timestamp"
GENRE_PARTS = _DELIVERIES + ", genre string, n_rows long, n long"


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """``platform, source_file, received_at, export_date`` of the deliveries that make up each platform's catalog."""
    last = deliveries.groupBy("platform", "source_file").agg(F.max("received_at").alias("received_at"))
    dated = last.withColumn("export_date", export_date(F.col("source_file")))
    latest = dated.groupBy("platform").agg(F.max("export_date").alias("export_date"))
    return dated.join(latest, ["platform", "export_date"]).select(*DELIVERY, "export_date")


class DeliveryUpdates:
    """One stored result of a target: ``name``, with ``schema``, derived from new lines by ``derive``.

    The result keeps the delivery each of its rows comes from, so that rows of replaced or outdated
    deliveries can be dropped later.
    """

    def __init__(self, spark: SparkSession, target: str, name: str, schema, derive: Callable[[DataFrame], DataFrame]):
        self.versions, self.name, self.schema, self.derive = TableVersions(spark, target), name, schema, derive

    def deliveries(self) -> DataFrame:
        """All deliveries taken in so far."""
        return self.versions.read("deliveries", _DELIVERIES)

    def result(self) -> DataFrame:
        return self.versions.read(self.name, self.schema)

    def take_in(self, lines: DataFrame, up_to=None) -> bool:
        """Take in deliveries received up to ``up_to``; returns whether there were any new ones."""
        if up_to is not None:
            lines = lines.where(F.col("received_at") <= F.lit(up_to).cast("timestamp"))
        known = self.deliveries()
        new = lines.select(DELIVERY).distinct().join(known, DELIVERY, "left_anti")
        new_folder = self.versions.write(new, in_parts=False)
        new = self.versions.spark.read.schema(_DELIVERIES).parquet(f"{self.versions.root}/{new_folder}")
        first, last = new.agg(F.min("received_at"), F.max("received_at")).first()
        if first is None:
            return False
        current = current_deliveries(known.union(new)).drop("export_date")
        # Only platforms whose catalog gets a new file are written again: a row for each, at most.
        changed = sorted(r.platform for r in current.join(new, DELIVERY, "left_semi").select("platform").distinct().collect())
        changes = {("deliveries", None): self.versions.write(known.union(new), in_parts=False)}
        if changed:
            # The bounds reach the scan, which skips row groups without new deliveries.
            arrived = lines.where(F.col("received_at").between(F.lit(first), F.lit(last)) & F.col("platform").isin(changed))
            arrived = arrived.join(new.join(current, DELIVERY, "left_semi"), DELIVERY, "left_semi").dropDuplicates([*DELIVERY, "line_no"])
            kept = self.versions.read(self.name, self.schema, changed).join(current, DELIVERY, "left_semi")
            folder = self.versions.write(kept.unionByName(self.derive(arrived)))
            changes |= {(self.name, platform): folder for platform in changed}
        self.versions.commit(changes)
        return True


def catalog_updates(spark: SparkSession, target: str) -> DeliveryUpdates:
    """Each platform's catalog of its latest export, kept as typed rows."""
    return DeliveryUpdates(spark, target, "catalog", INGESTED_SCHEMA, parse_lines)


def catalog_overview(updates: DeliveryUpdates, platforms: DataFrame) -> DataFrame:
    """``platform, export_date, n_total, n_tv, n_movie`` for every platform, from its stored catalog."""
    dates = current_deliveries(updates.deliveries()).groupBy("platform").agg(F.max("export_date").alias("export_date"))
    of_type = lambda kind: F.count(F.when(F.col("type") == kind, 1))
    counts = updates.result().groupBy("platform").agg(F.count("*").alias("n_total"), of_type(TV_SHOW).alias("n_tv"), of_type(MOVIE).alias("n_movie"))
    codes = platforms.select(F.col("code").alias("platform"))
    return codes.join(dates, "platform", "left").join(counts, "platform", "left").fillna(0, ["n_total", "n_tv", "n_movie"])


def genre_updates(spark: SparkSession, target: str) -> DeliveryUpdates:
    """Each file's genre counts, small enough to be merged instead of counting catalogs again."""
    count = lambda lines: parse_lines(lines).groupBy(*DELIVERY, F.col("listed_in").alias("genre")).agg(F.count("*").alias("n_rows"), F.count("listed_in").alias("n"))
    return DeliveryUpdates(spark, target, "genre_counts", GENRE_PARTS, count)


def genre_counts(updates: DeliveryUpdates) -> DataFrame:
    """``platform, genre, n`` of the current catalogs, from the stored counts."""
    return updates.result().groupBy("platform", "genre").agg(F.sum("n").alias("n"))


def store_curated(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Store each platform's curated catalog and its rejected lines, both written in one pass and replaced
    together; returns the two tables."""
    spark, versions = lines.sparkSession, TableVersions(lines.sparkSession, target)
    found = curated_and_rejected(lines)
    folder = versions.write(found)
    stored = spark.read.schema(found.schema).parquet(f"{versions.root}/{folder}")
    versions.commit({("curated", r.platform): folder for r in stored.select("platform").distinct().collect()})
    table = versions.read("curated", found.schema)
    rejected = table.where(~F.col("accepted")).select("platform", "source_file", "line_no", "received_at", "line", "reason")
    return table.where("accepted").drop("accepted", "source_file", "line_no", "received_at", "line", "reason"), rejected
