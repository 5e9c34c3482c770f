"""Several stored tables that change together, one commit at a time.

Below the root, ``data/<run>`` holds what one run wrote and ``commits/<number>-<run>`` which folder each table
is read from since then. A table can be kept in parts, one for each platform, so that a run rewrites only what
it changes. A commit is a single small file that appears once everything it names is written: whoever reads
sees all changes of a run or none, and a run cut short leaves only files that nothing reads. Runs on one root
must not overlap.
"""

from __future__ import annotations

from collections import defaultdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.storage import path_exists


class TableVersions:
    """Tables stored below ``root``. Those in parts are partitioned by ``part_column``."""

    COMMITS = "number long, name string, part string, folder string"

    def __init__(self, spark: SparkSession, root: str, part_column: str = "platform"):
        self.spark, self.root, self.part_column = spark, root.rstrip("/"), part_column

    def _last_commit(self) -> tuple[int, dict[tuple[str, str | None], str]]:
        path = f"{self.root}/commits"
        if not path_exists(self.spark, path):
            return 0, {}
        commits = self.spark.read.schema(self.COMMITS).parquet(f"{path}/*")
        last = commits.join(F.broadcast(commits.agg(F.max("number").alias("number"))), "number", "left_semi").collect()  # one row for each table and platform
        return max((r.number for r in last), default=0), {(r.name, r.part): r.folder for r in last}

    def write(self, rows: DataFrame, in_parts: bool = True, **options: str) -> str:
        """Store rows in a new folder, which no table refers to yet, and return its name. ``options`` are those
        of the Parquet writer."""
        folder = f"data/{uuid4().hex}"
        writer = rows.write.options(**options)
        writer = writer.partitionBy(self.part_column) if in_parts else writer
        writer.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, changes: dict[tuple[str, str | None], str]) -> None:
        """From now on read each (table, part) of ``changes`` from its folder. Others stay as they are; the
        part is None for tables without parts."""
        number, folders = self._last_commit()
        rows = [(number + 1, name, part, folder) for (name, part), folder in (folders | changes).items()]
        self.spark.createDataFrame(rows, self.COMMITS).coalesce(1).write.parquet(f"{self.root}/commits/{number + 1}-{uuid4().hex}")

    def parts(self, name: str) -> list[str | None]:
        """The parts that a table has."""
        return sorted(part for table, part in self._last_commit()[1] if table == name)

    def folder(self, name: str) -> str | None:
        """Where a table without parts is stored; None if it isn't."""
        folder = self._last_commit()[1].get((name, None))
        return folder and f"{self.root}/{folder}"

    def read(self, name: str, schema: T.StructType | str, parts: list[str] | None = None) -> DataFrame:
        """A table as of the last commit, or only some parts of it; empty if it was never stored."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders = defaultdict(list)
        for (table, part), folder in self._last_commit()[1].items():
            if table == name and (parts is None or part in parts):
                folders[folder].append(part)
        rows = self.spark.createDataFrame([], schema)
        for folder, held in folders.items():
            stored = self.spark.read.schema(schema).parquet(f"{self.root}/{folder}").select(schema.names)
            rows = rows.union(stored if held == [None] else stored.where(F.col(self.part_column).isin(held)))
        return rows
