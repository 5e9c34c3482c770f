"""Where jobs keep what they write, and the writers they use.

Jobs that store tables, exports or streaming state write below the cluster's shared folder, the
one the session names in ``spark.checkpoint.dir``; every job run takes its own new subfolder, so
a run never touches files it did not make. Nothing is written to a machine-local folder unless
the session itself names one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no shared folder in spark.checkpoint.dir."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        raise NoSharedFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/marquee/{job}/run-{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A table or view name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` as Parquet partitioned by one column, replacing only the partitions present
    in ``df`` (dynamic partition overwrite); other partitions are left as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def save_catalog(df: DataFrame, name: str, path: str, mode: str = "overwrite", partition_by: str | None = None) -> DataFrame:
    """Store rows as the Parquet table ``name`` at ``path`` in the session catalog and return it.

    ``mode="overwrite"`` replaces the table, so reloading is idempotent; ``mode="append"`` adds
    the rows without removing duplicates.
    """
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name).select(*df.columns)


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as JSON Lines: one object per line, ISO dates, NULL fields left out.

    ``mode="overwrite"`` replaces the folder; ``mode="append"`` adds files next to earlier ones.
    """
    df.write.mode(mode).option("dateFormat", "yyyy-MM-dd").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON Lines export back with an explicit schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a result under a name, replacing any earlier definition, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
