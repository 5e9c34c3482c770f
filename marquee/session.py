"""Session settings the jobs are planned for.

The jobs never change a running session. ``configure`` adds these settings to a builder where
the caller has not set them, which is what a deployment script or ``spark-submit --conf`` does.
"""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    # Re-plan at runtime from real shuffle sizes: coalesce small partitions, split skewed ones,
    # and turn joins whose built side proved small into broadcast joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Day and month buckets of the request logs are UTC; the jobs compute them zone-free, and
    # shown timestamps then read the same way.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (duplicate removal, running counts) kept on local disk per executor and
    # checkpointed, instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None, **overrides: str):
    """Add the settings to a session builder that neither it nor ``spark-submit`` has
    yet; ``overrides`` win over all.

    Size ``shuffle_partitions`` to the data: about one partition per 256 MB of the largest
    shuffle (adaptive execution coalesces what turns out smaller).
    """
    settings = dict(SETTINGS)
    if shuffle_partitions:
        overrides = {"spark.sql.shuffle.partitions": str(int(shuffle_partitions))} | overrides
    given = {*getattr(builder, "_options", {}), *(key for key, _ in SparkConf().getAll())}
    settings = {key: value for key, value in settings.items() if key not in given} | overrides
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
