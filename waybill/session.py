"""The Spark settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# These settings affect skew handling and performance on large inputs, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables are partitioned by day, and by default Spark runs one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # A daily run generates several hundred classes, many of which are reused by later steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mappings give the same results without seconds of ICU table setup per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of a column expression costs several extra JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * 2**20

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark sizes partitions by compressed bytes, but ids and JSON expand 10-20x in a sort or a hash
# table. These sizes keep memory use per task to a few hundred MB.
FILE_BYTES_PER_PARTITION = 8 * 2**20
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def session_builder(app_name: str = "waybill") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB instead of 64 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


@contextmanager
def tasks_sized_for(*frames: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the input file size to keep tasks small.

    AQE coalesces small partitions but never splits uniformly large ones, so shuffles must start
    with enough partitions. Partition sizes already set on the session are preserved. The settings
    apply session-wide until the context exits, so enter it around threads, not inside them.
    """
    conf = frames[0].sparkSession.conf
    original = {
        name: conf.get(name, None) for name in (*_TASK_SIZES, _PARTITIONS_SETTING)
    }
    overrides = {
        name: size for name, size in _TASK_SIZES.items() if original[name] is None
    }
    num_partitions = sum(map(_input_size_bytes, frames)) // FILE_BYTES_PER_PARTITION
    if num_partitions > int(
        original[_PARTITIONS_SETTING] or conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_PARTITIONS_SETTING] = str(num_partitions)
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name in overrides:
            if original[name] is None:
                conf.unset(name)
            else:
                conf.set(name, original[name])


def _input_size_bytes(rows: DataFrame) -> int:
    """Return the total size of the files the plan scans, based on Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        s.relation().sizeInBytes() for s in scans if s.nodeName() == "LogicalRelation"
    )
