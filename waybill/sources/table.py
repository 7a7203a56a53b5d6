"""Versioned Parquet tables with atomic commits across date partitions.

Overwriting Parquet in place loses data if the job fails midway. Instead, Spark writes the changed
partitions to a new directory, and a small manifest then lists the directories of each partition::

    <table>/write=<id>/stored_day=2026-02-01/part-....parquet
    <table>/_versions/0000000007.json

A DataFrame keeps reading the snapshot it was created from. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.functions.times import truncate_to_day
from waybill.operators.joins import semi_join, anti_join, split_by_bloom_filter
from waybill.sources.folders import Folder, SequentialLog, materialize, scratch_folder

# Partition column. Include it in the keys of `find` or `replace` to enable partition pruning.
DAY = "stored_day"

# Spark's partition value for a null date. An unpartitioned table has only this partition.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"

# A partition that accumulates this many directories is compacted into one.
FOLDERS_PER_DAY = 32

# Rewritten partitions are compacted if they average fewer rows per file or more files than this.
ROWS_PER_FILE = 500
FILES_PER_DAY = 32

CommitMetadata = Mapping[str, object]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table first; this change was not applied."""


@dataclass(frozen=True)
class Version:
    """A table snapshot. `marks` holds metadata committed with the data, such as batch IDs."""

    number: int = 0
    schema: StructType | None = None
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    marks: CommitMetadata = field(default_factory=dict)


class Table:
    """A Parquet table at `path`, optionally partitioned by the date of column `partition_by`."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._versions = SequentialLog(spark, f"{self.path}/_versions")
        self._last_read: tuple[list[str], DataFrame] | None = None

    def version(self) -> Version:
        """Return the current version, or version 0 if the table does not exist."""
        manifest = self._versions.last()
        if not manifest:
            return Version()
        return Version(**manifest | {"schema": StructType.fromJson(manifest["schema"])})

    def exists(self) -> bool:
        return self._versions.last() is not None

    def create_if_absent(self, schema: StructType) -> Table:
        if not self.exists():
            self._commit(Version(), schema, (), {}, None)
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If date `partitions` are given, only those are listed and read."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        selected_dirs = [
            paths
            for day, paths in version.folders.items()
            if partitions is None or day in partitions
        ]
        return self._rows(
            version.schema, (path for paths in selected_dirs for path in paths)
        )

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df` on its columns, using null-safe equality."""
        if DAY in keys_df.columns:
            return semi_join(
                self.read(get_distinct_dates(keys_df, DAY)), keys_df.drop(DAY)
            )
        # No partitions can be pruned, so prefilter to avoid shuffling and sorting the whole table.
        candidates_df, _ = split_by_bloom_filter(self.read(), keys_df)
        return semi_join(candidates_df, keys_df)

    def overwrite(self, rows: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Replace all rows and the schema, and return the new row count."""
        base, observation = self.version(), Observation()
        new_dirs = self._write(rows, observation)
        self._commit(base, rows.schema, base.folders, new_dirs, marks)
        return observation.get["rows"]

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        self.overwrite(rows)
        return self.read()

    def append(self, rows: DataFrame, marks: CommitMetadata | None = None) -> DataFrame:
        """Append the rows and return them as read back from storage."""
        base = self._base_for(rows)
        new_dirs = self._write(rows)
        self._commit(base, base.schema or rows.schema, (), new_dirs, marks)
        return self._rows(rows.schema, new_dirs.values())

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, marks: CommitMetadata | None = None
    ) -> None:
        """Delete the existing rows matching `keys_df` on its columns, and insert `rows`.

        Matching is null-safe, and only affected partitions are rewritten. Unless the keys identify
        those partitions, a scan of the key columns finds them, so `keys_df` should be materialized.
        Other rows in those partitions are copied without a shuffle, unless compaction is needed.
        """
        base = self._base_for(rows)
        with scratch_folder(self.spark) as scratch:
            keys_df, partitions = (
                self._locate(keys_df, scratch) if base.folders else (keys_df, set())
            )
            partitions, unchanged_df = partitions & base.folders.keys(), None
            if partitions and keys_df.columns != [self.partition_by]:
                existing_df, keys_df = self.read(partitions), keys_df.drop(DAY)
                if self.partition_by and _is_compacted(existing_df, len(partitions)):
                    existing_df, unchanged_df = split_by_bloom_filter(
                        existing_df, keys_df
                    )
                rows = anti_join(existing_df, keys_df).unionByName(rows)
            new_dirs = self._write(rows, unmoved=unchanged_df)
        self._commit(base, base.schema or rows.schema, partitions, new_dirs, marks)

    def _locate(self, keys_df: DataFrame, scratch: str) -> tuple[DataFrame, set[str]]:
        """Return the keys that may exist in the table and the partitions that may contain them."""
        if self.partition_by is None:
            return keys_df, {NO_DAY}
        for column in (DAY, self.partition_by):
            if column in keys_df.columns:
                return keys_df, get_distinct_dates(keys_df, column)
        matched_df = self.find(keys_df).select(
            *keys_df.columns, truncate_to_day(self.partition_by).alias(DAY)
        )
        matched_df = materialize(matched_df, scratch)
        return matched_df, get_distinct_dates(matched_df, DAY)

    def _base_for(self, rows: DataFrame) -> Version:
        """Validate the schema, compact fragmented partitions and return the base version."""
        base = self.version()
        table_dtypes = {
            column.name: column.dataType.simpleString() for column in base.schema or ()
        }
        if table_dtypes and table_dtypes != dict(rows.dtypes):
            raise ValueError(
                f"{self.path} holds {table_dtypes}, not {dict(rows.dtypes)}"
            )
        fragmented = {
            day for day, paths in base.folders.items() if len(paths) >= FOLDERS_PER_DAY
        }
        if not fragmented:
            return base
        self._commit(
            base, base.schema, fragmented, self._write(self.read(fragmented)), None
        )
        return self.version()

    def _rows(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer can prune joins and unions.
            return self.spark.read.schema(schema).parquet().limit(0)
        # Data directories are immutable, so reuse the last read to avoid listing them again.
        if not self._last_read or self._last_read[0] != paths:
            self._last_read = paths, self.spark.read.schema(schema).parquet(*paths)
        return self._last_read[1]

    def _write(
        self,
        rows: DataFrame,
        counted: Observation | None = None,
        unmoved: DataFrame | None = None,
    ) -> dict[str, str]:
        """Write the rows to a new directory and return the relative path of each partition.

        `unmoved` holds extra rows from the table's files, already partitioned and so not shuffled.
        """
        write_dir = f"write=w{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance to avoid small files while still splitting partitions too big for one task.
            rows = rows.withColumn(DAY, truncate_to_day(self.partition_by)).hint(
                "rebalance", DAY
            )
        if unmoved is not None:
            rows = unmoved.withColumn(
                DAY, truncate_to_day(self.partition_by)
            ).unionByName(rows)
        if counted:
            rows = rows.observe(counted, F.count("*").alias("rows"))
        rows.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by and DAY
        )
        if not self.partition_by:
            return {NO_DAY: write_dir}
        partition_dirs = Folder(self.spark, f"{self.path}/{write_dir}").names(
            f"{DAY}=*"
        )
        return {
            name.removeprefix(f"{DAY}="): f"{write_dir}/{name}"
            for name in partition_dirs
        }

    def _commit(
        self,
        base: Version,
        schema: StructType,
        replaced_partitions: Collection[str],
        new_dirs: Mapping[str, str],
        marks: CommitMetadata | None,
    ) -> None:
        retained_dirs = {
            day: paths
            for day, paths in base.folders.items()
            if day not in replaced_partitions
        }
        manifest = {
            "number": base.number + 1,
            "schema": schema.jsonValue(),
            "folders": retained_dirs
            | {
                day: [*retained_dirs.get(day, ()), path]
                for day, path in new_dirs.items()
            },
            "marks": {**base.marks, **(marks or {})},
        }
        try:
            self._versions.add(manifest)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed during this write"
            ) from exc


def _is_compacted(stored: DataFrame, num_partitions: int) -> bool:
    num_files = len(stored.inputFiles())
    return (
        num_files <= FILES_PER_DAY * num_partitions
        and stored.count() >= ROWS_PER_FILE * num_files
    )


def get_distinct_dates(rows: DataFrame, column: str) -> set[str]:
    """Collect the partition values of a date or timestamp column, at most one per calendar day."""
    partition_value = F.coalesce(truncate_to_day(column).cast("string"), F.lit(NO_DAY))
    return {row[0] for row in rows.select(partition_value).distinct().collect()}
