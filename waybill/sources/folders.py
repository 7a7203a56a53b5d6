"""Directory utilities for any Hadoop file system, and shared temporary storage for a session."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory of small, immutable JSON documents, such as table versions and step records."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The directory's absolute, percent-encoded URI."""
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the entry names matching the glob pattern, such as a table's date partitions."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching the glob pattern, if any."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> dict | None:
        """Read the named JSON document, or return None if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, name: str, document: dict) -> None:
        """Write a JSON document atomically, or raise FileExistsError if it already exists."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(document), "utf-8"))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())


class SequentialLog(Folder):
    """An append-only log of JSON documents, each with a unique sequential `number` from 1."""

    _known = 0

    def entry(self, number: int) -> dict | None:
        return self.read(f"{number:010d}.json")

    def add(self, entry: dict) -> None:
        self.publish(f"{entry['number']:010d}.json", entry)

    def last(self) -> dict | None:
        """Return the latest entry. Lists the log once, then reads on from the last known entry."""
        if not self._known:
            self._known = int((self.last_name("*.json") or "0").removesuffix(".json"))
        latest_entry = self.entry(self._known)
        while next_entry := self.entry(self._known + 1):
            latest_entry, self._known = next_entry, next_entry["number"]
        return latest_entry


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Where it is unset, a single-machine session gets a temporary folder and a cluster an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] not in ("local", "local-cluster"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="waybill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{shared_root(spark)}/waybill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared temporary directory for intermediate results, and delete it on exit."""
    scratch_dir = new_folder_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        _delete_folder(spark, scratch_dir)


def _delete_folder(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a directory that this module created earlier in the same run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(
    rows: DataFrame, base_dir: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, optionally in another session.

    The result survives executor loss, has no lineage, and gives the planner accurate size stats.
    """
    spark = reader or rows.sparkSession
    path = (
        f"{base_dir}/{uuid.uuid4().hex}" if base_dir else new_folder_path(spark, "rows")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Materializes the result of each iteration and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None):
        self._spark = spark
        self._folder = base_dir or new_folder_path(spark, "rows")
        self._latest = None

    def save(self, rows: DataFrame) -> DataFrame:
        previous_path, self._latest = self._latest, f"{self._folder}/{uuid.uuid4().hex}"
        materialized_df = materialize(rows, self._latest)
        if previous_path:
            _delete_folder(self._spark, previous_path)
        return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of the DataFrame in the shared directory."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
