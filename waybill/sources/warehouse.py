"""The warehouse directory layout for a deployment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from waybill.schemas import Entity
from waybill.sources.folders import new_folder_path
from waybill.sources.processed_zone import Dataset
from waybill.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The locations of all job outputs, under a single root on shared storage."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at `root`, or a new, empty one in the session's shared directory."""
        return cls(spark, (root or new_folder_path(spark, "warehouse")).rstrip("/"))

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/landing"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def processed(self, entity: Entity, zone_path: str | None = None) -> Dataset:
        """Return an entity's cleaned dataset; `zone_path` overrides the default processed zone."""
        return Dataset(
            self.spark,
            f"{zone_path or f'{self.root}/processed'}/{entity.dataset}",
            entity,
        )

    def staging(self, entity: Entity) -> Table:
        """Return the table an entity's batches are merged into; facts are partitioned by date."""
        return Table(
            self.spark, f"{self.root}/staging/stg_{entity.dataset}", entity.time
        )

    def report(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/reports/{name}")

    def model(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/analytics/{name}")

    def audit(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/audits/{name}", partition_by)

    def live(self, name: str, partition_by: str | None = None) -> Table:
        """Return a table maintained by a streaming query."""
        return Table(self.spark, f"{self.root}/live/{name}", partition_by)
