"""The processed zone: plain Parquet partitioned by run date, which any tool can read or write."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waybill.functions.measures import with_measures
from waybill.operators.frames import on_dates
from waybill.operators.joins import anti_join
from waybill.schemas import DELIVERIES, RUN_DATE, Entity
from waybill.sources.folders import Folder


@dataclass(frozen=True)
class Dataset:
    """The cleaned batches of an entity under `<path>/extraction_date=<date>/`."""

    spark: SparkSession
    path: str
    entity: Entity

    def folders(self) -> list[tuple[dt.date, str]]:
        """List each partition's date and path. Other writers may use a different column name."""
        partitions = []
        for name in Folder(self.spark, self.path).names("*=*"):
            with suppress(ValueError):
                partitions.append(
                    (
                        dt.date.fromisoformat(name.partition("=")[2]),
                        f"{self.path}/{name}",
                    )
                )
        return partitions

    def read(self) -> DataFrame:
        """Read all batches with the transform's output schema; empty if there are none."""
        schema_ddl = f"depot_id string, {RUN_DATE} date, {self.entity.schema.toDDL()}"
        empty_df = self.spark.read.schema(schema_ddl).parquet().limit(0)
        empty_df = with_measures(empty_df) if self.entity is DELIVERIES else empty_df
        if not Folder(self.spark, self.path).exists():
            return empty_df
        return (
            self.spark.read.schema(empty_df.schema)
            .parquet(self.path)
            .select(*empty_df.columns)
        )

    def replace(
        self, runs_df: DataFrame, dates: Collection[dt.date], df: DataFrame
    ) -> None:
        """Replace the existing rows of the given runs with `df`. The runs must fall on `dates`.

        Spark stages the new files and then swaps each date partition. A failure during the swap
        can leave a mix of old and new partitions until the call is retried.
        """
        existing_dates = {day for day, _ in self.folders()} & set(dates)
        if existing_dates and runs_df.columns != [RUN_DATE]:
            df = anti_join(on_dates(self.read(), existing_dates), runs_df).unionByName(
                df
            )
        observation = Observation()
        writer = df.observe(
            observation, F.to_json(F.collect_set(RUN_DATE)).alias("dates")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", RUN_DATE
        )
        # Dynamic overwrite only replaces partitions that received rows, so clear the others.
        for day in existing_dates:
            if f'"{day}"' not in observation.get["dates"]:
                empty_df = self.spark.read.schema(df.drop(RUN_DATE).schema).parquet()
                empty_df.write.parquet(f"{self.path}/{RUN_DATE}={day}", "overwrite")
