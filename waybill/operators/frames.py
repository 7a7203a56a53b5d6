"""Helpers for creating and transforming DataFrames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from waybill.functions.parsing import parse_as
from waybill.schemas import RUN_DATE

# The run dates to select, or None for all dates.
Dates = Collection[dt.date] | None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a step report, that needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_dates_df(spark: SparkSession, dates: Collection[dt.date]) -> DataFrame:
    """Create a DataFrame with one row per run date."""
    return literal_rows(spark, [[day] for day in dates], f"{RUN_DATE} date")


def on_dates(rows: DataFrame, dates: Dates) -> DataFrame:
    """Filter to the given run dates, or return all rows if `dates` is None."""
    if dates is None:
        return rows
    return rows.where(
        F.col(RUN_DATE).isin([F.lit(str(day)).cast("date") for day in dates])
    )


def collect_run_dates(*dfs: DataFrame) -> list[dt.date]:
    """Collect the distinct run dates of all inputs in ascending order (at most one per day)."""
    dates = union_all(df.select(RUN_DATE) for df in dfs).distinct()
    return sorted(row[0] for row in dates.collect())


def conform_to_schema(
    rows: DataFrame, target_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then those of `target_schema`, matching names case-insensitively.

    Missing columns and values that cannot be cast to the target type become null.
    """
    source_fields = {field.name.lower(): field for field in rows.schema}
    columns = []
    for target_field in target_schema:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            value = F.lit(None).cast(target_field.dataType)
        elif source_field.dataType == target_field.dataType:
            value = F.col(source_field.name)
        elif isinstance(source_field.dataType, StringType):
            value = parse_as(F.col(source_field.name), target_field.dataType)
        else:
            value = F.col(source_field.name).try_cast(target_field.dataType)
        columns.append(value.alias(target_field.name))
    return rows.select(*keep, *columns)
