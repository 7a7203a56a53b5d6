"""Whole-row upsert into a target table, with the matching semantics of SQL MERGE."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.dedup import all_not_null, latest_per_key
from waybill.operators.frames import conform_to_schema
from waybill.operators.joins import skew_join
from waybill.sources.folders import materialize, scratch_folder
from waybill.sources.table import CommitMetadata, Table


class DuplicateKeyError(ValueError):
    """Raised when a batch contains a duplicate key, making the row to store ambiguous."""


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    precedence: Sequence[str] = (),
    recency: str | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Replace the target rows whose key is in the batch, and insert the other batch rows.

    Nothing is deleted. A row with a null in any key column never matches and is always inserted.
    Columns are matched by name, case-insensitively. The write is atomic. The batch is read
    several times, so it should come from storage.

    Args:
        precedence: columns that order multiple batches passed together, such as the run date. The
            result equals merging them sequentially. If omitted, duplicate keys raise an error.
        recency: a target column; batch rows with an older value than the target row are ignored.
        marks: metadata saved with the commit.
    """
    target_df = table.read()
    columns_by_lower_name = {name.lower(): name for name in target_df.columns}
    keys = [columns_by_lower_name[key.lower()] for key in keys]
    extra_cols = [
        column for column in precedence if column.lower() not in columns_by_lower_name
    ]
    batch = conform_to_schema(batch, target_df.schema, keep=extra_cols)
    keyed_df = batch.filter(all_not_null(keys))
    null_key_df = batch.filter(~all_not_null(keys))

    if not precedence:
        _validate_unique_keys(keyed_df, keys)

    if len(keys) == len(target_df.columns):
        # Matched rows in a key-only table have nothing to update, so no files are rewritten.
        new_keys_df = (
            keyed_df.select(*keys).distinct().join(target_df, keys, "left_anti")
        )
        table.append(new_keys_df.unionByName(null_key_df.select(*keys)), marks)
        return

    order_cols = list(dict.fromkeys([recency, *precedence] if recency else precedence))
    latest_df = latest_per_key(keyed_df, keys, order_cols) if precedence else keyed_df
    with scratch_folder(table.spark) as scratch_dir:
        if recency:
            latest_df = materialize(latest_df, scratch_dir)
            stale_keys_df = materialize(
                _find_stale_keys(latest_df, target_df, keys, recency), scratch_dir
            )
            keyed_df = latest_df = latest_df.join(stale_keys_df, keys, "left_anti")
        upsert_df = latest_df.select(*target_df.columns).unionByName(
            null_key_df.select(*target_df.columns)
        )
        table.replace(keyed_df.select(*keys).distinct(), upsert_df, marks)


def _find_stale_keys(
    batch: DataFrame, target_df: DataFrame, keys: list[str], recency: str
) -> DataFrame:
    """Return keys whose target row is newer than the batch row. Expects one batch row per key."""
    incoming_df = batch.select(*keys, F.col(recency).alias("_arriving"))
    matched_df = skew_join(
        target_df.filter(all_not_null([recency])), incoming_df, keys, "inner"
    )
    is_stale = F.col("_arriving").isNull() | (F.col(recency) > F.col("_arriving"))
    return matched_df.filter(is_stale).select(*keys)


def _validate_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    duplicate = batch.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"the batch repeats a key: {duplicate.asDict()}")
