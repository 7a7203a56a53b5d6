"""Corpus-wide statistics for every document's n-grams, shuffling only a few bytes per n-gram.

One row per n-gram would shuffle ten times the corpus size. Instead, documents are partitioned into
*zones* of bounded size, and the n-gram hash range into the same number of *shards*:

1. each zone reduces its n-grams to distinct keys and sends each shard one row for its key range;
2. each shard aggregates the entries from all zones by key, and sends each zone one response row;
3. a cogroup combines the responses with the zone's documents.

Even a hot key that makes up a third of the corpus produces only one entry per zone. The texts are
shuffled once, since all steps of a plan reuse the same exchange. A zone's output depends only on
its documents, not on their order, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import limit_arrow_batches
from waybill.llm.messages import MESSAGE_SCHEMA, Columns, pack, unpack

# Target text size per zone. A task needs about 25 times this much memory.
ZONE_BYTES = 2**22

_MIN_ZONE_BYTES = 2**18
_ROW_BYTES = 16
_COPIES_PER_CHUNK = 2**16


@dataclass(frozen=True)
class Zones:
    """Documents hash-partitioned evenly into `count` zones.

    Per-zone functions receive an Arrow table of distinct rows, with occurrence counts in `copies`.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, zone_bytes: int = ZONE_BYTES) -> Zones:
        limit_arrow_batches(documents.sparkSession)
        row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
        total_bytes = documents.agg(F.sum(row_size)).first()[0] or 1
        num_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_zones = max(
            math.ceil(total_bytes / zone_bytes),
            min(num_partitions, total_bytes // _MIN_ZONE_BYTES),
        )
        zone_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_zones)).cast("int")
        zoned_docs = documents.withColumns(
            {"zone": zone_id, "copies": F.lit(1).cast("long")}
        )

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _merge_duplicate_rows(pa.table(batch)).to_batches()

        return cls(
            zoned_docs.mapInArrow(deduplicate_batches, zoned_docs.schema), num_zones
        )

    def ask(
        self,
        map_func: Callable[..., tuple[np.ndarray, Columns]],
        reduce_func: Callable[..., tuple[np.ndarray | None, Columns]],
        *prior_responses: DataFrame,
    ) -> DataFrame:
        """Run one zone-to-shard map-reduce round and return responses for `apply` or another `ask`.

        `map_func(zone, *prior_columns)` returns ascending 64-bit keys and integer columns with one
        entry per key. A key's high bits determine its shard; only the columns are shuffled.
        `reduce_func(*columns)` receives a shard's entries from all zones, and returns a mask of the
        entries to respond to (None for all) and integer columns. Each zone receives its responses
        in key order.
        """
        num_shards = self.count

        def map_zone(zone: pa.Table, *prior_columns: np.ndarray) -> pa.Table:
            keys, columns = map_func(zone, *prior_columns)
            shard_ids = ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)
            return pack(zone["zone"][0].as_py(), shard_ids, columns)

        def reduce_shard(messages: pa.Table) -> pa.Table:
            zone_ids, columns = unpack(messages)
            mask, columns = reduce_func(*columns)
            if mask is not None:
                zone_ids, columns = zone_ids[mask], [column[mask] for column in columns]
            return pack(messages["receiver"][0].as_py(), zone_ids, columns)

        return (
            self.apply(map_zone, MESSAGE_SCHEMA, *prior_responses)
            .groupBy("receiver")
            .applyInArrow(reduce_shard, MESSAGE_SCHEMA)
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Apply `func(zone, *columns)` to each zone, passing the columns of `responses` in order.

        An `ask` that returned no response for a zone contributes no columns for that zone.
        """
        round_ids = range(len(responses))

        def apply_to_group(zone: pa.Table) -> pa.Table:
            return func(_merge_duplicate_rows(zone))

        def apply_to_cogroup(zone: pa.Table, messages: pa.Table) -> pa.Table:
            messages_by_round = (
                messages.filter(pc.equal(messages["trip"], round_id))
                for round_id in round_ids
            )
            columns = [
                column
                for round_messages in messages_by_round
                for column in unpack(round_messages)[1]
            ]
            return func(_merge_duplicate_rows(zone), *columns)

        zones = self.rows.groupBy("zone")
        if not responses:
            return zones.applyInArrow(apply_to_group, schema)
        tagged_responses = (
            responses[round_id].withColumn("trip", F.lit(round_id))
            for round_id in round_ids
        )
        all_responses = reduce(DataFrame.unionByName, tagged_responses)
        return zones.cogroup(all_responses.groupBy("receiver")).applyInArrow(
            apply_to_cogroup, schema
        )


def fingerprints(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the keys' low bits, which need only be distinct within a shard at any corpus size."""
    return (keys & np.uint64(2**num_bits - 1)).view(np.int64)


def add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[None, Columns]:
    """Sum `counts` by key and return the totals for every entry. A reducer for `Zones.ask`."""
    group_ids, _ = pd.factorize(keys)
    return None, [np.bincount(group_ids, weights)[group_ids] for weights in counts]


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in chunks to limit array size."""
    chunks = F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    chunk_positions = F.sequence(F.lit(1), F.least("copies", F.lit(_COPIES_PER_CHUNK)))
    for sequence in (chunks, chunk_positions):
        df = df.withColumn("copies", F.explode(sequence))
    return df.drop("copies")


def _merge_duplicate_rows(table: pa.Table) -> pa.Table:
    if pc.count_distinct(table["doc_id"], mode="all").as_py() == len(table):
        return table
    group_columns = [name for name in table.column_names if name != "copies"]
    merged = table.group_by(group_columns, use_threads=False).aggregate(
        [("copies", "sum")]
    )
    merged = merged.rename_columns({"copies_sum": "copies"})
    return merged.select(table.column_names).cast(table.schema)
