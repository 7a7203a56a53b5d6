"""Packing and unpacking messages preserves their entries and order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from waybill.llm.cross_entropy import cross_entropy_difference
from waybill.llm.messages import MESSAGE_SCHEMA, pack, unpack
from waybill.llm.substring_dedup import remove_duplicate_substrings


@pytest.mark.parametrize("seed", [1, 4, 20])
def test_unpack_orders_entries_by_sender_then_send_order(spark, seed):
    rng = np.random.default_rng(seed)
    packed, expected = [], {}
    for sender in range(14):
        receivers = np.sort(rng.integers(0, 14, sender * 7))
        values = rng.integers(-(2**63), 2**63 - 1, len(receivers)) >> 4 * sender
        packed.append(pack(sender, receivers, [values]))
        for receiver, value in zip(receivers.tolist(), values.tolist()):
            expected.setdefault(receiver, []).append((sender, value))

    def unpack_group(messages: pa.Table) -> pa.Table:
        senders, (values,) = unpack(messages)
        list_columns = {"senders": [senders.tolist()], "values": [values.tolist()]}
        return pa.table({"receiver": messages["receiver"][:1], **list_columns})

    by_receiver = spark.createDataFrame(
        pa.concat_tables(packed), MESSAGE_SCHEMA
    ).groupBy("receiver")
    unpacked_df = by_receiver.applyInArrow(
        unpack_group, "receiver int, senders array<long>, values array<long>"
    )
    assert {
        receiver: list(zip(*list_columns))
        for receiver, *list_columns in unpacked_df.collect()
    } == expected


def test_shuffle_count_is_independent_of_zone_count(frame):
    documents = frame(DOCUMENTS_SCHEMA, (1, generate_text(0, 20_000)))

    def count_shuffles(zone_bytes: int) -> int:
        deduplicated_df = remove_duplicate_substrings(documents, zone_bytes=zone_bytes)
        return (
            deduplicated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
        )

    assert count_shuffles(1) == count_shuffles(2**22) > 0


def test_operator_results_are_independent_of_zone_count(frame):
    variants = [
        (100 + n, replace_random_words(generate_text(n % 5, 120), n % 4, n))
        for n in range(60)
    ]
    documents = frame(DOCUMENTS_SCHEMA, *make_edge_case_documents(), *variants)
    target_df = frame("doc_id long", *[[100 + n] for n in range(20)])

    def collect_results(zone_bytes: int) -> list:
        deduplicated_df = remove_duplicate_substrings(documents, zone_bytes=zone_bytes)
        scores_df = cross_entropy_difference(
            documents, target_df, zone_bytes=zone_bytes
        )
        return [
            collect_row_counts(deduplicated_df, "doc_id", "n_removed", "kept_text"),
            collect_row_counts(scores_df),
        ]

    assert collect_results(2**14) == collect_results(2**22)
