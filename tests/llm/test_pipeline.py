from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    collect_row_counts,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm import key_lists
from waybill.llm.jobs import load_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(100, 30)


def table(frame, rows):
    return frame(
        SCHEMA, *((doc_id, text, None, None, len(text or "")) for doc_id, text in rows)
    )


@pytest.fixture
def folder(frame, tmp_path):
    frame("item_id long, text string", (1, BENCHMARK_TEXT)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("broadcast_keys", [key_lists.BROADCAST_KEYS, -1])
def test_pipeline_applies_every_stage(
    spark, frame, folder, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(key_lists, "BROADCAST_KEYS", broadcast_keys)
    clean_text = generate_text(1, 200)
    original_text = generate_text(2, 200)
    other_text = generate_text(3, 50)
    rows = [
        (1, clean_text),
        (2, "buy it now " * 40),
        (3, original_text),
        (4, original_text),
        (5, replace_random_words(original_text, 2, 0)),
        (6, f"{generate_text(4, 300)} {BENCHMARK_TEXT} {generate_text(5, 300)}"),
        # Fake password for testing.
        (7, f"{other_text} password=not-a-real-one"),
    ]
    table(frame, rows).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    decoded_text = load_tokenizer(spark).decode(F.col("token_ids")).cast("string")
    assert collect_row_counts(
        result.select("doc_id", decoded_text, "round_trips")
    ) == Counter(
        [
            (1, clean_text, True),
            (3, original_text, True),
            (7, f"{other_text} [REDACTED]", True),
        ]
    )


def test_redaction_updates_n_chars_only_for_redacted_rows(spark, frame, folder):
    # Fake token for testing.
    documents = frame(
        SCHEMA, (1, "é token=0123456789", "en", "a", 18), (2, "plain", "en", "a", None)
    )
    assert corpus_pipeline.secret_redaction(spark, documents, folder).collect() == [
        (1, "é [REDACTED]", "en", "a", 12),
        (2, "plain", "en", "a", None),
    ]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", 7),
        ("near_duplicates", 10),
        ("decontamination", 17),
        ("secret_redaction", 17),
        ("tokenization", 17),
    ],
)
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, frame, folder, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = with_conflicting_columns(table(frame, make_edge_case_documents()))
    result = stage(spark, edge_case_df, folder)
    assert len(result.collect()) == kept
    assert name == "tokenization" or result.dtypes == edge_case_df.dtypes
    assert stage(spark, table(frame, []), folder).collect() == []
