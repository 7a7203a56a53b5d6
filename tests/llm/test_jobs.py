"""Integration tests that run the corpus jobs on the sample tables."""

import os
import re
from hashlib import sha256

import duckdb
import pandas as pd
import pytest
import tiktoken

from tests.comparison import assert_same_table
from tests.llm import test_byte_bpe, test_decontamination, test_repetition
from waybill.llm import duckdb_sql, jobs
from waybill.llm.byte_bpe import read_ranks


@pytest.fixture
def folder(sample_data):
    return str(sample_data / "sf0.01")


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def collect_with_texts(df, data_dir):
    texts = read(data_dir, "documents").set_index("doc_id").text
    rows = df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts.index)
    return [(row, texts[row.doc_id]) for row in rows]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.substring_dedup, duckdb_sql.SUBSTRING_DEDUP),
        (jobs.near_duplicate_classes, duckdb_sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["substring_dedup", "near_duplicate_classes"],
)
def test_job_matches_duckdb_reference_query(spark, folder, job, statement):
    with duckdb.connect() as connection:
        connection.sql(f"create view documents as from '{folder}/documents.parquet'")
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(job(spark, folder).toArrow(), expected)


def test_token_digests_match_tiktoken(spark, folder):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    encoding = tiktoken.Encoding(
        "test",
        pat_str=test_byte_bpe.PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    for row, text in collect_with_texts(jobs.token_round_trip(spark, folder), folder):
        ids = encoding.encode_ordinary(text)
        assert row[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text))


def test_secret_digests_match_reference_regexes(spark, folder):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    for row, text in collect_with_texts(jobs.secret_findings(spark, folder), folder):
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(findings, key=lambda x: x[1])
        ]
        counts = [sum(finding[0] == kind for finding in findings) for kind in rules]
        assert row[1:5] == (*counts, digest(",".join(spans)))
        assert set(spans) <= set(row.spans.split(","))


def test_repetition_metrics_match_brute_force(spark, folder):
    for row, text in collect_with_texts(
        jobs.repetition_verdicts(spark, folder), folder
    ):
        counts, _ = test_repetition.brute_force_counts(text)
        assert {name: row[name] for name in counts} == counts


def test_contamination_flags_match_brute_force(spark, folder):
    results = collect_with_texts(jobs.benchmark_contamination(spark, folder), folder)
    items = list(read(folder, "benchmark").itertuples(index=False))
    expected_matches = test_decontamination.brute_force_matches(
        [(row.doc_id, text) for row, text in results], items
    )
    flagged_ids = {row.doc_id for row, _ in results if row.contaminated}
    assert flagged_ids and flagged_ids == {doc_id for doc_id, *_ in expected_matches}


@pytest.mark.parametrize(
    "job, score, sign",
    [
        (jobs.cross_entropy_scores, "entropy_difference", -1),
        (jobs.importance_sample, "log_weight", 1),
    ],
)
def test_scores_have_high_auc_on_held_out_labels(
    spark, sample_data, tmp_path, job, score, sign
):
    labels = read(sample_data / "sf0.1", "labels")
    labels[labels.doc_id % 2 == 0].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        sample_data / "sf0.1" / "documents.parquet"
    )
    held_out = (
        job(spark, str(tmp_path)).toPandas().merge(labels[labels.doc_id % 2 == 1])
    )
    pos_scores, neg_scores = (
        sign * held_out[held_out.quality == q][score].to_numpy() for q in (1, 0)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.9


def test_returns_one_row_per_page_and_per_conversation(spark, folder):
    verdicts = jobs.url_verdicts(spark, folder).toPandas()
    assert sorted(verdicts.page_id) == sorted(read(folder, "pages").page_id)
    assert set(verdicts.verdict) == {"allow", "block"}
    transcripts = jobs.chat_transcripts(spark, folder).toPandas().set_index("conv_id")
    turn_counts = read(folder, "conversations").conv_id.value_counts()
    assert transcripts.n_turns.to_dict() == turn_counts.to_dict()
