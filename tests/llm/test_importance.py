import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from waybill.llm.importance import ImportanceModel, resample


def ids(frame, doc_ids):
    return frame("doc_id long", *((doc_id,) for doc_id in doc_ids))


def test_log_weight_is_target_to_raw_log_likelihood_ratio(spark, frame):
    docs_df = frame(DOCUMENTS_SCHEMA, (1, "a a a b"), (2, "b b a b"))
    model = ImportanceModel.fit(
        docs_df, ids(frame, [1]), 1, buckets=100, prior_per_bucket=0.01
    )
    raw_prob = 5 / 108
    log_ratio_a, log_ratio_b = (
        math.log((count + raw_prob) / 5 / raw_prob) for count in (3, 1)
    )
    weights = docs_df.select(model.log_weight(spark, F.col("text"))).collect()
    assert [row[0] for row in weights] == pytest.approx(
        [3 * log_ratio_a + log_ratio_b, log_ratio_a + 3 * log_ratio_b]
    )


def test_selects_held_out_in_domain_documents(frame):
    in_domain = [(n, generate_text(n, 200, vocabulary=40)) for n in range(200)]
    out_of_domain = [(n, generate_text(n, 200, vocabulary=80)) for n in range(200, 400)]
    model = ImportanceModel.fit(
        frame(DOCUMENTS_SCHEMA, *in_domain, *out_of_domain), ids(frame, range(100))
    )
    sampled_df = resample(
        frame(DOCUMENTS_SCHEMA, *in_domain[100:], *out_of_domain), model, 100
    ).filter("selected")
    assert {row.doc_id for row in sampled_df.collect()} == set(range(100, 200))


def test_samples_documents_in_proportion_to_weight(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 2 = 0, 'a', 'a a') as text"
    )
    triple_per_word_model = ImportanceModel(np.log([3.0]), order=1)
    sampled_df = resample(docs_df, triple_per_word_model, 2000).filter("selected")
    assert sampled_df.agg(F.avg(F.col("doc_id") % 2)).first()[0] == pytest.approx(
        0.75, abs=0.03
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, frame):
    docs_df = frame(DOCUMENTS_SCHEMA, *((n, "a") for n in range(200)))
    model = ImportanceModel(np.zeros(1), order=1)
    baseline = collect_row_counts(resample(docs_df, model, 50))
    assert baseline != collect_row_counts(resample(docs_df, model, 50, seed=1))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_df = session.createDataFrame(docs_df.toArrow()).repartition(7)
    assert baseline == collect_row_counts(resample(repartitioned_df, model, 50))


@pytest.mark.parametrize("size", [3, 100])
def test_edge_case_rows_get_unique_ranks_and_blanks_are_never_selected(frame, size):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *rows))
    model = ImportanceModel.fit(docs_df, ids(frame, [7, 7, None]))
    ranked_rows = resample(docs_df, model, size).orderBy("draw").collect()
    n_nonblank = sum(bool(split_into_words(text)) for _, text in rows)
    scores = [row.gumbel_score for row in ranked_rows]
    assert [row.draw for row in ranked_rows] == list(range(1, len(rows) + 1))
    assert scores == sorted(scores[:n_nonblank], reverse=True) + [None] * (
        len(rows) - n_nonblank
    )
    assert [row.selected for row in ranked_rows] == [
        n < min(size, n_nonblank) for n in range(len(rows))
    ]


def test_empty_input_returns_uniform_weights_and_no_rows(frame):
    model = ImportanceModel.fit(frame(DOCUMENTS_SCHEMA), ids(frame, []))
    assert np.allclose(model.log_ratios, 0)
    assert resample(frame(DOCUMENTS_SCHEMA), model, 5).collect() == []
