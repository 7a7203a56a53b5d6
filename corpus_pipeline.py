"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Every stage processes
texts without truncation, accepts null IDs, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.decontamination import drop_contaminated
from waybill.llm.jaccard_join import drop_near_duplicates
from waybill.llm.jobs import load_tokenizer, read_table
from waybill.llm.key_lists import unique_column_name
from waybill.llm.repetition import drop_repetitive
from waybill.llm.secret_scan import redact_secrets
from waybill.sources.folders import materialize, scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including null and blank texts."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at Jaccard similarity >= 0.8 over five-word shingles, keeping the lowest ID.

    Exact duplicate rows are kept once. Null and blank texts never match and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item; keep null and blank texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    raw_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(raw_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(raw_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(raw_col)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, `token_ids` and `round_trips`.

    `round_trips` is true if the token IDs decode back to the input text. Null text is treated as
    an empty string and produces no tokens.
    """
    tokenizer = load_tokenizer(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", "text", tokenizer.round_trip(text).alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.col("tokens.ids").alias("token_ids"),
        F.col("tokens.decoded").eqNullSafe(text.cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output
    is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
