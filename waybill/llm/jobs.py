"""Jobs that run the corpus operators on a directory of Parquet tables.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text), `pages` (page_id, url) and `conversations` (conv_id, turn, role, text). When an operator
outputs text or tokens, its job reports their digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.byte_bpe import ByteBpe, read_ranks
from waybill.llm.chat_repair import repair_and_render
from waybill.llm.cross_entropy import cross_entropy_difference
from waybill.llm.decontamination import find_benchmark_matches
from waybill.llm.documents import document_key
from waybill.llm.importance import ImportanceModel, resample
from waybill.llm.jaccard_join import cluster_near_duplicates
from waybill.llm.repetition import measure_repetition
from waybill.llm.secret_scan import BASE_RULES, find_secret_spans
from waybill.llm.substring_dedup import remove_duplicate_substrings
from waybill.llm.url_rules import (
    ALLOW,
    BLOCK,
    DomainRule,
    classify_urls,
    mine_rules,
    extract_path,
)
from waybill.operators.joins import skew_join

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Static allow/block rules by host and path.
URL_LIST = (
    DomainRule(ALLOW, "com", "/"),
    DomainRule(BLOCK, "example.com", "/en/"),
    DomainRule(ALLOW, "www.example.com", "/en/"),
    DomainRule(BLOCK, "net", "/es/"),
    DomainRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder of {RANK_FILE}"
        )
    return ByteBpe(spark, read_ranks(os.path.join(resolved_dir, RANK_FILE)))


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to those labelled good."""
    target_ids = _read_quality_labels(spark, data_dir).filter("good")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target_ids
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_LIST`, falling back to rules mined from the labels.

    Pages are joined to labels on the document id in the last segment of the URL path.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/(\d+)(?:\.html|/)?$", 1
    ).try_cast("long")
    with_ids = pages.select("url", doc_id.alias("doc_id"))
    labelled = skew_join(
        with_ids, _read_quality_labels(spark, data_dir), ["doc_id"], "inner"
    )
    rules = mine_rules(labelled.select("url", (~F.col("good")).alias("unwanted")))
    return classify_urls(pages, rules, URL_LIST)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark match count and top-containment item."""
    documents = read_table(spark, data_dir, "documents")
    matches = (
        find_benchmark_matches(documents, read_table(spark, data_dir, "benchmark"))
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.max(F.struct("containment", "item_id")).alias("best"),
        )
    )
    return skew_join(
        documents.select(document_key().alias("key")), matches, ["key"]
    ).select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("best.containment", F.lit(0.0)).alias("containment"),
        "best.item_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that already appear in an earlier document."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation after a minimum-cost repair of its role sequence."""
    rendered = repair_and_render(read_table(spark, data_dir, "conversations"))
    return rendered.withColumn("roles", F.array_join("roles", ","))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=3, threshold=0.9)


def importance_sample(
    spark: SparkSession, data_dir: str, share: float | None = None
) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target.

    `share` is the sampling fraction. It defaults to the fraction of high-quality labels, or 1 if
    there are no labels.
    """
    documents = read_table(spark, data_dir, "documents")
    if share is None:
        labels = read_table(spark, data_dir, "labels")
        share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    model = ImportanceModel.fit(
        documents, _read_quality_labels(spark, data_dir).filter("good")
    )
    return resample(documents, model, round(share * documents.count()))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, and decode it again."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", tokenizer.round_trip(F.col("text")).alias("tokens")
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("tokens.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets in each document and list them as `kind:start:end`."""
    documents = read_table(spark, data_dir, "documents")
    scanned = documents.select(
        "doc_id", find_secret_spans(F.col("text")).alias("found")
    )
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics and a keep/drop decision for each document."""
    documents = read_table(spark, data_dir, "documents")
    reports = documents.select(
        "doc_id", measure_repetition(F.col("text")).alias("report")
    )
    return reports.select("doc_id", "report.*").drop("spans")


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled `doc_id` with a `good` flag: high quality and not marked toxic.

    Conflicting labels resolve to the worst one. `good` is null if the document has no quality
    label and is not marked toxic.
    """
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min(is_good).alias("good"))
    )
