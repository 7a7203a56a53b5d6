"""URL filtering using a domain list and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets in unwanted URLs. Itemsets with enough support and
confidence become rules. An inverted index keys each rule by its rarest token, so a URL is compared
only with the rules indexed under one of its tokens. No Python runs on executors.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.frames import literal_rows, union_all
from waybill.operators.joins import skew_join
from waybill.sources.folders import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = "anchor string, tokens array<string>, support long, confidence double"
_HOST_PATH_AND_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class DomainRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty for a null URL or one without `://`."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct host, path and query tokens, such as `host:casino`, excluding numbers."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            _ascii_lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 5,
    min_confidence: float = 0.8,
    tokens_per_url: int = 8,
) -> DataFrame:
    """Mine association rules that predict `unwanted` from `url` tokens, using all labelled rows.

    Returns `tokens`, `anchor` (the rarest token), `support` (the number of unwanted rows containing
    all the tokens) and `confidence` (support divided by the total number of matching rows). Support
    must reach both `min_urls` and the fraction `min_support` of unwanted rows. A rule is pruned if
    a proper subset of its tokens also qualifies.

    FP-growth enumerates every subset of a frequent itemset, so its input is limited to the
    `tokens_per_url` highest-confidence tokens of each URL. URLs with more frequent tokens than that
    also get a full level-wise search, so this setting does not affect the result.

    Rows with a null label are ignored, and duplicate rows are all counted. The result is empty if
    there are no unwanted rows.
    """
    spark = labelled_urls.sparkSession
    with scratch_folder(spark) as scratch:
        baskets = (
            labelled_urls.filter(F.col("unwanted").isNotNull())
            .groupBy(F.array_sort(tokenize_url(F.col("url"))).alias("url_tokens"))
            .agg(F.count("*").alias("urls"), F.count_if("unwanted").alias("unwanted"))
        )
        baskets = materialize(baskets, scratch)
        min_count = max(
            min_support * (baskets.agg(F.sum("unwanted")).first()[0] or 0), min_urls, 1
        )
        is_frequent = F.col("support") >= min_count
        is_confident = F.col("confidence") >= min_confidence
        tokens = baskets.withColumn("token", F.explode("url_tokens"))
        frequent_tokens = materialize(
            _compute_support_and_confidence(tokens, "token").filter(is_frequent),
            scratch,
        )
        transactions = materialize(
            _build_transactions(labelled_urls.filter("unwanted"), frequent_tokens),
            scratch,
        )
        num_transactions, max_items = transactions.agg(
            F.count("*"), F.max(F.size("items"))
        ).first()
        if num_transactions < min_count:
            return literal_rows(spark, [], _RULES_SCHEMA)

        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fp_growth = FPGrowth(
            itemsCol="items",
            minSupport=(min_count - 0.5) / num_transactions,
            numPartitions=num_partitions,
        )
        top_tokens = transactions.select(
            F.slice("items", 1, tokens_per_url).alias("items")
        )
        itemset_dfs = [fp_growth.fit(top_tokens).freqItemsets.select("items")]
        if max_items > tokens_per_url:
            long_urls = transactions.filter(F.size("items") > tokens_per_url).distinct()
            long_urls = materialize(long_urls.toDF("url_tokens"), scratch)
            itemset_dfs += _mine_rules_for_urls(
                long_urls, baskets, frequent_tokens, is_frequent, is_confident, scratch
            )
        candidates = (
            union_all(itemset_dfs)
            .withColumn("token", F.explode("items"))
            .join(frequent_tokens, "token")
            .groupBy(F.array_sort("items").alias("tokens"))
            .agg(F.min_by("token", F.struct("holders", "token")).alias("anchor"))
        )
        rules = _compute_support_and_confidence(
            _match_rules(baskets, materialize(candidates, scratch)), "anchor", "tokens"
        )
        rules = rules.filter(is_frequent & is_confident).drop("holders")
        return materialize(_prune_redundant_rules(materialize(rules, scratch)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, domain_rules: Sequence[DomainRule] = ()
) -> DataFrame:
    """Classify the `url` of each page as allowed or blocked.

    Returns, per input row: `page_id`, `host`, `path`, `rule` (the name of the longest matching
    domain rule, with ties broken by list order), `verdict`, and the matching `mined_rule` from
    `mine_rules` with the highest `confidence`. Domain rules take precedence. If none matches, a
    page is blocked when a mined rule matches.

    A null URL, or one without `://`, has an empty host and path, and is allowed. Duplicate rows and
    rows with null or duplicate IDs are preserved. URLs are never truncated. Other columns are
    ignored, and empty input produces an empty result.
    """
    urls = pages.select("page_id", "url")
    url = F.col("url")
    best_matches = (
        _match_rules(urls.select("url", tokenize_url(url).alias("url_tokens")), rules)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "tokens")).alias("mined"))
    )
    urls_with_rules = (
        skew_join(urls, best_matches, ["url"])
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn(
            "listed", _longest_matching_rule(domain_rules, F.col("host"), F.col("path"))
        )
    )
    mined_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return urls_with_rules.select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_AND_QUERY, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _compute_support_and_confidence(baskets: DataFrame, *keys: str) -> DataFrame:
    """Count labelled (`holders`) and unwanted (`support`) rows per key, and compute their ratio."""
    return baskets.groupBy(*keys).agg(
        F.sum("urls").alias("holders"),
        F.sum("unwanted").alias("support"),
        (F.sum("unwanted") / F.sum("urls")).alias("confidence"),
    )


def _build_transactions(
    unwanted_urls: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return each unwanted row's frequent tokens as `items`, sorted by descending confidence."""
    urls = unwanted_urls.select(F.md5("url").alias("digest"), "url")
    tokens = urls.distinct().select(
        "digest", F.explode(tokenize_url(F.col("url"))).alias("token")
    )
    ranked_tokens = F.sort_array(
        F.collect_list(F.struct("confidence", "token")), asc=False
    )
    items = skew_join(tokens, frequent_tokens, ["token"], "inner").groupBy("digest")
    items = items.agg(ranked_tokens["token"].alias("items"))
    return skew_join(urls.select("digest"), items, ["digest"], "inner").select("items")


def _mine_rules_for_urls(
    urls: DataFrame,
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    is_frequent: Column,
    is_confident: Column,
    scratch: str,
) -> Iterator[DataFrame]:
    """Yield the `items` of every minimal rule matching one of `urls`, shortest first.

    This is an Apriori-style level-wise search. An itemset is extended only if it is frequent, is
    below the confidence threshold, and matches fewer rows than each of its proper subsets. A token
    that excludes no rows cannot be part of a minimal rule, so subsets of tokens that always
    co-occur are never enumerated.
    """
    itemsets = frequent_tokens.withColumn("tokens", F.array("token")).withColumnRenamed(
        "token", "anchor"
    )
    while not itemsets.isEmpty():
        yield itemsets.filter(is_confident).select(F.col("tokens").alias("items"))
        candidates = (
            _match_rules(urls, itemsets.filter(~is_confident))
            .withColumn("added", F.explode(F.array_except("url_tokens", "tokens")))
            .groupBy(
                F.array_sort(F.array_append("tokens", F.col("added"))).alias("grown")
            )
            .agg(
                F.min_by("anchor", F.struct("holders", "anchor")).alias("anchor"),
                F.min("holders").alias("fewest_of_parts"),
                F.size(F.collect_set("added")).alias("parts"),
            )
            .filter(F.col("parts") == F.size("grown"))
            .withColumnRenamed("grown", "tokens")
        )
        itemsets = _compute_support_and_confidence(
            _match_rules(baskets, candidates), "anchor", "tokens", "fewest_of_parts"
        )
        is_more_selective = F.col("holders") < F.col("fewest_of_parts")
        itemsets = materialize(
            itemsets.filter(is_frequent & is_more_selective), scratch
        )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of its `url_tokens`."""
    probes = df.withColumn("anchor", F.explode("url_tokens"))
    candidates = skew_join(probes, rules, ["anchor"], "inner")
    return candidates.filter(F.size(F.array_except("tokens", "url_tokens")) == 0)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_matches = _match_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.filter(F.size("tokens") < F.size("url_tokens")).select(
        "url_tokens"
    )
    return rules.join(redundant, F.col("tokens") == F.col("url_tokens"), "left_anti")


def _longest_matching_rule(
    domain_rules: Sequence[DomainRule], host: Column, path: Column
) -> Column:
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(domain_rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
