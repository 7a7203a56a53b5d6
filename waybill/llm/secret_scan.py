"""Credential detection and redaction using regular expressions prefiltered by a trigram index.

The index is partitioned by document: each task indexes a batch of its texts, intersects the posting
lists in a rule's trigram query, and runs the rule's regex on those candidates only. A rule with no
required trigrams runs on every text. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import map_texts
from waybill.llm.trigram_index import Indexer, build_trigram_query

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    A match whose capture `group` is shorter than `min_length` is consumed but not reported.
    Character classes such as `\\w` and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials that have a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return an array column with the `kind`, `start` and `end` of every secret in the text.

    Each rule reports its leftmost non-overlapping matches; matches from different rules may
    overlap. A span covers the full match, as end-exclusive code point offsets. Spans are sorted by
    start, then by rule order. A null or empty text has no spans. Texts are never truncated or
    split, regardless of length.
    """
    scan = _build_scanner(rules)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in scan(texts)], spans_type)

    return map_texts(
        text, "array<struct<kind: string, start: int, end: int>>", lambda: find_spans
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each span that `find_secret_spans` reports in `text` with `marker`.

    Overlapping spans are replaced by a single marker. All rows are preserved, including duplicates.
    Texts without secrets, null texts and all other columns are unchanged.
    """
    scan = _build_scanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_spans(text, spans, marker) if spans else None
            for text, spans in scan(texts)
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = map_texts(F.col("text"), "string", lambda: redact)
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def _build_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[pa.Array], list[tuple[str, list[Span]]]]:
    """Build a function that scans a batch of texts and returns a `(text, spans)` pair for each."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    regexes = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    indexer = Indexer(queries)

    def scan(texts: pa.Array) -> list[tuple[str, list[Span]]]:
        postings = indexer.postings(texts)
        results = [(text, []) for text in texts.to_pylist()]
        for rule, query, regex in zip(rules, queries, regexes):
            for text_index in query.candidates(postings, len(texts)).tolist():
                text, spans = results[text_index]
                for match in regex.finditer(text):
                    if len(match[rule.group] or "") >= rule.min_length:
                        spans.append((rule.kind, *match.span()))
        return [
            (text, sorted(spans, key=lambda span: span[1])) for text, spans in results
        ]

    return scan


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
