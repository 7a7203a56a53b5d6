import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_row_counts,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from waybill.llm.secret_scan import RULES, redact_secrets, find_secret_spans
from waybill.llm.trigram_index import MATCH_ALL, Indexer, build_trigram_query

# All credentials in this file are fake test data.
SAMPLE_SECRETS = {
    "assign": "API_Key' : 'not.real",
    "access": "AKIA" + "X" * 12,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbm90IHJlYWw=\n-----END RSA PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0" * 10,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer": "Bearer " + "x" * 20,
    "url_login": "://someone:invented@",
}


def collect_secret_spans(frame, texts):
    spans_df = frame("text string", *((text,) for text in texts)).select(
        find_secret_spans(F.col("text"))
    )
    return [list(map(tuple, row[0])) for row in spans_df.collect()]


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return query.candidates(
        Indexer([query]).postings(pa.array(texts)), len(texts)
    ).tolist()


def test_each_rule_detects_its_secret_with_code_point_offsets(frame):
    assert list(SAMPLE_SECRETS) == [rule.kind for rule in RULES]
    spans = collect_secret_spans(
        frame, [f"😀é {secret} ü" for secret in SAMPLE_SECRETS.values()]
    )
    assert spans == [
        [(kind, 3, 3 + len(secret))] for kind, secret in SAMPLE_SECRETS.items()
    ]


def test_short_values_are_consumed_but_not_reported(frame):
    texts = [SAMPLE_SECRETS[kind][:-1] for kind in ("assign", "access", "hex")]
    assert (
        collect_secret_spans(
            frame, [*texts, "token=secret: 12345678", "to\u212aen=12345678"]
        )
        == [[]] * 5
    )


def test_indexed_search_matches_full_scan_on_random_and_edge_case_texts(frame):
    rng = random.Random(0)
    fragments = [
        *SAMPLE_SECRETS.values(),
        *"pass word wd SECRET tok en = : ' AK IA é 12345678".split(),
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        f"{generate_text(0, 500_000)} {SAMPLE_SECRETS['access']}",
        *(text for _, text in make_edge_case_documents()),
    ]
    for text, spans in zip(texts, collect_secret_spans(frame, texts), strict=True):
        matches = [
            (rule.kind, *match.span())
            for rule in RULES
            for match in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        assert spans == sorted(matches, key=lambda span: span[1])


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("abcd", [0, 1]),
        ("ab(cd|xy)", [0, 1, 2]),
        (r"abc\d+xyz", [3]),
        ("abc?x", [2]),
        ("(abc)+.*bcd", [0, 1]),
    ],
)
def test_trigram_index_prunes_candidates(pattern, expected):
    assert (
        candidates(pattern, ["ABCD", "bcd abc", "abxy", "xyz abc", "ab", "cd"])
        == expected
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert candidates("abc|x", ["a", "", "b"]) == [0, 1, 2]


def test_trigram_index_has_no_false_negatives_on_random_patterns():
    rng = random.Random(0)

    def generate_pattern(depth):
        if depth == 0:
            return rng.choice(r"a b aB bé aba [ab] [^ab] [a-c] . \b".split())
        template = rng.choice(
            ["{}{}", "{}{}", "(?:{}|{})", "(?i:{}){}", "(?!{}){}", "(?:{})#{}"]
        )
        quantifier = rng.choice(["?", "*", "+", "{2}", "{1,2}", "{2,5}"])
        return template.format(
            generate_pattern(depth - 1), generate_pattern(depth - 1)
        ).replace("#", quantifier)

    texts = ["".join(rng.choices("aabbABé ", k=rng.randrange(14))) for _ in range(400)]
    for pattern in (generate_pattern(rng.randrange(1, 4)) for _ in range(400)):
        matching_indices = {
            n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matching_indices <= set(candidates(pattern, texts)), pattern


def test_redaction_changes_only_secrets(frame):
    secret_row = (1, f"é token={SAMPLE_SECRETS['hex']} and {SAMPLE_SECRETS['access']}.")
    documents = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, secret_row, secret_row, *make_edge_case_documents())
    )
    redacted_df = redact_secrets(documents)
    assert redacted_df.columns == documents.columns
    expected_redacted = [(1, "é [REDACTED] and [REDACTED].")] * 2
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        expected_redacted + make_edge_case_documents()
    )
    assert redact_secrets(frame(DOCUMENTS_SCHEMA)).collect() == []
