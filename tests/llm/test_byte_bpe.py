import os
import random
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)
from waybill.llm import byte_bpe
from waybill.llm.arrays import to_flat_bytes
from waybill.llm.byte_bpe import ByteBpe, read_ranks
from waybill.llm.jobs import RANK_FILE
from waybill.llm.pretokenizer import Pretokenizer

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def assert_equal_to_tiktoken(spark, frame, ranks, texts):
    tokenizer = ByteBpe(spark, ranks)
    reference = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *enumerate(texts))
    ).coalesce(2)
    encoded_df = docs_df.select("text", tokenizer.encode(F.col("text")).alias("tokens"))
    decoded = tokenizer.decode(F.col("tokens.ids"), F.col("tokens.offsets"))
    rows = encoded_df.select(
        "text", "tokens.*", decoded, tokenizer.round_trip(encoded_df.text)
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, offsets, data, round_trip in rows:
        assert round_trip == (ids, data)
        assert ids == reference.encode_ordinary(text or "")
        assert data == (text or "").encode()
        assert [
            ranks[data[start:end]] for start, end in pairwise([*offsets, len(data)])
        ] == ids


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'sre1! \né", repeat=length)
    ]
    data, offsets = to_flat_bytes(pa.array(texts))
    boundaries = Pretokenizer.build().piece_offsets(data, offsets)
    pieces = [data[start:end].tobytes().decode() for start, end in pairwise(boundaries)]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_random_and_edge_case_texts_match_tiktoken_and_round_trip(spark, frame, ranks):
    rng = random.Random(0)
    parts = [
        *"'stmdlrve  \n\t1²!-",
        "the",
        "'ll",
        "'S",
        "ing",
        "ß",
        "日本",
        "😀",
        "\x1c",
        "\x85",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(500)]
    texts += [
        "a" * 129,
        "=" * 5000,
        " " * 999,
        "".join(rng.choices("enthaio", k=20_000)),
    ]
    texts += ["<|endoftext|>", *(text for _, text in make_edge_case_documents())]
    assert_equal_to_tiktoken(spark, frame, ranks, texts)


def test_token_counts_match_tiktoken_for_all_code_points_on_cache_overflow(
    spark, frame, ranks, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 10)
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [
        "'s".join(map(chr, code_points[i : i + 9000]))
        for i in range(0, len(code_points), 9000)
    ]
    tokenizer = ByteBpe(spark, ranks)
    reference = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = frame(DOCUMENTS_SCHEMA, *enumerate(texts)).coalesce(2)
    token_counts = docs_df.select(
        F.size(tokenizer.encode(F.col("text"))["ids"])
    ).collect()
    assert [row[0] for row in token_counts] == list(
        map(len, reference.encode_ordinary_batch(texts))
    )


def test_piece_in_vocabulary_is_encoded_without_merges(spark, frame):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 300}
    assert_equal_to_tiktoken(spark, frame, ranks, ["abc", "abcd", "aaa", "aaaaa"])


def test_empty_input_returns_no_rows(spark, frame, ranks):
    assert_equal_to_tiktoken(spark, frame, ranks, [])


def test_unknown_ids_and_invalid_offsets_decode_to_null(spark, frame):
    tokenizer = ByteBpe(
        spark, {bytes([byte]): byte for byte in range(256)} | {b"aa": 300}
    )
    valid = [([300, 98], [0, 2]), ([], [])]
    invalid_offsets = [([300, 98], [0, 1]), ([300, 98], [0]), ([300, 98], None)]
    unknown_ids = [([token_id], [0]) for token_id in (-1, 299, 301, 10**6, None)] + [
        (None, None)
    ]
    df = frame(
        "ids array<int>, offsets array<int>", *valid, *invalid_offsets, *unknown_ids
    ).coalesce(1)
    ids, offsets = F.col("ids"), F.col("offsets")
    decoded_df = df.select(tokenizer.decode(ids), tokenizer.decode(ids, offsets))
    without_offsets, with_offsets = zip(*decoded_df.collect())
    assert without_offsets == (b"aab", b"", b"aab", b"aab", b"aab") + (None,) * 6
    assert with_offsets == (b"aab", b"") + (None,) * 9
