"""A trigram index for finding the candidate texts that a regular expression may match.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8
bytes with A-Z lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import to_flat_bytes, sorted_unique

# A subpattern is expanded to the exact strings it matches if there are at most this many. Beyond
# that its query is less selective, but still has no false negatives.
_MAX_EXACT_STRINGS = 12
_EMPTY_STRING_SET = frozenset([b""])


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[Query | bytes]

    def trigrams(self) -> Iterator[bytes]:
        for part in self.parts:
            yield from [part] if isinstance(part, bytes) else part.trigrams()

    def candidates(
        self, postings: Mapping[bytes, np.ndarray], num_texts: int
    ) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy the query."""
        if not self.parts:
            return np.arange(num_texts)
        posting_lists = [
            (
                postings[part]
                if isinstance(part, bytes)
                else part.candidates(postings, num_texts)
            )
            for part in self.parts
        ]
        if self.needs_all:
            return reduce(
                partial(np.intersect1d, assume_unique=True),
                sorted(posting_lists, key=len),
            )
        return sorted_unique(np.concatenate(posting_lists))


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text containing a match of `pattern` under `re.ASCII`."""
    return _to_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class Indexer:
    """Builds posting lists for the trigrams used by the given queries."""

    def __init__(self, queries: Iterable[Query]):
        self._trigrams = sorted(
            {trigram for query in queries for trigram in query.trigrams()}
        )
        alphabet = bytes(sorted(set(b"".join(self._trigrams))))
        # Map bytes not used by any query trigram to digit 0 to keep the term table small.
        self._digits = bytes(
            alphabet.find(byte) + 1 for byte in bytes(range(256)).lower()
        )
        self._terms = np.zeros((len(alphabet) + 1,) * 3, np.int32)
        for term_id, trigram in enumerate(self._trigrams, 1):
            self._terms[tuple(trigram.translate(self._digits))] = term_id

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """Map each trigram to the sorted indices of the texts that contain it."""
        data, offsets = to_flat_bytes(texts)
        digits = np.frombuffer(data.tobytes().translate(self._digits), np.uint8)
        base = len(self._terms)
        codes = (digits[:-2].astype(np.int32) * base + digits[1:-1]) * base + digits[2:]
        starts = np.flatnonzero((self._terms > 0).take(codes))
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_within_text = starts + 3 <= offsets[text_indices + 1]
        term_ids = self._terms.take(codes[starts]).astype(np.int64)
        entries = sorted_unique((term_ids << 32 | text_indices)[is_within_text])
        split_indices = np.searchsorted(
            entries, np.arange(2, len(self._trigrams) + 1) << 32
        )
        return dict(zip(self._trigrams, np.split(entries & 0xFFFFFFFF, split_indices)))


# Result of analyzing a subpattern: the exact set of strings it matches, or a trigram query.
_MatchInfo = frozenset[bytes] | Query


def _all_of(parts: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Analyze a concatenation, combining adjacent exact sets to capture trigrams that span them."""
    required, exact_strings = [], _EMPTY_STRING_SET
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, Query):
            required, exact_strings = [
                *required,
                _to_query(exact_strings),
                match_info,
            ], _EMPTY_STRING_SET
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, _to_query(exact_strings)], match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return _all_of([*required, _to_query(exact_strings)]) if required else exact_strings


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(branch, Query) for branch in branches):
        if len(exact_strings := frozenset().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_to_query, branches))


def _analyze_node(opcode: int, argument) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return frozenset([chr(argument).encode(errors="surrogatepass").lower()])
        case syntax.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, x)
                    for x in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN if argument[0][0] is not syntax.NEGATE:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN if not argument[1] & re.UNICODE:
            return _analyze_sequence(argument[3])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_STRING_SET
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if max_repeats <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_repeats, max_repeats + 1)
                    ]
                )
            return _to_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL
