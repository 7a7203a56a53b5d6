"""Byte-level BPE encoding and decoding from a rank file, as column functions without a shuffle.

Each task splits a slice of texts into pieces with `Pretokenizer` and looks up each distinct piece
in its cache. Cache misses are merged as a vectorized batch, one pair per piece per iteration.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    to_flat_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    slice_by_size,
    struct_array,
)
from waybill.llm.documents import map_texts
from waybill.llm.pretokenizer import Pretokenizer

# A task's cache is reset once it has grown by this many pieces.
CACHED_PIECES = 2**18

# Longer pieces are merged with a heap in O(n log n) time, and are not cached.
_SHORT_PIECE_BYTES = 128
_NO_MERGE = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64 token and its rank, which is also its id."""
    with open(path, "rb") as rank_file:
        entries = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. The vocabulary bounds its broadcast size."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._merges = spark.sparkContext.broadcast(pd.Series(merges, dtype=np.int64))
        self._splitter = spark.sparkContext.broadcast(vars(Pretokenizer.build()))

    def encode(self, text: Column) -> Column:
        """Encode text as a struct of token `ids` and their UTF-8 byte `offsets`.

        Among pairs of equal rank, the leftmost merges first. Null or empty text has no tokens.
        Text is never truncated.
        """
        return map_texts(
            text, "ids array<int>, offsets array<int>", lambda: self._encoder().encode
        )

    def decode(self, ids: Column, offsets: Column | None = None) -> Column:
        """Decode token ids to bytes, or to null if the list is null or has an unknown or null id.

        If the `offsets` from `encode` are given, the result is also null unless every token starts
        at its offset. This detects ids that were truncated, shifted or from another vocabulary.
        """

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = self._tokens()
            for batch in batches:
                for row_slice in slice_by_size(
                    list_lengths(batch.field("ids")), SLICE_BYTES // 4
                ):
                    yield _decode(vocabulary, *batch[row_slice].flatten())

        fields = [ids.alias("ids")] + (
            [] if offsets is None else [offsets.alias("offsets")]
        )
        return F.arrow_udf(decode_batches, "binary")(F.struct(*fields))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text, returning a struct of the token `ids` and the `decoded` bytes.

        Both steps run in one Python worker, using half the memory of chaining `encode` and `decode`.
        """

        def init_task() -> Callable[[pa.Array], pa.Array]:
            encoder = self._encoder()
            vocabulary = self._tokens()

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids, offsets = encoder.encode(texts).flatten()
                return struct_array(ids=ids, decoded=_decode(vocabulary, ids, offsets))

            return encode_and_decode

        return map_texts(text, "ids array<int>, decoded binary", init_task)

    def _encoder(self) -> _Encoder:
        return _Encoder(
            self._ranks.value, self._merges.value, Pretokenizer(**self._splitter.value)
        )

    def _tokens(self) -> pa.Array:
        """Return token bytes indexed by id, with a trailing null sentinel for unknown ids."""
        id_to_token = {rank: token for token, rank in self._ranks.value.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
        )


class _Encoder:
    """A per-task BPE encoder with a cache of encoded pieces."""

    def __init__(
        self, ranks: dict[bytes, int], merges: pd.Series, pretokenizer: Pretokenizer
    ):
        self._splitter = pretokenizer
        self._ranks = ranks
        self._pairs = merges.index
        self._merged = np.append(merges.to_numpy(), _NO_MERGE)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # A piece in the vocabulary maps directly to its id, even if merging would not produce it.
        self._whole_tokens = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        self._cache = dict(self._whole_tokens)
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_flat_bytes(texts)
        piece_offsets = self._splitter.piece_offsets(data, text_offsets)
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        packed, packed_offsets = to_flat_bytes(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        ids = packed.view("<i4")
        id_offsets = packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4
        starts = lengths_to_offsets(self._token_bytes.take(ids))[:-1]
        starts -= np.repeat(text_offsets[:-1], np.diff(id_offsets))
        return struct_array(
            ids=list_array(ids, id_offsets),
            offsets=list_array(starts.astype(np.int32), id_offsets),
        )

    def _packed_ids(self, unique_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as four bytes per id."""
        if len(self._cache) > len(self._whole_tokens) + CACHED_PIECES:
            self._cache = dict(self._whole_tokens)
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._cache.get, pieces), object, len(pieces))
        is_cache_miss = pd.isna(packed)
        is_short = pc.binary_length(unique_pieces).to_numpy() <= _SHORT_PIECE_BYTES

        short_indices = np.flatnonzero(is_cache_miss & is_short)
        merged = self._merge_together(*to_flat_bytes(unique_pieces.take(short_indices)))
        packed[short_indices] = np.fromiter(merged, object, len(merged))
        self._cache.update(zip(pieces[short_indices], merged))
        for index in np.flatnonzero(is_cache_miss & ~is_short):
            packed[index] = self._merge_with_heap(pieces[index])
        return pa.array(packed, pa.binary())

    def _merge_together(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Encode a batch, merging each piece's leftmost lowest-rank pair until no merges remain."""
        ids = self._byte_ids[data]
        piece_indices = offsets_to_row_indices(offsets)
        ranks = np.zeros(len(ids), np.int64)
        is_stale = np.ones(len(ids), bool)
        finished = [(piece_indices[:0], ids[:0])]
        while len(ids):
            left = np.flatnonzero(is_stale)
            right = np.minimum(left + 1, len(ids) - 1)
            pair_ranks = self._merged[
                self._pairs.get_indexer(ids[left] << 32 | ids[right])
            ]
            ranks[left] = np.where(
                (left < right) & (piece_indices[left] == piece_indices[right]),
                pair_ranks,
                _NO_MERGE,
            )

            piece_starts = np.flatnonzero(run_start_mask(piece_indices))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), piece_starts
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            active = np.repeat(can_merge, np.diff(piece_starts, append=len(ids)))
            finished.append((piece_indices[~active], ids[~active]))

            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_indices], active[merge_indices + 1] = ranks[merge_indices], False
            is_stale = np.zeros(len(ids), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            ids = ids[active]
            piece_indices = piece_indices[active]
            ranks = ranks[active]
            is_stale = is_stale[active]

        piece_indices, ids = map(np.concatenate, zip(*finished))
        packed = ids[np.argsort(piece_indices, kind="stable")].astype("<i4").tobytes()
        packed_offsets = 4 * lengths_to_offsets(np.bincount(piece_indices))
        return [packed[start:end] for start, end in pairwise(packed_offsets.tolist())]

    def _merge_with_heap(self, piece: bytes) -> bytes:
        """Encode one piece using a heap of candidate merges.

        Tokens form a doubly linked list of byte ranges. Stale heap entries are skipped when popped.
        """
        end_by_start = dict(pairwise(range(len(piece) + 1)))
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        ids = [self._ranks[piece[start:end]] for start, end in end_by_start.items()]
        return np.array(ids, "<i4").tobytes()


def _decode(
    vocabulary: pa.Array, ids: pa.Array, offsets: pa.Array | None = None
) -> pa.Array:
    id_offsets = lengths_to_offsets(list_lengths(ids))
    row_indices = offsets_to_row_indices(id_offsets)
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        np.where(
            (flat_ids < 0) | (flat_ids >= len(vocabulary)),
            len(vocabulary) - 1,
            flat_ids,
        )
    )
    data, starts = to_flat_bytes(tokens)
    is_invalid = ids.is_null().to_numpy(zero_copy_only=False)
    is_invalid[row_indices[tokens.is_null().to_numpy(zero_copy_only=False)]] = True
    if offsets is not None:
        lengths_match = list_lengths(offsets) == list_lengths(ids)
        actual_offsets = (starts[:-1] - starts[id_offsets][row_indices])[
            lengths_match[row_indices]
        ]
        is_misaligned = (
            actual_offsets
            != offsets.filter(lengths_match).flatten().fill_null(-1).to_numpy()
        )
        is_invalid |= ~lengths_match
        is_invalid[row_indices[lengths_match[row_indices]][is_misaligned]] = True
    decoded = binary_array(data, starts[id_offsets])
    return decoded.take(pa.array(np.arange(len(ids)), mask=is_invalid))
