"""Vectorized tokenization and 64-bit hashing of words, word windows and shingles."""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import (
    to_flat_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Byte translation tables for normalizing text before tokenization.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    ord(" ") if chr(byte) in string.punctuation else byte for byte in LOWER_CASE
)

# Odd multipliers; each gives an independent hash of a sequence.
FIRST_HASH = 0x9E3779B97F4A7C15
SECOND_HASH = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace. Null texts have no words.

    Word i is `data[starts[i]:ends[i]]`. Text t spans words `offsets[t]` to `offsets[t + 1]` and
    bytes `text_offsets[t]` to `text_offsets[t + 1]`, including an appended trailing space.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes | None = None
    ) -> Words:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, text_offsets = to_flat_bytes(padded)
        if translation_table:
            data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed eight bytes at a time and vectorized across words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(FIRST_HASH)
        hashes = mix64(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            chunks = uint64_view[
                self.starts[pending] + byte_offset
            ] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[word_index] : self.ends[word_index]],
                digest_size=8,
            )
            hashes[word_index] = int.from_bytes(digest.digest())
        return hashes

    def window_starts(self, width: int, step: int = 1) -> np.ndarray:
        """Return start indices of the `width`-word windows within each text, with stride `step`."""
        return concat_ranges(
            self.offsets[:-1], np.maximum((self.counts - width) // step + 1, 0), step
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes in order, along with their per-text offsets.

        A non-empty text with fewer than `width` words produces one shingle of all its words.
        """
        shingle_counts = np.where(
            self.counts < width, self.counts > 0, self.counts - width + 1
        )
        offsets = lengths_to_offsets(shingle_counts)
        hashes = sequence_hashes(
            self.hashes, concat_ranges(self.offsets[:-1], shingle_counts), width
        )
        for length in range(1, width):
            short_texts = np.flatnonzero(self.counts == length)
            hashes[offsets[short_texts]] = sequence_hashes(
                self.hashes, self.offsets[short_texts], length
            )
        return hashes, offsets


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: int, multiplier: int = FIRST_HASH
) -> np.ndarray:
    """Compute a polynomial hash of the `length` consecutive hashes at each start index."""
    combined = np.full(len(starts), length + 1, np.uint64)
    for offset in range(length):
        combined *= np.uint64(multiplier)
        combined += hashes.take(starts + offset, mode="clip")
    return mix64(combined)
