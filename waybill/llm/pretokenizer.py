r"""Pre-tokenization for byte-level BPE, using vectorized array operations instead of a regex.

Texts are split into pieces (pre-tokens) equal to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class, which also encodes the pattern's limited lookahead.
Each class defines a transition function of a state machine. Function composition is associative,
so a log-depth prefix scan over the whole array yields the state before every code point.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import binary_array

# The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. A space or other whitespace character is "last" if followed by non-whitespace.
# An apostrophe is "short" or "long" if followed by a one- or two-letter contraction, respectively.
_CHAR_CLASSES = range(8)
_LETTER, _NUMBER, _OTHER, _BLANK, _LAST_SPACE, _LAST_BLANK, _SHORT, _LONG = (
    _CHAR_CLASSES
)

# States. Each has the same number as the character class that enters it at the start of a piece.
_STATES = range(8)
(
    _IN_WORD,
    _IN_NUMBER,
    _IN_OTHER,
    _IN_BLANKS,
    _AFTER_SPACE,
    _DONE,
    _ONE_TO_GO,
    _TWO_TO_GO,
) = _STATES


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of `char_class`, and whether it starts a new piece."""
    if char_class == _LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return _DONE if state == _ONE_TO_GO else _ONE_TO_GO, False
    if char_class in (_SHORT, _LONG) and state in (_IN_OTHER, _AFTER_SPACE):
        return _IN_OTHER, False
    if char_class in (_LETTER, _NUMBER, _OTHER):
        return char_class, state not in (char_class, _AFTER_SPACE)
    return char_class, (char_class, state) != (_BLANK, _IN_BLANKS)


@dataclass(frozen=True)
class Pretokenizer:
    """Lookup tables for the pre-tokenizer's state machine.

    Transition functions are numbered in order: character classes, a reset, then compositions.
    """

    class_of: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> Pretokenizer:
        transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CHAR_CLASSES
        ]
        transitions.append((_DONE,) * len(_STATES))
        base_transitions = list(transitions)
        for first in transitions:
            compositions = dict.fromkeys(
                tuple(second[state] for state in first) for second in base_transitions
            )
            transitions.extend(
                [
                    transition
                    for transition in compositions
                    if transition not in transitions
                ]
            )

        composed = np.zeros((256, 256), np.uint8)
        starts_piece = np.zeros((256, 256), bool)
        for i, first in enumerate(transitions):
            for j, second in enumerate(transitions):
                composed[i, j] = transitions.index(
                    tuple(second[state] for state in first)
                )
            starts_piece[i, _CHAR_CLASSES] = [
                _transition(first[_DONE], char_class)[1] for char_class in _CHAR_CLASSES
            ]
        return cls(_classify_code_points(), composed, starts_piece)

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in a buffer of concatenated UTF-8 texts."""
        if not len(data):
            return np.zeros(1, np.int64)
        code_point_offsets = np.flatnonzero(data >> 6 != 0b10)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_text_end = np.zeros(len(code_points), bool)
        is_text_end[np.searchsorted(code_point_offsets, text_offsets) - 1] = True

        classes = self._classes(code_points, is_text_end)
        prefix_transitions = self._scan(
            np.where(is_text_end, np.uint8(len(_CHAR_CLASSES)), classes)
        )
        is_piece_start = _lookup(
            self.starts_piece, np.roll(prefix_transitions, 1), classes
        )
        return np.append(code_point_offsets[np.flatnonzero(is_piece_start)], len(data))

    def _classes(self, code_points: np.ndarray, is_text_end: np.ndarray) -> np.ndarray:
        classes = self.class_of.take(code_points)
        is_whitespace = classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace & ~np.roll(is_whitespace, -1) & ~is_text_end
        )
        classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), _LAST_SPACE, _LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction):
                matches = matches[~is_text_end[matches + offset]]
                matches = matches[code_points[matches + offset + 1] == ord(letter)]
            classes[matches] = _SHORT if len(contraction) == 1 else _LONG
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan of `transitions` under function composition."""
        if len(transitions) < 2:
            return transitions
        pair_prefixes = self._scan(
            _lookup(self.composed, transitions[0:-1:2], transitions[1::2])
        )
        prefixes = transitions.copy()
        prefixes[1::2] = pair_prefixes
        prefixes[2::2] = _lookup(
            self.composed, pair_prefixes[: len(prefixes[2::2])], transitions[2::2]
        )
        return prefixes


def _lookup(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) << 8 | columns)


def _classify_code_points() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    characters = binary_array(data, offsets).view(pa.string())
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    classes[WHITE_SPACE] = _BLANK
    return classes
