"""Message rows that batch many small entries sent between numbered groups, such as zones and shards.

An entry is a few integers. Packing hundreds into one row cuts the shuffle cost to a few bytes per
entry. Messages are delivered by an ordinary Spark group-by on `receiver`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import (
    binary_array,
    to_flat_bytes,
    list_array,
    lengths_to_offsets,
    run_start_mask,
)

MESSAGE_SCHEMA = "sender int, receiver int, entries long, columns array<binary>"

_VARINT_LIMITS = np.array(
    [2 ** (7 * num_digits) for num_digits in range(1, 10)], np.uint64
)

Columns = Sequence[np.ndarray]


def pack(sender: int, receivers: np.ndarray, columns: Columns) -> pa.Table:
    """Encode one sender's entries as `MESSAGE_SCHEMA` rows. `receivers` must be sorted ascending."""
    message_starts = np.flatnonzero(run_start_mask(receivers))
    num_columns = len(columns)
    offsets = np.append(message_starts, len(receivers))
    by_column = pa.concat_arrays(
        [_encode_varints(column, offsets) for column in columns]
    )
    by_message = by_column.take(
        np.arange(len(by_column)).reshape(num_columns, len(message_starts)).T.ravel()
    )
    return pa.table(
        {
            "sender": np.full(len(message_starts), sender, np.int32),
            "receiver": receivers[message_starts].astype(np.int32),
            "entries": np.diff(offsets),
            "columns": list_array(by_message, np.arange(len(offsets)) * num_columns),
        }
    )


def unpack(messages: pa.Table) -> tuple[np.ndarray, Columns]:
    """Decode one receiver's entries into senders and columns, ordered by sender, then send order."""
    messages = messages.sort_by("sender")
    senders = np.repeat(messages["sender"].to_numpy(), messages["entries"].to_numpy())
    packed = messages["columns"]
    num_columns = len(messages["columns"][0]) if len(messages) else 0
    return senders, [
        _decode_varints(pc.list_element(packed, index)) for index in range(num_columns)
    ]


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integers as base-128 varints, with the high bit marking each value's last byte."""
    values = values.astype(np.int64, copy=False).view(np.uint64)
    limits = _VARINT_LIMITS[_VARINT_LIMITS <= values.max(initial=0)]
    digits = np.empty((len(values), len(limits) + 1), np.uint8)
    digit_mask = np.ones(digits.shape, bool)
    lengths = np.ones(len(values), np.uint8)
    digits[:, 0] = values
    for position, limit in enumerate(limits, 1):
        digits[:, position] = values >> (7 * position)
        digit_mask[:, position] = has_digit = values >= limit
        lengths += has_digit
    data = digits[digit_mask] & 0x7F
    byte_offsets = lengths_to_offsets(lengths)
    data[byte_offsets[1:] - 1] |= 0x80
    return binary_array(data, byte_offsets[offsets])


def _decode_varints(messages: pa.ChunkedArray) -> np.ndarray:
    data, _ = to_flat_bytes(messages)
    last_byte_indices = np.flatnonzero(data >= 0x80)
    lengths = np.diff(last_byte_indices, prepend=-1)
    values = (data[last_byte_indices] & 0x7F).astype(np.int64)
    for position in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > position)
        values[pending] = (
            values[pending] << 7 | data[last_byte_indices[pending] - position]
        )
    return values
