"""Protobuf payloads read and written column by column, straight from and to Arrow buffers.

All payloads of a batch advance together: each turn reads the next field of every payload that has one.
So the number of Python steps depends on the fields of a message, not on the payloads. Payloads that are
damaged or hold something rare are left to the caller.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import compute

from logtables.session import ship_by_value

#: Field types by how they are written: wire type, and the numpy type of a fixed-width one.
_FIXED = {"fixed64": "<i8", "sfixed64": "<i8", "double": "<f8", "fixed32": "<u4", "sfixed32": "<i4", "float": "<f4"}
_COUNTED = {"string": pa.string(), "bytes": pa.binary()}
_PADDING = 32  # zero bytes behind the data, so that a read may start at its end


def _wire(field_type: str) -> int:
    if field_type in _FIXED:
        return 1 if _FIXED[field_type][-1] == "8" else 5
    return 2 if field_type in _COUNTED else 0


def _varints(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The varints that start at the given places, and where each ends; far behind the data if one is too long."""
    values, at, rest = np.zeros(len(at), np.uint64), at.copy(), np.arange(len(at))
    for group in range(10):
        octets = data[np.minimum(at[rest], len(data) - 1)]
        values[rest] |= (octets & 127).astype(np.uint64) << np.uint64(7 * group)
        at[rest] += 1
        rest = rest[octets > 127]
        if not len(rest):
            return values, at
    at[rest] = 1 << 40
    return values, at


def _number(raw: np.ndarray, field_type: str) -> np.ndarray:
    if field_type == "bool":
        return raw != 0
    if field_type in ("uint32", "sint32"):
        raw = raw & np.uint64(0xFFFFFFFF)
    if field_type.startswith("sint"):
        raw = (raw >> np.uint64(1)) ^ (np.uint64(0) - (raw & np.uint64(1)))
    return raw.view(np.int64).astype(np.int32) if field_type in ("int32", "sint32", "enum") else raw.view(np.int64)


def _pieces(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of pieces of ``data`` put one behind the other."""
    ends = np.concatenate([[0], np.cumsum(size)])
    return ends, data[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _content(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of a string or binary array, with zeros behind them."""
    offsets = np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset) if len(values) else np.zeros(1, np.int32)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return offsets.astype(np.int64), np.concatenate([data, np.zeros(_PADDING, np.uint8)])


def decode_columns(values: pa.BinaryArray, spec: Sequence[tuple[str, int, str]]) -> tuple[list[pa.Array], np.ndarray]:
    """A column for each field of ``spec``, and which payloads were read; the others' fields mean nothing.

    Null payloads are not read, nor are damaged ones and those with groups or a text field given twice.
    """
    offsets, data = _content(values)
    at, ends, count = offsets[:-1].copy(), offsets[1:], len(values)
    read = np.asarray(values.is_valid())
    numbers = {tag: np.zeros(count, np.uint64) for _, tag, _ in spec}
    starts = {tag: np.full(count, len(data) - _PADDING) for _, tag, _ in spec}
    sizes = {tag: np.zeros(count, np.int64) for _, tag, _ in spec}
    rows = np.flatnonzero(read & (at < ends))
    while len(rows):
        key, start = _varints(data, at[rows])
        wire, raw, size = key & np.uint64(7), np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.int64)
        led = (wire == 0) | (wire == 2)  # a varint comes first
        raw[led], start[led] = _varints(data, start[led])
        damaged = (wire == 3) | (wire == 4) | (wire > 5) | (key < 8) | (key > 0xFFFFFFFF) | ((wire == 2) & (raw >= 1 << 31))
        size[wire == 1], size[wire == 5] = 8, 4
        counted = (wire == 2) & ~damaged
        size[counted] = raw[counted].astype(np.int64)
        damaged |= start + size > ends[rows]
        read[rows[damaged]] = False
        for _, tag, field_type in spec:
            hit = ~damaged & (key == (tag << 3 | _wire(field_type)))
            if field_type == "string":  # every text must be valid, not only the last one
                read[rows[hit & (sizes[tag][rows] > 0)]] = False
            numbers[tag][rows[hit]], starts[tag][rows[hit]], sizes[tag][rows[hit]] = raw[hit], start[hit], size[hit]
        at[rows] = start + size
        rows = rows[~damaged & (at[rows] < ends[rows])]
    columns = []
    for _, tag, field_type in spec:
        if field_type in _FIXED:
            form = np.dtype(_FIXED[field_type])
            found = data[starts[tag][:, None] + np.arange(form.itemsize)].view(form).ravel()
            columns.append(pa.array(found.astype(np.int64) if field_type == "fixed32" else found))
        elif field_type in _COUNTED:
            found = _binary(*_pieces(data, starts[tag], sizes[tag]))
            columns.append(_valid_text(found, read) if field_type == "string" else found)
        else:
            columns.append(pa.array(_number(numbers[tag], field_type)))
    return columns, read


def _valid_text(found: pa.Array, read: np.ndarray) -> pa.Array:
    """Bytes as text. Where some are no UTF-8, their payloads are marked as not read."""
    try:
        return found.cast(pa.string())
    except pa.ArrowInvalid:
        texts = [value.decode("utf-8", "replace") for value in found.to_pylist()]
        read &= np.array([text.encode() == value for text, value in zip(texts, found.to_pylist())])
        return pa.array(texts, pa.string())


def _varint_sizes(values: np.ndarray) -> np.ndarray:
    return 1 + sum((values >> np.uint64(7 * group) != 0).astype(np.int64) for group in range(1, 10))


def _put_varints(out: np.ndarray, at: np.ndarray, values: np.ndarray) -> None:
    """Write varints at the given places, and move the places behind them."""
    rest, values = np.arange(len(at)), values.copy()
    while len(rest):
        more = values[rest] > 127
        out[at[rest]] = (values[rest] & np.uint64(127)).astype(np.uint8) | (more.astype(np.uint8) << 7)
        at[rest] += 1
        values[rest] >>= np.uint64(7)
        rest = rest[more]


def encode_columns(rows: pa.StructArray, spec: Sequence[tuple[str, int, str]]) -> pa.Array:
    """Canonical payloads of rows whose fields are named as in ``spec``; null rows give null."""
    fields, total = [], np.zeros(len(rows), np.int64)
    for name, tag, field_type in sorted(spec, key=lambda field: field[1]):
        column, octets = rows.field(name), None
        key = np.uint64(tag << 3 | _wire(field_type))
        if field_type in _COUNTED:
            ends, data = _content(column.cast(_COUNTED[field_type]).fill_null("" if field_type == "string" else b""))
            start, size = ends[:-1], np.diff(ends)
            held, lead, octets = size > 0, size.astype(np.uint64), (data, start, size)
        elif field_type in _FIXED:
            found = np.asarray(column.fill_null(0)).astype(_FIXED[field_type])
            data, width = np.ascontiguousarray(found).view(np.uint8), found.dtype.itemsize
            held, lead = found.view(f"<u{width}") != 0, None
            octets = (data, np.arange(len(rows)) * width, np.full(len(rows), width))
        else:
            lead = np.asarray(column.fill_null(False if field_type == "bool" else 0)).astype(np.int64)
            if field_type.startswith("sint"):
                lead = (lead << 1) ^ (lead >> 63)
            lead = lead.view(np.uint64)
            held = lead != 0
        size = _varint_sizes(np.array([key]))[0] + (0 if lead is None else _varint_sizes(lead)) + (0 if octets is None else octets[2])
        total += np.where(held, size, 0)
        fields.append((key, np.flatnonzero(held), lead, octets))
    ends = np.concatenate([[0], np.cumsum(total)])
    out, at = np.zeros(ends[-1], np.uint8), ends[:-1].copy()
    for key, held, lead, octets in fields:
        place = at[held]
        _put_varints(out, place, np.full(len(held), key))
        if lead is not None:
            _put_varints(out, place, lead[held])
        if octets is not None:
            data, start, size = octets
            parts, found = _pieces(data, start[held], size[held])
            out[np.repeat(place - parts[:-1], size[held]) + np.arange(parts[-1])] = found
            place += size[held]
        at[held] = place
    written = _binary(ends, out)
    nothing = pa.nulls(len(rows), pa.binary())
    return written if not rows.null_count else compute.if_else(rows.is_valid(), written, nothing)


ship_by_value(__name__)
