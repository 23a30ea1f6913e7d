"""Protobuf payloads as columns: decode a binary column into a struct, encode a struct back.

Spark's ``from_protobuf`` and ``to_protobuf`` need the spark-protobuf jar and a compiled
descriptor. These Arrow UDFs take the message schema at run time instead, as a list of
``(field name, tag, field type)``, for example built from a table of message fields. They
work on whole Arrow batches, column by column (:mod:`logtables.functions.wire`). A small wire
walker reads the values that this leaves over, and names the reason for those that do not parse.

Decoding follows proto3: an absent field reads as its default (0, 0.0 or ""), unknown fields
and fields whose wire type does not match are skipped (groups included), and the last
occurrence of a field wins. A value fails to decode when it is truncated (it ends inside a
tag, varint, fixed-width field, length-delimited field or group), malformed (field number 0
or above 2^29 - 1, an invalid wire type, an end-group tag without its start, a varint longer
than ten bytes, or a length of 2^31 or more), or when a string field holds invalid UTF-8. The
decoded struct carries the reason in ``error``: ``truncated``, ``malformed`` or ``bad_utf8``;
it is null for a value that decodes. A null value decodes to null fields and a null error, so
deletes pass through.

Encoding is canonical proto3: fields in tag order, fields equal to their default omitted
(a double is omitted only when it is +0.0, as protobuf runtimes compare bits), minimal
varints, negative integers as ten-byte varints, doubles as eight little-endian bytes. A null
field is encoded as its default; a null struct gives a null value.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from logtables.functions.wire import decode_columns, encode_columns
from logtables.session import ship_by_value

FieldSpec = tuple[str, int, str]

# The three payload messages of the rating enrichment: (field name, tag, field type).
MOVIE: tuple[FieldSpec, ...] = (("id", 1, "int64"), ("title", 2, "string"), ("release_year", 3, "int32"))
RATING: tuple[FieldSpec, ...] = (("id", 1, "int64"), ("rating", 2, "double"))
RATED_MOVIE: tuple[FieldSpec, ...] = (
    ("id", 1, "int64"),
    ("title", 2, "string"),
    ("release_year", 3, "int32"),
    ("rating", 4, "double"),
)

ERROR_FIELD = "error"
TRUNCATED = "truncated"
MALFORMED = "malformed"
BAD_UTF8 = "bad_utf8"

# field type -> (wire type, Spark type)
_TYPES: dict[str, tuple[int, DataType]] = {
    "int64": (0, LongType()),
    "uint64": (0, LongType()),
    "sint64": (0, LongType()),
    "int32": (0, IntegerType()),
    "uint32": (0, LongType()),
    "sint32": (0, IntegerType()),
    "bool": (0, BooleanType()),
    "enum": (0, IntegerType()),
    "fixed64": (1, LongType()),
    "sfixed64": (1, LongType()),
    "double": (1, DoubleType()),
    "string": (2, StringType()),
    "bytes": (2, BinaryType()),
    "fixed32": (5, LongType()),
    "sfixed32": (5, IntegerType()),
    "float": (5, FloatType()),
}

_MASK64 = (1 << 64) - 1


class _DecodeError(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _signed(v: int, bits: int) -> int:
    v &= (1 << bits) - 1
    return v - (1 << bits) if v >> (bits - 1) else v


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    n = len(buf)
    for i in range(10):
        if pos >= n:
            raise _DecodeError(TRUNCATED)
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result & _MASK64, pos
        shift += 7
    raise _DecodeError(MALFORMED)


def _default(field_type: str):
    if field_type == "string":
        return ""
    if field_type == "bytes":
        return b""
    if field_type == "bool":
        return False
    if field_type in ("double", "float"):
        return 0.0
    return 0


def _convert(field_type: str, wire: int, raw) -> object:
    if wire == 0:
        if field_type in ("int64", "enum"):
            return _signed(raw, 64) if field_type == "int64" else _signed(raw, 32)
        if field_type == "int32":
            return _signed(raw, 32)
        if field_type == "uint64":
            return _signed(raw, 64)
        if field_type == "uint32":
            return raw & 0xFFFFFFFF
        if field_type == "sint64":
            return (raw >> 1) ^ -(raw & 1)
        if field_type == "sint32":
            raw &= 0xFFFFFFFF
            return (raw >> 1) ^ -(raw & 1)
        if field_type == "bool":
            return raw != 0
    if wire == 1:
        if field_type == "double":
            return struct.unpack("<d", raw)[0]
        if field_type == "sfixed64":
            return struct.unpack("<q", raw)[0]
        return struct.unpack("<Q", raw)[0] - (1 << 64) * (raw[7] >> 7)
    if wire == 5:
        if field_type == "float":
            return struct.unpack("<f", raw)[0]
        if field_type == "sfixed32":
            return struct.unpack("<i", raw)[0]
        return struct.unpack("<I", raw)[0]
    if field_type == "string":
        try:
            return raw.decode("utf-8")
        except UnicodeDecodeError:
            raise _DecodeError(BAD_UTF8) from None
    return bytes(raw)


def _skip_group(buf: bytes, pos: int, group_tag: int) -> int:
    """Skip a (deprecated) group up to its matching end tag; returns the position after it."""
    n = len(buf)
    while True:
        if pos >= n:
            raise _DecodeError(TRUNCATED)
        key, pos = _read_varint(buf, pos)
        tag, wire = key >> 3, key & 7
        if tag == 0 or key > 0xFFFFFFFF:
            raise _DecodeError(MALFORMED)
        if wire == 4:
            if tag != group_tag:
                raise _DecodeError(MALFORMED)
            return pos
        if wire == 0:
            _, pos = _read_varint(buf, pos)
        elif wire == 1:
            pos += 8
        elif wire == 2:
            length, pos = _read_varint(buf, pos)
            if length >= 1 << 31:
                raise _DecodeError(MALFORMED)
            pos += length
        elif wire == 5:
            pos += 4
        elif wire == 3:
            pos = _skip_group(buf, pos, tag)
            continue
        else:
            raise _DecodeError(MALFORMED)
        if pos > n:
            raise _DecodeError(TRUNCATED)


def _tag_index(spec: Sequence[FieldSpec]) -> dict[int, tuple[int, str, int]]:
    return {tag: (i, ftype, _TYPES[ftype][0]) for i, (_, tag, ftype) in enumerate(spec)}


def _fields(buf: bytes) -> Iterator[tuple[int, int, int | bytes]]:
    """``(tag, wire type, raw value)`` of each field at the top level; groups are passed over."""
    pos = 0
    n = len(buf)
    while pos < n:
        key, pos = _read_varint(buf, pos)
        tag = key >> 3
        wire = key & 7
        if tag == 0 or key > 0xFFFFFFFF:
            raise _DecodeError(MALFORMED)
        if wire == 0:
            raw, pos = _read_varint(buf, pos)
            yield tag, wire, raw
            continue
        if wire == 3:
            pos = _skip_group(buf, pos, tag)
            continue
        if wire == 2:
            length, pos = _read_varint(buf, pos)
            if length >= 1 << 31:
                raise _DecodeError(MALFORMED)
        elif wire in (1, 5):
            length = 8 if wire == 1 else 4
        else:
            raise _DecodeError(MALFORMED)
        if pos + length > n:
            raise _DecodeError(TRUNCATED)
        yield tag, wire, buf[pos : pos + length]
        pos += length


def decode_message(
    buf: bytes, spec: Sequence[FieldSpec], by_tag: dict | None = None
) -> tuple[list, str | None]:
    """Decode one payload; returns the field values in spec order and an error reason."""
    if by_tag is None:
        by_tag = _tag_index(spec)
    values = [_default(ftype) for _, _, ftype in spec]
    try:
        for tag, wire, raw in _fields(buf):
            known = by_tag.get(tag)
            if known is not None and known[2] == wire:
                values[known[0]] = _convert(known[1], wire, raw)
    except _DecodeError as err:
        return [None] * len(spec), err.reason
    return values, None


def wire_type(field_type: Column) -> Column:
    """The wire type of a declared field type."""
    return F.create_map(*[F.lit(x) for name, (wire, _) in _TYPES.items() for x in (name, wire)])[field_type]


def payload_fields(c: Column | str) -> Column:
    """The different ``(tag, wire_type)`` pairs at the top level of a decodable payload."""

    def fields(values: pa.Array) -> pa.Array:
        found = [None if v is None else sorted({(tag, wire) for tag, wire, _ in _fields(v)}) for v in values.to_pylist()]
        pairs = pa.struct([("tag", pa.int32()), ("wire_type", pa.int32())])
        return pa.array(
            [None if f is None else [{"tag": tag, "wire_type": wire} for tag, wire in f] for f in found], pa.list_(pairs)
        )

    return F.arrow_udf(fields, "array<struct<tag int, wire_type int>>")(F.col(c) if isinstance(c, str) else c)


def _varint(v: int) -> bytes:
    v &= _MASK64
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_message(values: Sequence, spec: Sequence[FieldSpec]) -> bytes:
    """Encode field values (in spec order) as a canonical proto3 payload."""
    out = bytearray()
    for (_, tag, ftype), v in sorted(zip(spec, values), key=lambda p: p[0][1]):
        if v is None:
            continue
        wire = _TYPES[ftype][0]
        if wire == 0:
            if ftype in ("sint64", "sint32"):
                v = (v << 1) ^ (v >> 63)
            v = int(v)
            if v == 0:
                continue
            out += _varint(tag << 3) + _varint(v)
        elif wire == 1:
            raw = struct.pack("<d", v) if ftype == "double" else struct.pack("<q", _signed(int(v), 64))
            if raw == b"\x00" * 8:
                continue
            out += _varint(tag << 3 | 1) + raw
        elif wire == 5:
            raw = struct.pack("<f", v) if ftype == "float" else struct.pack("<i", _signed(int(v), 32))
            if raw == b"\x00" * 4:
                continue
            out += _varint(tag << 3 | 5) + raw
        else:
            raw = v.encode("utf-8") if isinstance(v, str) else bytes(v)
            if not raw:
                continue
            out += _varint(tag << 3 | 2) + _varint(len(raw)) + raw
    return bytes(out)


def message_struct(spec: Sequence[FieldSpec], with_error: bool = True) -> StructType:
    """The Spark struct a decoded payload becomes."""
    fields = [StructField(name, _TYPES[ftype][1]) for name, _, ftype in spec]
    if with_error:
        fields.append(StructField(ERROR_FIELD, StringType()))
    return StructType(fields)


def _arrow_type(dt: DataType):
    return {
        LongType: pa.int64(),
        IntegerType: pa.int32(),
        DoubleType: pa.float64(),
        FloatType: pa.float32(),
        StringType: pa.string(),
        BinaryType: pa.binary(),
        BooleanType: pa.bool_(),
    }[type(dt)]


def _decode_batch(values: Iterable, spec: Sequence[FieldSpec]):
    """Decode payloads one by one, and name what is wrong with those that do not decode."""
    by_tag = _tag_index(spec)
    rows = [([None] * len(spec), None) if v is None else decode_message(v, spec, by_tag) for v in values]
    out_type = message_struct(spec)
    arrays = [pa.array([row[i] for row, _ in rows], type=_arrow_type(f.dataType)) for i, f in enumerate(out_type.fields[:-1])]
    return pa.StructArray.from_arrays([*arrays, pa.array([error for _, error in rows], pa.string())], names=out_type.names)


def decode_array(values: pa.Array, spec: Sequence[FieldSpec]) -> pa.Array:
    """Decode an Arrow array of payloads: column by column, and one by one only those that this cannot read."""
    columns, read = decode_columns(values.cast(pa.binary()), spec)
    out_type = message_struct(spec)
    columns = [column.cast(_arrow_type(field.dataType)) for column, field in zip(columns, out_type.fields)]
    found = pa.StructArray.from_arrays([*columns, pa.nulls(len(values), pa.string())], names=out_type.names)
    if read.all():
        return found
    rest = _decode_batch(values.filter(pa.array(~read)).to_pylist(), spec)
    order = np.arange(len(values))
    order[~read] = len(values) + np.arange(len(rest))
    return pa.concat_arrays([found, rest]).take(pa.array(order))


def decode_payload(c: Column | str, spec: Sequence[FieldSpec]) -> Column:
    """Decode a binary payload column into a struct of the message's fields plus ``error``.

    The function is marked as not repeatable, so that a filter on a decoded field stays above
    the decoding and no payload is decoded twice. Equal payloads of a batch are decoded once.
    """
    spec = tuple(spec)
    return_type = message_struct(spec)

    def decode(values: pa.Array) -> pa.Array:
        coded = values.dictionary_encode(null_encoding="encode")
        return decode_array(coded.dictionary, spec).take(coded.indices)

    udf = F.arrow_udf(decode, return_type).asNondeterministic()
    return udf(F.col(c) if isinstance(c, str) else c)


def encode_payload(c: Column | str, spec: Sequence[FieldSpec]) -> Column:
    """Encode a struct column (fields named as in ``spec``) as a canonical payload."""
    spec = tuple(spec)

    def encode(rows: pa.Array) -> pa.Array:
        return encode_columns(rows, spec)

    udf = F.arrow_udf(encode, BinaryType())
    return udf(F.col(c) if isinstance(c, str) else c)


def spec_from_rows(rows: Iterable) -> tuple[FieldSpec, ...]:
    """A message spec from rows with ``field``, ``tag`` and ``field_type``, in tag order."""
    spec = sorted(((r["field"], int(r["tag"]), r["field_type"]) for r in rows), key=lambda s: s[1])
    for name, _, ftype in spec:
        if ftype not in _TYPES:
            raise ValueError(f"unsupported field type {ftype!r} for field {name!r}")
    return tuple(spec)


ship_by_value(__name__)
