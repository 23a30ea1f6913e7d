"""Payload codec: wire bytes, failure reasons, and agreement with the protobuf runtime."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtables.functions import protobuf
from logtables.functions.protobuf import (
    MOVIE,
    RATED_MOVIE,
    RATING,
    decode_message,
    decode_payload,
    encode_message,
    encode_payload,
    spec_from_rows,
)

WIRE = [
    (MOVIE, [294, "Die Hard", 1988], "08a6021208446965204861726418c40f"),
    (RATING, [294, 8.2], "08a602116666666666662040"),
    (RATED_MOVIE, [294, "Die Hard", 1988, 8.2], "08a6021208446965204861726418c40f216666666666662040"),
    (RATING, [-1, 0.0], "08ffffffffffffffffff01"),
    (RATING, [0, 0.0], ""),
]


@pytest.mark.parametrize("spec,values,hexed", WIRE)
def test_canonical_encoding(spec, values, hexed):
    assert encode_message(values, spec).hex() == hexed
    assert decode_message(bytes.fromhex(hexed), spec) == (values, None)


@pytest.mark.parametrize(
    "hexed,reason",
    [
        ("08a6", "truncated"),  # varint cut short
        ("1201ff", "bad_utf8"),  # title byte 0xff
        ("1105", "truncated"),  # fixed64 with one byte
        ("1205616263", "truncated"),  # length past the end
        ("00", "malformed"),  # field number 0
        ("0f", "malformed"),  # wire type 7
        ("0c", "malformed"),  # end of a group that never started
        ("2b0801", "truncated"),  # group without its end
        ("08ffffffffffffffffffff01", "malformed"),  # eleven-byte varint
    ],
)
def test_failure_reasons(hexed, reason):
    assert decode_message(bytes.fromhex(hexed), MOVIE) == ([None, None, None], reason)


def test_defaults_unknown_fields_and_last_wins():
    assert decode_message(b"", MOVIE) == ([0, "", 0], None)
    # Field 4 is unknown to Movie; field 1 appears twice and the last wins.
    payload = bytes.fromhex("0801") + bytes.fromhex("2005") + bytes.fromhex("0802")
    assert decode_message(payload, MOVIE) == ([2, "", 0], None)
    # A known tag with the wrong wire type is skipped like an unknown field.
    assert decode_message(bytes.fromhex("0d01020304"), MOVIE) == ([0, "", 0], None)
    # A well-formed group is skipped like any unknown field.
    assert decode_message(bytes.fromhex("2b08012c0805"), MOVIE) == ([5, "", 0], None)
    # A Rating read as a Movie need not fail.
    assert decode_message(bytes.fromhex("08a602116666666666662040"), MOVIE) == ([294, "", 0], None)


def test_negative_zero_is_written_like_the_runtime():
    assert encode_message([1, -0.0], RATING).hex() == "0801110000000000000080"


def test_agrees_with_protobuf_runtime():
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="movie_test.proto", package="t", syntax="proto3")
    m = fdp.message_type.add(name="Movie")
    types = descriptor_pb2.FieldDescriptorProto
    for name, tag, t in [("id", 1, types.TYPE_INT64), ("title", 2, types.TYPE_STRING), ("release_year", 3, types.TYPE_INT32)]:
        m.field.add(name=name, number=tag, type=t, label=types.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    movie = message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Movie"))
    rng = random.Random(7)
    for _ in range(4000):
        values = [
            rng.choice([0, 1, -1, 2**63 - 1, -(2**63), rng.randint(-(2**63), 2**63 - 1)]),
            rng.choice(["", "a", "Ünï €", "x" * 300, "你好"]),
            rng.choice([0, 1988, -5, 2**31 - 1, -(2**31)]),
        ]
        ours = encode_message(values, MOVIE)
        theirs = movie(id=values[0], title=values[1], release_year=values[2]).SerializeToString(deterministic=True)
        assert ours == theirs
        # Made up for the test: payloads truncated or with one byte overwritten.
        damaged = bytearray(ours)
        if rng.random() < 0.2:
            # A group (field 9) holding one varint, placed in front.
            damaged = bytearray(bytes.fromhex("4b08014c")) + damaged
        if damaged:
            if rng.random() < 0.5:
                damaged = damaged[: rng.randint(0, len(damaged))]
            else:
                damaged[rng.randrange(len(damaged))] = rng.randrange(256)
        decoded, err = decode_message(bytes(damaged), MOVIE)
        try:
            parsed = movie.FromString(bytes(damaged))
        except Exception:
            parsed = None
        assert (parsed is None) == (err is not None)
        if parsed is not None:
            assert decoded == [parsed.id, parsed.title, parsed.release_year]


def test_columns_round_trip(spark):
    rows = [(1, 294, "Die Hard", 1988), (2, 0, None, None), (3, -7, "ÉTÉ", -1)]
    df = spark.createDataFrame(rows, "n int, id long, title string, release_year int")
    enc = df.withColumn("value", encode_payload(F.struct("id", "title", "release_year"), MOVIE))
    dec = enc.withColumn("m", decode_payload("value", MOVIE)).orderBy("n").collect()
    assert [(r.m.id, r.m.title, r.m.release_year, r.m.error) for r in dec] == [
        (294, "Die Hard", 1988, None),
        (0, "", 0, None),
        (-7, "ÉTÉ", -1, None),
    ]
    assert dec[1].value == b""


def test_null_payload_passes_through(spark):
    # Made up for the test: a delete and a truncated payload.
    df = spark.createDataFrame([(None,), (bytes.fromhex("08a6"),)], "value binary")
    out = [r.m for r in df.select(decode_payload("value", MOVIE).alias("m")).collect()]
    assert out[0].id is None and out[0].error is None
    assert out[1].id is None and out[1].error == "truncated"


def test_spec_from_field_rows():
    rows = [
        {"field": "rating", "tag": 2, "field_type": "double"},
        {"field": "id", "tag": 1, "field_type": "int64"},
    ]
    assert spec_from_rows(rows) == RATING


EVERY_TYPE = tuple((f"f{tag}", tag, name) for tag, name in enumerate(
    ["int64", "uint64", "sint64", "int32", "uint32", "sint32", "bool", "fixed64", "sfixed64", "double", "string", "bytes", "fixed32", "sfixed32", "float"], 1
)) + (("far", 5000, "int64"),)


def _same(a, b):
    return a == b or (a != a and b != b)


def test_columns_equal_single_payloads_on_random_and_damaged_bytes():
    """Made up for the test: payloads cut short, with wrong bytes, unknown fields, groups, and fields given twice."""
    from logtables.functions.protobuf import decode_array
    from logtables.functions.wire import encode_columns

    rng = random.Random(3)
    choices = {
        "string": ["", "a", "Ünï €", "x" * 300], "bytes": [b"", b"\xff\x00"], "bool": [True, False], "double": [0.0, -0.0, 8.25, float("nan"), -1e300],
        "float": [0.0, 0.5, float("inf")], "uint32": [0, 2**32 - 1], "fixed32": [0, 2**32 - 1],
    }
    wide, narrow = [0, 1, -1, 127, 128, 2**63 - 1, -(2**63)], [0, 1, -1, 300, 2**31 - 1, -(2**31)]
    rows = [
        {name: rng.choice([None, *choices.get(kind, narrow if "32" in kind else wide)]) for name, _, kind in EVERY_TYPE}
        for _ in range(1500)
    ]
    types = pa.struct([(f.name, protobuf._arrow_type(f.dataType)) for f in protobuf.message_struct(EVERY_TYPE, with_error=False)])
    encoded = encode_columns(pa.array([*rows, None], types), EVERY_TYPE).to_pylist()
    assert encoded == [*(encode_message([row[name] for name, _, _ in EVERY_TYPE], EVERY_TYPE) for row in rows), None]
    values = [None, b""]
    for value in encoded[:-1]:
        damaged = bytearray(rng.choice([b"", b"", bytes.fromhex("4b08014c"), bytes.fromhex("98753a")]) + value + rng.choice([b"", value]))
        if damaged and rng.random() < 0.5:
            damaged[rng.randrange(len(damaged))] = rng.randrange(256)
        values.append(bytes(damaged[: rng.choice([len(damaged), len(damaged), rng.randint(0, len(damaged))])]))
    for spec in (EVERY_TYPE, MOVIE, RATING):
        for array in (pa.array(values, pa.binary()), pa.array(values, pa.binary())[700:]):
            for value, got in zip(array.to_pylist(), decode_array(array, spec).to_pylist()):
                fields, error = ([None] * len(spec), None) if value is None else decode_message(value, spec)
                assert got["error"] == error, value
                assert all(_same(got[name], field) for (name, _, _), field in zip(spec, fields)), value


def test_valid_payloads_take_no_step_of_their_own(monkeypatch):
    values = pa.array([encode_message([n, f"title {n}", n % 100], MOVIE) for n in range(5000)])
    monkeypatch.setattr(protobuf, "decode_message", None)
    assert protobuf.decode_array(values, MOVIE).field("id").to_pylist() == list(range(5000))
