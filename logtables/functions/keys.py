"""Record keys and values that carry fixed-width numbers.

Brokers' long serializer writes 8 bytes, big-endian two's complement. Both directions are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_BYTES = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_from_bytes(c: Column | str) -> Column:
    """Read 8 bytes as a big-endian signed long; null for null or any other length.

    ``conv`` to base -10 reads the hex digits as two's complement, exact at both limits.
    """
    c = _col(c)
    return F.when(F.length(c) == LONG_BYTES, F.conv(F.hex(c), 16, -10).cast("long"))


def valid_long_bytes(c: Column | str) -> Column:
    """True when the bytes are exactly a long's width; null for null."""
    c = _col(c)
    return F.length(c) == LONG_BYTES


def long_to_bytes(c: Column | str) -> Column:
    """Write a long as 8 bytes, big-endian two's complement; null stays null."""
    c = _col(c).cast("long")
    return F.unhex(F.lpad(F.hex(c), 2 * LONG_BYTES, "0"))


def utf8_bytes(c: Column | str) -> Column:
    """A string's UTF-8 bytes; the empty string gives empty bytes, null stays null."""
    return _col(c).cast("binary")
