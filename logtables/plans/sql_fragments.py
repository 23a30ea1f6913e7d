"""Pieces of DuckDB SQL shared by the reference queries of the jobs."""

# An 8-byte big-endian two's-complement key as BIGINT; null for any other length.
KEY_AS_LONG = (
    "CASE WHEN octet_length({col}) = 8 THEN "
    "(('0x' || hex({col}))::UBIGINT::HUGEINT - CASE WHEN ('0x' || hex({col}))::UBIGINT "
    ">= 9223372036854775808 THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT END"
)


def key_as_long(col: str) -> str:
    return KEY_AS_LONG.format(col=col)
