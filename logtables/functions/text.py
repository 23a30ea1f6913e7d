"""Text decoding, case folding and tokenizing, as built-in column expressions.

Tokenizing follows the word count's rules: lower-case the line, then split it at maximal
runs of non-word characters, where word characters are those of Java's Unicode ``\\w``
(Alphabetic, Mn, Mc, Me, Nd, Pc, and the two joiners U+200C and U+200D). Like Java's
``Pattern.split``, a line that is empty or starts with a separator gets a leading empty
token, trailing empty tokens are dropped, and a non-empty line of only separators gets no
token at all. A null line gets no tokens.

``split`` on ``\\W+`` is not used: it keeps trailing empty tokens. Extracting the word runs
and prepending the leading empty token where the rules call for one gives the same tokens
as ``Pattern.split`` on every input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) turns on Unicode character classes.
WORD_RUN = r"(?U)\w+"
LEADING_SEPARATOR_BEFORE_WORD = r"(?U)\A\W+\w"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal ill-formed subsequence becoming one U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def lower_text(c: Column | str) -> Column:
    """Unicode's full, locale-independent lower-case mapping (final sigma included)."""
    return F.lower(_col(c))


def split_words(c: Column | str, keep_empty: bool = True) -> Column:
    """Split an already lower-cased line into word tokens, as ``Pattern.split`` does."""
    c = _col(c)
    words = F.regexp_extract_all(c, F.lit(WORD_RUN), 0)
    if not keep_empty:
        return words
    leading_empty = (c == F.lit("")) | c.rlike(LEADING_SEPARATOR_BEFORE_WORD)
    return F.when(leading_empty, F.concat(F.array(F.lit("")), words)).otherwise(words)


def tokenize(c: Column | str, keep_empty: bool = True) -> Column:
    """Lower-case a text column and split it into an array of word tokens."""
    return split_words(lower_text(c), keep_empty=keep_empty)


def tokenize_bytes(c: Column | str, keep_empty: bool = True) -> Column:
    """Tokenize UTF-8 bytes, repairing invalid sequences first."""
    return tokenize(decode_utf8(c), keep_empty=keep_empty)
