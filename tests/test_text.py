"""Text decoding, case folding and tokenizing, and the word-count jobs built on them."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from logtables.functions.text import decode_utf8, lower_text, tokenize
from logtables.operators.phrases import phrase_mentions
from logtables.plans import movies, text
from tests.helpers import distinct_records, table_rows

TOKEN_CASES = [
    ("", [""]),
    ("!!!", []),
    (" a", ["", "a"]),
    ("a.", ["a"]),
    ("Hello, World!", ["hello", "world"]),
    ("don't stop", ["don", "t", "stop"]),
    ("snake_case 3.14", ["snake_case", "3", "14"]),
    ("Straße ÉTÉ", ["straße", "été"]),
    ("你好，世界", ["你好", "世界"]),
    ("x²y", ["x", "y"]),
    ("a‍b‌c", ["a‍b‌c"]),
    ("\tTabbed\nline", ["", "tabbed", "line"]),
    (None, None),
]

# Word characters of the tokenizer: Alphabetic, marks, decimal digits, connector
# punctuation, and the two joiners.
WORD = regex.compile(r"[\p{Alphabetic}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}‌‍]+")


def python_tokens(line: str) -> list[str]:
    lowered = line.lower()
    words = WORD.findall(lowered)
    if lowered == "" or (WORD.match(lowered) is None and words):
        return ["", *words]
    return words


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r.i: r.tokens for r in df.select("i", tokenize("t").alias("tokens")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


def test_python_tokens_agree_on_cases():
    for line, expected in TOKEN_CASES:
        if line is not None:
            assert python_tokens(line) == expected


def test_decoding_repairs_and_lowercase_is_full_mapping(spark):
    # Made up for the test: two byte strings with invalid UTF-8, one valid line, one null.
    raw = [b"ok\xc3(", b"\xf0\x9f\x98", "İSTANBUL ΟΔΟΣ".encode(), None]
    df = spark.createDataFrame([(b,) for b in raw], "b binary")
    out = df.select(decode_utf8("b").alias("line")).select("line", lower_text("line").alias("low")).collect()
    assert [r.line for r in out] == [b.decode("utf-8", "replace") if b is not None else None for b in raw]
    assert out[2].low == "i̇stanbul οδος"
    assert out[3].low is None


def test_word_count_matches_brute_force(spark, odd):
    records = [r for r in distinct_records(table_rows(os.path.join(odd, "text_log.parquet"))) if r["value"] is not None]
    expected = Counter(t for r in records for t in python_tokens(r["value"].decode("utf-8", "replace")))
    got = {r.word: r["count"] for r in text.word_count_batch(spark, odd).collect()}
    assert got == dict(expected)


def test_history_counts_rise_to_the_total(spark, odd):
    history = text.word_count_history(spark, odd, bucket_seconds=600)
    totals = {r.word: r["count"] for r in text.word_count_batch(spark, odd).collect()}
    last = {r.word: r.m for r in history.groupBy("word").agg(F.max("count").alias("m")).collect()}
    assert last == totals
    # Counts are 1..n per word with no gaps or repeats.
    bad = history.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("count").alias("d"), F.min("count").alias("lo")
    ).where("n != d or lo != 1")
    assert bad.count() == 0


def test_history_is_in_record_order(spark, small):
    rows = table_rows(os.path.join(small, "text_log.parquet"))
    records = sorted(
        (r for r in distinct_records(rows) if r["value"] is not None),
        key=lambda r: (r["timestamp"], r["partition"], r["offset"]),
    )
    seen: Counter = Counter()
    expected = {}
    for r in records:
        for pos, tok in enumerate(python_tokens(r["value"].decode("utf-8", "replace"))):
            seen[tok] += 1
            expected[(r["partition"], r["offset"], pos)] = (tok, seen[tok])
    got = {(r.partition, r.offset, r.pos): (r.word, r["count"]) for r in text.word_count_history(spark, small, 300).collect()}
    assert got == expected


def test_line_reports(spark, odd):
    records = [r for r in distinct_records(table_rows(os.path.join(odd, "text_log.parquet"))) if r["value"] is not None]
    stats = {(r.partition, r.offset): r for r in text.line_statistics(spark, odd).collect()}
    for r in records:
        s = stats[(r["partition"], r["offset"])]
        line = r["value"].decode("utf-8", "replace")
        assert s.bytes == len(r["value"]) and s.chars == len(line)
        assert s.tokens == len(python_tokens(line))
        try:
            r["value"].decode("utf-8")
            assert s.valid_utf8
        except UnicodeDecodeError:
            assert not s.valid_utf8
    n = len(records)
    lines_with = Counter(w for r in records for w in set(python_tokens(r["value"].decode("utf-8", "replace"))) if w)
    df = {r.word: (r.lines, r.idf) for r in text.document_frequency(spark, odd).collect()}
    assert {w: v[0] for w, v in df.items()} == dict(lines_with)
    for w, (lines, idf) in df.items():
        assert idf == pytest.approx(math.log(n / lines))


def test_bigrams_and_totals(spark, odd):
    records = [r for r in distinct_records(table_rows(os.path.join(odd, "text_log.parquet")))]
    pairs: Counter = Counter()
    tokens = []
    for r in records:
        if r["value"] is None:
            continue
        toks = python_tokens(r["value"].decode("utf-8", "replace"))
        tokens += toks
        kept = [t for t in toks if t]
        pairs.update(zip(kept, kept[1:]))
    got = {(r.first, r.second): r["count"] for r in text.bigram_counts(spark, odd).collect()}
    assert got == dict(pairs)
    totals = text.distinct_word_count(spark, odd).first()
    assert totals.records == len(records)
    assert totals.tokens == len(tokens)
    assert totals.distinct_words == len(set(tokens))
    assert totals.empty_tokens == tokens.count("")


def test_top_words_order(spark, odd):
    counts = Counter(
        t
        for r in distinct_records(table_rows(os.path.join(odd, "text_log.parquet")))
        if r["value"] is not None
        for t in python_tokens(r["value"].decode("utf-8", "replace"))
        if t
    )
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.word, r["count"]) for r in text.top_words(spark, odd).orderBy("rank").collect()]
    assert got == expected


def test_count_log_round_trip(spark, odd):
    rows = text.count_log_roundtrip(spark, odd).collect()
    assert rows and all(r.word == r.decoded_word for r in rows)
    counts = {r.word: r["count"] for r in text.word_count_batch(spark, odd).collect()}
    assert "" in counts
    assert {r.word: r.decoded_count for r in rows} == counts
    log = {bytes(r.key): bytes(r.value) for r in text.word_count_changelog_log(spark, odd).collect()}
    assert log == {w.encode(): c.to_bytes(8, "big", signed=True) for w, c in counts.items()}


def places(words: list[str], phrase: list[str]) -> int:
    return sum(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


def test_phrases_are_found_wherever_their_words_stand_in_order(spark):
    phrases = [["a"], ["a", "b"], ["a", "b", "a"], list("abab"), list("aaaaa"), list("abcabca"), list("abcdefgh"), []]
    lines = [list("ababab"), list("aaaaaaa"), list("abcabcabca"), list("abcdefgh"), list("abcxdefgh"), [], ["b"]]
    found = phrase_mentions(
        spark.createDataFrame(list(enumerate(lines)), "line int, tokens array<string>"),
        spark.createDataFrame([(p,) for p in phrases * 2], "tokens array<string>"),
        ["line"],
    )
    expected = {(" ".join(p), i, n) for p in phrases if p for i, words in enumerate(lines) if (n := places(words, p))}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_movie_mentions_equal_plain_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines = []
    for row in distinct_records(table_rows(f"{folder}/text_log.parquet")):
        if row["value"] is not None:
            lines.append((" " + " ".join(t for t in python_tokens(row["value"].decode("utf-8", "replace")) if t) + " ", row["timestamp"]))
    titles = movies.decoded_latest_movies(spark, folder).where("m.error IS NULL AND length(key) = 8").select("key", "m.title").collect()
    expected = {}
    for key, title in titles:
        phrase = [t for t in python_tokens(title) if t]
        joined = f" {' '.join(phrase)} "
        held = [(places(line.split(), phrase), time) for line, time in lines if joined in line] if phrase else []
        if held:
            times = [time for _, time in held]
            expected[int.from_bytes(key, "big", signed=True)] = (title, len(held), sum(n for n, _ in held), min(times), max(times))
    found = movies.movie_mentions_in_text(spark, folder).select(
        "movie_key", "title", "lines", "mentions", F.unix_micros("first_time"), F.unix_micros("last_time")
    ).collect()
    micros = lambda time: round(time.timestamp() * 1_000_000)
    assert {row[0]: tuple(row)[1:] for row in found} == {k: (*v[:3], micros(v[3]), micros(v[4])) for k, v in expected.items()}
    assert len(found) == len(expected)
