"""Fingerprints, exact copies, SentencePiece, token counts and languages against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logtables.llm import exact_dedup, language, pieces, simhash, token_counts

SCHEMA = "doc_id bigint, text string, lang string, component_id string, kept int, n_tokens int"
ODD_TEXTS = [None, "", " \n\t", "one", "one two", "ONE  two", "A b c d", "a b\u000bc d", " ", "x" * 50_000, "ab " * 20_000, "É \U0001f600 漢", "12 34"]


def table(spark, texts, langs=None):
    rows = [(i, text, (langs or {}).get(i), "clash", 1, 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_fingerprint(text: str, words: int = 3) -> int:
    tokens = text.encode().lower().split()
    count = max(1, len(tokens) - words + 1) if tokens else 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i : i + words]), 42) for i in range(count)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > count)


def test_fingerprint_equals_plain_version():
    for text in [t for t in ODD_TEXTS if t is not None]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 5])
def test_every_close_pair_agrees_in_a_part(max_bits):
    rng = random.Random(max_bits)
    sample = np.array([rng.getrandbits(64) | 0xFFF for _ in range(300)], np.uint64)
    for rows in (10, 10**6, 10**11):
        parts = simhash.plan_parts(sample, rows, max_bits)
        for _ in range(200):
            flipped = rng.sample(range(64), rng.randint(0, max_bits))
            assert any(sum(bit in part.bits for bit in flipped) <= part.threshold for part in parts)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["red", "blue", "green", "grey", "pink"]
    texts = ODD_TEXTS + ODD_TEXTS[:5] + [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(150)]
    found = {row["doc_id"]: row for row in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [plain_fingerprint(text or "") for text in texts]
    low = list(range(len(texts)))
    for _ in texts:
        low = [min(low[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == low


def test_exact_duplicates_equal_plain_version(spark):
    texts = [*ODD_TEXTS, "one ", "o n e", "a b  c d", "a b c d", None, "ab" * 20_000, *["same"] * 30]
    found = {row["doc_id"]: row for row in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    bare = ["".join(c for c in text or "" if c not in " \t\n\v\f\r") for text in texts]
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (keep, len(group), i == keep)


def test_exact_duplicates_without_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = exact_dedup.exact_duplicates(table(spark, ["a", "a ", "b"])).orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(row["keep_id"], row["group_size"]) for row in found] == [(1, 2), (1, 2), (2, 1)]


def test_pieces_equal_the_library(spark, model_path):
    rng = random.Random(5)
    bits = ["a", "the", " ", "  ", "\n", "\r", ";", pieces.SPACE, "é", "é", "漢", "\U0001f600", "\0", "<s>", "<0x0A>", "ing", "//"]
    texts = [*ODD_TEXTS, *("".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(2000))]
    docs = table(spark, texts)
    encoded = docs.select("doc_id", "text", pieces.encode_pieces(spark, F.col("text"), model_path).alias("ids"))
    found = encoded.select("*", pieces.decode_pieces(spark, F.col("ids"), model_path).alias("decoded")).collect()
    library = pieces.PieceModel(open(model_path, "rb").read()).library
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids) == (row["text"] or "").replace(pieces.SPACE, " ")


def test_decoding_any_ids_equals_the_library(model_path):
    import pyarrow as pa

    model = pieces.PieceModel(open(model_path, "rb").read())
    rng = random.Random(6)
    lists = [[rng.choice([rng.randrange(32000), rng.randrange(3, 259), 0, 1, 2, 259]) for _ in range(rng.randint(0, 8))] for _ in range(5000)]
    assert model.decode_all(pa.array([*lists, None], pa.list_(pa.int32()))) == [*map(model.library.decode, lists), None]


def test_every_kind_of_part_is_confirmed_by_the_library(model_path):
    import pyarrow as pa

    model = pieces.PieceModel(open(model_path, "rb").read())
    encoder = pieces._Encoder(model)
    parts = ["\n", "\n\n\n", "word", "漢", pieces.SPACE, pieces.SPACE * 3, f"{pieces.SPACE}word"]
    merged = [model.merge(part) for part in parts]
    encoder._confirm(parts, merged)
    for part, ids in zip(parts, merged):
        with pytest.raises(ValueError):
            encoder._confirm([part], [[*ids, 300]])
    lists = pa.array([merged[2], None, merged[6], []], pa.list_(pa.int32()))
    assert model.decode_confirmed(lists) == ["word", None, "word", ""]
    model.surfaces[merged[2][0]] = b"other"
    with pytest.raises(ValueError):
        model.decode_confirmed(lists)


def test_parts_merge_alike_alone_and_together(model_path):
    model = pieces.PieceModel(open(model_path, "rb").read())
    rng = random.Random(7)
    parts = ["".join(rng.choices("aeinrsté一", k=9)) for _ in range(500)]
    assert model.merge_together(parts) == [model.merge(part) for part in parts]


def test_token_counts_equal_the_best_of_all_segmentations(spark, model_path):
    vocabulary = token_counts.UnigramVocabulary(open(model_path, "rb").read())

    def best(token: str) -> set[int]:
        options = []
        for cuts in itertools.product([0, 1], repeat=len(token) - 1):
            ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(token)]
            cut = [token[a:b] for a, b in zip([0, *ends], ends)]
            if all(piece in vocabulary.scores or len(piece) == 1 for piece in cut):
                score = sum(vocabulary.scores.get(piece, vocabulary.unknown) for piece in cut)
                options.append((score, sum(1 if p in vocabulary.scores else len(p.encode()) for p in cut)))
        return {count for score, count in options if score == max(options)[0]}

    rng = random.Random(8)
    tokens = sorted({token_counts.SPACE + "".join(rng.choices("aeinrst\U0001f600", k=rng.randint(1, 7))) for _ in range(300)})
    assert all(count in best(token) for token, count in zip(tokens, vocabulary.count_all(tokens)))
    rows = token_counts.token_counts(table(spark, [*ODD_TEXTS, "in the", "in the in"]), model_path).orderBy("doc_id").collect()
    assert [row["n_tokens"] for row in rows[:2]] == [0, 0]
    assert rows[-2]["n_tokens"] == sum(vocabulary.count_all(["▁in", "▁the"]))
    assert rows[-1]["n_pretokens"] == 3


def test_gradients_equal_differences():
    network = language.new_network(["a", "b"], 5, 1)
    exact = language.Network(["a", "b"], *(language.Direction(*(w.astype(float) for w in d)) for d in network[1:3]), network.out.astype(float))
    octets = np.random.default_rng(0).integers(97, 100, (7, 4)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0, 1, 0, 0])
    for weights, slopes in zip(exact.weights, language.gradients(exact, octets, labels)[1]):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        sides = []
        for step in (0.01, -0.02):
            weights[at] += step
            sides.append(language.gradients(exact, octets, labels)[0])
        weights[at] += 0.01
        assert slopes[at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.05, abs=1e-4)


def test_languages_of_held_out_documents(spark):
    rng = random.Random(9)
    syllables = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "ber"]}
    langs = {i: rng.choice(["xa", "xb"]) for i in range(300)}
    texts = [" ".join("".join(rng.choices(syllables[langs[i]], k=3)) for _ in range(20)) for i in range(300)]
    docs = table(spark, texts + ODD_TEXTS, langs)
    network = language.fit_languages(docs.where("doc_id < 200"))
    found = language.identify_languages(docs, network).orderBy("doc_id").collect()
    assert np.mean([row["lang_pred"] == langs[row["doc_id"]] for row in found[200:300]]) > 0.95
    assert all(0 <= row["score"] <= 1 for row in found)
    for row, text in zip(found[300:], ODD_TEXTS):
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))


def test_languages_are_learned_from_long_documents_and_without_ids(spark):
    books = table(spark, ["kato miru " * 1000, "schein berung " * 1000], {0: "xa", 1: "xb"})
    texts, labels = language.training_sample(books, "doc_id", "text", "lang", 2000, 4000)
    assert sorted(labels) == ["xa", "xb"] and {len(text) for text in texts} == {4000}
    nameless = spark.range(3000).selectExpr("CAST(NULL AS bigint) AS doc_id", "concat('word ', id) AS text", "'xa' AS lang")
    assert len(language.training_sample(nameless, "doc_id", "text", "lang", 2000, 4000)[0]) > 1000


def test_long_runs_are_learned_to_their_end(monkeypatch):
    seen = set()
    slopes = language.gradients
    monkeypatch.setattr(language, "gradients", lambda network, octets, labels: seen.update(octets.ravel().tolist()) or slopes(network, octets, labels))
    language.train(["a" * 32 + "b" * 32 + "c" * 32, "d" * 32], ["xa", "xb"], steps=50)
    assert bytes(sorted(seen)) == b"abcd"


def test_rare_languages_are_learned(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('word ', id) AS text", "if(id % 5000 = 7, concat('x', id), 'en') AS lang")
    texts, labels = language.training_sample(docs, "doc_id", "text", "lang", 2000, 4000)
    assert set(labels) == {"en", "x7", "x5007", "x10007", "x15007"}
    assert len(texts) == 404
    copies = docs.selectExpr("CAST(NULL AS bigint) AS doc_id", "'word' AS text", "'en' AS lang")
    assert language.training_sample(copies, "doc_id", "text", "lang", 2000, 4000) == (["word"], ["en"])


def test_empty_tables(spark, model_path):
    empty = table(spark, [])
    network = language.fit_languages(empty)
    assert simhash.near_duplicates(empty).count() == 0
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert token_counts.token_counts(empty, model_path).count() == 0
    assert language.identify_languages(empty, network).count() == 0
    assert language.identify_languages(table(spark, ["word"]), network).first()["lang_pred"] == "und"
    assert empty.select(pieces.encode_pieces(spark, F.col("text"), model_path)).count() == 0


def test_a_filter_on_the_language_labels_each_text_once(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "4711")], "doc_id bigint, text string")
    network = language.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    found = docs.select("*", language.language_of(spark, F.col("text"), network).alias("found")).where("found.has_letter")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and [r.doc_id for r in found.collect()] == [1]
