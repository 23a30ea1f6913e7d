"""URL rules, sharding, packing, vectors, archives and the pipeline against plain versions."""

from __future__ import annotations

import gzip
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtables.llm import exact_dedup, packing, sharding, simhash, url_filter, vector_dedup, warc
from logtables.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(7, 7), (3, 2), (2, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 560)}, 2: 2, 3: 2}


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [
        url_filter.Entry("allow", "org"), url_filter.Entry("block", "example.org", "/es/"),
        url_filter.Entry("block", "example.org", "/en/1"), url_filter.Entry("allow", "example.org", "/es/a"),
        url_filter.Entry("block", "b.org", "/x"), url_filter.Entry("allow", "b.org", "/x"),
    ]
    hosts = ["", "org", "example.org", "m.example.org", "badexample.org", "b.org", "com", "org.", ".org"]
    paths = ["", "/", "/es", "/es/", "/es/b", "/es/abc/d", "/en/1", "/en/12/3", "/en/2", "/x", "/xy"]
    urls = [None, "", "no scheme", "://", *(f"HTTP://{h.upper()}{p}{q}" for h in hosts for p in paths for q in ("", "?a=://b/c", "#/es/"))]
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select(
        "url", url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path")
    )
    for row in rows.select("*", url_filter.judge_urls(spark, F.col("host"), F.col("path"), rules).alias("judged")).collect():
        rest = (row["url"] or "").partition("://")[2]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].partition("?")[0].partition("#")[0]
        assert (row["host"], row["path"]) == (host, path)
        fits = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host), len(r.path), r.verdict == "block"), default=None)
        assert tuple(row["judged"]) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_shards_have_nearly_equal_bytes(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, "hot", "hot", f"s{i % 9}"]), rng.choice([None, 0, 10, rng.randint(1, 200)])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    dimensions = {"source": sharding.category(F.col("source")), "size": sharding.magnitude(F.col("size"))}
    for shards in (1, 7):
        found = sharding.with_slots(sharding.kd_shards(docs, shards, "doc_id", "size", dimensions)).toPandas()
        assert sorted(found["doc_id"]) == list(range(3000))
        sums = found.groupby("shard")["size"].sum()
        assert list(sums.index) == list(range(shards))
        assert sums.max() - sums.min() <= 3 * 200
        assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert sharding.kd_shards(docs.limit(0), 4, "doc_id", "size", dimensions).count() == 0


def test_packing_keeps_all_documents_and_no_conflicts(spark):
    rng = random.Random(2)
    rows = [
        (i, rng.choice([None, 0, 5, rng.randint(1, 100), 250]), rng.choice([None, "hot", "hot", "b", "c"]), rng.choice([None, i, i % 5]), "clash")
        for i in range(800)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, size bigint, source string, cluster bigint, bin_id string")
    found = packing.pack_documents(docs, 100).toPandas()
    sizes = {row[0]: row[1] or 0 for row in rows}
    assert found.groupby("doc_id")["piece_size"].sum().to_dict() == sizes
    for _, held in found.groupby("bin_id"):
        held = held.sort_values(["bin_offset", "piece_size"])
        ends = (held["bin_offset"] + held["piece_size"]).tolist()
        assert ends[-1] <= 100 and all(a <= b for a, b in zip(ends, held["bin_offset"].tolist()[1:]))
        for column in (2, 3):
            values = [rows[i][column] for i in held["doc_id"] if rows[i][column] is not None]
            assert len(values) == len(set(values))
    assert packing.pack_documents(docs.limit(0), 100).count() == 0


def test_packing_takes_the_tightest_compatible_bin():
    for seed in range(200):
        rng = random.Random(seed)
        capacity = rng.choice([1, 7, 16, 30])
        sizes = sorted((rng.randint(0, capacity) for _ in range(rng.randint(0, 40))), reverse=True)
        sources, clusters = ([rng.choice([None, *range(4)]) for _ in sizes] for _ in range(2))
        offsets, bins = [], []
        for size, source, cluster in zip(sizes, sources, clusters):
            fitting = [b for b in bins if b[0] >= max(size, 1) and (source is None or source not in b[1]) and (cluster is None or cluster not in b[2])]
            chosen = min(fitting, key=lambda b: b[0], default=None)
            if chosen is None:
                bins.append(chosen := [capacity, set(), set()])
            offsets.append(capacity - chosen[0])
            chosen[0] -= size
            chosen[1].add(source)
            chosen[2].add(cluster)
        assert packing.pack_group(np.array(sizes, int), sources, clusters, capacity)[1] == offsets


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each."""
    lowest = np.arange(len(linked))
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest[None], len(linked)).min(axis=1))
        if (lower == lowest).all():
            return lowest
        lowest = lower


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((400, 16))
    near = centres[rng.integers(0, 20, 300)] + 0.05 * rng.standard_normal((300, 16))
    hot = centres[0] + 0.01 * rng.standard_normal((300, 16))
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([centres, near, hot, centres[:9], centres[:9] * 2])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf"), *[0.0] * 15], [None, *[1.0] * 15], []]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, vector string")).toPandas()
    found = found.sort_values("vec_id")
    assert found["vec_id"].tolist() == list(range(len(rows)))
    exact = np.array(vectors)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    links = np.concatenate([linked.sum(axis=1) - 1, np.zeros(len(odd))])
    assert (found["n_links"] <= links).all()
    assert found["n_links"].sum() >= 0.98 * links.sum()
    assert (found["component_id"][-len(odd) :] == found["vec_id"][-len(odd) :]).all()
    assert found["kept"].sum() < 420
    assert found["component_id"].tolist()[: len(exact)] == _components(linked).tolist()
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_large_leaves_are_cut_again(spark, monkeypatch):
    """Made-up vectors, far more than the trees are fitted on: 1,500 pairs, one dense group and strangers."""
    monkeypatch.setattr(vector_dedup, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(vector_dedup, "LEAF_LIMIT", 600)
    monkeypatch.setattr(vector_dedup, "PART_ROWS", 400)
    largest = []
    cut_again = vector_dedup.cut_again

    def watched(placed, *more):
        done = cut_again(placed, *more)
        for table in (placed, done):
            largest.append(table.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().agg(F.max("count")).first()[0])
        return done

    monkeypatch.setattr(vector_dedup, "cut_again", watched)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((6000, 64))
    apart = base[:1500] + 0.3 * rng.standard_normal((1500, 64))
    dense = base[0] + 0.05 * rng.standard_normal((100, 64))
    vectors = np.concatenate([base, apart, dense]).astype(np.float32)
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>"))
    found = found.toPandas().sort_values("vec_id")
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    links = linked.sum(axis=1) - 1
    assert largest[0] > 1000 and largest[1] < 0.7 * largest[0]
    assert (found["n_links"].to_numpy() <= links).all() and found["n_links"].sum() >= 0.95 * links.sum()
    whole = found["n_links"].to_numpy() == links
    assert whole.mean() > 0.95 and (found["component_id"].to_numpy() == _components(linked))[whole].mean() > 0.98


def test_archives_round_trip(spark, scratch):
    warc.register(spark)
    long = "long 漢 " * 300
    pages = [(1, "http://a/\r\nx", long), (2, None, long), (3, "http://b/", "short"), (4, "http://c/", "short"), (5, "http://d/", None), (6, "", "\r\n\r\n" * 9)]
    records = warc.page_records(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    records.write.format("warc").mode("append").save(scratch)
    read = spark.read.format("warc").load(scratch)
    found = {int(row["record_id"][10:-1]): row for row in read.collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6]
    assert (found[1]["record_type"], found[1]["refers_to"], found[1]["payload"]) == ("revisit", "<urn:page:2>", b"")
    assert found[1]["payload_bytes"] == len(long.encode())
    assert all(found[i]["payload"] == (pages[i - 1][2] or "").encode() for i in range(2, 7))
    revisits = read.where("record_type = 'revisit'")
    assert "payload" in read.columns and revisits.count() == 1
    assert spark.read.format("warc").option("payloads", "false").load(scratch).where("payload IS NULL").count() == 6


def test_archives_of_other_writers_are_read(spark, scratch):
    warc.register(spark)
    with open(os.path.join(scratch, "other.warc.gz"), "wb") as file:
        for number in range(3):
            body = f"{number}".encode() * 70_000
            file.write(gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"))
    found = spark.read.format("warc").load(scratch).collect()
    assert [bytes(row["payload"][:1]) for row in found] == [b"0", b"1", b"2"]
    assert {row["payload_bytes"] for row in found} == {70_000}


def test_every_record_of_plain_nested_and_single_member_archives_is_read(spark, scratch):
    warc.register(spark)
    bodies = [b"", b"\r\n\r\n", b"1" * 70_000, b"WARC/1.0\r\n", b"2" * 3_000_000, b"3"]
    content = b"".join(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(x) + x + b"\r\n\r\n" for x in bodies)
    os.makedirs(os.path.join(scratch, "a", "b"))
    for name, data in (("one.warc.gz", gzip.compress(content)), ("a/plain.warc", content), ("a/b/two.warc.gz", gzip.compress(content) * 2)):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(data)
    read = spark.read.format("warc")
    assert sorted(bytes(row["payload"]) for row in read.load(scratch).collect()) == sorted(bodies * 4)
    assert read.option("payloads", "false").load(scratch).count() == 4 * len(bodies)


def test_archives_that_were_not_committed_are_passed_over(spark, scratch):
    warc.register(spark)
    record = warc.pack_record({"WARC-Type": "resource"}, b"page" * 500)
    for name, content in (("whole.warc.gz", record), ("_left.warc.gz", record + record[:-20])):  # cut off for the test
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(content)
    assert [bytes(row["payload"]) for row in spark.read.format("warc").load(scratch).collect()] == [b"page" * 500]


def test_header_names_ignore_case_and_null_equals_nothing(spark, scratch):
    warc.register(spark)
    for number, (name, link) in enumerate([("content-length", "warc-refers-to: u\r\n"), ("CONTENT-LENGTH", "")]):
        with open(os.path.join(scratch, f"{number}.warc"), "w", newline="") as file:
            file.write(f"WARC/1.0\r\nwarc-type: resource\r\n{link}{name}: 4\r\n\r\nbody\r\n\r\n")
    read = spark.read.format("warc").load(scratch)
    assert [(row["record_type"], bytes(row["payload"])) for row in read.collect()] == [("resource", b"body")] * 2
    assert read.where("refers_to IN ('u', NULL)").count() == 1


def test_only_texts_with_a_shared_beginning_are_hashed(spark):
    """The same rows survive, and the same groups come out, whether Spark may broadcast or not."""
    beginning = "x" * 70
    texts = ["one", "two", "four", beginning + "a", beginning + "b", beginning + " a", beginning + "cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sized = docs.select("doc_id", exact_dedup.normalised(F.col("text")).alias("text"))
    sized = sized.select("*", F.length("text").alias("size"), F.xxhash64(F.substring("text", 1, exact_dedup.PREFIX)).alias("start"))
    found = []
    for limit in ("-1", "10MB"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        surviving = exact_dedup.surviving_texts(sized, exact_dedup.shared_beginnings(sized))
        assert sorted(row["doc_id"] for row in surviving.collect()) == [3, 4, 5]
        found.append(sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())))
    assert found[0] == found[1] == [(n, 5 if n == 3 else n, 2 if n in (3, 5) else 1, n != 3) for n in range(7)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline_keeps_one_document_of_each_group(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        assert kept.drop("lang").exceptAll(docs.drop("lang")).count() == 0
        docs = kept
    left = {row["doc_id"]: row["lang"] for row in docs.select("doc_id", "lang").collect()}
    assert set(left) == plain_survivors([(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()])
    packed = corpus_pipeline.run(spark, folder).select("doc_id", "bin_id").collect()
    assert {row["doc_id"] for row in packed} == set(left)
    languages: dict = {}
    for row in packed:
        languages.setdefault(row["bin_id"], set()).add(left[row["doc_id"]])
    assert {len(held) for held in languages.values()} == {1} and len(set(left.values())) > 1


def plain_survivors(docs: list[tuple]) -> set:
    """The documents that should be left: with a letter, and one of each group of equal or nearly equal texts."""
    kept: dict = {}
    for number, text in docs:
        if any(c.isalpha() for c in text or ""):
            same = re.sub("[\x20\x09-\x0d]", "", text)
            best = kept.get(same)
            if best is None or (-len(text), number) < (-len(best[1]), best[0]):
                kept[same] = (number, text)
    prints = sorted((number, simhash.fingerprint(text.encode())) for number, text in kept.values())
    root = {number: number for number, _ in prints}
    for at, (a, one) in enumerate(prints):
        for b, other in prints[at + 1 :]:
            if int(one ^ other).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {n for n, r in root.items() if n == r}


def test_language_stage_names_languages_and_drops_documents_without_a_letter(spark):
    texts = [(1, "some words", None), (2, "12 34", "xa"), (3, None, "xa"), (4, "漢字", None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.name_languages(spark, docs, "")
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 4]
    more = [(10 + n, ("alpha beta gamma " if n % 2 else "ουκ ελαβον πολιν ") * 9, "xa" if n % 2 else "xb") for n in range(40)]
    named = corpus_pipeline.name_languages(spark, spark.createDataFrame([*more, (99, "πολιν ουκ", None)], docs.schema), "")
    assert {row["lang"] for row in named.where("doc_id = 99").collect()} == {"xb"}


def test_rows_without_an_id_are_kept(spark):
    texts = ["one two", "one  two", "longer text here", "longer text  here", None, "alone in the world"]
    ids = [1, None, 2, 2, None, None]
    rows = [(i, t, "xa", "s", 1, [float(n), 1.0]) for n, (i, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, vector array<double>")
    copies = exact_dedup.exact_duplicates(docs, carry={"points": F.length("text")}).toPandas()
    assert sorted(copies["group_size"]) == [1, 1, 2, 2, 2, 2]
    assert sorted(copies["points"].dropna()) == sorted(len(t) for t in texts if t)
    assert copies["kept"].sum() == 5  # only the shorter "one two" goes; rows with the same id share a fate
    found = simhash.near_duplicates(docs).toPandas()
    assert len(found) == 6 and found["component_id"].isna().sum() == 2
    vectors = vector_dedup.near_duplicate_vectors(docs, "doc_id", "vector").toPandas()
    assert len(vectors) == 6 and vectors.loc[vectors["doc_id"].isna(), "kept"].all()
    sized = docs.withColumn("size", F.length("text")).withColumn("cluster", F.lit(None).cast("string"))
    assert packing.pack_documents(sized, 100).count() == 6
    sharded = sharding.kd_shards(sized, 2, "doc_id", "size", {"size": sharding.magnitude(F.col("size"))}, ("text",))
    assert sorted(row["text"] or "" for row in sharding.with_slots(sharded).collect()) == sorted(t or "" for t in texts)
    assert warc.page_records(docs, "doc_id", "source", "text", 5).where("record_type = 'response'").count() >= 5
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    left = {row["text"] for row in docs.collect()}
    assert {"one  two", "longer text  here", "alone in the world"} <= left


def test_extra_columns_may_have_any_name(spark):
    clashing = ["id", "row", "block", "own", "start", "slot_", "kept_id", "keep_id", "kept", "component_id", "fingerprint", "size"]
    docs = spark.range(12).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words of document "), F.col("id")).alias("text"),
        F.lit("xa").alias("lang"), F.lit("s").alias("source"), *(F.col("id").alias(name) for name in clashing if name != "id"), "id",
    )
    columns, kept = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == columns
    assert 1 <= kept.count() <= 12
    numbered = sharding.with_slots(docs.withColumn("shard", F.lit(0)))
    assert numbered.columns == [*columns, "shard", "slot"]
    assert sorted(row["slot"] for row in numbered.collect()) == list(range(12))
