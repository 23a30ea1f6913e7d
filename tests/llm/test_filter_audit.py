"""Counts of filter interactions against filters applied one after another."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from logtables.llm import filter_audit

TEXTS = [
    None, "", " \n", "short text", "LOUD", "a # b", " ".join(f"w{i}" for i in range(250)), "same " * 300,
    " ".join(f"w{i}" for i in range(199)), "X " * 100 + "y " * 100, " ".join(f"W{i}" for i in range(220)), "x" * 300_000,
    "\x0b".join(f"v{i}" for i in range(200)), "É| " * 30,
]


def failures(rows: list[tuple]) -> list[set]:
    found = []
    for number, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((other[1] or "") == text and other[0] < number for other in rows),
        }
        found.append({name for name, failed in fails.items() if failed})
    return found


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list]:
    counts: dict[tuple, list] = {}
    removed_by: Counter = Counter()
    failed = failures(rows)
    for order in map("".join, permutations("ABCDE")):
        for (number, _, part), fails in zip(rows, failed):
            gone = False
            for step, name in enumerate(order, 1):
                row = counts.setdefault((part or "", order, step), [0] * 6)
                now = name in fails and not gone
                row[2] += name in fails and gone
                gone |= now
                row[0] += not gone
                row[1] += now
                row[3] += fails == {name}
                row[4] += now and labels.get(number, (0, 0))[0] == 1
                row[5] += now and labels.get(number, (0, 0))[1] == 1
                removed_by[part or "", name] += now
    return {key: [*row, removed_by[key[0], key[1][key[2] - 1]]] for key, row in counts.items()}


def test_counts_equal_filters_applied_in_every_order(spark, scratch):
    """Smaller ids of a text arrive in later files, so earlier counts have to be taken back."""
    rng = random.Random(6)
    ids = rng.sample(range(-50, 400), 120)
    rows = [(i, rng.choice(TEXTS), rng.choice([None, "", "xa", "xb"])) for i in ids]
    labels = {i: (rng.choice([0, 1]), rng.choice([0, 1, None])) for i in ids[::2]}
    for at in range(0, 120, 20):
        part = [(*row, "clash") for row in rows[at : at + 20]]
        table = spark.createDataFrame(part, "doc_id bigint, text string, lang string, fails string")
        table.coalesce(1).write.mode("append").parquet(f"{scratch}/documents")
    marked = spark.createDataFrame([(i, *flags) for i, flags in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(spark, f"{scratch}/documents", marked)
    assert {tuple(row)[:3]: list(row)[3:] for row in found.collect()} == plain_audit(rows, labels)


def test_empty_table_and_rows_without_id(spark, scratch):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    schema = "doc_id bigint, text string, lang string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none")
    assert filter_audit.audit_filters(spark, f"{scratch}/none", labels).count() == 0
    spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (3, "a", "x")], schema).coalesce(1).write.parquet(f"{scratch}/odd")
    found = filter_audit.audit_filters(spark, f"{scratch}/odd", labels).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(row["kept"], row["removed"]) for row in found] == [(1, 2)]
