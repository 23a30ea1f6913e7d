"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and what resembles them in use.

Four rules find entities by their form. These then teach the contexts in which such entities stand, and
contexts that are reliable for one kind point to identifiers that no rule knows, such as a phone number
without its country code. Contexts and identifiers score each other in turn, as nodes of a graph whose
links are occurrences.

Only DataFrame functions are used. The regular expressions read a text once from left to right, however
long a run of letters or digits is.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.session import stored

KINDS = ["email", "ip", "card", "phone"]


class Learning(NamedTuple):
    """When a context is trusted."""

    #: Times that contexts and identifiers score each other.
    turns: int = 3
    #: Share of a context's identifiers that must be of one kind.
    confidence: float = 0.9
    #: Different identifiers of the kind that a context must have.
    support: int = 5


_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# A match may begin where the one before it ended, or where a run of its first characters begins.
_FORMS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
# What may be an identifier of any kind: a name at a host, or seven digits and more with up to two marks between
# them that are no part of a word.
_IDENTIFIER = (
    rf"(?<!{_LOCAL}){_LOCAL}++@{_HOST}++|"
    r"(?<![\p{L}\p{N}])(?<![0-9][\x20().-]{1,2})[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![\p{L}\p{N}])"
)
#: The kind of what only may be an identifier.
_UNKNOWN = len(KINDS)
_MATCHES = "array<struct<kind:int,number:int,gap:int,size:int,value:string,before:string>>"


def matches_of(text: Column, kind: int, form: str) -> Column:
    """All matches of a pattern as ``array<struct<kind, number, gap, size, value, before>>``.

    ``gap`` and ``size`` are lengths in code points, of the text since the last match and of the match.
    ``before`` is the end of that text.
    """
    # The pieces between the matches and the matches themselves add up to the text.
    gaps, found = F.split(text, form), F.regexp_extract_all(text, F.lit(form), 0)
    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.transform(pairs, lambda pair, number: F.struct(
        F.lit(kind).alias("kind"), number.alias("number"), F.length(pair["gap"]).alias("gap"), F.length(pair["value"]).alias("size"),
        pair["value"].alias("value"), F.right(pair["gap"], F.lit(40)).alias("before"),
    ))


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        parts = F.transform(F.split(value, "[.]"), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def matches_by_form(text: Column) -> Column:
    """The matches of all patterns in a text. A pattern is tried only where its mark occurs."""
    forms = [*((form, text.contains(mark) if mark else text.rlike("[0-9]")) for form, mark in _FORMS.values()), (_IDENTIFIER, text.rlike("[0-9@]"))]
    none = F.array().cast(_MATCHES)
    return F.concat(*(F.when(possible, matches_of(text, kind, form)).otherwise(none) for kind, (form, possible) in enumerate(forms)))


def valid_spans(rows: DataFrame) -> DataFrame:
    """``(row, kind, start, end, value, before)`` of the valid matches in ``(row, matches)``.

    Of kind ``len(KINDS)`` are what may be identifiers and overlap no entity. The matches of a text are put in
    order by windows over that text alone.
    """
    found = rows.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    found = found.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("number")))
    valid = F.lit(True)
    for kind, name in enumerate(KINDS):
        valid = F.when(F.col("kind") == kind, _is_valid(name, F.col("value"))).otherwise(valid)
    found = found.where(valid).select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value", "before")
    entity, earlier = F.col("kind") != _UNKNOWN, (Window.unboundedPreceding, -1)
    own = Window.partitionBy("row")
    reached = F.max(F.when(entity, F.col("end"))).over(own.orderBy("start", "kind").rowsBetween(*earlier))
    following = F.min(F.when(entity, F.col("start"))).over(own.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(*earlier))
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("following", F.col("end")) >= F.col("end"))
    return found.withColumns({"reached": reached, "following": following}).where(entity | apart).drop("reached", "following")


def _context(before: Column) -> Column:
    """The last two words before an identifier, in lower case; digits count alike."""
    words = F.split(F.trim(F.regexp_replace(F.lower(before), "[0-9]", "0")), r"\s+")
    return F.array_join(F.slice(words, F.greatest(F.size(words) - 1, F.lit(1)), 2), " ")


def learned_identifiers(occurrences: DataFrame, learning: Learning) -> DataFrame:
    """``(value, kind)`` of the identifiers that stand in trusted contexts.

    ``occurrences`` has ``context``, ``value`` and ``kind``, which is null for identifiers of no known form. A
    context's score for a kind is the mean score of its identifiers; an identifier of known form scores 1 for
    its kind, and any other the mean score of its trusted contexts.
    """
    links = stored(occurrences.where("context != ''").groupBy("context", "value", "kind").agg(F.count("*").alias("n")), "contexts")
    kinds = range(len(KINDS))
    mean = [F.sum(F.col("n") * F.col(f"s{k}")) / F.sum("n") for k in kinds]
    # The graph is cut down to contexts that an identifier of unknown form shares with one of a known form.
    mixed = links.groupBy("context").agg(F.count("kind").alias("known"), F.count("*").alias("all")).where("known > 0 AND known < all")
    links = stored(links.join(mixed.select("context"), "context", "left_semi"), "contexts")
    scores = links.where("kind IS NULL").select("value", *(F.lit(0.0).alias(f"s{k}") for k in kinds)).distinct()
    for _ in range(learning.turns):
        known = [F.when(F.col("kind") == k, 1.0).otherwise(F.when(F.col("kind").isNull(), F.coalesce(f"s{k}", F.lit(0.0))).otherwise(0.0)) for k in kinds]
        scored = links.join(scores, "value", "left").select("context", "value", "n", *(score.alias(f"s{k}") for k, score in enumerate(known)))
        support = [F.count_if(F.col(f"s{k}") >= learning.confidence) for k in kinds]
        trusted = [F.when((m >= learning.confidence) & (count >= learning.support), m).otherwise(0.0) for m, count in zip(mean, support)]
        contexts = scored.groupBy("context").agg(*(t.alias(f"s{k}") for k, t in enumerate(trusted)))
        unknown = links.where("kind IS NULL").select("context", "value", "n").join(contexts, "context")
        scores = stored(unknown.groupBy("value").agg(*(m.alias(f"s{k}") for k, m in enumerate(mean))), "identifiers")
    best = F.greatest(*(F.struct(F.col(f"s{k}").alias("score"), F.lit(k).alias("kind")) for k in kinds))
    return scores.select("value", best.alias("best")).where(F.col("best.score") >= learning.confidence).select("value", "best.kind")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", learning: Learning = Learning()) -> DataFrame:
    """``(id_col, spans)`` for every row; ``spans`` are ``struct<start, kind, end, value, learned>`` in their order.

    ``kind`` counts through ``KINDS``, positions count code points and ``end`` is exclusive. Spans of one kind
    do not overlap. ``learned`` marks identifiers found by
    context, wherever they stand; they overlap no other span. A null text has no spans.
    Rows without an id, or with the same one, are treated each by itself.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    read = docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", matches_by_form(F.col("text")).alias("matches"))
    # The row numbers are stored, so they stay the same from here on.
    rows = stored(read.withColumn("row", F.monotonically_increasing_id()), "matches")
    found = stored(valid_spans(rows).withColumn("context", _context(F.col("before"))).drop("before"), "private")
    unknown = F.col("kind") == _UNKNOWN
    learned = learned_identifiers(found.withColumn("kind", F.when(~unknown, F.col("kind"))), learning)
    more = found.where(unknown).drop("kind").join(learned, "value").withColumn("learned", F.lit(True))
    spans = found.where(~unknown).withColumn("learned", F.lit(False)).unionByName(more)
    held = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "learned"))).alias("spans"))
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,value:string,learned:boolean>>")
    return rows.select("id", "row").join(held, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", nothing).alias("spans"))
