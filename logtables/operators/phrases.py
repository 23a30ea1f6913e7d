"""Finding phrases in lines of words, as an equi-join on short runs of words.

A phrase of up to three words is one run. A longer one is cut into runs of three, the last of which
may overlap the one before it, and stands in a line wherever all its runs do. So a frequent word
inside a phrase brings no candidates, and no row carries the rest of its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 3


def phrase_text(words: Column | str) -> Column:
    """A phrase as text: its words with one space between them."""
    return F.array_join(words, " ")


def _line_runs(lines: DataFrame, line: list[str], words: str) -> DataFrame:
    """Every run of one to three words in each line, with the position of its first word."""
    shifted = [F.slice(words, i + 1, F.size(words)).alias(f"w{i}") for i in range(RUN_WORDS)]
    placed = lines.select(*line, F.posexplode_outer(F.arrays_zip(*shifted)).alias("pos", "w")).where("pos IS NOT NULL")
    next_words = [F.col(f"w.w{i}") for i in range(RUN_WORDS)]
    runs = [next_words[0]]
    for word in next_words[1:]:
        runs.append(F.concat(runs[-1], F.lit(" "), word))  # null where the line ends before
    return placed.select(*line, "pos", F.explode(F.array(*runs)).alias("run")).where("run IS NOT NULL")


def _phrase_runs(phrases: DataFrame, words: str) -> DataFrame:
    """The runs that make up each different phrase, with their places in it and their number."""
    size = F.size(words)
    full = F.sequence(F.lit(0), F.greatest(size - RUN_WORDS - 1, F.lit(0)), F.lit(RUN_WORDS))
    places = F.array_distinct(F.concat(full, F.array(F.greatest(size - RUN_WORDS, F.lit(0)))))
    cut = phrases.where(size > 0).select(words).distinct().select(words, F.size(places).alias("runs"), F.explode(places).alias("at"))
    return cut.select(
        phrase_text(words).alias("phrase"), "runs", "at", phrase_text(F.slice(words, F.col("at") + 1, RUN_WORDS)).alias("run")
    )


def phrase_mentions(lines: DataFrame, phrases: DataFrame, line: list[str], words: str = "tokens") -> DataFrame:
    """``(phrase, *line, mentions)`` for every line that holds a phrase, overlapping places counted each.

    Both tables have their words in the array column ``words``; the columns ``line`` name a line.
    """
    found = _line_runs(lines, line, words).join(_phrase_runs(phrases, words), "run")
    # Both groupings below work on this one shuffle.
    together = found.select("phrase", *line, "runs", (F.col("pos") - F.col("at")).alias("start")).repartition("phrase", *line)
    whole = together.groupBy("phrase", *line, "start", "runs").agg(F.count("*").alias("found")).where("found = runs")
    return whole.groupBy("phrase", *line).agg(F.count("*").alias("mentions"))
