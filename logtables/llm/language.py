"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads every run of letters byte by byte in both directions and labels each byte with
language probabilities. A document's probabilities are the mean over all its bytes. A run's labels
depend on the run alone, so a task works each different run out once. Training is numpy code on
the session's own process, over a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.llm.tables import TokenTable, chunks

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
#: A longer run of letters is read in pieces of so many bytes.
RUN_BYTES = 32
#: Places that each language has in a training sample, however many languages there are.
LEAST_DOCUMENTS = 50


class Direction(NamedTuple):
    """Weights of one reading direction: bytes to gates, state to gates."""

    bytes_: np.ndarray  # 256 x 3 hidden: update, reset, candidate
    state: np.ndarray  # hidden x 3 hidden


class Network(NamedTuple):
    """A trained network."""

    languages: list[str]
    ahead: Direction
    back: Direction
    out: np.ndarray  # 2 hidden + 1 x languages

    @property
    def weights(self) -> list[np.ndarray]:
        return [*self.ahead, *self.back, self.out]


def new_network(languages: list[str], hidden: int, seed: int) -> Network:
    rng = np.random.default_rng(seed)

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

    one, other = (Direction(weights(256, 3 * hidden), weights(hidden, 3 * hidden)) for _ in range(2))
    return Network(languages, one, other, weights(2 * hidden + 1, len(languages)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(weights: Direction, octets: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte (``length x rows x hidden``), and what training needs of each step."""
    hidden = len(weights.state)
    state = np.zeros((len(octets), hidden), np.float32)
    states, steps = np.empty((octets.shape[1], len(octets), hidden), np.float32), []
    for at in range(octets.shape[1]):
        given = weights.bytes_[octets[:, at]]
        gates = _sigmoid(given[:, : 2 * hidden] + state @ weights.state[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        candidate = np.tanh(given[:, 2 * hidden :] + (reset * state) @ weights.state[:, 2 * hidden :])
        steps.append((state, update, reset, candidate))
        state = state + update * (candidate - state)
        states[at] = state
    return states, steps


def _read_back(weights: Direction, octets: np.ndarray, steps: list, errors: np.ndarray) -> Direction:
    """Backpropagation through time: gradients of the weights from those of every state."""
    hidden = len(weights.state)
    by_byte, by_state = np.zeros_like(weights.bytes_), np.zeros_like(weights.state)
    carried = np.zeros_like(errors[0])
    for at in range(len(steps) - 1, -1, -1):
        state, update, reset, candidate = steps[at]
        error = errors[at] + carried
        to_candidate = error * update * (1 - candidate**2)
        to_reset_state = to_candidate @ weights.state[:, 2 * hidden :].T
        to_update = error * (candidate - state) * update * (1 - update)
        to_reset = to_reset_state * state * reset * (1 - reset)
        to_gates = np.concatenate([to_update, to_reset], axis=1)
        by_state[:, : 2 * hidden] += state.T @ to_gates
        by_state[:, 2 * hidden :] += (reset * state).T @ to_candidate
        np.add.at(by_byte, octets[:, at], np.concatenate([to_gates, to_candidate], axis=1))
        carried = error * (1 - update) + to_reset_state * reset + to_gates @ weights.state[:, : 2 * hidden].T
    return Direction(by_byte, by_state)


def label_bytes(network: Network, octets: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte of equally long runs: ``length x rows x languages``."""
    return _labelled(network, octets)[0]


def _labelled(network: Network, octets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, ahead_steps = _read(network.ahead, octets)
    back, back_steps = _read(network.back, octets[:, ::-1])
    states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
    scores = states @ network.out
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), states, ahead_steps, back_steps


def gradients(network: Network, octets: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross entropy over all bytes, and its gradient for every weight."""
    found, states, ahead_steps, back_steps = _labelled(network, octets)
    count, rows = found.shape[0] * found.shape[1], np.arange(len(labels))
    loss = -float(np.log(np.maximum(found[:, rows, labels], 1e-9)).mean())
    errors = found.copy()
    errors[:, rows, labels] -= 1
    errors /= count
    hidden = len(network.ahead.state)
    to_states = errors @ network.out.T
    ahead = _read_back(network.ahead, octets, ahead_steps, to_states[:, :, :hidden])
    back = _read_back(network.back, octets[:, ::-1], back_steps, to_states[::-1, :, hidden : 2 * hidden])
    return loss, [*ahead, *back, np.tensordot(states, errors, ([0, 1], [0, 1]))]


def runs_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return LETTERS.findall(text.lower())


def pieces_of(run: str) -> list[bytes]:
    """A run of letters in the pieces that the network reads."""
    octets = run.encode("utf-8", "replace")
    return [octets[at : at + RUN_BYTES] for at in range(0, len(octets), RUN_BYTES)]


def train(texts: list[str], labels: list[str], hidden: int = 16, steps: int = 400, rows: int = 256, seed: int = 7) -> Network:
    """Fit a network on labelled texts with Adam; every language gets the same weight."""
    languages = sorted(set(labels))
    network = new_network(languages, hidden, seed)
    by_length: dict[int, list[list[bytes]]] = {}
    for text, label in zip(texts, labels):
        for run in runs_of(text):
            for piece in pieces_of(run):
                by_length.setdefault(len(piece), [[] for _ in languages])[languages.index(label)].append(piece)
    if not by_length:
        return network
    rng = np.random.default_rng(seed)
    lengths = sorted(by_length)
    weight = np.array([n * sum(map(len, by_length[n])) for n in lengths], float)
    means, squares = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, steps + 1):
        groups = by_length[int(rng.choice(lengths, p=weight / weight.sum()))]
        filled = [i for i, group in enumerate(groups) if group]
        chosen = rng.choice(filled, rows)
        runs = b"".join(groups[i][int(rng.integers(len(groups[i])))] for i in chosen)
        _, slopes = gradients(network, np.frombuffer(runs, np.uint8).reshape(rows, -1), chosen)
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, slope, mean, square in zip(network.weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


class _Labeller:
    """Pools the labels of texts in one task, remembering the runs of letters it has met."""

    def __init__(self, network: Network):
        self.network = network
        self.table = TokenTable(self._add, self._clear)
        self._clear()

    def _clear(self) -> None:
        self.sums = np.zeros((0, len(self.network.languages) + 1), np.float32)

    def _add(self, runs: list[str]) -> None:
        """Store each run's summed byte probabilities and its number of bytes."""
        pieces: dict[int, tuple[list[int], list[bytes]]] = {}
        for row, run in enumerate(runs):
            for piece in pieces_of(run):
                rows, held = pieces.setdefault(len(piece), ([], []))
                rows.append(row)
                held.append(piece)
        sums = np.zeros((len(runs), self.sums.shape[1]), np.float32)
        for size, (rows, held) in pieces.items():
            for at in range(0, len(rows), 4096):
                octets = np.frombuffer(b"".join(held[at : at + 4096]), np.uint8).reshape(-1, size)
                np.add.at(sums[:, :-1], rows[at : at + 4096], label_bytes(self.network, octets).sum(axis=0))
                np.add.at(sums[:, -1], rows[at : at + 4096], size)
        self.sums = np.concatenate([self.sums, sums])

    def label(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities of each text; zeros where it has no letter."""
        split = [runs_of(text) for text in texts]
        rows = self.table.rows([run for runs in split for run in runs])
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        pooled = np.zeros((len(texts), self.sums.shape[1]))
        for column in range(pooled.shape[1]):
            totals = np.concatenate([[0.0], np.cumsum(self.sums[rows, column], dtype=np.float64)])
            pooled[:, column] = np.diff(totals[ends], prepend=0)
        return pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)


def excerpt(text: Column, chars: int, draw: Column) -> Column:
    """A text of up to ``chars`` characters whole; of a longer one, as many from a place that ``draw`` picks."""
    start = F.pmod(draw, F.greatest(F.length(text) - chars + 1, F.lit(1)))
    return F.substring(text, start.cast("int") + 1, F.lit(chars))


def training_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str, limit: int, max_chars: int) -> tuple[list[str], list[str]]:
    """Labelled documents of every language; of long ones, ``max_chars`` characters.

    The languages share ``limit`` documents evenly, but each has room for ``LEAST_DOCUMENTS``. A hash
    of id and text deals a language's documents to its places, and the smallest hash takes the place.
    """
    usable = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    places = max(LEAST_DOCUMENTS, limit // max(1, usable.select(label_col).distinct().count()))
    drawn = usable.select(
        F.col(label_col).alias("label"), F.xxhash64(id_col, text_col).alias("draw"),
        excerpt(F.col(text_col), max_chars, F.xxhash64(text_col)).alias("text"),
    )
    # One row per place: a broadcast bounded by the number of languages.
    taken = drawn.groupBy("label", F.pmod("draw", F.lit(places)).alias("place")).agg(F.min("draw").alias("draw")).drop("place")
    chosen = drawn.join(F.broadcast(taken), ["label", "draw"], "left_semi").dropDuplicates(["label", "draw"])
    found = chosen.orderBy("label", "draw").select("text", "label").toArrow()
    return found[0].to_pylist(), found[1].to_pylist()


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
    limit: int = 2000, max_chars: int = 4000,
) -> Network:
    """Train on a bounded sample of labelled documents; without any, every text is undetermined."""
    return train(*training_sample(docs, id_col, text_col, label_col, limit, max_chars))


def language_of(spark: SparkSession, text: Column, network: Network) -> Column:
    """``struct<lang_pred, score, has_letter>`` of a text column, from whole texts alone.

    ``score`` is the mean probability of the predicted language over the text's letters. Null
    texts and texts without a letter get ``und`` and 0, and so do all texts if the network knows no
    language; ``has_letter`` tells them apart. Of equal languages the first in order wins.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang_pred:string,score:double,has_letter:boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = _Labeller(shared.value)
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch.to_pylist()
            found = [labeller.label(part) for part in chunks(texts)] if len(names) > 1 else []
            pooled = np.concatenate(found) if found else np.zeros((len(batch), 1))
            score = pooled.max(axis=1)
            best = np.where(score > 0, pooled.argmax(axis=1), len(names) - 1)
            letters = [LETTERS.search(text or "") is not None for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0), pa.float64()), pa.array(letters, pa.bool_())],
                ["lang_pred", "score", "has_letter"],
            )

    # So marked, it is not run a second time for a filter on its result.
    return identify.asNondeterministic()(text.cast("string"))


def identify_languages(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every document; see ``language_of``."""
    found = language_of(docs.sparkSession, F.col(text_col), network)
    return docs.select(id_col, found.alias("found")).select(id_col, "found.lang_pred", "found.score")
