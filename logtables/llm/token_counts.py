"""Token counts under a unigram vocabulary, without keeping the tokens.

A text's best segmentation is the sum of those of its pre-tokens. Each task puts the different
pre-tokens of a batch in a trie and walks it depth first. The forward score of a node, the best
log probability of any segmentation of the characters down to it, is worked out once and serves
every pre-token that shares this beginning. Where a pre-token ends, its token count is stored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.tables import TokenTable, chunks

SPACE = "▁"
#: How much less likely than the rarest piece a character outside the vocabulary is (log units).
UNKNOWN_PENALTY = 10.0


class UnigramVocabulary:
    """Pieces with log probabilities, taken from a SentencePiece model file.

    Unigram models bring their own scores. Merge-type models only rank their pieces, so Zipf's law
    gives the probabilities: a piece's is inversely proportional to its rank. These are rounded to
    1/64, so that sums are exact and equal scores are real ties.
    """

    def __init__(self, serialized: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        usual = [
            i for i in range(library.get_piece_size())
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        ]
        scores = [library.get_score(i) for i in usual]
        if all(score <= 0 and score == int(score) for score in scores):
            total = math.log(sum(1 / rank for rank in range(1, len(usual) + 1)))
            scores = [-round(64 * (math.log(rank) + total)) / 64 for rank in range(1, len(usual) + 1)]
        self.scores = {library.id_to_piece(i): score for i, score in zip(usual, scores)}
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.scores))
        crossing = any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", piece, re.DOTALL) for piece in self.scores)
        self.pre_tokens = re.compile(
            ".+" if crossing else f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", re.DOTALL
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokens: parts of the text that no piece reaches across."""
        return self.pre_tokens.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count_all(self, tokens: list[str]) -> list[int]:
        """The number of tokens of each pre-token; ``tokens`` must be sorted.

        Sorted strings visit the trie depth first, so the lists below hold the path from the root
        to the current node. Of equally good segmentations the one with the longest last piece
        counts. A character outside the vocabulary counts as its UTF-8 bytes.
        """
        scores, longest, unknown = self.scores, self.longest, self.unknown
        best, used, counts, last = [0.0], [0], [], ""
        for token in tokens:
            shared = 0
            for a, b in zip(last, token):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], used[shared + 1 :]
            for end in range(shared + 1, len(token) + 1):
                top, number = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = scores.get(token[start:end])
                    if score is not None and best[start] + score > top:
                        top, number = best[start] + score, used[start] + 1
                if token[end - 1] not in scores and best[end - 1] + unknown > top:
                    top, number = best[end - 1] + unknown, used[end - 1] + len(token[end - 1].encode())
                best.append(top)
                used.append(number)
            counts.append(used[-1])
            last = token
        return counts


class _Counter:
    """Counts the tokens of texts in one task, remembering the pre-tokens it has met."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.vocabulary = vocabulary
        self.table = TokenTable(self._add, self._clear)
        self._clear()

    def _clear(self) -> None:
        self.terminal = np.zeros(0, np.int64)

    def _add(self, tokens: list[str]) -> None:
        self.terminal = np.concatenate([self.terminal, np.array(self.vocabulary.count_all(tokens), np.int64)])

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and pre-tokens of each text."""
        split = [self.vocabulary.split(text) for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        rows = self.table.rows([token for tokens in split for token in tokens])
        ends = np.concatenate([[0], np.cumsum(self.terminal[rows])])[np.cumsum(sizes)]
        return np.diff(ends, prepend=0), sizes


def token_counts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_pretokens)`` for every document, whole texts read, nothing shuffled.

    Null and empty texts have no tokens. Repeated rows are counted each.
    """
    with open(model_path, "rb") as file:
        serialized = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<n_tokens:bigint,n_pretokens:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _Counter(UnigramVocabulary(serialized.value))
        for batch in batches:
            done = [counter.count(texts) for texts in chunks(batch.to_pylist())]
            columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*done)] or [[], []]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_tokens", "n_pretokens"])

    return docs.select(id_col, count(F.col(text_col).cast("string")).alias("counts")).select(id_col, "counts.*")
