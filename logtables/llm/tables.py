"""Taking texts apart in portions, and keeping what a task has learned about repeated tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np

#: Characters of text that a task takes apart at a time. A longer text is taken alone.
CHUNK_CHARS = 1 << 20


def chunks(texts: Sequence[str | bytes | None], limit: int = CHUNK_CHARS) -> Iterator[list]:
    """Consecutive runs of texts of about ``limit`` characters; null becomes empty text."""
    held: list = []
    size = 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


class TokenTable:
    """Numbers the distinct tokens a task meets, so that each is worked out once.

    ``add(new_tokens)`` is called with the tokens not seen before, in sorted order, and stores
    their results in the order given. ``clear()`` is called when more than ``limit`` tokens are
    held; they are then worked out again when they recur, so memory stays bounded.
    """

    def __init__(self, add: Callable[[list[str]], None], clear: Callable[[], None], limit: int = 300_000):
        self._add, self._clear, self._limit = add, clear, limit
        self._rows: dict[str, int] = {}

    def rows(self, tokens: list[str]) -> np.ndarray:
        """The row number of each token."""
        if len(self._rows) > self._limit:
            self._rows.clear()
            self._clear()
        known = self._rows
        new = sorted(set(tokens).difference(known))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._add(new)
        return np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
