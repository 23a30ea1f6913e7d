"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The encoder keeps an agenda of adjacent symbol pairs ordered by score, and merges the best pair,
leftmost first, until no pair forms a piece. No piece holds a space mark after another character,
and none holds a line feed, so a text can be cut there and each part encoded on its own. A task
encodes every different part once and has the sentencepiece library confirm it, batch by batch. The
library also confirms every decoded text.
"""

from __future__ import annotations

import codecs
import heapq
import itertools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logtables.llm.tables import TokenTable, chunks

SPACE = "▁"
#: The rank of a pair of symbols that form no piece.
NO_PIECE = 1 << 40
#: Texts that are decoded at a time.
_DECODED_ROWS = 256
#: Longer parts have an agenda of their own.
TOGETHER = 64


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


class PieceModel:
    """A BPE vocabulary with byte fallback, read from a serialized SentencePiece model.

    Models must leave text as it is apart from the space mark in front (identity normalizer,
    dummy prefix, all white space kept); the constructor checks this.
    """

    def __init__(self, serialized: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        size = library.get_piece_size()
        names = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        scores = sorted({library.get_score(i) for i in self.ids.values()}, reverse=True)
        order = {score: rank for rank, score in enumerate(scores)}
        self.ranks = {name: order[library.get_score(i)] for name, i in self.ids.items()}
        self.first_byte = library.piece_to_id("<0x00>")
        self.end = library.eos_id()
        self.surfaces = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(size):
            if library.is_byte(i):
                self.surfaces[i] = bytes([i - self.first_byte])
            elif library.is_control(i):
                self.surfaces[i] = b""
            elif library.is_unknown(i):
                self.surfaces[i] = " ⁇ ".encode()
        probe = "a  B\tÅＡ "
        if library.decode(library.encode(probe)) != probe or library.id_to_piece(library.encode(" a")[0])[0] != SPACE:
            raise ValueError("only models that keep all white space and characters are supported")
        self.controls = np.array([i for i in range(size) if library.is_control(i)])
        inner = [name for name in self.ids if re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", name, re.DOTALL)]
        #: Where pieces cross these borders, a text is encoded in one part.
        self.parts = re.compile(f"\n+|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if not inner else r".+", re.DOTALL)
        #: Symbols are numbered by piece, or after all pieces by code point where a character is none.
        self.symbols = np.arange(size, size + 0x110000, dtype=np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        pairs = sorted(
            (self._symbol(name[:at]) << 32 | self._symbol(name[at:]), self.ranks[name], i)
            for name, i in self.ids.items()
            for at in range(1, len(name))
            if self._symbol(name[:at]) >= 0 and self._symbol(name[at:]) >= 0
        )
        self.pairs, self.pair_ranks, self.pair_ids = np.array([*pairs, (1 << 62, NO_PIECE, -1)], np.int64).T.copy()

    def _symbol(self, text: str) -> int:
        return int(self.symbols[ord(text)]) if len(text) == 1 else self.ids.get(text, -1)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols; the rank is ``NO_PIECE`` where they form none."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NO_PIECE), self.pair_ids[at]

    def merge_together(self, parts: list[str]) -> list[list[int]]:
        """``merge`` for many parts of one length at a time.

        The parts' agendas are the rows of one array. Each round takes every part's best pair, so
        all parts that are still merging have the same number of symbols.
        """
        width = len(parts[0])
        raw = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, open_rows = self.symbols[raw].reshape(-1, width), np.arange(len(parts))
        agenda = self._pair(symbols[:, :-1], symbols[:, 1:])[0]
        merged: list[list[int]] = [[]] * len(parts)
        while len(open_rows):
            if agenda.shape[1]:
                at = agenda.argmin(axis=1)
                done = agenda[np.arange(len(at)), at] == NO_PIECE
            else:
                done = np.ones(len(open_rows), bool)
            for row, ids in zip(open_rows[done].tolist(), symbols[done].tolist()):
                merged[row] = ids
            if done.all():
                break
            if done.any():
                open_rows, symbols, agenda, at = open_rows[~done], symbols[~done], agenda[~done], at[~done]
            rows, width = np.arange(len(at)), symbols.shape[1] - 1
            symbols[rows, at] = self._pair(symbols[rows, at], symbols[rows, at + 1])[1]
            symbols = symbols[np.arange(width + 1) != at[:, None] + 1].reshape(len(rows), width)
            agenda = agenda[np.arange(width) != at[:, None]].reshape(len(rows), width - 1)
            for changed, left in ((at > 0, at - 1), (at < width - 1, at)):
                row, column = rows[changed], left[changed]
                agenda[row, column] = self._pair(symbols[row, column], symbols[row, column + 1])[0]
        size = len(self.surfaces)
        return [ids if max(ids) < size else self.merge(part) for part, ids in zip(parts, merged)]

    def merge(self, part: str) -> list[int]:
        """The ids of one part of a text in which spaces are already marks."""
        ranks, size = self.ranks, len(part)
        if part in ranks and size == 1:
            return [self.ids[part]]
        shift = size.bit_length()
        # An agenda entry packs (rank, start, end) into one number: lowest first is best first.
        agenda = [
            (rank << shift | at) << shift | at + 2
            for at in range(size - 1)
            if (rank := ranks.get(part[at : at + 2])) is not None
        ]
        heapq.heapify(agenda)
        after = list(range(1, size + 1))  # start of the next symbol; 0 once merged away
        before = list(range(-1, size))  # start of the symbol before
        low = (1 << shift) - 1
        while agenda:
            entry = heapq.heappop(agenda)
            end, start = entry & low, entry >> shift & low
            middle = after[start]
            if not middle or middle >= size or after[middle] != end:
                continue
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                if (rank := ranks.get(part[start : after[end]])) is not None:
                    heapq.heappush(agenda, (rank << shift | start) << shift | after[end])
            left = before[start]
            if left >= 0 and (rank := ranks.get(part[left:end])) is not None:
                heapq.heappush(agenda, (rank << shift | left) << shift | end)
        found, at = [], 0
        while at < size:
            symbol = part[at : after[at]]
            at = after[at]
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.first_byte + octet for octet in symbol.encode()]
        return found

    def split(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own."""
        return self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids. Bytes that form no character become one replacement mark each."""
        runs: list[list[bytes]] = [[]]
        for i in ids:
            if i in self.controls:
                runs.append([])
            else:
                runs[-1].append(self.surfaces[i])
        text = "".join(b"".join(run).decode("utf-8", "one-mark-per-byte") for run in runs)
        return text[1:] if self._marked(ids) else text

    def _marked(self, ids: Sequence[int]) -> bool:
        """Whether the text begins with the space mark that encoding puts in front."""
        first = next((int(i) for i in ids if i not in self.controls), None)
        return first is not None and self.library.id_to_piece(first)[0] == SPACE

    def decode_confirmed(self, lists: pa.ListArray) -> list[str | None]:
        """``decode_all``, with every text compared with the library's."""
        texts = self.decode_all(lists)
        filled = lists.drop_null()
        ids = filled.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = (filled.offsets.to_numpy() - filled.offsets[0].as_py()).tolist()
        theirs = iter(self.library.decode([ids[a:b] for a, b in zip(ends, ends[1:])], num_threads=1))
        if any(text is not None and text != next(theirs) for text in texts):
            raise ValueError("the sentencepiece library decodes a text differently")
        return texts

    def decode_all(self, lists: pa.ListArray) -> list[str | None]:
        """``decode`` for a whole batch: surfaces are gathered at once and cut into texts."""
        offsets = lists.offsets.to_numpy()
        flat = lists.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
        gathered = pa.array(self.surfaces, pa.large_binary()).take(pa.array(flat))
        starts = np.frombuffer(gathered.buffers()[1], np.int64)[: len(flat) + 1]
        raw = gathered.buffers()[2]
        controls = np.concatenate([[0], np.cumsum(np.isin(flat, self.controls))])
        texts: list[str | None] = []
        for valid, a, b in zip(lists.is_valid(), (offsets[:-1] - offsets[0]).tolist(), (offsets[1:] - offsets[0]).tolist()):
            if not valid.as_py():
                texts.append(None)
                continue
            try:
                if controls[max(a, b - 1)] > controls[a]:
                    raise ValueError("a control symbol inside the text")
                text = raw[int(starts[a]) : int(starts[b])].to_pybytes().decode()
                texts.append(text[1:] if self._marked(flat[a : min(b, a + 1)]) else text)
            except ValueError:
                texts.append(self.decode(flat[a:b].tolist()))
        return texts


class _Encoder:
    """Encodes texts in one task, remembering the ids of parts it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.table = TokenTable(self._add, self._clear)
        self._clear()

    def _clear(self) -> None:
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _add(self, parts: list[str]) -> None:
        merged: list[list[int]] = [[]] * len(parts)
        for size, group in itertools.groupby(sorted(range(len(parts)), key=lambda i: len(parts[i])), lambda i: len(parts[i])):
            alike = list(group)
            chosen = [parts[i] for i in alike]
            for i, ids in zip(alike, self.model.merge_together(chosen) if size <= TOGETHER else map(self.model.merge, chosen)):
                merged[i] = ids
        self._confirm(parts, merged)
        sizes = np.fromiter(map(len, merged), np.int64, len(merged))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(merged), np.int32, sizes.sum())])

    def _confirm(self, parts: list[str], merged: list[list[int]]) -> None:
        """Compare with the library, which puts a space mark in front of any text itself.

        Parts without a mark in front, and single marks, are given to it behind a part whose ids are known.
        """
        library = self.model.library
        known = {lead: library.encode(lead) for lead in ("", "\n", "a")}
        leads = ["a" if part[0] == "\n" else "" if part[0] == SPACE and len(part) > 1 else "\n" for part in parts]
        texts = [lead + (part if lead else part[1:]).replace(SPACE, " ") for lead, part in zip(leads, parts)]
        for part, lead, ids, theirs in zip(parts, leads, merged, library.encode(texts, num_threads=1)):
            if theirs != known[lead] + ids:
                raise ValueError(f"the sentencepiece library encodes {part!r} differently")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another with an end id after each text, and the number per text."""
        split = [self.model.split(text) for text in texts]
        rows = self.table.rows([part for parts in split for part in parts])
        sizes, starts = self.sizes[rows], self.starts[rows]
        ends = np.cumsum(sizes)
        flat = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        last = np.concatenate([[0], ends])[np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))]
        counts = np.diff(last, prepend=0) + 1
        return np.insert(flat, last, self.model.end), counts


def encode_pieces(spark: SparkSession, text: Column, model_path: str) -> Column:
    """The ids of a text column as ``array<int>``, with an end id last. Null is read as empty text.

    ``model_path`` is read by the session's own process and sent to the executors once.
    """
    serialized = spark.sparkContext.broadcast(_read(model_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(PieceModel(serialized.value))
        for batch in batches:
            done = [encoder.encode(texts) for texts in chunks(batch.to_pylist())]
            ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in done)])
            ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(counts for _, counts in done)]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    return encode(text.cast("string"))


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """The text of an ``array<int>`` column of ids; a null array gives null."""
    serialized = spark.sparkContext.broadcast(_read(model_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(serialized.value)
        for batch in batches:
            parts = (batch.slice(at, _DECODED_ROWS) for at in range(0, len(batch), _DECODED_ROWS))
            yield pa.array([text for part in parts for text in model.decode_confirmed(part)], pa.string())

    return decode(ids)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
