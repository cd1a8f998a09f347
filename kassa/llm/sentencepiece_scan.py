"""SentencePiece encoding and decoding, with giant texts encoded in parallel chunks.

A chunk does not know which piece crosses into it from the text before. So it first reports,
for every piece that could cross its left end and every piece that could cross its right end,
whether a valid run of pieces joins them: a matrix over the max-plus semiring, with 0 for
"joined" and minus infinity for "not". The matrices of one text are combined in order, which
fixes the piece at every boundary, and then each chunk finds its own pieces independently.

A byte-pair encoding is valid exactly if every two neighbouring pieces are what their joint
text encodes to, which is all that a run has to satisfy.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import store

SPACE = "▁"
# Characters in a chunk.
CHUNK = 1 << 14
# New words after which a worker forgets those that it has not met since as many before.
MOST_WORDS = 100_000
# Rows that a task holds in Python at once.
ROWS_AT_ONCE = 256
NEVER = -np.inf


class Pieces:
    """The vocabulary of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        p = self.processor
        special = lambda k: p.is_control(k) or p.is_unknown(k) or p.is_byte(k) or p.is_unused(k)
        self.scores = {p.id_to_piece(k): p.get_score(k) for k in range(p.get_piece_size()) if not special(k)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("pieces must not reach over the start of a word")
        self.longest = max(map(len, self.scores))
        self.bytes = [self._bytes(k) for k in range(p.get_piece_size())]
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.follows = lru_cache(1 << 16)(self._follows)

    def _bytes(self, k: int) -> bytes:
        piece = self.processor.id_to_piece(k)
        if self.processor.is_byte(k):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.processor.is_control(k) else piece.replace(SPACE, " ").encode("utf-8")

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """All ids of each text as 32-bit integers. Pieces never cross the start of a word, so
        where single spaces separate the words, each different word is looked up by itself."""
        split = [None if not t or "  " in t or t[0] == " " or t[-1] == " " or SPACE in t else t.split(" ") for t in texts]
        ids = self._ids_of({word for words in split if words for word in words})
        return [
            array("i", self.processor.encode(text)).tobytes() if words is None else b"".join(map(ids.__getitem__, words))
            for text, words in zip(texts, split)
        ]

    def _ids_of(self, words: set[str]) -> dict[str, bytes]:
        if len(self.words) >= MOST_WORDS:
            self.earlier, self.words = self.words, {}
        for word in [word for word in words if word in self.earlier]:
            self.words[word] = self.earlier.pop(word)
        new = [word for word in words if word not in self.words]
        found = self.processor.encode(new, num_threads=1) if new else []
        self.words.update(zip(new, [array("i", ids).tobytes() for ids in found]))
        return self.words

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, with the space that the encoder puts before it."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def merge(self, text: str) -> list[str]:
        """``text`` in pieces: the best-scored neighbours merge first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, place = max((self.scores.get(parts[k] + parts[k + 1], NEVER), -k) for k in range(len(parts) - 1))
            if score == NEVER:
                break
            parts[-place : -place + 2] = [parts[-place] + parts[-place + 1]]
        return parts

    def _follows(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def crossing(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of every piece that could hold the character before ``cut``."""
        found = [
            (start, end)
            for start in range(max(0, cut - self.longest), cut)
            for end in range(cut, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self.scores
        ]
        return [(s, e) for s, e in found if not any(_starts_word(text, k) for k in range(s + 1, e))]

    def run(self, text: str, first: tuple[int, int] | int, upto: int) -> dict[int, int]:
        """Start of the last piece by its end, for valid runs from the piece ``first`` (or from
        the start of a word) to places up to ``upto``."""
        start, at = first if isinstance(first, tuple) else (first, first)
        reached = {at: start}
        for place in range(at, upto):
            if place not in reached:
                continue
            left = text[reached[place] : place]
            for end in range(place + 1, min(place + self.longest, upto) + 1):
                piece = text[place:end]
                if (end == place + 1 or piece in self.scores) and (not left or self.follows(left, piece)):
                    reached.setdefault(end, place)
        return reached

    def ids(self, text: str, reached: dict[int, int], first: int, last: int) -> list[int]:
        """Ids of the run in ``reached`` between two of its places."""
        found: list[int] = []
        while last > first:
            piece = text[reached[last] : last]
            known = self.processor.piece_to_id(piece) if piece in self.scores else None
            found[:0] = [known] if known is not None else [self.processor.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]
            last = reached[last]
        return found


# The place before a space that follows anything else.
WORD_START = re.compile(f"[^{SPACE}](?={SPACE})")


def _starts_word(text: str, k: int) -> bool:
    return 0 < k < len(text) and text[k] == SPACE and text[k - 1] != SPACE


class Chunk:
    """One chunk: ``text`` reaches a piece's length beyond ``begin`` and ``end`` on both sides."""

    def __init__(self, pieces: Pieces, text: str, begin: int, end: int):
        self.pieces, self.text, self.begin, self.end = pieces, text, begin, end
        self.entries: list = pieces.crossing(text, begin) if begin else [0]
        self.exits: list = pieces.crossing(text, end) if end < len(text) else [None]
        words = [m.end() for m in WORD_START.finditer(text, max(begin - 1, 0), end)]
        # Pieces never cross the start of a word, so only the ends depend on the neighbours.
        self.words = (words[0], words[-1]) if words else None

    def _joined(self, runs: dict[int, int], leave) -> bool:
        if leave is None:
            return len(self.text) in runs
        return runs.get(leave[1], -1) == leave[0]

    def _last_end(self, leave) -> int:
        return len(self.text) if leave is None else leave[1]

    def matrix(self) -> np.ndarray:
        """0 where a valid run joins an entry with an exit, else minus infinity."""
        far = max(map(self._last_end, self.exits))
        if self.words:
            first, last = self.words
            into = [first in self.pieces.run(self.text, entry, first) for entry in self.entries]
            out = self.pieces.run(self.text, last, far)
            joined = np.outer(into, [self._joined(out, leave) for leave in self.exits])
        else:
            runs = [self.pieces.run(self.text, entry, far) for entry in self.entries]
            joined = np.array([[self._joined(run, leave) for leave in self.exits] for run in runs])
        return np.where(joined, 0.0, NEVER)

    def encode(self, entry: int, leave: int) -> list[int]:
        """Ids of the pieces after the entry, up to and with the exit."""
        enter, to = self.entries[entry], self._last_end(self.exits[leave])
        begin = enter[1] if isinstance(enter, tuple) else enter
        if not self.words:
            return self.pieces.ids(self.text, self.pieces.run(self.text, enter, to), begin, to)
        first, last = self.words
        head = self.pieces.ids(self.text, self.pieces.run(self.text, enter, first), begin, first)
        # The library puts the space before the first word itself.
        middle = self.pieces.encode(self.text[first + 1 : last].replace(SPACE, " ")) if first < last else b""
        return head + np.frombuffer(middle, np.int32).tolist() + self.pieces.ids(self.text, self.pieces.run(self.text, last, to), last, to)


def combine(matrices: list[np.ndarray]) -> list[int]:
    """The state at every boundary on the best way through ``matrices``."""
    ahead = [np.zeros(matrices[-1].shape[1])]
    for matrix in reversed(matrices):
        ahead.append((matrix + ahead[-1]).max(axis=1))
    ahead.reverse()
    states = [int(np.argmax(ahead[0]))]
    for matrix, after in zip(matrices, ahead[1:]):
        states.append(int(np.argmax(matrix[states[-1]] + after)))
    return states


def _lists(ids: list[bytes]) -> pa.ListArray:
    """One list of 32-bit integers per item."""
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


_loaded: dict[bytes, Pieces] = {}


def load(model: bytes) -> Pieces:
    """The vocabulary of this worker, kept from task to task."""
    if model not in _loaded:
        _loaded[model] = Pieces(model)
    return _loaded[model]


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text in ``docs``, as rows of its id, ``row``, ``chunk`` (from 0) and
    ``ids``: the same ids, one chunk after another, as the library gives for the whole text.

    ``row`` tells apart rows that repeat an id; it is odd for texts of several chunks. Null and empty texts have one chunk without
    ids. An empty table gives an empty result.
    """
    model = Path(model_file).read_bytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in _in_parts(batches):
            ids = _lists(pieces.encode_all([text or "" for text in batch.column(2).to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids], names=["id", "row", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in _in_parts(batches):
            for place, text in enumerate(batch.column(2).to_pylist()):
                text, rows = SPACE + text.replace(" ", SPACE), []
                for k, start in enumerate(range(0, len(text), CHUNK)):
                    low = max(0, start - pieces.longest)
                    part = text[low : start + CHUNK + pieces.longest]
                    end = min(start + CHUNK, len(text)) - low
                    matrix = Chunk(pieces, part, start - low, end).matrix()
                    rows.append((k, part, start - low, end, matrix.ravel().tolist(), matrix.shape[1]))
                types = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.int32()]
                own = pa.array([place] * len(rows), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), *map(pa.array, zip(*rows), types)],
                    names=["id", "row", "chunk", "text", "begin", "end", "matrix", "width"],
                )

    text = F.col(text_col)
    is_giant = F.coalesce(F.length(text) > CHUNK, F.lit(False))
    numbered = docs.select(F.col(id_col).alias("id"), (2 * F.monotonically_increasing_id() + is_giant.cast("int")).alias("row"), text.alias("text"))
    chunk = "chunk int, text string, begin int, end int, matrix array<double>, width int"
    giant = store(numbered.where("row % 2 = 1").mapInArrow(cut, f"id {kind}, row bigint, {chunk}"), "piece-chunks")

    def boundaries(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        pairs = zip(table["matrix"].to_pylist(), table["width"].to_pylist())
        states = combine([np.array(matrix).reshape(-1, width) for matrix, width in pairs])
        return table.select(["row", "chunk"]).append_column("enter", pa.array(states[:-1], pa.int32())).append_column(
            "leave", pa.array(states[1:], pa.int32())
        )

    states = store(
        giant.select("row", "chunk", "matrix", "width").groupBy("row").applyInArrow(boundaries, "row bigint, chunk int, enter int, leave int"),
        "piece-states",
    )

    def traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in _in_parts(batches):
            ids = [
                Chunk(pieces, r["text"], r["begin"], r["end"]).encode(r["enter"], r["leave"])
                for r in batch.select(["text", "begin", "end", "enter", "leave"]).to_pylist()
            ]
            kept = [batch.column(name) for name in ("id", "row", "chunk")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.list_(pa.int32()))], names=["id", "row", "chunk", "ids"])

    backtraced = (
        giant.select("id", "row", "chunk", "text", "begin", "end")
        .join(states, ["row", "chunk"])
        .select("id", "row", "chunk", "text", "begin", "end", "enter", "leave")
        .mapInArrow(traced, f"id {kind}, row bigint, chunk int, ids array<int>")
    )
    short = numbered.where("row % 2 = 0").mapInArrow(whole, f"id {kind}, row bigint, ids array<int>")
    short = short.select("id", "row", F.lit(0).alias("chunk"), "ids")
    return short.unionByName(backtraced).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """The text of every row that was encoded, from the rows of ``encode``."""
    model = Path(model_file).read_bytes()
    kind = encoded.schema[id_col].dataType.simpleString()

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = load(model).decode
        for batch in _in_parts(batches):
            texts = [decoded(ids.values.to_numpy().tolist()) for ids in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string())], names=["id", "row", "chunk", "text"])

    def decoded_parts(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).alias("id"), "row", "chunk", "ids")
        return rows.mapInArrow(text, f"id {kind}, row bigint, chunk int, text string")

    giant = decoded_parts(encoded.where("row % 2 = 1")).groupBy("id", "row").agg(
        F.concat_ws("", F.array_sort(F.collect_list(F.struct("chunk", "text")))["text"]).alias("text")
    )
    whole = decoded_parts(encoded.where("row % 2 = 0")).select("id", "row", "text").unionByName(giant)
    # The encoder puts one space before every text.
    return whole.select(F.col("id").alias(id_col), "row", F.substring("text", F.lit(2), F.length("text")).alias("text"))
