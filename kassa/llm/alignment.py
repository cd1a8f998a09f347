"""Which tokens of two tokenizers cover the same bytes of a text.

The byte-level tokenizer tells where its tokens stand in characters, the SentencePiece model where
its pieces stand in bytes. These spans are coarse: tokens within one character share a span, and
byte pieces before the last of a character have an empty one. There the decoded bytes of each token
give the exact cut, counted from the last clean one.

Neither tokenizer joins a space with what stands before it, nor a letter with the mark after it, so
texts are cut there and every distinct section is aligned once per worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store
from kassa.llm.words import BEGINS_CHAR

SPACE = "▁"
MARKS = ".,;:!?"
LETTERS = "0-9A-Za-zÀ-ÖØ-öø-ɏ"
# Before each space that follows anything but white space and does not end the text, and between a
# Latin letter or digit and a mark.
_CUT = re.compile(rf"(?<=\S)(?= (?!\Z))|(?<=[{LETTERS}])(?=[{MARKS}])")
# Sections whose alignment a worker remembers.
MOST_SECTIONS = 300_000
# Bytes of text aligned together.
TOGETHER = 1 << 20
# Distinct links of the documents that one task scores.
BLOCK_LINKS = 2_000_000

ALIGNED = "row bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<bigint>, times array<bigint>"


def _byte_letters() -> dict[str, int]:
    """Byte by the letter that byte-level vocabularies write for it: printable ones stand for
    themselves, the others for the letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _cuts(ends: np.ndarray, clean: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens of ``sizes`` bytes end: at ``ends`` where that is ``clean``, else by their own
    bytes from the last clean cut on."""
    upto = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(clean, np.arange(len(ends)), -1))
    return np.where(last < 0, upto, ends[last] + upto - upto[last])


class Aligner(dict):
    """Number of every aligned section; what is known of it stands under that number."""

    def __init__(self, specification: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(specification)
        self.a.encode_special_tokens = True
        byte = _byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.a_bytes[k] = bytes(map(byte.__getitem__, token))
        self.b = SentencePieceProcessor(model_proto=model)
        pieces = range(self.b.get_piece_size())
        written = [self.b.id_to_piece(k) for k in pieces]
        if any(SPACE in piece.lstrip(SPACE) or not self.b.is_byte(k) and _CUT.search(piece) for k, piece in zip(pieces, written)):
            raise ValueError("pieces must not reach over the start or end of a word")
        self.b_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(k) else piece.replace(SPACE, " ").encode()
            for k, piece in zip(pieces, written)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.groups: list[str] = []
        # Tokens of both kinds, groups, links, and whether the bytes differ.
        self.counts = array("q")
        self.links = array("q")
        self.links_end = array("q", [0])

    def learn(self, sections: Iterable[str]) -> None:
        """Align the ``sections`` that are not known yet."""
        new = [x for x in dict.fromkeys(sections) if x not in self]
        # White space at the end, or the model's own mark for it, would run into the next section.
        open_ended = [x for x in new if x[-1].isspace() or SPACE in x]
        alone = set(open_ended)
        run = [x for x in new if x not in alone]
        # What begins with a mark must follow a letter.
        words, marked = ([x for x in run if (x[0] == " ") == word] for word in (True, False))
        runs = [words + [x for mark in marked for x in (" a", mark)]]
        runs += [[x] if x[0] == " " else [" a", x] for x in open_ended]
        for run in filter(None, runs):
            self._align(run)

    def _align(self, run: list[str]) -> None:
        text = "".join(run)
        raw = text.encode()
        section_ends = np.cumsum([len(x.encode()) for x in run])
        encoding = self.a.encode(text, add_special_tokens=False)
        a = np.array(encoding.ids, np.int64)
        spans = np.fromiter(chain.from_iterable(encoding.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        byte_of_char = np.append(np.flatnonzero(BEGINS_CHAR[np.frombuffer(raw, np.uint8)]), len(raw))
        clean = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        a_ends = _cuts(byte_of_char[spans[:, 1]], clean, self.a_sizes[a])
        # The model puts the first space before the text itself.
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        b, begin, end = (np.array(x, np.int64) for x in ([p.id for p in pieces], [p.begin for p in pieces], [p.end for p in pieces]))
        b_ends = _cuts(end + 1, end > begin, self.b_sizes[b])

        a_cut, b_cut = (np.searchsorted(ends, section_ends, side="right") for ends in (a_ends, b_ends))
        same = np.ones(len(run), bool)
        decoded = [b"".join(map(table.__getitem__, ids.tolist())) for table, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        if decoded != [raw, raw]:
            for k, section in enumerate(run):
                for table, ids, cut in ((self.a_bytes, a, a_cut), (self.b_bytes, b, b_cut)):
                    own = ids[cut[k - 1] if k else 0 : cut[k]].tolist()
                    same[k] &= b"".join(map(table.__getitem__, own)) == section.encode()

        ends_a, ends_b = np.zeros((2, len(raw) + 1), bool)
        ends_a[np.minimum(a_ends, len(raw))] = True
        ends_b[np.minimum(b_ends, len(raw))] = True
        shared = np.flatnonzero(ends_a & ends_b)
        written = []
        for ids, ends in ((a, a_ends), (b, b_ends)):
            names = list(map(self.names.__getitem__, ids.tolist()))
            cut = np.searchsorted(ends, shared, side="right").tolist()
            written.append([names[i] if j - i == 1 else ",".join(names[i:j]) for i, j in zip([0, *cut], cut)])
        groups = list(map("|".join, zip(*written)))
        group_cut = np.searchsorted(shared, section_ends, side="right")
        # Between two neighbouring cuts of either kind lies the overlap of one pair.
        cuts = np.flatnonzero(ends_a | ends_b)
        in_a, in_b = (np.minimum(np.searchsorted(ends, cuts), len(ends) - 1) for ends in (a_ends, b_ends))
        link_cut = np.searchsorted(cuts, section_ends, side="right")
        counts = np.stack([np.diff(x, prepend=0) for x in (a_cut, b_cut, group_cut, link_cut)] + [~same], axis=1)

        self.update(zip(run, range(len(self.groups), len(self.groups) + len(run))))
        self.groups.extend(";".join(groups[i:j]) for i, j in zip([0, *group_cut.tolist()], group_cut.tolist()))
        self.counts.frombytes(counts.astype(np.int64).tobytes())
        self.links_end.frombytes((link_cut + len(self.links)).astype(np.int64).tobytes())
        self.links.frombytes((a[in_a] << 32 | b[in_b]).tobytes())

    def align(self, texts: list[str]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """Per text: tokens of both kinds, groups and links; the groups themselves; and the distinct
        links with how often each occurs."""
        if len(self.groups) > MOST_SECTIONS:
            self.clear()
        sections = []
        for text in texts:
            sections.append(_CUT.split(" " + text) if text else [])
        self.learn(chain.from_iterable(sections))
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 5)
        links, ends = np.frombuffer(self.links, np.int64), np.frombuffer(self.links_end, np.int64)
        none = np.empty(0, np.int64)
        for own in sections:
            at = np.fromiter(map(self.__getitem__, own), np.int64, len(own))
            total = counts[at].sum(axis=0).tolist()
            if not own or total[4]:
                yield [0, 0, 0, 0], "", none, none
                continue
            size = ends[at + 1] - ends[at]
            before = np.cumsum(size) - size
            held = links[np.arange(total[3]) + np.repeat(ends[at] - before, size)]
            yield total[:4], ";".join(map(self.groups.__getitem__, at.tolist())), *np.unique(held, return_counts=True)


_aligners: dict[int, Aligner] = {}


def _aligner(specification: str, model: bytes) -> Aligner:
    """The aligner of this worker, kept from task to task."""
    key = hash((specification, model))
    if key not in _aligners:
        _aligners[key] = Aligner(specification, model)
    return _aligners[key]


def align_tokens(
    docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: its id, ``row`` (a number of its own), ``n_a`` tokens of the byte-level
    tokenizer, ``n_b`` pieces of the SentencePiece model, and how they cover a space and the text.

    ``groups`` holds the ids between neighbouring cuts that both share, like ``a1,a2|b1;a3|b2,b3``.
    ``links`` are the distinct pairs that overlap, the first id times 2**32 plus the second, and
    ``times`` how often each does. ``block`` numbers runs of rows with a bounded number of links.

    Null and empty texts, and texts that one of the two cannot give back byte for byte, have no
    tokens. Null ids and repeated rows give a row each; an empty table gives an empty result.
    """
    specification, model = Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    schema = T.StructType([rows.schema["doc_id"], *T.StructType.fromDDL(ALIGNED)])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(specification, model)
        block, held = None, BLOCK_LINKS
        for whole in batches:
            upto = np.cumsum(pc.fill_null(pc.binary_length(whole.column(1)), 0).to_numpy().astype(np.int64) + 1)
            cuts = np.flatnonzero(np.diff(upto // TOGETHER, append=-1)) + 1
            for begin, end in zip([0, *cuts.tolist()], cuts.tolist()):
                batch = whole.slice(begin, end - begin)
                counts, groups, links, times = zip(*aligner.align([text or "" for text in batch.column(1).to_pylist()]))
                blocks = []
                for row, own in zip(batch.column(2).to_pylist(), links):
                    if held >= BLOCK_LINKS:
                        block, held = row, 0
                    held += len(own)
                    blocks.append(block)
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (links, times)]
                numbers = [pa.array(x, pa.int64()) for x in (blocks, *zip(*counts))]
                columns = [batch.column(0), batch.column(2), *numbers, pa.array(groups, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(aligned, schema).withColumnRenamed("doc_id", id_col)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` (as ``align_tokens`` returns it, stored) with ``n_best`` and ``count_sum`` in place
    of ``links`` and ``times``.

    A link counts as many times as rows hold it. ``count_sum`` adds these counts over the links of a
    row; ``n_best`` is how many of its links no other link of the same first token exceeds.
    """
    # One row for each block and link, so a link that nearly all texts hold costs a row a block.
    by_block = store(
        aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count(F.lit(1)).alias("docs")),
        "alignment-links",
    )
    # A token has at most as many links as the other vocabulary has pieces.
    same_token = Window.partitionBy(F.shiftright("link", 32))
    counts = by_block.groupBy("link").agg(F.sum("docs").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_token))
    wanted = by_block.join(counts, "link").select("block", "link", "count", "best")

    kept = [name for name in aligned.columns if name not in ("links", "times")]
    schema = T.StructType([*[aligned.schema[name] for name in kept], *T.StructType.fromDDL("n_best bigint, count_sum bigint")])

    def scored(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        links, times = (rows[name].combine_chunks() for name in ("links", "times"))
        at = np.searchsorted(counts["link"].to_numpy(), links.flatten().to_numpy())
        times = times.flatten().to_numpy()
        ends = np.cumsum(links.value_lengths().to_numpy())
        out = rows.select(kept)
        for name, worth in (("n_best", "best"), ("count_sum", "count")):
            upto = np.append(0, np.cumsum(counts[worth].cast(pa.int64()).to_numpy()[at] * times))
            out = out.append_column(name, pa.array(np.diff(upto[ends], prepend=0), pa.int64()))
        return out

    return aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(scored, schema)
