"""Packing of tokenised documents into fixed windows with a controlled mixture of sources.

Every source is a queue of tokens. Each window takes from every queue its share of the window
(deficit round-robin), cutting documents where a share ends, and carries what a source got too
little or too much to the next windows. Buckets of bounded size are packed in parallel. Each gets
an equal part of every queue, and starts with the deficits that the buckets before it leave.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.running import running_totals
from kassa.llm.storage import store

# Part of its share that a source may get on top, or less, in one window to settle a deficit.
REPAID = 1 / 32
PIECE = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Packing:
    """``window``: tokens in a sequence, a power of two. ``end_id`` closes every document.
    ``shares``: target share of tokens by source; by default each source's own share of all
    tokens. ``bucket_tokens``: tokens packed by one task."""

    window: int = 4096
    end_id: int = 2
    shares: Mapping[str, float] = field(default_factory=dict)
    bucket_tokens: int = 1_000_000


class WordEncoder(dict):
    """Token ids by word, as bytes, for byte-level tokenizers that ignore case and never join a
    run of letters with anything else."""

    MOST_WORDS = 450_000
    LONGEST_WORD = 60
    MARKS = frozenset(".,;:!?")

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(specification)
        # Byte-level models write printable bytes as themselves, the others from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self.written = {b: 256 + k for k, b in enumerate(others)}
        self.tokenize = self.tokenizer.model.tokenize

    def _ids(self, word: str) -> bytes:
        if word.isalpha() and "Σ" not in word:
            lower = word.lower()
            if lower != word:
                return self[lower]
            if is_normalized("NFC", word):
                # Only letters: the model's own step does all that the whole tokenizer would.
                written = word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(self.written)
                return array("I", [token.id for token in self.tokenize(written)]).tobytes()
        elif word[-1:] in self.MARKS and word[:-1].isalpha() and "İ" not in word and is_normalized("NFC", word):
            # Letters that turn into a letter and an accent would join the accent to the mark.
            return self[word[:-1]] + self[word[-1]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        # Lower-casing the whole text is the same but for these characters and special tokens.
        if not any(x in text for x in ("Σ", "İ", "<|")):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(specification: str) -> WordEncoder:
    """The encoder of this worker, kept from task to task."""
    key = hash(specification)
    if key not in _encoders:
        _encoders[key] = WordEncoder(specification)
    return _encoders[key]


def id_type(specification: str, end_id: int) -> str:
    """The smaller type that holds all ids of the tokenizer: half the bytes to store and to send."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_str(specification).get_vocab().values()
    return "<u2" if max(end_id, *ids) < 1 << 16 else "<u4"


def tokenise(docs: DataFrame, specification: str, end_id: int, kept_as: str) -> DataFrame:
    """``docs`` (id, text, source) with ``ids`` (of type ``kept_as``) instead of the text, their
    number ``n``, and ``before``: ids of the same source earlier in the same partition."""
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType(
        [docs.schema[0], docs.schema[2], T.StructField("ids", T.BinaryType())]
        + [T.StructField(name, T.LongType()) for name in ("n", "before")]
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(specification).encode
        seen: dict[str, int] = defaultdict(int)
        for batch in batches:
            ids = [np.frombuffer(encode(text or "") + end, "<u4").astype(kept_as) for text in batch.column(1).to_pylist()]
            n, before = [len(x) for x in ids], []
            for source, size in zip(batch.column(2).to_pylist(), n):
                before.append(seen[source])
                seen[source] += size
            columns = [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(n, pa.int64()), pa.array(before, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names=schema.names)

    return docs.mapInArrow(encoded, schema)


def _shares_of_windows(held: np.ndarray, share: np.ndarray, credit: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Tokens that each sequence (row) takes from each source (column).

    A source gets its share of every sequence, and what it is owed from before a little at a time.
    When a source has no text left, the others fill its place by what they have left.
    """
    left, credit = held.astype(float), credit.copy()
    taken = np.zeros((len(lengths), len(held)), np.int64)
    for k, length in enumerate(lengths.tolist()):
        quota = share * length
        wanted = np.minimum(quota + np.clip(credit, -REPAID * quota, REPAID * quota), left)
        short = length - wanted.sum()
        if short > 0:
            wanted += (left - wanted) * (short / (left - wanted).sum())
        else:
            wanted *= length / wanted.sum()
        # Whole tokens with the same sum; what rounding leaves over comes from the longest queues.
        take = np.minimum(np.diff(np.floor(np.cumsum(wanted) + 1e-6), prepend=0), left)
        while (rest := length - take.sum()) > 0:
            longest = int(np.argmax(left - take))
            take[longest] += min(rest, left[longest] - take[longest])
        taken[k] = take
        left -= take
        credit += quota - take
    return taken


def _sequence_lengths(total: int, window: int) -> np.ndarray:
    """Full windows, then one sequence for each power of two in the rest: no padding."""
    rest = total % window
    tail = [1 << bit for bit in range(window.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return np.array([window] * (total // window) + tail)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    packing: Packing = Packing(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per piece of a document: its id, ``start`` (tokens of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.

    Every full window holds the target mixture while all sources have text left in its bucket.
    Sequences are filled without gaps. All are as long as the window but the last few of each
    bucket, whose lengths are smaller powers of two. A null text is empty and still gives its
    end token; a null source is a source of its own; rows that repeat are packed each. An
    empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(source_col, F.lit("")).alias("source")
    )
    specification = Path(tokenizer_file).read_text(encoding="utf-8")
    kept_as = id_type(specification, packing.end_id)
    tokens = tokenise(texts, specification, packing.end_id, kept_as)
    tokens = store(tokens.withColumn("row", F.monotonically_increasing_id()), "pack-tokens")
    tokens = tokens.withColumn("part", F.shiftright("row", 33))  # the number of the partition
    parts = store(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")), "pack-parts")
    total = parts.agg(F.sum("n")).first()[0] or 0
    queue = Window.partitionBy("source")
    earlier = queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = parts.select(
        "part", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"), F.sum("n").over(queue).alias("all")
    )
    # Place in the source's queue from 0 to 1. Queues begin at different buckets, so that sources of a
    # single document do not meet in one.
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(1 << 20)
    place = F.pmod((F.col("ahead") + F.col("before")) / F.col("all") + phase, F.lit(1.0))
    buckets = total // packing.bucket_tokens + 1
    bucket = F.least(F.floor(place * buckets), F.lit(buckets - 1)).cast("long")
    tokens = tokens.join(queues, ["part", "source"]).select("doc_id", "source", "ids", "n", "row", bucket.alias("bucket"))
    held = store(tokens.drop("ids").groupBy("bucket", "source").agg(F.sum("n").alias("tokens")), "pack-totals")
    by_source = held.groupBy("source").agg((F.sum("tokens") / F.lit(max(total, 1))).alias("share"))
    if packing.shares:
        wanted = docs.sparkSession.createDataFrame(list(packing.shares.items()), "source string, wanted double")
        by_source = by_source.join(wanted, "source", "left").select("source", F.coalesce("wanted", F.lit(0.0)).alias("share"))
    before = running_totals(held, "bucket", ["tokens"], ["source"], descending=False)
    all_before = running_totals(
        held.groupBy("bucket").agg(F.sum("tokens").alias("all")), "bucket", ["all"], descending=False
    )
    credits = (
        before.join(all_before, "bucket")
        .join(by_source, "source")
        .select(
            "bucket",
            "source",
            "tokens",
            "share",
            (F.col("share") * (F.col("all_cum") - F.col("all")) - (F.col("tokens_cum") - F.col("tokens"))).alias("credit"),
        )
    )
    window = packing.window

    def packed(rows: pa.Table, credit: pa.Table) -> pa.Table:
        rows, credit = rows.sort_by([("source", "ascending"), ("row", "ascending")]), credit.sort_by("source")
        n = rows["n"].to_numpy()
        begins, lengths = np.cumsum(n) - n, _sequence_lengths(int(n.sum()), window)
        taken = _shares_of_windows(credit["tokens"].to_numpy(), credit["share"].to_numpy(), credit["credit"].to_numpy(), lengths)
        # Both documents and takings lie source by source, so one scale of tokens holds all their borders.
        by_source, inside = taken.T.ravel(), (np.cumsum(taken, axis=1) - taken).T.ravel()
        used = np.flatnonzero(by_source)
        takings = np.cumsum(by_source[used]) - by_source[used]
        cuts = np.union1d(begins, takings)
        length = np.diff(np.append(cuts, n.sum()))
        doc = np.searchsorted(begins, cuts, side="right") - 1
        taking = np.searchsorted(takings, cuts, side="right") - 1
        start, sequence = cuts - begins[doc], used[taking] % len(lengths)
        ids = [np.frombuffer(x, kept_as) for x in rows["ids"].to_pylist()]
        pieces = [ids[d][s : s + m].astype("<u4").tobytes() for d, s, m in zip(doc.tolist(), start.tolist(), length.tolist())]
        first = rows["bucket"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(pa.array(doc)),
                "start": start,
                "length": length,
                "ids": pa.array(pieces, pa.binary()),
                "doc_tokens": n[doc],
                "sequence_id": first + sequence,
                "offset": inside[used[taking]] + cuts - takings[taking],
            }
        )

    grouped = tokens.groupBy("bucket").cogroup(credits.groupBy("bucket"))
    return grouped.applyInArrow(packed, f"doc_id {kind}, {PIECE}").withColumnRenamed("doc_id", id_col)
