"""Ranked lexical search of many queries at once, with shared parts of their scores formed once.

A document's score for an item is a sum over the item's terms. Terms that several items hold
together are mined first: the pair that most items share becomes one new summand, and so on with
terms and summands alike, until no two items share a pair. The result is an acyclic graph from
terms to items. Each task forms the partial sums of its documents once along that graph, adds up
every item from them, and passes on only its best documents of each item.

Items are taken in blocks, so what a task holds has a fixed bound; every block is compared with all
documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store
from kassa.llm.terms import term_slices

# Pairs of terms within the items of a block. An item with more is a block of its own.
BLOCK_PAIRS = 2_000_000
# Documents whose sums are formed together.
TOGETHER = 512
# Parts that the best documents of an item are first ranked in.
PARTS = 32
LAST_ID = np.iinfo(np.int64).max


def item_blocks(rows: Iterable, most: int = BLOCK_PAIRS) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Ids and distinct terms of the items in ``rows`` (id, text), in blocks of at most ``most``
    pairs of terms. Items without a term are left out."""
    block, pairs = [], 0
    for item, text in rows:
        terms = sorted({term for part in term_slices(text or "") for term in part})
        if not terms:
            continue
        own = len(terms) * (len(terms) + 1) // 2
        if block and pairs + own > most:
            yield block
            block, pairs = [], 0
        block.append((item, terms))
        pairs += own
    if block:
        yield block


def share_sums(items: list[set[int]], first: int) -> list[tuple[int, int]]:
    """Put one new number, from ``first`` on, in place of every two that several items hold.

    Changes ``items`` and returns the pair behind each new number, most shared pairs first.
    """
    sums: list[tuple[int, int]] = []
    holders = defaultdict(set)
    for k, item in enumerate(items):
        for x in item:
            holders[x].add(k)
    while True:
        shared = Counter(pair for item in items if len(items) > 1 for pair in combinations(sorted(item), 2))
        before = len(sums)
        for (x, y), count in sorted(shared.items(), key=lambda pair: (-pair[1], pair[0])):
            if count < 2:
                break
            both = holders[x] & holders[y]
            if len(both) < 2:
                continue
            new = first + len(sums)
            sums.append((x, y))
            holders[new] = both
            holders[x] -= both
            holders[y] -= both
            for k in both:
                items[k] -= {x, y}
                items[k].add(new)
        if len(sums) == before:
            return sums


@dataclass(frozen=True)
class SharedSums:
    """``steps``: number, left and right summand of all sums that can be formed together, in
    order. ``parts`` lists what is left of every item, which begins at ``begins``."""

    size: int
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    parts: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, items: list[set[int]], terms: int) -> SharedSums:
        items = [set(item) for item in items]
        sums = share_sums(items, terms)
        depth = [0] * terms
        for x, y in sums:
            depth.append(1 + max(depth[x], depth[y]))
        levels = defaultdict(list)
        for k, (x, y) in enumerate(sums, terms):
            levels[depth[k]].append((k, x, y))
        steps = [tuple(np.array(levels[level]).T) for level in sorted(levels)]
        lengths = [len(item) for item in items]
        return cls(terms + len(sums), steps, np.concatenate([sorted(item) for item in items]), np.cumsum([0, *lengths[:-1]]))

    def score(self, added: np.ndarray, term: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
        """Score of every item (row) for ``docs`` documents (column), from what each ``term``
        of a ``doc`` adds."""
        sums = np.zeros((self.size, docs), np.int64)
        sums[term, doc] = added
        for new, left, right in self.steps:
            sums[new] = sums[left] + sums[right]
        return np.add.reduceat(sums[self.parts], self.begins, axis=0)


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per row of ``docs`` (id, text): id, ``n`` (all its terms), and which of ``terms`` it holds
    how often (``held``, ``times``)."""
    schema = T.StructType([docs.schema[0], *T.StructType.fromDDL("n bigint, held array<int>, times array<bigint>")])
    number = {term: k for k, term in enumerate(terms)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, held, times, ends = [], [], [], [0]
            for text in batch.column(1):
                counts: Counter = Counter()
                for part in term_slices(text.as_py() or ""):
                    counts.update(part)
                known = counts.keys() & number.keys()
                n.append(counts.total())
                held.extend(map(number.__getitem__, known))
                times.extend(map(counts.__getitem__, known))
                ends.append(len(held))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((held, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], names=schema.names)

    return docs.mapInArrow(counted, schema)


class _Best:
    """The best documents of each item among those added so far."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        # Item, score, id and whether there is an id.
        self.rows = np.empty((4, 0), np.int64)
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, scores: np.ndarray, ids: np.ndarray, known: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.stack([item, scores[item, doc], ids[doc], known[doc]]))
        self.waiting += len(item)
        if self.waiting > 4 * self.top * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[3], -rows[1], rows[0]))]
        begins = np.searchsorted(rows[0], np.arange(len(self.least)))
        rank = np.arange(rows.shape[1]) - begins[rows[0]]
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = last[1]
        self.rows, self.new, self.waiting = rows[:, rank < self.top], [], 0
        return self.rows


def _search_block(docs: DataFrame, block: list[tuple[object, list[bytes]]], item_type: T.DataType, top: int) -> DataFrame:
    terms = sorted({term for _, own in block for term in own})
    number = {term: k for k, term in enumerate(terms)}
    counted = store(count_terms(docs, terms), "search-terms")
    filled, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(terms), np.int64)
    for term, count in counted.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    graph = SharedSums.of([{number[term] for term in own} for _, own in block], len(terms))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(block), top)
        for whole in batches:
            for begin in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(begin, TOGETHER)
                ids = batch.column(0).cast(pa.int64())
                length = np.array([50 + 50 * n * filled // total for n in batch.column(1).to_pylist()], np.int64) if total else np.empty(0)
                doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                term, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
                added = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc])) if len(term) else times
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                best.add(graph.score(added, term, doc, batch.num_rows), ids.fill_null(LAST_ID).to_numpy(), known)
        item, score, ids, known = best.settle()
        columns = [pa.array(item), pa.array(ids, mask=known == 0), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    found = counted.mapInArrow(ranked, "item bigint, doc_id bigint, score bigint")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    found = found.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS)))
    for keys in (["item", "part"], ["item"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        found = found.withColumn("rank", place).where(F.col("rank") <= top)
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", item_type)])
    names = docs.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], schema)
    # At most ``top`` rows for each item of the block.
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` rows of ``docs`` (``doc_id``, ``text``) with the highest scores above 0 for every
    row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Rare terms weigh more, repeated terms add ever less, and long documents count less. Of equal
    scores the smaller id comes first, a null id last. Ids of documents are whole numbers. Items
    without a term, null texts among them, give no row; a repeated item is ranked again, and a
    repeated document takes a rank of its own. Empty tables give an empty result.
    """
    rows = docs.select("doc_id", "text")
    wanted = items.select("item_id", "text")
    item_type = wanted.schema["item_id"].dataType
    found = [_search_block(rows, block, item_type, top) for block in item_blocks(wanted.toLocalIterator())]
    schema = T.StructType([wanted.schema["item_id"], *T.StructType.fromDDL("rank int, doc_id bigint, score bigint")])
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
