"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

Ordinary banding computes fresh minhashes for every table. Here two small collections of
bands are made, and each table is keyed by one band of the first together with one band of
the second: ``bands * bands`` tables from ``2 * bands`` bands.

Texts with equal shingle sets are one node from the start. Keys with few rows are compared
pair by pair. Where a key is crowded, its rows are compared in blocks inside tasks, and only
enough links to connect them leave a task, so a large group of copies neither meets in one
task nor puts out all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.llm.storage import store
from kassa.llm.words import Words, hash_words, slices, windows
from kassa.operators.baskets import connected_components

# Minhashes in one band; a table key joins two bands.
BAND = 2
# Rows of one table key that are compared pair by pair.
FEW = 50
# Shingles in one block of a crowded cluster.
BLOCK = 400_000
# Chance of missing a pair that is exactly as similar as asked for.
MISS = 0.002


@dataclass(frozen=True)
class Similarity:
    """Texts are linked when their shingle sets share at least ``percent`` per cent of their
    union; a shingle is ``words`` consecutive words."""

    percent: int = 80
    words: int = 5

    @property
    def bands(self) -> int:
        """Bands per collection that keep the chance of a miss under ``MISS``."""
        apart = 1 - (self.percent / 100) ** BAND
        return next(m for m in range(1, 200) if 1 - (1 - apart**m) ** 2 < MISS)

    @property
    def least_agreement(self) -> int:
        """Equal minhashes that a similar pair has with near certainty (four deviations)."""
        n, p = 2 * self.bands * BAND, self.percent / 100
        return int(n * p - 4 * (n * p * (1 - p)) ** 0.5)


def _sets(words: Words, texts: int, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text of a slice."""
    codes, at = windows(words, size)
    of = words.text[at]
    counts = np.bincount(words.text, minlength=texts)
    for few in range(1, size):  # shorter texts are one shingle
        if (counts == few).any():
            more, first = windows(words, few)
            own = counts[words.text[first]] == few
            codes, of = np.append(codes, more[own]), np.append(of, words.text[first[own]])
    order = np.argsort(of, kind="stable")
    return [np.unique(part) for part in np.split(codes[order], np.searchsorted(of[order], np.arange(1, texts)))]


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(77).integers(1, 2**63, n, dtype=np.uint64) | np.uint64(1)


def _signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """Per row: shingle count, two sums that name the set, and its minhashes."""
    size, factors = like.words, _factors(2 * like.bands * BAND)
    schema = T.StructType(
        [
            docs.schema[0],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_a", T.LongType()),
            T.StructField("set_b", T.LongType()),
            T.StructField("signature", T.ArrayType(T.IntegerType())),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw in slices(batch.column(1).to_pylist()):
                sets = _sets(hash_words(raw, lower=True), len(raw), size)
                n = np.array([len(s) for s in sets], np.int64)
                signature = np.zeros((len(sets), len(factors)), np.uint64)
                sums = np.zeros((len(sets), 2), np.uint64)
                if n.any():
                    flat, starts = np.concatenate(sets), (np.cumsum(n) - n)[n > 0]
                    for k, factor in enumerate(factors):
                        signature[n > 0, k] = np.minimum.reduceat(flat * factor, starts)
                    sums[n > 0, 0] = np.add.reduceat(flat, starts)
                    sums[n > 0, 1] = np.add.reduceat(flat * (flat >> np.uint64(31)), starts)
                ints = pa.array((signature >> np.uint64(20)).astype(np.uint32).view(np.int32).ravel())
                offsets = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * len(factors))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(raw)),
                        pa.array(n),
                        *(pa.array(sums[:, k].view(np.int64)) for k in (0, 1)),
                        pa.ListArray.from_arrays(offsets, ints),
                    ],
                    names=schema.names,
                )

    return docs.mapInArrow(sign, schema)


def _full_sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """``node`` and all shingle codes of each row."""
    size = like.words

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw in slices(batch.column(1).to_pylist()):
                sets = _sets(hash_words(raw, lower=True), len(raw), size)
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(raw)), pa.ListArray.from_arrays(offsets, flat)],
                    names=["node", "shingles"],
                )

    kind = docs.schema[0].dataType
    return docs.mapInArrow(
        codes, T.StructType([T.StructField("node", kind), T.StructField("shingles", T.ArrayType(T.LongType()))])
    )


def _table_keys(nodes: DataFrame, bands: int) -> DataFrame:
    """``key, node, n_shingles``: one row per node and table."""
    band = lambda b: F.xxhash64(F.lit(b), *[F.col("signature")[b * BAND + k] for k in range(BAND)])
    return (
        nodes.select(
            "node",
            "n_shingles",
            F.array(*[band(b) for b in range(bands)]).alias("first"),
            F.array(*[band(b) for b in range(bands, 2 * bands)]).alias("second"),
        )
        .select("node", "n_shingles", F.explode("first").alias("first"), "second")
        .select("node", "n_shingles", "first", F.explode("second").alias("second"))
        .select(F.xxhash64("first", "second").alias("key"), "node", "n_shingles")
    )


def _similar_sizes(n: Column, m: Column, percent: int) -> Column:
    return (100 * n >= percent * m) & (100 * m >= percent * n)


def _confirmed(pairs: DataFrame, signed: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The ``pairs`` (a, b) that are as similar as asked for, measured on full sets."""
    side = lambda table, name, column: table.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))
    equal = F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int"))
    agreement = F.aggregate(equal, F.lit(0), lambda total, x: total + x)
    close = store(
        pairs.join(side(signed, "a", "signature"), "a")
        .join(side(signed, "b", "signature"), "b")
        .where(agreement >= like.least_agreement)
        .select("a", "b"),
        "near-pairs",
    )
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return (
        close.join(side(sets, "a", "shingles"), "a")
        .join(side(sets, "b", "shingles"), "b")
        .where(100 * shared >= like.percent * union)
        .select("a", "b")
    )


def _clusters(members: DataFrame) -> DataFrame:
    """``node, cluster``: nodes that share table keys, directly or over others."""
    edges = members.join(members.groupBy("key").agg(F.min("node").alias("b")), "key").where("node <> b")
    return connected_components(edges.select(F.col("node").alias("a"), "b").distinct())


def _star(names: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """(a, b) edges that connect all of ``names`` whose ``sets`` are linked, directly or over
    others: at most one per name."""
    n = np.array([len(s) for s in sets])
    codes, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    owners = np.repeat(np.arange(len(sets)), n)[order]
    begins = np.searchsorted(place[order], np.arange(len(codes) + 1))
    held, ends = np.diff(begins), np.cumsum(n)
    label = np.arange(len(sets))
    for k in range(len(sets)):
        own = place[ends[k] - n[k] : ends[k]]
        many = held[own]
        at = np.repeat(begins[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(owners[at], minlength=len(sets))
        met = np.unique(label[100 * shared >= percent * (n + n[k] - shared)])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
    return [(names[k], names[first]) for k, first in enumerate(label) if k != first]


def _compare_blocks(clusters: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Links (a, b) within clusters, any two blocks of one cluster compared in a task.

    Blocks hold about ``BLOCK`` shingles, so a task's memory does not depend on the cluster.
    """
    kind = clusters.schema["node"].dataType
    edge = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    sized = store(clusters.join(sets, "node"), "near-clusters")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        sized.join(blocks, "cluster")
        .withColumn("own", own)
        .select("cluster", "node", "shingles", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("cluster", "node", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    percent = like.percent

    def links(table: pa.Table) -> pa.Table:
        names = table["node"].to_numpy()
        found = _star(names, [np.asarray(s).view(np.uint64) for s in table["shingles"].to_pandas()], percent)
        return pa.table({name: pa.array([pair[k] for pair in found], table["node"].type) for k, name in enumerate("ab")})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(links, edge)


def _linked(docs: DataFrame, nodes: DataFrame, like: Similarity) -> DataFrame:
    """``node, component`` of every node linked with another."""
    keys = _table_keys(nodes, like.bands)
    shared = store(keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), "near-keys")
    members = store(keys.join(shared, "key"), "near-members")
    signed = store(
        nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "signature"), "near-signatures"
    )
    sets = store(_full_sets(docs.join(signed.select("node"), "node", "left_semi"), like), "near-sets")
    few = members.where(F.col("rows") <= FEW)
    others = few.select("key", F.col("node").alias("other"), F.col("n_shingles").alias("m"))
    pairs = (
        few.join(others, "key")
        .where((F.col("node") < F.col("other")) & _similar_sizes(F.col("n_shingles"), F.col("m"), like.percent))
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
        .distinct()
    )
    links = _confirmed(pairs, signed, sets, like)
    crowded = _compare_blocks(_clusters(members.where(F.col("rows") > FEW)).withColumnRenamed("component", "cluster"), sets, like)
    return connected_components(store(links.unionByName(crowded), "near-links"))


def near_duplicates(
    docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (its id is that one).

    Words are runs of anything but ASCII white space, A to Z in lower case. A text with fewer
    words than a shingle is one shingle; a text without words is linked with nothing. Rows
    that repeat an id are versions of one document. A row without an id is linked with
    nothing, has no component and is kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("_text"))
    rows = store(_signatures(texts, like), "near-rows")
    named = rows.where(F.col("node").isNotNull() & (F.col("n_shingles") > 0))
    same = store(
        named.groupBy("set_a", "set_b", "n_shingles").agg(F.min("node").alias("first")), "near-same"
    )
    nodes = rows.join(
        same.select("set_a", "set_b", "n_shingles", F.col("first").alias("node")),
        ["node", "set_a", "set_b", "n_shingles"],
        "left_semi",
    )
    reached = _linked(texts, nodes, like).select(F.col("node").alias("first"), "component")
    groups = store(
        same.join(reached, "first", "left").select(
            "set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component_id")
        ),
        "near-groups",
    )
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("node"))
    return (
        rows.join(groups, ["set_a", "set_b", "n_shingles"], "left")
        .select("node", "n_shingles", F.when(F.col("node").isNotNull(), own).alias("component_id"))
        .select(
            F.col("node").alias(id_col),
            "n_shingles",
            "component_id",
            (F.col("node").isNull() | (F.col("node") == F.col("component_id"))).alias("kept"),
        )
    )
