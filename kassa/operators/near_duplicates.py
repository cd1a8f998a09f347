"""Near-duplicate catalog names, for catalog clean-up.

Names are compared by the Jaccard index of their sets of 3-character shingles, after
lower-casing and collapsing white space. Comparing every pair of a large catalog is
quadratic, so candidates come from MinHash locality-sensitive hashing with banding:

* each distinct normalised name gets a signature of ``bands * rows`` min-hashes: its
  shingles are hashed once JVM-side with ``xxhash64``, and each min-hash is the smallest
  re-mixed shingle hash under its own seed, computed with vectorised numpy in Arrow batches;
* the signature is cut into ``bands`` bands; two names become candidates when they agree on
  every min-hash of at least one band. A pair with similarity ``s`` is missed with
  probability ``(1 - s**rows) ** bands``: about 1e-4 at ``s = 0.8`` with the defaults, and
  smaller above, while pairs near ``s = 0.5`` rarely become candidates;
* every candidate is then verified with its exact Jaccard index, so no returned pair is
  below the threshold.

The LSH step runs over distinct normalised names, so repeated names do not multiply the
candidate join. Products sharing a normalised name are always similar (index 1) and are
paired directly by a join on that name; that output is inherently all pairs of the group.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 3


def normalize_name(c: Column) -> Column:
    """Lower-cased text with each run of Unicode white space made one space, ends
    trimmed."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"(?U)\s+", " "), r"^ | $", "")


def shingles(c: Column, k: int = SHINGLE) -> Column:
    """Sorted distinct ``k``-character substrings of ``c``; empty when shorter than ``k``."""
    starts = F.sequence(F.lit(1), F.length(c) - F.lit(k - 1))
    return F.when(F.length(c) >= k, F.sort_array(F.array_distinct(F.transform(starts, lambda i: F.substring(c, i, k))))).otherwise(
        F.array().cast("array<string>")
    )


# Multipliers and increment of the splitmix64 finaliser, a public 64-bit mixing function.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def _mix64(z: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser, element-wise on uint64 (wrapping arithmetic)."""
    z = z + _GOLDEN
    z = (z ^ (z >> np.uint64(30))) * _MIX1
    z = (z ^ (z >> np.uint64(27))) * _MIX2
    return z ^ (z >> np.uint64(31))


def _band_keys(hashes: pd.Series, bands: int, rows: int, chunk: int = 1024) -> np.ndarray:
    """``(len(hashes), bands)`` band keys from each row's array of shingle hashes.

    Min-hash ``k`` of a row is the smallest ``mix(h ^ seed_k)`` over its shingle hashes
    ``h``; rows are processed in chunks so the (shingles x hashes) matrix stays small.
    """
    length = bands * rows
    seeds = _mix64(np.arange(1, length + 1, dtype=np.uint64))
    out = np.empty((len(hashes), bands), dtype=np.uint64)
    for lo in range(0, len(hashes), chunk):
        part = hashes.iloc[lo : lo + chunk]
        sizes = np.fromiter((len(h) for h in part), dtype=np.int64, count=len(part))
        flat = np.concatenate([np.asarray(h, dtype=np.int64) for h in part]).view(np.uint64)
        mins = np.minimum.reduceat(_mix64(flat[:, None] ^ seeds[None, :]), np.cumsum(sizes) - sizes, axis=0)
        key = np.zeros((len(part), bands), dtype=np.uint64)
        for r in range(rows):
            key = _mix64(key ^ mins[:, r::rows][:, :bands])
        out[lo : lo + len(part)] = key
    return out


def _keyed_names(bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[pdf["hs"].map(len) > 0]
            if pdf.empty:
                continue
            keys = _band_keys(pdf["hs"], bands, rows)
            yield pd.DataFrame(
                {
                    "norm": np.repeat(pdf["norm"].to_numpy(), bands),
                    "band": np.tile(np.arange(bands, dtype=np.int32), len(pdf)),
                    "key": keys.reshape(-1).view(np.int64),
                }
            )

    return run


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_products(
    products: DataFrame, threshold: float = 0.8, bands: int = 50, rows: int = 8
) -> DataFrame:
    """``id_a, id_b, similarity`` for product pairs (``id_a < id_b``) whose name shingle
    sets have a Jaccard index of at least ``threshold``."""
    items = products.where(F.col("id").isNotNull() & F.col("name").isNotNull()).select(
        "id", normalize_name(F.col("name")).alias("norm")
    )
    # Names too short to have a shingle are left to the equal-name pairs below; they are
    # skipped inside the batch function rather than by a filter, which the optimizer
    # would copy onto every join side and re-evaluate per row.
    names = items.select("norm").distinct().withColumn("sh", shingles(F.col("norm")))
    # Shingles are hashed JVM-side; the min-hash signatures and band keys are computed
    # in Arrow batches with vectorised numpy, one row per (name, band) out.
    hashed = names.select("norm", F.transform("sh", lambda x: F.xxhash64(x)).alias("hs"))
    keyed = hashed.mapInPandas(_keyed_names(bands, rows), "norm string, band int, key bigint")
    # Bands and shingles make many times the catalog's size, which the optimizer takes for theirs:
    # merge joins keep it from broadcasting them.
    left = keyed.select(F.col("band"), F.col("key"), F.col("norm").alias("norm_a"))
    right = keyed.select(F.col("band"), F.col("key"), F.col("norm").alias("norm_b"))
    candidates = (
        left.join(right.hint("merge"), ["band", "key"])
        .where(F.col("norm_a") < F.col("norm_b"))
        .select("norm_a", "norm_b")
        .distinct()
    )
    sh_a = names.select(F.col("norm").alias("norm_a"), F.col("sh").alias("sh_a"))
    sh_b = names.select(F.col("norm").alias("norm_b"), F.col("sh").alias("sh_b"))
    similar = (
        candidates.join(sh_a.hint("merge"), "norm_a")
        .join(sh_b.hint("merge"), "norm_b")
        .select("norm_a", "norm_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    ids_a = items.select(F.col("norm").alias("norm_a"), F.col("id").alias("x"))
    ids_b = items.select(F.col("norm").alias("norm_b"), F.col("id").alias("y"))
    across = (
        similar.join(ids_a, "norm_a")
        .join(ids_b, "norm_b")
        .select(
            F.least("x", "y").alias("id_a"),
            F.greatest("x", "y").alias("id_b"),
            "similarity",
        )
    )
    same = (
        items.alias("p")
        .join(items.alias("q"), F.col("p.norm") == F.col("q.norm"))
        .where(F.col("p.id") < F.col("q.id"))
        .select(
            F.col("p.id").alias("id_a"),
            F.col("q.id").alias("id_b"),
            F.lit(1.0).alias("similarity"),
        )
    )
    return across.unionByName(same)
