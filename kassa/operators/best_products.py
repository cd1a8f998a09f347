"""The best-scoring products of every customer, from learned factors.

A score is the product of two factor vectors, so it is at most the product of their lengths. Products
are therefore compared longest first: most customers have their best ones among the first few
thousand, and only the others go on, as far as a longer vector could still score higher. The result
is the same as that of comparing every customer with every product.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.ordering import number_rows
from kassa.sources.staging import stage

# Products, and customers, that are compared in one step.
BLOCK = 4096
# Customers whose scores a task holds at once.
ROWS_AT_ONCE = 512
# Lengths and scores are rounded differently; a bound counts as this much higher.
SLACK = 1 + 1e-4

FOUND = "customer_id int, product_id int, score double"


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        vectors = _matrix(batch.column("features")).astype(float)
        total = total + vectors.T @ vectors
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"squares": [total.ravel().tolist()]})


def _even_lengths(customers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Matrices for customers' and products' vectors that leave their products as they are.

    Customers' vectors then point in all directions alike, which makes lengths tell most about scores.
    """
    parts = customers.select("features").mapInArrow(_squares, "squares array<double>").collect()
    total = np.sum([row.squares for row in parts], axis=0)
    size = int(len(total) ** 0.5)
    values, directions = np.linalg.eigh(total.reshape(size, size))
    spread = np.sqrt(np.maximum(values, max(values.max(), 1e-30) * 1e-9))
    return directions / spread, directions * spread


def _length(features: str, change: np.ndarray) -> Column:
    def lengths(vectors: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(_matrix(vectors) @ change, axis=1))

    return F.arrow_udf(lengths, "double")(features)


def _best(customers: pa.Table | pa.RecordBatch, ids: np.ndarray, products: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of some products that each customer has not bought, if above the customer's ``floor``.

    ``ids`` ascend.
    """
    for start in range(0, customers.num_rows, ROWS_AT_ONCE):
        some = customers.slice(start, ROWS_AT_ONCE)
        scores = _matrix(some.column("features")) @ products.T
        for row, bought in zip(scores, some.column("bought")):
            if bought.is_valid and len(bought):
                row[np.searchsorted(ids, bought.values.to_numpy())] = -np.inf
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(scores), 1))
        best = np.take_along_axis(scores, top, axis=1)
        row, place = np.nonzero(best > some.column("floor").to_numpy(zero_copy_only=False)[:, None])
        yield pa.RecordBatch.from_pydict(
            {
                "customer_id": some.column("customer_id").to_numpy()[row],
                "product_id": ids[top[row, place]],
                "score": best[row, place].astype(float),
            }
        )


def _best_of_first(first: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """``_best`` of the first block of products, which every task gets."""
    rows = first.select("product_id", "features").orderBy("product_id").collect()
    ids = np.array([row.product_id for row in rows], np.int32)
    products = np.array([row.features for row in rows], np.float32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(batch, ids, products, k)

    return customers.mapInArrow(search, FOUND)


def _best_of_others(others: DataFrame, customers: DataFrame, k: int) -> DataFrame:
    """``_best`` of each later block, for the customers that need it."""

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("product_id")
        found = list(_best(some, block.column("product_id").to_numpy(), _matrix(block.column("features")), k))
        return pa.Table.from_batches(found)

    wanted = customers.select("block", F.col("part").alias("for_part")).distinct()
    blocks = others.select("block", "product_id", "features").join(wanted, "block")
    return customers.groupBy("block", "part").cogroup(blocks.groupBy("block", "for_part")).applyInArrow(search, FOUND)


def _bought(purchases: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    return purchases.join(products.select("product_id", "block"), "product_id").groupBy(*by).agg(
        F.collect_list("product_id").alias("bought")
    )


def best_new_products(customers: DataFrame, products: DataFrame, purchases: DataFrame, k: int) -> DataFrame:
    """``customer_id, product_id, score``: for each customer at least the ``k`` best-scoring products that
    the customer has not bought, all of them if there are fewer.

    ``customers`` and ``products`` are factors (``id, features``); ``purchases`` has each
    ``customer_id, product_id`` once.
    """
    for_customers, for_products = _even_lengths(customers)
    lengths = products.select(F.col("id").alias("product_id"), "features", _length("features", for_products).alias("length"))
    lengths = stage(lengths.withColumn("shortness", -F.col("length")), "product-lengths")
    products = stage(
        number_rows(lengths, ["shortness", "product_id"], "place").withColumn("block", F.floor(F.col("place") / BLOCK).cast("int")),
        "product-blocks",
    )
    customers = customers.select(
        F.col("id").alias("customer_id"), "features", _length("features", for_customers).alias("length")
    )
    first, others = products.where("block = 0"), products.where("block > 0")
    everyone = customers.join(_bought(purchases, F.broadcast(first), ["customer_id"]), "customer_id", "left")
    found = stage(
        _best_of_first(first, everyone.select("customer_id", "features", "bought", F.lit(float("-inf")).alias("floor")), k),
        "best-of-first-products",
    )
    # A customer goes on to the blocks whose longest vector could beat the k-th best product so far.
    floors = found.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    floor = F.when(F.col("n") >= k, F.col("least")).otherwise(F.lit(float("-inf")))
    longest = [row[1] for row in others.groupBy("block").agg(F.max("length")).orderBy("block").collect()]
    if not longest:
        return found
    may_win = lambda top: top * F.col("length") * SLACK > F.col("floor")
    going_on = (
        customers.join(floors, "customer_id", "left")
        .withColumn("floor", floor)
        .where(may_win(F.lit(longest[0])))
        .withColumn("blocks", F.size(F.filter(F.lit(longest), may_win)))
    )
    # Customers that go equally far are compared together.
    going_on = stage(going_on.select("customer_id", "features", "floor", "blocks"), "customers-going-on")
    parts = number_rows(going_on, ["blocks", "customer_id"], "place").withColumn("part", F.floor(F.col("place") / BLOCK))
    steps = parts.select("customer_id", "features", "floor", "part", F.explode(F.sequence(F.lit(1), "blocks")).alias("block"))
    own = purchases.join(going_on.select("customer_id"), "customer_id", "left_semi")
    steps = steps.join(_bought(own, others, ["customer_id", "block"]), ["customer_id", "block"], "left")
    steps = stage(steps, "comparisons")
    return found.unionByName(_best_of_others(others, steps, k))

