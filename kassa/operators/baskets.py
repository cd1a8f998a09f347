"""Basket analysis over completed orders: co-purchased pairs, frequent product sets,
association rules and co-purchase groups.

A basket is the set of distinct catalog products on one order's lines. Frequent sets are
mined with Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``), which grows
conditional trees per item group; that suits sets on a given share of all baskets. Pairs on a
few baskets are far too many for such trees and are counted in one aggregation instead.
Co-purchase groups are connected components, found by iterated min-label propagation on
DataFrames with periodic checkpoints.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.cleaning import clean_orders
from kassa.operators.sales import sales_lines_from
from kassa.session import ensure_checkpoint_dir
from kassa.sources.tables import ShopTables

# Items of a basket that are paired in one row.
BLOCK = 256


def baskets(db: ShopTables, status: str = "completed") -> DataFrame:
    """``order_id, items``: sorted distinct catalog products of each order with lines."""
    s = sales_lines_from(clean_orders(db.orders), db.lines, db.products, status)
    return s.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _fp_growth(b: DataFrame, min_count: int, min_confidence: float = 0.0):
    n = b.count()
    if n == 0:
        return None, 0
    # FP-growth keeps sets with freq >= ceil(min_support * n); pick the support so that
    # the ceiling is exactly ``min_count``.
    support = (max(min_count, 1) - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(b)
    return model, n


def frequent_itemsets(db: ShopTables, min_support: float = 0.005) -> DataFrame:
    """Product sets contained in at least ``min_support`` of the completed baskets."""
    b = baskets(db).select("items").cache()
    n = b.count()
    spark = b.sparkSession
    if n == 0:
        return spark.createDataFrame([], "items array<bigint>, freq bigint")
    min_count = math.ceil(min_support * n - 1e-9)
    model, _ = _fp_growth(b, min_count)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(
    db: ShopTables, min_support: float = 0.005, min_confidence: float = 0.1
) -> DataFrame:
    """Rules antecedent -> consequent from frequent sets, with confidence, lift and
    support."""
    b = baskets(db).select("items").cache()
    n = b.count()
    spark = b.sparkSession
    if n == 0:
        return spark.createDataFrame(
            [], "antecedent array<bigint>, consequent bigint, confidence double, lift double, support double"
        )
    min_count = math.ceil(min_support * n - 1e-9)
    model, _ = _fp_growth(b, min_count, min_confidence)
    sets = model.freqItemsets.select(F.array_sort("items").alias("s"), "freq")
    ante = sets.select(F.col("s").alias("antecedent"), F.col("freq").alias("_fa"))
    single = sets.where(F.size("s") == 1).select(F.col("s")[0].alias("consequent"), F.col("freq").alias("_fc"))
    rules = (
        sets.where(F.size("s") >= 2)
        .select("s", "freq", F.explode("s").alias("consequent"))
        .select(
            F.array_sort(F.array_except("s", F.array("consequent"))).alias("antecedent"),
            "consequent",
            "freq",
        )
    )
    return (
        rules.join(ante, "antecedent")
        .join(single, "consequent")
        .select(
            "antecedent",
            "consequent",
            (F.col("freq") / F.col("_fa")).alias("confidence"),
            (F.col("freq") / F.col("_fa") * F.lit(float(n)) / F.col("_fc")).alias("lift"),
            (F.col("freq") / F.lit(float(n))).alias("support"),
        )
        .where(F.col("confidence") >= F.lit(min_confidence))
    )


def item_pairs(b: DataFrame) -> DataFrame:
    """``product_a, product_b``: every pair of items of every basket, smaller id first.

    A basket has up to the square of its size in pairs. Large ones are therefore cut into blocks of
    ``BLOCK`` items, and every two blocks are paired in a row of their own, dealt over all tasks.
    """
    small = (
        b.where(F.size("items").between(2, BLOCK))
        .select("items", F.posexplode("items").alias("place", "product_a"))
        .select("product_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("product_b"))
    )
    starts = F.sequence(F.lit(1), F.size("items"), F.lit(BLOCK))
    blocks = (
        b.where(F.size("items") > BLOCK)
        .select("order_id", F.posexplode(F.transform(starts, lambda start: F.slice("items", start, BLOCK))).alias("block", "items"))
    )
    others = blocks.select("order_id", F.col("block").alias("other"), F.col("items").alias("others"))
    across = blocks.join(others, "order_id").where("block <= other").repartition("order_id", "block", "other")
    large = (
        across.select(F.explode("items").alias("product_a"), "others")
        .select("product_a", F.explode("others").alias("product_b"))
        .where("product_a < product_b")
    )
    return small.unionByName(large)


def product_pair_cooccurrence(db: ShopTables, min_orders: int = 5) -> DataFrame:
    """Pairs of products together in at least ``min_orders`` completed baskets."""
    return (
        item_pairs(baskets(db))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
        .orderBy(F.col("order_count").desc(), "product_a", "product_b")
    )


def connected_components(edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node over the
    undirected edges ``a, b``.

    Each round runs two distributed steps: every node takes the smallest label among
    itself and its neighbours, then every node takes the label of its label (pointer
    jumping), which shortens chains so the number of rounds grows with the logarithm of
    the graph's diameter rather than the diameter. Rounds repeat until no label changes;
    the loop always ends because labels only decrease. The lineage is cut with reliable
    checkpoints in the shared checkpoint folder every few rounds, so a lost executor
    recomputes at most those rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.col("src"), F.min("dst")).alias("label"))
    labels = labels.checkpoint()
    rounds = 0
    while True:
        rounds += 1
        proposals = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("cand"))
        step = labels.join(proposals, "node", "left").select(
            "node", F.least("label", F.coalesce("cand", "label")).alias("label")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        new = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        new = new.checkpoint() if rounds % checkpoint_every == 0 else new.cache()
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def copurchase_product_groups(db: ShopTables, min_orders: int = 5) -> DataFrame:
    """Groups of products linked by co-purchase pairs: ``product_id, group_id`` (smallest
    id in the group) and ``group_size``."""
    pairs = product_pair_cooccurrence(db, min_orders).select(
        F.col("product_a").alias("a"), F.col("product_b").alias("b")
    )
    comp = connected_components(pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size"
    ).orderBy("product_id")
