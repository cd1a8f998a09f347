"""Exact duplicates by sorting the texts themselves.

Rows are dealt to partitions by sampled splitters over the first characters of the text and a
hash of all of it, then sorted on disk, so equal texts lie next to each other. Comparing each
whole text with its neighbour finds the runs of copies, and a run gives the row that stays and
the number of copies. The most frequent texts are known from a sketch; their copies are spread
over several runs each, and only these runs are put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.storage import store

# Characters of a text that open its sort key; splitters are sent to the driver.
HEAD_CHARS = 32
# How many of the most frequent texts are spread, over how many runs, and the size of the sketch.
SPREAD_TEXTS = 1000
SALTS = 64
SKETCH_ITEMS = 100_000


def _frequent(hashes: DataFrame) -> list[int]:
    """The most frequent values of the column ``_hash``, ``SPREAD_TEXTS`` at most."""
    top = hashes.agg(F.expr(f"approx_top_k(_hash, {SPREAD_TEXTS}, {SKETCH_ITEMS})")).first()[0]
    return [entry["item"] for entry in top if entry["count"] > 1]


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: Column | None = None, keep: str = "largest"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the compared text.

    ``text`` is the normalised text to compare (default: column ``text`` unchanged). Null
    texts count as empty. Of equal texts the row with the ``keep`` id ("largest" or
    "smallest") stays; null ids lose against any other. Rows that repeat an id and its text
    count towards ``group_size``, and one of them at most is ``kept``. An empty table gives
    an empty result; other columns are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    best, first = (F.max, F.desc_nulls_last) if keep == "largest" else (F.min, F.asc_nulls_last)
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), content.alias("_text")).withColumn("_hash", F.xxhash64("_text"))
    spread = F.col("_hash").isin(_frequent(rows))
    salted = rows.select(
        "_id",
        "_text",
        "_hash",
        F.substring("_text", 1, HEAD_CHARS).alias("_head"),
        F.when(spread, F.pmod(F.xxhash64("_id"), F.lit(SALTS))).otherwise(-1).cast("int").alias("_salt"),
    )
    key = ["_head", "_hash", "_salt"]
    # The sort puts equal texts side by side; a run ends where the next whole text differs.
    run = Window.partitionBy(*key, "_text")
    in_order = run.orderBy(first("_id"))
    runs = store(
        salted.repartitionByRange(*key)
        .withColumn("_place", F.row_number().over(in_order))
        .withColumn("_best", F.first("_id").over(in_order))
        .withColumn("_rows", F.count(F.lit(1)).over(run))
        .select("_id", "_salt", "_place", "_best", "_rows", F.sha2("_text", 256).alias("text_sha256")),
        "exact-runs",
    )
    # One row for each spread text, so SPREAD_TEXTS at most.
    together = (
        runs.where("_salt >= 0 and _place = 1")
        .groupBy("text_sha256")
        .agg(best("_best").alias("_best_of_all"), F.sum("_rows").alias("_all_rows"))
    )
    whole = runs.where("_salt < 0").select("*", F.col("_best").alias("keep_id"), F.col("_rows").alias("group_size"))
    parts = runs.where("_salt >= 0").join(F.broadcast(together), "text_sha256")
    parts = parts.select(*runs.columns, F.col("_best_of_all").alias("keep_id"), F.col("_all_rows").alias("group_size"))
    return whole.unionByName(parts).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("_place") == 1) & F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
