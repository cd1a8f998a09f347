"""Order status change feed: current status, validity history and feed quality reports.

The feed may re-deliver a message (same ``change_id``, same row), deliver it late, or
hold two opposite statuses for one order at the same instant. Status text is trimmed
and lower-cased. An order's latest change is the one with the greatest ``changed_at``,
ties broken by the greater ``change_id``; arrival order never matters.

The latest change per order is a ``max`` over ``struct(changed_at, change_id, status)``
in one hash aggregation: re-delivered copies cannot change a maximum, so no separate
de-duplication pass is needed. Reports that count changes de-duplicate within the
order's partition instead, so one shuffle by ``order_id`` serves both the de-duplication
and the per-order window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.cleaning import clean_orders, normalize_status
from kassa.functions.dates import as_date, as_timestamp
from kassa.sources.tables import ShopTables

FINAL_STATUSES = ("completed", "cancelled")


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Feed rows with status trimmed and lower-cased (copies still present)."""
    return changes.withColumn("status", normalize_status(F.col("status")))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``, status normalised, partitioned by ``order_id``.

    Copies of a message carry the same order, so de-duplicating on
    ``(order_id, change_id)`` after partitioning by ``order_id`` leaves the data laid out
    for any later per-order window without another shuffle.
    """
    return (
        normalized_changes(changes)
        .repartition("order_id")
        .dropDuplicates(["order_id", "change_id"])
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """``order_id, status, changed_at, change_id`` of each order's latest change."""
    latest = F.max(F.struct("changed_at", "change_id", "status")).alias("_l")
    return (
        normalized_changes(changes)
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", "_l.status", "_l.changed_at", "_l.change_id")
    )


def current_orders(orders_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Cleaned orders with ``status`` replaced by their latest fed status, if any.

    Changes for orders that are not in ``orders_clean`` are not added.
    """
    latest = latest_changes(changes).select(
        F.col("order_id").alias("id"), F.col("status").alias("_fed")
    )
    return orders_clean.join(latest, "id", "left").select(
        "id", "customer_id", "order_date", F.coalesce("_fed", "status").alias("status")
    )


def unknown_order_changes(orders_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Feed messages naming an order that is not among ``orders_clean``."""
    return changes.join(
        orders_clean.select(F.col("id").alias("order_id")), "order_id", "left_anti"
    )


def apply_status_changes(db: ShopTables) -> DataFrame:
    """Every cleaned order with its latest status from the feed (snapshot if none)."""
    return current_orders(clean_orders(db.orders), db.changes)


def order_status_history(db: ShopTables) -> DataFrame:
    """Validity history: each distinct change with ``valid_from`` / ``valid_to``.

    ``valid_to`` is the next change's ``changed_at`` in (changed_at, change_id) order,
    null for the last change, which alone has ``is_current``.
    """
    w = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    nxt = F.lead("changed_at").over(w)
    return distinct_changes(db.changes).select(
        "change_id",
        "order_id",
        "status",
        F.col("changed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def order_status_as_of(db: ShopTables, as_of="2025-07-01T00:00:00Z") -> DataFrame:
    """Status of every order at instant ``as_of`` by event time; arrival is ignored."""
    cut = as_timestamp(as_of)
    latest = F.max(F.struct("changed_at", "change_id", "status")).alias("_l")
    return (
        normalized_changes(db.changes)
        .where(F.col("changed_at") <= cut)
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", "_l.status", F.col("_l.changed_at").alias("since"))
        .orderBy("order_id")
    )


def stuck_processing_orders(db: ShopTables, as_of=None, max_days: int = 30) -> DataFrame:
    """Orders whose current status is processing and that were placed more than
    ``max_days`` days before ``as_of``."""
    cur = apply_status_changes(db)
    days = F.datediff(as_date(as_of), F.col("order_date")).cast("long")
    return (
        cur.where((F.col("status") == "processing") & (days > max_days))
        .select("id", "customer_id", "order_date", days.alias("days_open"))
        .orderBy(F.col("days_open").desc(), "id")
    )


def conflicting_final_statuses(db: ShopTables) -> DataFrame:
    """Orders with two or more distinct statuses at one ``changed_at`` instant.

    Statuses and change ids per (order, instant) are a handful of messages, so they are
    collected as sorted sets.
    """
    per_instant = (
        normalized_changes(db.changes)
        .groupBy("order_id", "changed_at")
        .agg(
            F.sort_array(F.collect_set("status")).alias("statuses"),
            F.sort_array(F.collect_set("change_id")).alias("change_ids"),
        )
    )
    return (
        per_instant.where(F.size("statuses") >= 2)
        .orderBy("order_id", "changed_at")
        .select("order_id", "changed_at", "statuses", "change_ids")
    )


def snapshot_feed_mismatch(db: ShopTables) -> DataFrame:
    """Orders whose stored snapshot status differs from the latest fed status."""
    latest = latest_changes(db.changes).select(
        F.col("order_id").alias("id"),
        F.col("status").alias("feed_status"),
        F.col("changed_at").alias("feed_changed_at"),
    )
    return (
        clean_orders(db.orders)
        .join(latest, "id")
        .where(~F.col("status").eqNullSafe(F.col("feed_status")))
        .select("id", F.col("status").alias("snapshot_status"), "feed_status", "feed_changed_at")
        .orderBy("id")
    )


def status_transition_counts(db: ShopTables) -> DataFrame:
    """How often each (previous status -> status) step occurs; first changes come from
    a null status."""
    w = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    steps = distinct_changes(db.changes).select(
        F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status")
    )
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transition_count")
    )


def order_fulfilment_time(db: ShopTables) -> DataFrame:
    """Hours from an order's first processing change to its final status.

    One aggregation per order: the latest change and the earliest processing instant.
    """
    per = (
        normalized_changes(db.changes)
        .groupBy("order_id")
        .agg(
            F.max(F.struct("changed_at", "change_id", "status")).alias("_l"),
            F.min(F.when(F.col("status") == "processing", F.col("changed_at"))).alias("started_at"),
        )
    )
    return per.where(
        F.col("_l.status").isin(*FINAL_STATUSES) & F.col("started_at").isNotNull()
    ).select(
        "order_id",
        F.col("_l.status").alias("final_status"),
        "started_at",
        F.col("_l.changed_at").alias("final_at"),
        (
            (F.unix_micros(F.col("_l.changed_at")) - F.unix_micros(F.col("started_at")))
            / F.lit(3_600_000_000.0)
        ).alias("hours"),
    )


def late_status_changes(db: ShopTables, max_delay_seconds: int = 86_400) -> DataFrame:
    """Distinct messages received more than ``max_delay_seconds`` after their change."""
    late_micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("changed_at"))
    return (
        normalized_changes(db.changes)
        .where(late_micros > F.lit(max_delay_seconds * 1_000_000))
        .dropDuplicates(["change_id"])
        .select(
            "change_id",
            "order_id",
            "status",
            "changed_at",
            "received_at",
            F.floor(late_micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
        .orderBy("change_id")
    )


def order_status_sla(db: ShopTables, max_hours: int = 168) -> DataFrame:
    """Share of orders that reach a final status within ``max_hours`` of their first
    processing change, per UTC month of that change."""
    changes = normalized_changes(db.changes).select("order_id", "status", "changed_at")
    started = changes.where(F.col("status") == "processing").groupBy("order_id").agg(F.min("changed_at").alias("started_at"))
    limit = F.col("started_at") + F.make_dt_interval(F.lit(0), F.lit(max_hours))
    in_time = (
        changes.where(F.col("status").isin(*FINAL_STATUSES))
        .join(started, "order_id")
        .where(F.col("changed_at").between(F.col("started_at"), limit))
        .select("order_id", F.lit(1).alias("in_time"))
        .distinct()
    )
    month = F.date_format(F.to_utc_timestamp("started_at", F.current_timezone()), "yyyy-MM").alias("month")
    return (
        started.join(in_time, "order_id", "left")
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("order_count"), F.count("in_time").alias("within_limit"))
        .withColumn("share", F.col("within_limit") / F.col("order_count"))
        .orderBy("month")
    )
