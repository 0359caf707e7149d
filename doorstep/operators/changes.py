"""Change data capture (CDC) for the order feed: event validation, deduplication, current state and history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from doorstep.operators.sequences import WindowOrdering, WindowFrame, explode_copies
from doorstep.storage.scratch import checkpoint

CHANGE_TYPES = ("insert", "update", "delete")


def rejection_reason() -> Column:
    """Return the reason an event is rejected, or null if it is valid."""
    is_known_type = coalesce(col("change_type").isin(*CHANGE_TYPES), lit(False))
    return (
        when(col("order_id").isNull(), "missing order_id")
        .when(col("changed_at").isNull(), "missing changed_at")
        .when(~is_known_type, "unknown change_type")
    )


def get_valid_changes(events: DataFrame) -> DataFrame:
    """Return ``order_id`` and a ``change`` struct for each valid event. The greater struct takes precedence."""
    change = struct(
        "changed_at", "feed_offset", "change_type", "city_code", "creation_time"
    )
    return events.filter(rejection_reason().isNull()).select(
        "order_id", change.alias("change")
    )


def get_latest_changes(events: DataFrame) -> DataFrame:
    """Return each order's latest ``change`` by event time, not arrival order. The highest offset breaks ties."""
    return (
        get_valid_changes(events)
        .groupBy("order_id")
        .agg(F.max("change").alias("change"))
    )


def is_live(change_col: str = "change") -> Column:
    """Return whether the order exists after the change, or null if the change is null."""
    return col(change_col)["change_type"] != "delete"


def get_live_orders(changes: DataFrame, change_col: str = "change") -> DataFrame:
    """Convert changes to order rows, excluding deletes."""
    return changes.filter(is_live(change_col)).select(
        "order_id", f"{change_col}.city_code", f"{change_col}.creation_time"
    )


def build_order_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with one row per version and its validity interval.

    A version is valid until its values change or the order is deleted, so no-op updates and deletes of
    nonexistent orders are ignored. Among changes with the same timestamp, only the highest offset is kept.
    """
    deduped_changes = checkpoint(
        get_valid_changes(events)
        .groupBy("order_id", col("change.changed_at").alias("changed_at"))
        .agg(F.max("change").alias("change"))
    )
    values = when(is_live(), struct("change.city_code", "change.creation_time"))
    intervals = WindowOrdering(["order_id"], "changed_at").runs(
        deduped_changes.withColumn("values", values), "values"
    )
    return intervals.filter(col("values").isNotNull()).select(
        "order_id",
        col("started_at").alias("valid_from"),
        col("next_started_at").alias("valid_to"),
        "values.city_code",
        "values.creation_time",
        col("next_started_at").isNull().alias("is_current"),
    )


def with_order_version(df: DataFrame, time_col: str, versions: DataFrame) -> DataFrame:
    """As-of join each row to the order version that was valid at ``time_col``.

    Adds ``valid_from``, ``city_code`` and ``creation_time`` from :func:`build_order_history`. All are null if the
    order did not exist at that time, or if the row's order id or timestamp is null. Uses a union and a window
    because a range join would pair every row of an order with every version of that order.
    """
    has_join_keys = col("order_id").isNotNull() & col(time_col).isNotNull()
    version = struct("valid_from", "valid_to", "city_code", "creation_time")
    version_starts = versions.select(
        "order_id", col("valid_from").alias(time_col), version.alias("version")
    )
    ordering = WindowOrdering(["order_id"], time_col)
    timeline = ordering.annotate(
        df.filter(has_join_keys).unionByName(version_starts, allowMissingColumns=True),
        unmerge=lambda merged: explode_copies(merged).drop("copy_no"),
        latest=ordering.running(F.max, "version", WindowFrame.UNTIL_NOW),
    )
    is_expired = col("latest.valid_to") <= col(time_col)
    return (
        timeline.filter(col("version").isNull())
        .withColumn("valid", when(is_expired, None).otherwise(col("latest")))
        .select(
            *df.columns, "valid.valid_from", "valid.city_code", "valid.creation_time"
        )
        .unionByName(df.filter(~has_join_keys), allowMissingColumns=True)
    )
