"""Convert the change log to a CDC feed of insert, update and delete messages for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from sheettrail.functions.changes import (
    ROW_JOIN_KEYS,
    ROW_KEY,
    is_deletion,
    is_new,
    month,
)
from sheettrail.functions.columns import named_struct
from sheettrail.operators.diff import DIFFERENCE
from sheettrail.operators.folding import deduplicate_with_counts

# Messages for the same uuid and run must be applied in this order.
OPERATIONS = ["insert", "update", "delete"]
MESSAGE_KEY = (*ROW_JOIN_KEYS, "changed_at", "operation")


def build_feed_lines(change_log: DataFrame) -> DataFrame:
    """Build one message per row, run and operation: a ``head`` line plus one line per distinct ``change``.

    Every line includes the message key: entity, uuid, ``changed_at`` and ``operation``. The header holds
    a per-uuid sequence number and the change count. Duplicate uuids can make a message arbitrarily large,
    so its changes are never collected into one row, and the format is the same at any message size.
    """
    operation = (
        when(is_new(), "insert").when(is_deletion(), "delete").otherwise("update")
    )
    # Co-locate each message's changes so they are pre-aggregated before the next shuffle and compress well in it.
    changes = deduplicate_with_counts(
        change_log.withColumn("operation", operation).select(*MESSAGE_KEY, *DIFFERENCE),
        MESSAGE_KEY,
    )
    operation_order = array_position(lit(OPERATIONS), col("operation"))
    header = named_struct(
        sequence_no=row_number().over(
            Window.partitionBy(*ROW_JOIN_KEYS).orderBy("changed_at", operation_order)
        ),
        fields=when(col("operation") == "update", sort_array("fields")).otherwise(
            array()
        ),
        change_count="change_count",
    )
    header_aggs = collect_set("field_name").alias("fields"), count("*").alias(
        "change_count"
    )
    headers = changes.groupBy(*MESSAGE_KEY).agg(*header_aggs)
    change_lines = changes.select(*MESSAGE_KEY, struct(*DIFFERENCE).alias("change"))
    feed_lines = headers.select(*MESSAGE_KEY, header.alias("head")).unionByName(
        change_lines, allowMissingColumns=True
    )
    return feed_lines.withColumn("month", month())


def get_message_headers(feed_lines: DataFrame) -> DataFrame:
    """Return one header row per message, without the changed values."""
    headers = feed_lines.filter(isnotnull("head"))
    return headers.select(
        *ROW_KEY,
        "head.sequence_no",
        "changed_at",
        "operation",
        "head.fields",
        "head.change_count",
    )
