"""Approximate metrics using small, mergeable sketches, where exact results would shuffle every value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from sheettrail.entities import KEY
from sheettrail.functions.changes import CELL_JOIN_KEYS, has_uuid, is_edit, month
from sheettrail.functions.columns import seconds_between
from sheettrail.functions.documents import document_digest
from sheettrail.operators.cells import get_edits_with_valid_uuid
from sheettrail.operators.skew import salted_join
from sheettrail.operators.snapshots import SNAPSHOT_KEY

# Sketches of size 2^14 have a relative standard error of about 0.8% and are nearly exact at low cardinality.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Enough counters to keep each value's count error below 0.2% of all rows, regardless of row order.
VALUE_COUNTERS = 1_000
# Each sketch comparison takes milliseconds, so even a few sketches are worth distributing across tasks.
SKETCHES_PER_BLOCK = 20

GAP_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def monthly_key_sketches(change_log: DataFrame) -> DataFrame:
    """Return the edit count and a HyperLogLog sketch of edited uuids per entity and month."""
    return (
        change_log.filter(has_uuid() & is_edit())
        .groupBy("entity", month().alias("month"))
        .agg(
            count("*").alias("change_count"),
            hll_sketch_agg(_hashed_uuid(), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_changed_keys_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of edited uuids, using only the sketches."""
    cumulative_window = (
        Window.partitionBy("entity")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sketches.select(
        "entity",
        "month",
        "change_count",
        _estimate_distinct_count(col("sketch")).alias("month_keys"),
        _estimate_distinct_count(hll_union_agg("sketch").over(cumulative_window)).alias(
            "keys_to_date"
        ),
    )


def estimate_changed_keys_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count edits and estimate distinct edited uuids per entity over a month range, using only the sketches."""
    key_count = _estimate_distinct_count(hll_union_agg("sketch"))
    return (
        sketches.filter(
            col("month").between(first_month.isoformat(), last_month.isoformat())
        )
        .groupBy("entity")
        .agg(F.sum("change_count").alias("change_count"), key_count.alias("key_count"))
    )


def estimate_change_gap_quantiles(change_log: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours between consecutive changes to a cell, per field.

    Each cell's timestamp set holds at most one entry per run, regardless of duplicate rows.
    """
    gap_seconds = seconds_between(get("times", col("offset") - 1), "changed_at")
    quantiles = percentile_approx(
        "hours", list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_edits_with_valid_uuid(change_log)
        .groupBy(*CELL_JOIN_KEYS)
        .agg(sort_array(collect_set("changed_at")).alias("times"))
        .select(
            "entity",
            "field_name",
            "times",
            posexplode("times").alias("offset", "changed_at"),
        )
        .filter(col("offset") > 0)
        .select(
            "entity", "field_name", (gap_seconds.cast("double") / 3600).alias("hours")
        )
        .groupBy("entity", "field_name")
        .agg(
            count("*").alias("gap_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(GAP_QUANTILES)),
        )
    )


def estimate_frequent_values(change_log: DataFrame, min_share: float) -> DataFrame:
    """Return the values estimated to account for at least ``min_share`` of a field's non-null writes."""
    k = int(1 / min_share) + 2
    top_values = call_function(
        "approx_top_k", "new_value", lit(k), lit(max(k, VALUE_COUNTERS))
    )
    return (
        change_log.filter(isnotnull("new_value") & is_edit())
        .groupBy("entity", "field_name")
        .agg(count("*").alias("field_rows"), top_values.alias("leaders"))
        .select("*", inline("leaders").alias("new_value", "estimated_count"))
        .filter(col("estimated_count") >= min_share * col("field_rows"))
        .select("entity", "field_name", "new_value", "field_rows", "estimated_count")
    )


def snapshot_sketches(archive: DataFrame) -> DataFrame:
    """Build theta sketches of the distinct uuids and distinct documents in each snapshot."""
    return archive.groupBy(*SNAPSHOT_KEY).agg(
        theta_sketch_agg(_hashed_uuid(), SKETCH_BITS).alias("keys"),
        theta_sketch_agg(document_digest(), SKETCH_BITS).alias("contents"),
    )


def estimate_snapshot_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of keys and of documents for every pair of an entity's snapshots.

    The intersection and both set differences are estimated from the same sample, so the result is
    between 0 and 1, and exactly 1 for equal sets. The join reads only sketches, one row per snapshot.
    """

    def estimate_jaccard(sketch_field: str) -> Column:
        earlier = f"earlier.{sketch_field}"
        later = f"later.{sketch_field}"
        subsets = (
            theta_intersection(earlier, later),
            theta_difference(earlier, later),
            theta_difference(later, earlier),
        )
        sizes = [theta_sketch_estimate(subset) for subset in subsets]
        return coalesce(try_divide(sizes[0], sum(sizes)), lit(1.0))

    def build_join_side(name: str) -> DataFrame:
        return sketches.select(*SNAPSHOT_KEY, struct("keys", "contents")).toDF(
            "entity", f"{name}_at", name
        )

    overlap_columns = estimate_jaccard("keys").alias("key_overlap"), estimate_jaccard(
        "contents"
    ).alias("content_overlap")
    return (
        salted_join(
            build_join_side("earlier"),
            build_join_side("later"),
            ["entity"],
            SKETCHES_PER_BLOCK,
        )
        .filter(col("earlier_at") < col("later_at"))
        .select("entity", "earlier_at", "later_at", *overlap_columns)
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union makes it depend only on the HLL registers, not on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _hashed_uuid() -> Column:
    """Hash the uuid so that empty strings, which sketches ignore, are still counted."""
    return when(has_uuid(), xxhash64(KEY))
