"""Anomaly scoring for logged edits, relative to each field's baseline.

All signals are measured as surprisal, in bits, relative to what is typical for the field. A unique
value therefore scores zero in a field of names and high in a field of seven statuses, without any
per-field configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from sheettrail.entities import KEY
from sheettrail.frames import materialize
from sheettrail.functions.changes import (
    ROW_JOIN_KEYS,
    CELL_KEY,
    has_non_blank_uuid,
    is_edit,
)
from sheettrail.functions.documents import document_cells
from sheettrail.functions.text import (
    BLANK,
    is_blank,
    is_filled,
    is_placeholder,
    normalize_alphanumeric,
)
from sheettrail.operators.ordering import add_global_row_number
from sheettrail.operators.skew import lookup, salted_lookup, join_side_table, side_table
from sheettrail.operators.spelling import with_two_edit_distance_flag

# Minimum surprisal for a signal to be reported as the reason.
EVIDENCE_THRESHOLD_BITS = 2
# Minimum surprisal for flagging a cleared cell: the field is cleared at most once in 32 edits.
CLEARING_BITS = 5
# Down-weight whitespace and case errors, which are as rare as typos but far less harmful.
FORMATTING_WEIGHT = 0.25

_FIELD_KEY = ("entity", "field_name")
# Patterns for runs of uppercase letters, other letters, digits and spaces, each with its shape symbol.
_CHARACTER_CLASSES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{L}\p{M}&&[^A]]+", "a"),
    (r"\p{N}+", "9"),
    ("  +", "_"),
)


def score_changes(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Return every logged edit, regardless of uuid, with a ``score`` and likeliest ``reason`` (possibly ``ordinary``).

    Baselines are computed from all ``archive`` snapshots and from the edits themselves. The score
    sums the signals for a rare value, a rare character pattern, an edit distance of at most two in a
    field where such edits are rare, and a value that belongs to another field. That ``likely_field``
    is where the value is most common, or the field it moved from within the same row and run. A
    cleared cell is scored by how rarely its field is cleared.
    """
    edits = log.filter(is_edit()).select(
        *CELL_KEY, "changed_at", "old_value", "new_value"
    )
    flagged_edits = with_two_edit_distance_flag(
        edits, "old_value", "new_value", "is_slip"
    )
    is_typo_candidate = col("is_slip") & is_filled("old_value") & is_filled("new_value")
    edits = materialize(flagged_edits.withColumn("is_slip", is_typo_candidate))
    value_stats = _compute_value_surprisal(_count_keys_per_value(edits, archive))
    baselines = side_table(_compute_field_baselines(edits))
    non_blank_edits = edits.filter(is_filled("new_value"))
    enriched = _find_typo_candidates(
        non_blank_edits, value_stats, baselines
    ).unionByName(non_blank_edits.filter(~col("is_slip")), allowMissingColumns=True)
    enriched = salted_lookup(
        enriched,
        value_stats.withColumnRenamed("value", "new_value"),
        ["new_value", *_FIELD_KEY],
        "inner",
    )
    cleared_scores = _score_cleared_cells(
        lookup(edits.filter(is_blank("new_value")), baselines, _FIELD_KEY)
    )
    return _score_edits(
        _with_moved_from(enriched, edits.filter(has_non_blank_uuid()))
    ).unionByName(cleared_scores, allowMissingColumns=True)


def rank_anomalies(scored_edits: DataFrame) -> DataFrame:
    """Return the distinct anomalous edits with a 1-based ``rank`` by descending score."""
    sort_order = (
        desc("score"),
        desc("changed_at"),
        *CELL_KEY,
        xxhash64("old_value"),
        xxhash64("new_value"),
    )
    anomalies = materialize(scored_edits.filter(col("reason") != "ordinary").distinct())
    return add_global_row_number(anomalies, sort_order, "place").select(
        (col("place") + 1).alias("rank"), *scored_edits.columns
    )


def _is_reformatted() -> Column:
    return normalize_alphanumeric("old_value") == normalize_alphanumeric("new_value")


def _compute_field_baselines(edits: DataFrame) -> DataFrame:
    """Compute the surprisal, in bits, of a typo candidate and of a cleared cell for each field."""
    conditions = {
        "slip_rarity": col("is_slip"),
        "clearing_rarity": is_filled("old_value") & is_blank("new_value"),
    }
    surprisals = (
        log2((count("*") + 1) / (count_if(condition) + 1)).alias(name)
        for name, condition in conditions.items()
    )
    return edits.groupBy(*_FIELD_KEY).agg(*surprisals)


def _score_cleared_cells(edits: DataFrame) -> DataFrame:
    bits = when(is_filled("old_value"), col("clearing_rarity")).otherwise(0.0)
    reason = when(bits >= CLEARING_BITS, "cleared_cell").otherwise("ordinary")
    score_columns = bround(bits, 3).alias("score"), reason.alias("reason")
    return edits.select(
        *CELL_KEY, "changed_at", "old_value", "new_value", *score_columns
    )


def _score_edits(edits: DataFrame) -> DataFrame:
    # A change to a more common spelling is a correction, not a typo.
    is_not_correction = (col("holders") <= col("old.holders")) & (
        col("shape_bits") >= col("old.shape_bits")
    )
    signals = {
        "slip_bits": when(is_not_correction, col("slip_rarity")).otherwise(0.0),
        "shift_bits": col("shift_bits")
        + when(isnotnull("moved_from"), col("chance_bits")).otherwise(0.0),
        "rare_bits": col("value_bits") + col("shape_bits"),
    }
    is_typo, is_shifted, is_rare = (
        col(name) >= EVIDENCE_THRESHOLD_BITS for name in signals
    )
    reason = (
        when(~(is_shifted | is_rare | is_typo & (col("holders") == 1)), "ordinary")
        .when(is_placeholder("new_value"), "placeholder")
        .when(is_shifted, "shifted_column")
        .when(_is_reformatted(), "stray_formatting")
        .when(is_typo, "typing_error")
        .when(col("shape_bits") >= EVIDENCE_THRESHOLD_BITS, "unusual_format")
        .otherwise("unusual_value")
    )
    weight = when(col("reason") == "stray_formatting", FORMATTING_WEIGHT).otherwise(1.0)
    return (
        edits.withColumns(signals)
        .withColumn("reason", reason)
        .select(
            *CELL_KEY,
            "changed_at",
            "old_value",
            "new_value",
            bround(weight * sum(map(col, signals)), 3).alias("score"),
            "reason",
            when(is_shifted, coalesce("moved_from", "home_field")).alias(
                "likely_field"
            ),
        )
    )


def _find_typo_candidates(
    edits: DataFrame, value_stats: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return small spelling changes, joined with their field's baselines and the ``old`` value's statistics."""
    old_value_stats = value_stats.select(
        *_FIELD_KEY, "value", struct("holders", "shape_bits")
    ).toDF(*_FIELD_KEY, "old_value", "old")
    return salted_lookup(
        lookup(edits.filter("is_slip"), baselines, _FIELD_KEY),
        old_value_stats,
        ["old_value", *_FIELD_KEY],
    )


def _with_moved_from(df: DataFrame, edits: DataFrame) -> DataFrame:
    """Add ``moved_from``, the field that an edit's value came from in the same row and run, if any.

    Rows with a duplicate uuid appear to swap values within a field on every run; these are not moves.
    """

    def move_key(value_column: str) -> Column:
        return xxhash64(*ROW_JOIN_KEYS, "changed_at", value_column).alias("place")

    sources = edits.filter(is_filled("old_value")).select(
        move_key("old_value"), col("field_name").alias("source")
    )
    targets = edits.filter(is_filled("new_value")).select(
        move_key("new_value"), col("field_name").alias("target")
    )
    moves = (
        sources.unionByName(targets, allowMissingColumns=True)
        .groupBy("place")
        .agg(F.min("source").alias("moved_from"), F.min("target").alias("field_name"))
        .filter(col("moved_from") != col("field_name"))
    )
    return join_side_table(
        df.select("*", move_key("new_value")), moves, ["place", "field_name"]
    )


def _with_shape(values: DataFrame) -> DataFrame:
    """Add ``shape``: the character classes in ``value``, then its first and last class (``2024-05-01`` gives ``-9:99``)."""
    char_classes = col("value")
    for pattern, symbol in _CHARACTER_CLASSES:
        char_classes = regexp_replace(char_classes, pattern, symbol)
    distinct_classes = array_join(sort_array(array_distinct(split("kinds", ""))), "")
    shape = concat(
        distinct_classes, lit(":"), substring("kinds", 1, 1), substring("kinds", -1, 1)
    )
    return (
        values.withColumn("kinds", char_classes)
        .withColumn("shape", shape)
        .drop("kinds")
    )


def _compute_shape_surprisal(values: DataFrame) -> DataFrame:
    """Compute the surprisal of each shape per field, along with the field's value and shape baselines."""

    def weighted_log_sum(count_column: str) -> Column:
        return F.sum(col(count_column) * log2(count_column))

    totals = F.sum("holders").alias("shape_holders"), weighted_log_sum("holders").alias(
        "mass"
    )
    shape_stats = values.groupBy(*_FIELD_KEY, "shape").agg(*totals)
    field_stats = shape_stats.groupBy(*_FIELD_KEY).agg(
        F.sum("shape_holders").alias("field_holders"),
        (F.sum("mass") / F.sum("shape_holders")).alias("usual_value_bits"),
        (weighted_log_sum("shape_holders") / F.sum("shape_holders")).alias(
            "usual_shape_bits"
        ),
    )
    return lookup(shape_stats, field_stats, _FIELD_KEY).withColumn(
        "shape_bits", _bits_below_baseline("usual_shape_bits", "shape_holders")
    )


def _count_keys_per_value(edits: DataFrame, archive: DataFrame) -> DataFrame:
    """Count distinct uuids per field and value across the log and all snapshots.

    Blank uuids count as one, since their rows appear to swap values on every run. Documents are
    deduplicated across snapshots so that each is parsed only once.
    """
    logged = edits.select(
        KEY, *_FIELD_KEY, explode(array("old_value", "new_value")).alias("value")
    )
    archived = (
        archive.select(*ROW_JOIN_KEYS, "data")
        .distinct()
        .select(*ROW_JOIN_KEYS, explode(document_cells()))
    )
    occurrences = logged.union(archived).filter(is_filled("value"))
    return occurrences.groupBy("value", *_FIELD_KEY).agg(
        count_distinct(coalesce(KEY, lit(BLANK))).alias("holders")
    )


def _compute_value_surprisal(key_counts: DataFrame) -> DataFrame:
    """Compute the surprisal metrics for each field and value."""
    values = materialize(_with_shape(key_counts))
    # Each window partition is bounded by the number of fields in the entity's table.
    most_common_field = F.max(struct("holders", "field_name")).over(
        Window.partitionBy("value", "entity")
    )
    value_bits = _bits_below_baseline("usual_value_bits", "holders")
    shift_bits = least(
        log2(col("home.holders") / col("holders")), value_bits + col("shape_bits")
    )
    return materialize(
        lookup(
            values.withColumn("home", most_common_field),
            _compute_shape_surprisal(values),
            ["shape", *_FIELD_KEY],
        ).select(
            *_FIELD_KEY,
            "value",
            "holders",
            "shape_bits",
            value_bits.alias("value_bits"),
            log2(col("field_holders") / col("holders")).alias("chance_bits"),
            shift_bits.alias("shift_bits"),
            col("home.field_name").alias("home_field"),
        )
    )


def _bits_below_baseline(baseline_column: str, count_column: str) -> Column:
    return greatest(col(baseline_column) - log2(count_column), lit(0.0))
