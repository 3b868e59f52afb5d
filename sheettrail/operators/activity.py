"""Activity reports over the change log: summaries, rankings and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    ln,
    percentile,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sheettrail.entities import KEY, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.functions.changes import (
    ROW_JOIN_KEYS,
    ROW_KEY,
    has_non_blank_uuid,
    has_uuid,
    is_deletion,
    is_edit,
    is_new,
    kind,
    month,
)
from sheettrail.functions.columns import timestamp_ntz_lit, null_string, named_struct
from sheettrail.functions.text import is_blank
from sheettrail.operators.keys import main_keys
from sheettrail.operators.skew import side_table

_GROUPING_COLUMNS = ("entity", "kind", "field_name")


def change_summary(log: DataFrame) -> DataFrame:
    """Count rows, keys and runs per entity, kind and field, with subtotals (levels 2 and 1) and a total (level 0).

    The log is pre-aggregated by run and by key, so only the aggregates are replicated per rollup level.
    """
    run_rollup = (
        log.groupBy("entity", "field_name", "changed_at")
        .count()
        .withColumns({"kind": kind(), "run": struct("entity", "changed_at")})
        .rollup(*_GROUPING_COLUMNS)
        .agg(
            F.sum("count").alias("change_count"),
            count_distinct("run").alias("run_count"),
            F.min("changed_at").alias("first_changed_at"),
            F.max("changed_at").alias("last_changed_at"),
        )
    )
    empty_log_total = create_metadata_df(
        log.sparkSession, [(0,)], "change_count bigint"
    )
    count_cols = ("change_count", "key_count", "run_count")
    time_cols = ("first_changed_at", "last_changed_at")
    return (
        run_rollup.unionByName(
            _expand_grouping_sets(log).withColumn("key_count", lit(1)),
            allowMissingColumns=True,
        )
        .unionByName(empty_log_total, allowMissingColumns=True)
        .groupBy(*_GROUPING_COLUMNS)
        .agg(
            *(zeroifnull(F.sum(c)).alias(c) for c in count_cols),
            *(F.max(c).alias(c) for c in time_cols),
        )
        .select(F.size(array_compact(array(*_GROUPING_COLUMNS))).alias("level"), "*")
    )


def top_changed_fields(log: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most edited fields per entity and month, with their share of that month's edits."""
    month_window = Window.partitionBy("entity", "month")
    return (
        log.filter(is_edit())
        .groupBy("entity", month().alias("month"), "field_name")
        .agg(count("*").alias("change_count"), count_distinct(KEY).alias("key_count"))
        .select(
            "entity",
            "month",
            row_number()
            .over(month_window.orderBy(desc("change_count"), "field_name"))
            .alias("rank"),
            "field_name",
            "change_count",
            "key_count",
            (col("change_count") / F.sum("change_count").over(month_window)).alias(
                "share"
            ),
        )
        .filter(col("rank") <= top_n)
    )


def top_changed_keys(log: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most edited uuids per entity, each with its most edited field.

    Keys are ranked by edit count alone, so each task shuffles only its local top keys. Detailed
    metrics are then computed only for the selected keys.
    """
    edits = log.filter(has_uuid() & is_edit())
    top_keys = (
        edits.groupBy(*ROW_JOIN_KEYS)
        .agg(count("*").alias("change_count"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("entity").orderBy(desc("change_count"), KEY)
            ),
        )
        .filter(col("rank") <= top_n)
    )
    group_cols = ("entity", "rank", KEY, "change_count")
    return (
        edits.join(side_table(top_keys), list(ROW_JOIN_KEYS))
        .groupBy(*group_cols, "field_name")
        .agg(count("*").alias("changes"), collect_set("changed_at").alias("runs"))
        .groupBy(*group_cols)
        .agg(
            F.size(array_distinct(flatten(collect_list("runs"))))
            .cast("bigint")
            .alias("run_count"),
            count("*").alias("field_count"),
            F.min(struct(-col("changes"), "field_name"))["field_name"].alias(
                "top_field"
            ),
            F.max(array_max("runs")).alias("last_changed_at"),
        )
    )


def key_lifecycles(log: DataFrame) -> DataFrame:
    """Summarize each uuid's creation, edits and deletions, and flag any activity after a deletion."""
    changed_at = col("changed_at")
    deleted_at = when(is_deletion(), changed_at)
    active_at = when(~is_deletion(), changed_at)
    return (
        log.filter(has_uuid())
        .groupBy(*ROW_KEY)
        .agg(
            F.min(when(is_new(), changed_at)).alias("created_at"),
            F.max(deleted_at).alias("last_deleted_at"),
            count_distinct(deleted_at).alias("deletion_runs"),
            count_if(is_edit()).alias("changed_cells"),
            F.max(changed_at).alias("last_logged_at"),
            coalesce(F.max(active_at) > F.min(deleted_at), lit(False)).alias(
                "came_back"
            ),
        )
    )


def bulk_edits(log: DataFrame, min_keys: int, factor: float) -> DataFrame:
    """Find runs that changed a field for at least ``min_keys`` uuids and ``factor`` times the field's median count."""
    group_cols = ("entity", "changed_at", "field_name")
    median_count = percentile("key_count", 0.5).over(
        Window.partitionBy("entity", "field_name")
    )
    return (
        log.groupBy(*group_cols, KEY)
        .agg(bool_or(is_blank("new_value")).alias("is_cleared"))
        .groupBy(*group_cols)
        .agg(
            count(KEY).alias("key_count"),
            count_if(col("is_cleared") & has_uuid()).alias("cleared_keys"),
        )
        .select(
            *group_cols, "key_count", median_count.alias("usual_count"), "cleared_keys"
        )
        .filter(
            col("key_count") >= greatest(lit(min_keys), factor * col("usual_count"))
        )
    )


def co_changed_fields(log: DataFrame) -> DataFrame:
    """Count how often two fields of a row change in the same run, and compute each pair's ``lift``.

    Edits are pre-aggregated by field set, whose size is bounded by the table's column count. Totals are
    aggregated along with the pairs: per-field totals as self-pairs, and the entity total as a pair of nulls.
    """
    field_sets = (
        log.filter(has_non_blank_uuid() & is_edit())
        .groupBy(*ROW_JOIN_KEYS, "changed_at")
        .agg(sort_array(collect_set("field_name")).alias("fields"))
        .groupBy("entity", "fields")
        .count()
    )

    def build_pairs(field: Column, index: Column) -> Column:
        remaining_fields = F.slice("fields", index + 1, F.size("fields"))
        return transform(
            remaining_fields, lambda other: named_struct(field_a=field, field_b=other)
        )

    pairs = array_append(
        flatten(transform("fields", build_pairs)),
        named_struct(field_a=null_string(), field_b=null_string()),
    )
    pair_count = col("together")
    field_total = F.max(when(col("field_a") == col("field_b"), pair_count))
    marginal_product = col("edits_a").cast("double") * col("edits_b")
    return (
        field_sets.select("entity", "count", inline(pairs))
        .groupBy("entity", "field_a", "field_b")
        .agg(F.sum("count").alias("together"))
        .withColumn("all_edits", F.max(pair_count).over(Window.partitionBy("entity")))
        .withColumns(
            {
                f"edits_{side}": field_total.over(
                    Window.partitionBy("entity", f"field_{side}")
                )
                for side in "ab"
            }
        )
        .filter(col("field_a") < col("field_b"))
        .withColumn(
            "lift", pair_count.cast("double") * col("all_edits") / marginal_product
        )
        .drop("all_edits")
    )


def stale_rows(
    log: DataFrame,
    main_dfs: Mapping[Entity, DataFrame],
    since: datetime,
    today: datetime,
) -> DataFrame:
    """Return current uuids with no log entry at or after ``since``, with the number of days since their last entry."""
    last_logged_at = col("last_logged_at")
    idle_days = datediff(
        timestamp_ntz_lit(today).cast("date"), last_logged_at.cast("date")
    )
    return (
        log.select(*ROW_KEY, "changed_at")
        .unionByName(
            main_keys(main_dfs).withColumn("is_current", lit(True)),
            allowMissingColumns=True,
        )
        .filter(has_non_blank_uuid())
        .groupBy(*ROW_KEY)
        .agg(
            F.max("changed_at").alias("last_logged_at"),
            count("is_current").alias("row_count"),
        )
        .filter(
            (col("row_count") > 0)
            & (last_logged_at.isNull() | (last_logged_at < timestamp_ntz_lit(since)))
        )
        .select(*ROW_KEY, last_logged_at, idle_days.alias("idle_days"), "row_count")
    )


def audit_sample(log: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` log rows per entity and kind, uniformly without replacement and independent of row order.

    Each row gets a random sort key derived from its content hash, and the lowest keys are selected.
    Only the hashes are shuffled; the sampled rows' values are fetched in a second pass.
    """
    strata_cols = ["entity", "kind"]
    value_cols = (KEY, "field_name", "old_value", "new_value", "changed_at")
    # xxhash64 skips nulls, so include null indicators in the hash.
    row_hash = xxhash64(
        lit(seed), "entity", *value_cols, isnull(KEY), isnull("old_value")
    )
    rows = log.select(
        "entity",
        kind().alias("kind"),
        row_hash.alias("content"),
        struct(*value_cols).alias("values"),
    )
    hash_counts = rows.groupBy("content", *strata_cols).agg(count("*").alias("copies"))
    strata_sizes = hash_counts.groupBy(*strata_cols).agg(
        F.sum("copies").alias("stratum_rows")
    )
    return (
        rows.join(
            side_table(
                _sample_stratified(hash_counts, strata_cols, size).join(
                    strata_sizes, strata_cols
                )
            ),
            ["content", *strata_cols],
        )
        .groupBy("content", *strata_cols, "stratum_rows", "draws")
        .agg(F.min("values").alias("values"))
        .select(*strata_cols, "stratum_rows", inline(array_repeat("values", "draws")))
    )


def _expand_grouping_sets(log: DataFrame) -> DataFrame:
    """Return one row per key and rollup group it belongs to. Columns outside the grouping set are null."""

    def build_group(*values: Column) -> Column:
        return named_struct(
            **dict(zip_longest(_GROUPING_COLUMNS, values, fillvalue=null_string()))
        )

    entity = col("entity")
    kinds = array_distinct(transform("fields", kind))
    groups = concat(
        array(build_group(), build_group(entity)),
        transform(kinds, lambda change_kind: build_group(entity, change_kind)),
        transform("fields", lambda field: build_group(entity, kind(field), field)),
    )
    fields_by_key = (
        log.filter(has_uuid())
        .groupBy(*ROW_JOIN_KEYS)
        .agg(collect_set("field_name").alias("fields"))
    )
    return fields_by_key.select(inline(groups))


def _sample_stratified(
    hash_counts: DataFrame, strata_cols: Sequence[str], size: int
) -> DataFrame:
    """Select the ``size`` lowest random sort keys per stratum and count the ``draws`` per ``content`` hash.

    Each of a hash's ``copies`` has an exponentially distributed sort key. The spacing before the i-th
    lowest of n such keys is itself an exponential variate divided by n - i + 1, so the few keys that
    can be selected are generated directly, regardless of the number of duplicates.
    """

    def draw_spacing(position: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("content", position.cast("bigint")), 11) + 1
        ) / 2.0**53
        return -ln(uniform) / (col("copies") - position + 1)

    def select_lowest(df: DataFrame, sort_key: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*strata_cols).orderBy("ticket", "content")
        )
        return (
            df.withColumn("ticket", sort_key)
            .withColumn("rank", rank)
            .filter(col("rank") <= size)
        )

    positions = explode(sequence(lit(1), least("copies", lit(size))))
    candidates = select_lowest(hash_counts, draw_spacing(lit(1))).withColumn(
        "place", positions
    )
    sort_key = F.sum(draw_spacing(col("place"))).over(
        Window.partitionBy(*strata_cols, "content").orderBy("place")
    )
    return (
        select_lowest(candidates, sort_key)
        .groupBy(*strata_cols, "content")
        .agg(count("*").cast("int").alias("draws"))
    )
