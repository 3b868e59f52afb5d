"""Joins and per-key transformations that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from sheettrail.frames import new_scratch_path, write_with_metrics
from sheettrail.functions.columns import all_of

# Tables above these limits never get a broadcast hint.
BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20
# A key with more rows than this is a hot key: its rows are never shuffled to a single task.
CROWDED_ROWS = 20_000
# A join key producing more than HOT_PAIRS pairs is spread across tasks, in blocks of BLOCK_ROWS rows per side.
HOT_PAIRS = 10_000
BLOCK_ROWS = 1_000
# Maximum number of copies of one row that a task generates at a time.
COPIES_PER_CHUNK = 10_000

Transform = Callable[[DataFrame], DataFrame]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Grouping by the keys just
    before or after the join would disable that optimization. Adding a hash of the keys to the
    condition gives the join its own partitioning, so a hot key can always be split.
    """
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(
            f"{list(keys)} must have the same types on both sides, or their hashes would differ"
        )
    key_aliases = {key: f"_twin_{key}" for key in keys}
    equal = equal_null if nulls_match else lambda key, alias: col(key) == col(alias)
    same_hash = xxhash64(*keys) == xxhash64(*key_aliases.values())
    same_keys = all_of(equal(key, alias) for key, alias in key_aliases.items())
    return rows.join(
        table.withColumnsRenamed(key_aliases), same_hash & same_keys, how
    ).drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Run a salted ``lookup`` on rows read directly from a source, at the cost of an extra scan of the key columns.

    AQE detects skew by compressed size, so it misses large numbers of near-duplicate rows. Instead,
    hot keys are counted, their rows are salted, and the matching ``table`` rows are replicated per salt.
    The salt derives from the input partition, so it also splits exact duplicates and is stable across task retries.
    """
    hot_keys_df = _find_hot_keys(rows, keys, CROWDED_ROWS)
    if hot_keys_df.isEmpty():
        return lookup(rows, table, keys, how, nulls_match=nulls_match)
    num_salts = least(
        ceil(coalesce("_rows", lit(1)) / CROWDED_ROWS),
        lit(_get_shuffle_partitions(rows)),
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, hot_keys_df, keys, nulls_match=True)
            .withColumn("_salt", salt)
            .drop("_rows")
        )

    rows = add_salt(rows, spark_partition_id() % num_salts)
    table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return lookup(rows, table, [*keys, "_salt"], how, nulls_match=nulls_match).drop(
        "_salt"
    )


def broadcast_if_small(table: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, given as ``rows`` or computed, is within the limit."""
    if rows is None:
        rows = len(table.select(lit(1)).take(BROADCAST_ROWS + 1))
    return broadcast(table) if rows <= BROADCAST_ROWS else table


def side_table(table: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table that is expensive to compute but almost always small.

    It is written once to shared storage and read back with a broadcast hint, unless it is too large to broadcast.
    """
    return _materialize_side_table(table)[0]


def join_side_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``side_table``, broadcasting it if it is small and salting hot keys otherwise."""
    materialized_df, is_small = _materialize_side_table(table)
    return (lookup if is_small else salted_lookup)(
        rows, materialized_df, keys, how, nulls_match=nulls_match
    )


def transform_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    *,
    if_crowded: Transform | None = None,
    crowded_rows: int | None = None,
) -> DataFrame:
    """Apply ``transform`` with a single shuffle. All of its groupings and windows must include ``keys``.

    Hot keys are detected by scanning the key columns and excluded from that shuffle. Their rows go to
    ``if_crowded`` without repartitioning, so it must aggregate them before anything else. It defaults
    to ``transform``, for which Spark then plans a partial aggregation and a shuffle per step.
    """
    hot_keys_df = _find_hot_keys(rows, keys, crowded_rows or CROWDED_ROWS)
    if hot_keys_df.isEmpty():
        return transform(rows.repartition(*keys))
    non_skewed_df, skewed_df = (
        lookup(rows, hot_keys_df, keys, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    return transform(non_skewed_df.repartition(*keys)).unionByName(
        (if_crowded or transform)(skewed_df)
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join on keys that may be hot on both sides.

    A hot key's rows are salted into blocks, and each pair of left and right blocks is joined
    separately, so no task produces much more than ``block_rows`` squared rows per block pair.
    Salts are hashed from row content to stay deterministic across task retries; rows should be distinct.
    """
    tagged_keys_df = left_df.select(*keys, lit(True).alias("is_left")).union(
        right_df.select(*keys, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    block_counts_df = side_table(
        tagged_keys_df.groupBy(*keys)
        .agg(
            ceil(left_count / block_rows).alias("left_blocks"),
            ceil(right_count / block_rows).alias("right_blocks"),
            (left_count.cast("double") * right_count).alias("pairs"),
        )
        .filter(col("pairs") > min(HOT_PAIRS, block_rows**2))
    )
    if block_counts_df.isEmpty():
        return left_df.join(right_df, list(keys))

    join_keys = [*keys, "left_block", "right_block"]

    def add_salt(rows: DataFrame, own_side: str, other_side: str) -> DataFrame:
        own_blocks, other_blocks = (
            coalesce(f"{side}_blocks", lit(1)) for side in (own_side, other_side)
        )
        salted_df = lookup(rows, block_counts_df, keys).select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), own_blocks).alias(f"{own_side}_block"),
            explode(sequence(lit(0), other_blocks - 1)).alias(f"{other_side}_block"),
        )
        return _repartition_fixed(salted_df, join_keys)

    return (
        add_salt(left_df, "left", "right")
        .join(add_salt(right_df, "right", "left"), join_keys)
        .drop("left_block", "right_block")
    )


def repeat_rows(
    rows: DataFrame, count_col: str, chunk_rows: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, distributing large counts across tasks."""
    chunks_df = rows.select(
        "*", explode(sequence(lit(1), count_col, lit(chunk_rows))).alias("first_copy")
    )
    copy_numbers = sequence(
        "first_copy", least(count_col, col("first_copy") + (chunk_rows - 1))
    )
    return (
        _repartition_fixed(chunks_df, chunks_df.columns)
        .withColumn("copy", explode(copy_numbers))
        .drop(count_col, "first_copy", "copy")
    )


def _materialize_side_table(table: DataFrame) -> tuple[DataFrame, bool]:
    """Write and reload the table, and report whether the row and byte counts from the write allow a broadcast."""
    path = new_scratch_path(table.sparkSession, "side")
    metrics = write_with_metrics(
        table, path, F.sum(octet_length(struct("*").cast("string"))).alias("bytes")
    )
    materialized_df = table.sparkSession.read.schema(table.schema).parquet(path)
    if not metrics["rows"]:
        return materialized_df.limit(0), True
    is_small = metrics["rows"] <= BROADCAST_ROWS and metrics["bytes"] <= BROADCAST_BYTES
    return broadcast(materialized_df) if is_small else materialized_df, is_small


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_threshold: int
) -> DataFrame:
    return side_table(
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > row_threshold)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_fixed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shuffle into a fixed number of partitions.

    The input is small but fans out downstream. AQE only sees its current size and
    would otherwise coalesce it into a few partitions.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *columns)
