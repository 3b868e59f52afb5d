"""Tests that the skew helpers match standard Spark results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from sheettrail.operators import skew
from sheettrail.operators.ordering import add_global_row_number
from tests.support import to_multiset, get_final_plan, make_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_df(spark, rows):
    """Build a DataFrame in which about a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    return spark.range(rows, numPartitions=16).withColumn("key", key)


def largest_partition_share(rows):
    partition_sizes = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("lookup", [skew.lookup, skew.salted_lookup])
def test_lookup_matches_standard_join(spark, monkeypatch, lookup, how, nulls_match):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 1)
    df = make_df(
        spark,
        "a string, b string",
        [(a, b) for a in (None, "x", "y") for b in (None, "x", "x")],
    )
    lookup_df = make_df(
        spark,
        "a string, b string, n int",
        [("x", "x", 1), (None, "x", 2), (None, None, 3), ("z", "x", 4)],
    )
    eq_op = "<=>" if nulls_match else "="
    joined_df = df.alias("r").join(
        lookup_df.alias("t"), expr(f"r.a {eq_op} t.a AND r.b {eq_op} t.b"), how
    )
    expected_df = joined_df.select("r.*", *(["n"] if how in ("inner", "left") else []))
    assert to_multiset(
        lookup(df, lookup_df, ["a", "b"], how, nulls_match=nulls_match)
    ) == to_multiset(expected_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        skew.lookup(spark.range(3), make_df(spark, "id int", [(1,)]), ["id"])


def test_lookup_splits_hot_key_when_table_is_aggregated_by_join_key(spark, settings):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = make_skewed_df(spark, 300_000)
    joined_df = skew.lookup(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    assert largest_partition_share(joined_df.filter(col("id") <= col("last"))) < 0.1


def test_salted_lookup_distributes_duplicate_rows_without_aqe(spark, settings):
    settings(
        NO_BROADCAST_CONF
        | {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    df = make_skewed_df(spark, 900_000).select("key")
    assert (
        largest_partition_share(skew.salted_lookup(df, df.distinct(), ["key"], "inner"))
        < 0.12
    )


def test_side_table_too_large_to_broadcast_uses_salted_join(
    spark, settings, monkeypatch
):
    settings(
        NO_BROADCAST_CONF
        | {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    df = make_skewed_df(spark, 900_000).select("key")
    assert (
        largest_partition_share(
            skew.join_side_table(df, df.distinct(), ["key"], "inner")
        )
        < 0.12
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    assert to_multiset(
        add_global_row_number(spark.range(1000), [desc("id")], "number")
    ) == to_multiset((n, 999 - n) for n in range(1000))


@pytest.mark.parametrize("rows, is_broadcast", [(10, True), (11, False)])
@pytest.mark.parametrize("prepare", [skew.broadcast_if_small, skew.side_table])
def test_table_is_broadcast_only_within_row_threshold(
    spark, settings, monkeypatch, prepare, rows, is_broadcast
):
    settings(NO_BROADCAST_CONF)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(prepare(spark.range(rows)), "id")
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
    assert joined_df.count() == rows


def numbered_values(rows):
    counts_df = rows.groupBy("key", (col("id") % 7).alias("value")).count()
    return counts_df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("value"))
    )


@pytest.mark.parametrize("crowded_rows", [1, 100, 10**6])
def test_transform_per_key_matches_direct_transform(spark, crowded_rows):
    df = make_skewed_df(spark, 12_000).withColumn("key", nullif("key", lit(0)))
    assert to_multiset(
        skew.transform_per_key(df, ["key"], numbered_values, crowded_rows=crowded_rows)
    ) == to_multiset(numbered_values(df))


def test_transform_per_key_shuffles_once_without_hot_keys(spark):
    assert (
        get_final_plan(
            skew.transform_per_key(
                make_skewed_df(spark, 1_000), ["key"], numbered_values
            )
        ).count("Exchange")
        == 1
    )


def test_transform_per_key_keeps_hot_key_distributed(spark):
    result_df = skew.transform_per_key(
        make_skewed_df(spark, 90_000), ["key"], lambda rows: rows
    )
    assert largest_partition_share(result_df.filter(col("key") == 0)) < 0.1


@pytest.mark.parametrize("block_rows", [3, 1_000])
def test_salted_join_matches_standard_join(spark, block_rows):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    left, right = (
        make_df(
            spark, f"key string, {name} int", [(rng.choice(keys), i) for i in range(40)]
        )
        for name in "lr"
    )
    assert to_multiset(
        skew.salted_join(left, right, ["key"], block_rows)
    ) == to_multiset(left.join(right, "key"))


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    left, right = (
        spark.range(1_000).select(lit("hot").alias("key"), col("id").alias(name))
        for name in "lr"
    )
    assert (
        largest_partition_share(skew.salted_join(left, right, ["key"], block_rows=50))
        < 0.15
    )


def test_repeat_rows_produces_exact_counts_and_distributes_copies(spark):
    counts = [("a", 1), ("b", 9), ("c", 10), ("d", 11), ("e", 5_000)]
    repeated_df = skew.repeat_rows(
        make_df(spark, "name string, copies bigint", counts), "copies", chunk_rows=10
    )
    assert to_multiset(repeated_df) == {(name,): copies for name, copies in counts}
    assert largest_partition_share(repeated_df) < 0.4
