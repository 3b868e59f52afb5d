"""Identity resolution for accounts and centers across name, code and uuid changes.

Both algorithms iterate a few joins until convergence. The iteration count is logarithmic in the
length of the longest chain, and each iteration is written to shared storage to truncate the lineage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from sheettrail.entities import ACCOUNT, ACCOUNTS, CENTER_CODE, CENTERS, KEY
from sheettrail.frames import materialize, materialize_with_count
from sheettrail.functions.changes import has_non_blank_uuid
from sheettrail.functions.columns import differ, timestamp_ntz_lit
from sheettrail.functions.text import is_filled
from sheettrail.operators.business import get_account_name_changes
from sheettrail.operators.skew import lookup
from sheettrail.operators.snapshots import filter_by_entity


def resolve_renames(change_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve each former account name to the final name in its rename chain.

    Each name follows its latest rename, and chains extend only through strictly later renames,
    which prevents cycles. Each iteration uses pointer jumping to double the distance covered.
    """
    descending_time_key = timestamp_ntz_lit(datetime(1970, 1, 1)) - col("changed_at")
    chains = (
        filter_by_entity(get_account_name_changes(change_log), ACCOUNTS)
        .filter(differ("old_value", "new_value"))
        .groupBy(col("old_value").alias("former_name"))
        .agg(
            F.min(struct(descending_time_key, "new_value"))["new_value"].alias(
                "final_name"
            ),
            F.max("changed_at").alias("left_at"),
        )
        .withColumns(
            {"hops": lit(1), "last_renamed_at": col("left_at"), "is_open": lit(True)}
        )
    )
    open_chain_count = None
    while open_chain_count != 0:
        chains, open_chain_count = materialize_with_count(
            _extend_chains(chains), col("is_open")
        )
    current_names = accounts.select(
        col(ACCOUNT).alias("final_name"), lit(True).alias("is_listed")
    ).distinct()
    return lookup(chains, current_names, ["final_name"]).select(
        "former_name",
        "final_name",
        "hops",
        "last_renamed_at",
        isnotnull("is_listed").alias("is_current"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root ``node`` to its ``root``, the smallest node in its component.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): large-star and small-star steps link a node's neighbours to its minimum neighbour
    until only stars remain. Adjacency lists are never collected, so high-degree nodes are safe.
    """
    directed_edges = (
        edges.filter(differ("a", "b"))
        .select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "root")
    )
    current_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(current_edges):
        min_neighbours = _get_min_neighbours(current_edges).withColumnRenamed(
            "node", "root"
        )
        large_star_edges = lookup(current_edges, min_neighbours, ["root"]).select(
            "node", coalesce("smallest", "root").alias("root")
        )
        relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
            col("root")
        )
        small_star_edges = lookup(
            large_star_edges, _get_min_neighbours(large_star_edges), ["node"], "inner"
        ).select(relinked_node, "smallest")
        current_edges = materialize(small_star_edges.toDF("node", "root").distinct())
    return current_edges


def group_center_identities(change_log: DataFrame, centers: DataFrame) -> DataFrame:
    """Group center codes connected by shared uuids, returning each with its group's minimum code and size.

    Each uuid is first replaced by its minimum code, so the connected components graph contains
    only the few codes that share a uuid with another code.
    """
    codes = array(CENTER_CODE, when(col("field_name") == CENTER_CODE, col("old_value")))
    uuid_code_pairs = materialize(
        filter_by_entity(change_log, CENTERS)
        .select(KEY, explode(codes).alias(CENTER_CODE))
        .union(centers.select(KEY, CENTER_CODE))
        .filter(has_non_blank_uuid() & is_filled(CENTER_CODE))
        .distinct()
    )
    code_edges = lookup(
        uuid_code_pairs,
        uuid_code_pairs.groupBy(KEY).agg(F.min(CENTER_CODE).alias("anchor")),
        [KEY],
        "inner",
    )
    components = connected_components(
        code_edges.select(CENTER_CODE, "anchor").toDF("a", "b")
    )
    members = (
        code_edges.groupBy(CENTER_CODE)
        .agg(count_if(col(CENTER_CODE) == col("anchor")).alias("uuids"))
        .join(components.withColumnRenamed("node", CENTER_CODE), CENTER_CODE, "left")
        .withColumn("group_key", coalesce("root", CENTER_CODE))
    )
    group_sizes = members.groupBy("group_key").agg(
        count("*").alias("code_count"), F.sum("uuids").alias("uuid_count")
    )
    flagged_members = members.join(
        centers.select(CENTER_CODE, lit(True).alias("is_listed")), CENTER_CODE, "left"
    )
    return lookup(flagged_members, group_sizes, ["group_key"], "inner").select(
        CENTER_CODE,
        "group_key",
        "code_count",
        "uuid_count",
        isnotnull("is_listed").alias("is_current"),
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each open chain with the later chain that starts at its final name, or close it if there is none."""
    chain_struct = struct("final_name", "left_at", "hops", "last_renamed_at", "is_open")
    successors = chains.select("former_name", chain_struct).toDF("final_name", "rest")
    successor = col("rest")
    can_extend = col("is_open") & (successor["left_at"] > col("last_renamed_at"))

    def when_extended(value: Column, default: Column) -> Column:
        return when(can_extend, value).otherwise(default)

    updated_columns = {
        "final_name": when_extended(successor["final_name"], col("final_name")),
        "hops": col("hops") + when_extended(successor["hops"], lit(0)),
        "last_renamed_at": when_extended(
            successor["last_renamed_at"], col("last_renamed_at")
        ),
        "is_open": when_extended(successor["is_open"], lit(False)),
    }
    return (
        lookup(chains, successors, ["final_name"])
        .withColumns(updated_columns)
        .drop("rest")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter((col("is_leaf") == 1) & (col("degree") > 1)).isEmpty()
