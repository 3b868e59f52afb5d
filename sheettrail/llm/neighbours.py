"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with a calibrated probe count.

The tree is fitted on a bounded sample and broadcast. Each row is assigned to a leaf, and adjacent
leaves are packed into shards of bounded size, with oversized leaves split across several. A query
is routed only to the shards of the leaves it probes, and is compared only with those leaves' rows.
A shard is replicated once per block of queries routed to it, so unqueried shards are never shuffled
and hot shards are spread over many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    exists,
    explode,
    inline,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheettrail.llm.batches import (
    to_padded_matrix,
    run_starts,
    share,
    with_computed_columns,
)
from sheettrail.llm.kmeans_tree import KMeansTree, rescale_rows, normalize_rows
from sheettrail.llm.steps import (
    Materializer,
    hash_sample,
    settle,
    get_shuffle_partitions,
    workspace,
)
from sheettrail.llm.vectors import (
    top_k_indices,
    hash_bucket,
    count_and_width,
    filter_finite_vectors,
    rank_top_k,
)
from sheettrail.operators.skew import broadcast_if_small, lookup

FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})
STOPS = "stops array<struct<shard: int, leaves: array<int>>>"
TILE = ("shard", "block")
QUERY_BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 512
WIDENING = 1.05


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall it achieved on the trial queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class _IndexLayout:
    """The k-means tree, with each leaf's row count, first shard and shard count."""

    tree: KMeansTree
    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index holding all valid ``rows`` in shared storage, each with its ``leaf`` and ``shard``."""

    rows: DataFrame
    layout: Broadcast
    width: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        *,
        sample_rows: int = 32_768,
        branching: int = 32,
        leaf_rows: int = 32,
        shard_rows: int = 4096,
    ) -> NeighbourIndex:
        """Index all rows, fitting the tree on at most ``sample_rows`` of them with ``leaf_rows`` per leaf.

        ``embeddings`` must have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if
        its id is null or its vector is null, zero, or has a null or non-finite component. Duplicate ids keep
        the greatest row, and shorter vectors are zero-padded. The same rules apply to queries.
        """
        vectors = _filter_valid_vectors(embeddings)
        num_vectors, width = count_and_width(vectors)
        sample = to_padded_matrix(
            hash_sample(vectors, ["vec_id"], sample_rows, total=num_vectors).toArrow()[
                "embedding"
            ],
            width,
        )
        tree = share(
            vectors, KMeansTree.fit(normalize_rows(sample), branching, leaf_rows)
        )

        def assign_leaves(rows: pa.Array) -> pa.Array:
            return pa.array(
                tree.value.leaves_of(normalize_rows(to_padded_matrix(rows, width)))
            )

        assigned = settle(
            vectors.withColumn("leaf", arrow_udf(assign_leaves, "int")("embedding"))
        )
        leaf_counts = dict(assigned.groupBy("leaf").count().collect())
        sizes = np.array(
            [leaf_counts.get(leaf, 0) for leaf in range(tree.value.leaves)]
        )
        first_shards = (sizes.cumsum() - sizes) // shard_rows
        shard_counts = -(-sizes // shard_rows)
        layout = share(
            vectors, _IndexLayout(tree.value, sizes, first_shards, shard_counts)
        )

        def assign_shards(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            leaves = leaves.to_numpy()
            local_layout = layout.value
            return pa.array(
                local_layout.first_shards[leaves]
                + hashes.to_numpy() % local_layout.shard_counts[leaves],
                pa.int32(),
            )

        return cls(
            assigned.withColumn(
                "shard", arrow_udf(assign_shards, "int")("leaf", xxhash64("vec_id"))
            ),
            layout,
            width,
        )

    def search(self, queries: DataFrame, k: int, visits: int | None) -> DataFrame:
        """Return each query's ``k`` nearest neighbours in its closest leaves, excluding self-matches.

        The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. A query probes ``visits`` leaves, or
        more if they hold too few rows; ``None`` probes all leaves for an exact search. The score is the cosine
        similarity of the original vectors, and ties go to the smaller id. A query with fewer than ``k``
        candidates returns all of them, and empty input returns an empty result.
        """
        valid_queries = _filter_valid_vectors(queries).toDF("query_id", "embedding")
        route = partial(
            _route_query,
            self.layout,
            self.width,
            k,
            visits or self.layout.value.tree.leaves,
        )
        with workspace(queries, "search") as materialize:
            routed = materialize(
                with_computed_columns(
                    valid_queries, [valid_queries.embedding], route, STOPS
                )
            )
            width = max(self.width, count_and_width(routed)[1])

            def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
                batches = (
                    _nearest_in_shard(k, width, query_block, shard)
                    if shard.num_rows
                    else []
                )
                return pa.Table.from_batches(batches, FOUND)

            shard_queries = routed.select("query_id", "embedding", inline("stops"))
            left, right = (
                df.groupBy(*TILE)
                for df in _partition_into_tiles(shard_queries, self.rows, materialize)
            )
            return settle(
                rank_top_k(
                    left.cogroup(right).applyInArrow(
                        search_shard, from_arrow_schema(FOUND)
                    ),
                    k,
                )
            )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, *, trial_queries: int = 256
    ) -> Calibration:
        """Increase the probe count until a hash sample of at most ``trial_queries`` queries reaches ``recall``.

        Ground truth comes from an exhaustive search. Mean recall must meet the target by a margin of two standard errors.
        """
        sample = settle(
            hash_sample(
                _filter_valid_vectors(queries), ["vec_id"], trial_queries, seed=1
            )
        )
        tree = self.layout.value.tree
        ground_truth = self.search(sample, k, None).join(
            self.rows.select("vec_id", "leaf"), "vec_id"
        )
        neighbour_leaves = ground_truth.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("leaf").alias("leaves")
        )
        probe_ranks = []
        for _, leaves, embedding in neighbour_leaves.join(sample, "vec_id").collect():
            rank_by_leaf = np.argsort(
                list(tree.visit(_normalize_query(embedding, self.width)))
            )
            probe_ranks.append(rank_by_leaf[leaves])
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in probe_ranks] or [1.0]
            )
            if (
                visits >= tree.leaves
                or recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= recall
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = min(ceil(visits * WIDENING), tree.leaves)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, *, recall: float = 0.95
) -> DataFrame:
    """Build a ``NeighbourIndex``, calibrate it to ``recall`` on a sample of the queries, and run all queries."""
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    index = NeighbourIndex.build(embeddings)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return filter_finite_vectors(
        embeddings.where(exists("embedding", lambda component: component != 0))
    )


def _normalize_query(embedding: list[float], width: int) -> np.ndarray:
    """Pad or truncate a query to the tree's dimensions and scale it to unit length."""
    return normalize_rows(np.array([[*embedding, *[0.0] * width][:width]]))[0]


def _route_query(
    shared: Broadcast, width: int, k: int, visits: int, embedding: list[float]
) -> tuple[list]:
    """Return the leaves to probe for a query, grouped by shard."""
    layout = shared.value
    leaves_by_shard = defaultdict(list)
    num_candidates = 0
    for num_probed, leaf in enumerate(
        layout.tree.visit(_normalize_query(embedding, width))
    ):
        if num_probed >= visits and num_candidates > k:
            break
        num_candidates += layout.sizes[leaf]
        for shard in range(
            layout.first_shards[leaf],
            layout.first_shards[leaf] + layout.shard_counts[leaf],
        ):
            leaves_by_shard[shard].append(leaf)
    return (list(leaves_by_shard.items()),)


def _partition_into_tiles(
    shard_queries: DataFrame, rows: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Hash each shard's queries into blocks, replicate its rows once per ``block``, and co-partition both sides."""
    block_counts = keep(
        shard_queries.groupBy("shard").agg(
            F.ceil(count("*") / QUERY_BLOCK_ROWS).cast("int").alias("blocks")
        )
    )
    num_shards, num_tiles = block_counts.agg(count("*"), F.sum("blocks")).first()
    block_counts, num_partitions = broadcast_if_small(block_counts, num_shards), min(
        num_tiles or 1, get_shuffle_partitions(rows)
    )

    def repartition_by_tile(df: DataFrame, block: Column) -> DataFrame:
        return (
            lookup(df, block_counts, ["shard"])
            .withColumn("block", block)
            .drop("blocks")
            .repartition(num_partitions, *TILE)
        )

    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    return repartition_by_tile(
        shard_queries, hash_bucket("query_id", col("blocks"))
    ), repartition_by_tile(rows, all_blocks)


def _nearest_in_shard(
    k: int, width: int, query_block: pa.Table, shard: pa.Table
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    vectors = rescale_rows(to_padded_matrix(shard["embedding"], width))
    # Score duplicate vectors once: a matrix product may round identical rows differently and break their tie.
    _, unique_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    unit_vectors = normalize_rows(vectors[unique_idx])
    rows_by_leaf = _group_indices_by_value(shard["leaf"].to_numpy()[unique_idx])
    for batch in query_block.combine_chunks().to_batches(QUERIES_AT_ONCE):
        query_ids = batch["query_id"].to_numpy()
        queries = rescale_rows(to_padded_matrix(batch["embedding"], width))
        probe_to_query = np.repeat(
            np.arange(len(queries)), batch["leaves"].value_lengths().to_numpy()
        )
        scores = np.full((len(queries), len(unique_idx)), -np.inf)
        for leaf, probes in _group_indices_by_value(
            batch["leaves"].flatten().to_numpy()
        ).items():
            if leaf in rows_by_leaf:
                scores[np.ix_(probe_to_query[probes], rows_by_leaf[leaf])] = (
                    queries[probe_to_query[probes]] @ unit_vectors[rows_by_leaf[leaf]].T
                )
        scores = np.where(
            query_ids[:, None] == vec_ids, -np.inf, scores[:, inverse_idx.ravel()]
        )
        top_k = top_k_indices(scores, k)
        query_idx, vec_idx = (indices[np.isfinite(scores[top_k])] for indices in top_k)
        yield pa.record_batch(
            [
                query_ids[query_idx],
                vec_ids[vec_idx],
                _cosine_similarities(queries[query_idx], vectors[vec_idx]),
            ],
            FOUND,
        )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    starts = run_starts(values[order])
    return dict(zip(values[order][starts].tolist(), np.split(order, starts[1:])))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
