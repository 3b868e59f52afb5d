"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into slices, each of which produces one list of partial scores per query.

1. Collect the top entries of each local list. Their k-th best full score is a safe cutoff.
2. Broadcast the cutoff. A full score can only reach it if some partial score reaches cutoff / lists,
   so collect all such entries and prune candidates whose upper bound is too low.
3. Compute exact scores for the remaining partially scored candidates.

Lists are never materialized. They are computed in tiles of one query block by one row block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
)

from sheettrail.llm.batches import to_padded_matrix
from sheettrail.llm.steps import settle, get_shuffle_partitions, workspace
from sheettrail.llm.vectors import (
    top_k_indices,
    hash_bucket,
    count_and_width,
    filter_finite_vectors,
    rank_top_k,
)
from sheettrail.operators.skew import broadcast_if_small, lookup

ENTRY_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
# With squared norms below this, no score or bound overflows a long, and every score is above NO_CUTOFF.
MAX_SQUARED_NORM = 2.0**61
NO_CUTOFF = -(2**62)
QUERY_BATCH_SIZE = 256


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: int = 1024,
    lists: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Self-matches are excluded.
    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are exact integers. Ties go to
    the smaller id, and shorter vectors are zero-padded. A row is dropped if its id or vector is null, a
    component is null or non-finite, or its scaled squared norm reaches 2 ** 61. Duplicate ids keep the
    maximum embedding. A query with fewer than ``k`` candidates returns them all; empty input returns no rows.
    """
    if min(k, lists, block_rows) < 1:
        raise ValueError("k, lists and block_rows must be positive")
    with workspace(embeddings, "top-k") as materialize:
        vectors_df = materialize(_quantize(embeddings, scale))
        queries_df = materialize(
            _quantize(queries, scale).toDF("query_id", "embedding")
        )
        (n_rows, row_width), (n_queries, query_width) = count_and_width(
            vectors_df
        ), count_and_width(queries_df)
        block_counts = (
            max(ceil(count / block_rows), 1) for count in (n_rows, n_queries)
        )
        grid = _Grid(vectors_df, *block_counts, max(row_width, query_width), lists)

        initial_top_k = materialize(
            rank_top_k(
                grid.scan(
                    grid.to_all_blocks(queries_df), partial(_score_list_heads, k)
                ),
                k,
            )
        )
        cutoffs = broadcast_if_small(
            _compute_cutoffs(queries_df, initial_top_k, k), n_queries
        )

        entries = grid.scan(
            grid.to_all_blocks(queries_df.join(cutoffs, "query_id")),
            _scan_above_threshold,
        )
        partial_sums = F.sum("score").alias("score"), F.count("*").alias("lists")
        candidates = materialize(
            entries.groupBy("query_id", "vec_id").agg(*partial_sums)
        )
        fully_scored = (
            candidates.filter(col("lists") == lists)
            .drop("lists")
            .union(initial_top_k.drop("rank"))
            .distinct()
        )
        current_top_k = materialize(rank_top_k(fully_scored, k))

        raised_cutoffs = _compute_cutoffs(queries_df, current_top_k, k).select(
            "query_id", col("cutoff").alias("raised")
        )
        bounds = broadcast_if_small(raised_cutoffs.join(cutoffs, "query_id"), n_queries)
        # A partial score that was not collected is at most floor(initial cutoff / lists).
        upper_bound = expr(
            f"score + ({lists} - lists) * ((cutoff - pmod(cutoff, {lists})) div {lists})"
        )
        unresolved = (
            lookup(
                candidates.filter(col("lists") < lists), bounds, ["query_id"], "inner"
            )
            .filter(upper_bound >= col("raised"))
            .groupBy(
                "query_id", hash_bucket("vec_id", grid.row_blocks).alias("row_block")
            )
            .agg(collect_list("vec_id").alias("wanted"))
        )
        resolved = grid.scan(
            unresolved.join(queries_df, "query_id"), partial(_exact_scores, k)
        )
        return settle(
            rank_top_k(resolved.union(current_top_k.drop("rank")).distinct(), k)
        )


@dataclass(frozen=True)
class _Tile:
    """A batch of queries and their columns, paired with a block of vectors sorted by id."""

    asked: pa.Table
    queries: np.ndarray
    vec_ids: np.ndarray
    vectors: np.ndarray
    lists: int

    def score_lists(self) -> Iterator[np.ndarray]:
        """Yield a partial score matrix per dimension slice, with self-matches masked below every cutoff."""
        is_self_match = self.asked["query_id"].to_numpy()[:, None] == self.vec_ids
        score_bound = float(np.abs(self.queries).sum(axis=1).max()) * np.abs(
            self.vectors
        ).max(initial=0)
        # Matrix multiplication is much faster in float64, and exact for integers in this range.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        for dims in np.array_split(np.arange(self.vectors.shape[1]), self.lists):
            scores = (
                self.queries[:, dims].astype(dtype)
                @ self.vectors[:, dims].T.astype(dtype)
            ).astype(np.int64)
            scores[is_self_match] = NO_CUTOFF - 1
            yield scores

    def totals(self, query_index: int, row_indices: np.ndarray, k: int) -> tuple:
        """Return one query's top ``k`` among the given rows as (query indices, row indices, full scores)."""
        scores = self.vectors[row_indices] @ self.queries[query_index]
        top_k = np.lexsort([row_indices, -scores])[:k]
        return np.full(len(top_k), query_index), row_indices[top_k], scores[top_k]


@dataclass(frozen=True)
class _Grid:
    """The partitioning of rows and queries into blocks."""

    rows: DataFrame
    row_blocks: int
    query_blocks: int
    width: int
    lists: int

    def to_all_blocks(self, queries_df: DataFrame) -> DataFrame:
        return queries_df.withColumn(
            "row_block", explode(sequence(lit(0), lit(self.row_blocks - 1)))
        )

    def scan(
        self, queries_df: DataFrame, phase: Callable[[_Tile], Iterator[tuple]]
    ) -> DataFrame:
        """Run ``phase`` for each query against its ``row_block`` and return the scored entries."""
        vectors_df = self.rows.withColumn(
            "row_block", hash_bucket("vec_id", self.row_blocks)
        )
        vectors_df = vectors_df.withColumn(
            "query_block", explode(sequence(lit(0), lit(self.query_blocks - 1)))
        )
        queries_df = queries_df.withColumn(
            "query_block", hash_bucket("query_id", self.query_blocks)
        )
        tile_keys = ["row_block", "query_block"]
        width = self.width
        lists = self.lists
        n_partitions = min(
            self.row_blocks * self.query_blocks, get_shuffle_partitions(vectors_df)
        )
        left, right = (
            df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (queries_df, vectors_df)
        )

        def search(queries: pa.Table, block: pa.Table) -> pa.Table:
            return _search_tile(phase, width, lists, queries, block)

        return left.cogroup(right).applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )


def _quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + F.pow(x * scale, 2)
    )
    quantized = transform("embedding", lambda x: floor(x * scale))
    return (
        filter_finite_vectors(embeddings)
        .filter(squared_norm < MAX_SQUARED_NORM)
        .withColumn("embedding", quantized)
    )


def _compute_cutoffs(queries_df: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Return each query's current k-th best score, and its id for tie-breaking."""
    kth_best = queries_df.select("query_id").join(
        top_k.filter(col("rank") == k), "query_id", "left"
    )
    return (
        kth_best.select("query_id", "score", "vec_id")
        .toDF("query_id", "cutoff", "last_id")
        .fillna(NO_CUTOFF)
    )


def _search_tile(
    phase: Callable, width: int, lists: int, queries: pa.Table, block: pa.Table
) -> pa.Table:
    block, results = block.sort_by("vec_id"), []
    vec_ids = block["vec_id"].to_numpy()
    vectors = to_padded_matrix(block["embedding"], width)
    for start in range(0, queries.num_rows if block.num_rows else 0, QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        tile = _Tile(
            batch, to_padded_matrix(batch["embedding"], width), vec_ids, vectors, lists
        )
        query_indices, row_indices, scores = map(np.concatenate, zip(*phase(tile)))
        results.append(
            pa.record_batch(
                [
                    batch["query_id"].to_numpy()[query_indices],
                    vec_ids[row_indices],
                    scores,
                ],
                ENTRY_SCHEMA,
            )
        )
    return pa.Table.from_batches(results, ENTRY_SCHEMA)


def _score_list_heads(k: int, tile: _Tile) -> Iterator[tuple]:
    """Yield the best of all lists' top entries, fully scored because a missing partial score may be negative."""
    is_candidate = np.zeros((len(tile.queries), len(tile.vectors)), bool)
    for scores in tile.score_lists():
        top_entries = top_k_indices(scores, k)
        is_candidate[top_entries] = scores[top_entries] >= NO_CUTOFF
    for query_index, top_entries in enumerate(is_candidate):
        yield tile.totals(query_index, np.flatnonzero(top_entries), k)


def _scan_above_threshold(tile: _Tile) -> Iterator[tuple]:
    """Yield entries whose partial score reaches cutoff / lists. Rows that would lose a tie must exceed it."""
    cutoff, last_id = (
        tile.asked[name].to_numpy()[:, None] for name in ("cutoff", "last_id")
    )
    threshold = np.where(
        tile.vec_ids > last_id, cutoff // tile.lists + 1, -(-cutoff // tile.lists)
    )
    for scores in tile.score_lists():
        query_indices, row_indices = np.nonzero(scores >= threshold)
        yield query_indices, row_indices, scores[query_indices, row_indices]


def _exact_scores(k: int, tile: _Tile) -> Iterator[tuple]:
    for query_index, candidate_ids in enumerate(tile.asked["wanted"]):
        yield tile.totals(
            query_index,
            np.searchsorted(tile.vec_ids, candidate_ids.values.to_numpy()),
            k,
        )
