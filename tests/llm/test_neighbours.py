"""Test k-means tree nearest-neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from sheettrail.llm import neighbours, queries
from sheettrail.llm.kmeans_tree import KMeansTree, normalize_rows
from sheettrail.llm.neighbours import NeighbourIndex, nearest_neighbours
from sheettrail.llm.steps import settle
from tests.llm.support import (
    make_embeddings_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, sample_folder

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [math.inf]),
    (-5, [0.0]),
    (-6, []),
    (None, [1.0]),
]


def brute_force_neighbours(rows: list, query_ids, k: int) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*sorted(rows)))
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.argsort(-scores, kind="stable") if idx != query_idx][
            :k
        ]
        results += [
            (ids[query_idx], rank, ids[idx], float(scores[idx]))
            for rank, idx in enumerate(top_k, start=1)
        ]
    return results


def recall(result_df, ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in result_df.collect()}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(60, 16))[rng.integers(60, size=count)] + rng.normal(
        0, 0.3, (count, 16)
    )


def test_recall_on_sample_embeddings(spark):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows("embeddings", "sf0.1")
    ]
    ground_truth = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5
    )
    assert (
        recall(queries.nearest_vectors(spark, sample_folder("sf0.1")), ground_truth)
        >= 0.95
    )


def test_calibration_generalizes_to_held_out_queries_and_probes_few_leaves(spark):
    rows = list(enumerate(generate_clustered_vectors(6000).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    index = NeighbourIndex.build(
        embeddings_df, sample_rows=3000, branching=8, leaf_rows=16, shard_rows=500
    )
    calibration = index.calibrate(embeddings_df.filter("vec_id >= 300"), 5, 0.95)
    assert (
        index.rows.count() == len(rows)
        and calibration.visits < index.layout.value.tree.leaves / 10
    )
    result_df = index.search(
        embeddings_df.filter("vec_id < 300"), 5, calibration.visits
    )
    assert recall(result_df, brute_force_neighbours(rows, range(300), 5)) >= 0.93


def test_splits_oversized_leaf_and_breaks_ties_by_smallest_id(spark):
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *rows[:5], *INVALID_EMBEDDINGS]),
        "leaf",
        "shard",
        "score",
    )
    index = NeighbourIndex.build(embeddings_df, shard_rows=50)
    assert max(to_multiset(index.rows, "shard").values()) < 150
    assert to_multiset(
        index.search(embeddings_df.filter("vec_id < 40"), 5, None)
    ) == to_multiset(brute_force_neighbours(rows, range(40), 5))
    assert index.search(embeddings_df.filter("vec_id < 40"), 60, 1).count() == 40 * 60


def test_shard_replication_scales_with_queries_per_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 100)
    probes_df = spark.range(1050).selectExpr(
        "id AS query_id", "IF(id < 1000, 0, 1) AS shard"
    )
    index_df = spark.range(3).selectExpr("id AS vec_id", "int(id) AS shard")
    tiled_probes_df, replicated_df = neighbours._partition_into_tiles(
        probes_df, index_df, settle
    )
    assert to_multiset(replicated_df, "shard") == {(0,): 10, (1,): 1}
    tile_sizes = to_multiset(tiled_probes_df, *neighbours.TILE)
    assert (
        tile_sizes.keys() == to_multiset(replicated_df, *neighbours.TILE).keys()
        and max(tile_sizes.values()) < 150
    )


def test_search_with_many_query_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 7)
    rows = list(enumerate(generate_clustered_vectors(400).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = NeighbourIndex.build(embeddings_df, shard_rows=100).search(
        embeddings_df.filter("vec_id < 40"), 5, None
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_neighbours(rows, range(40), 5)
    )


def test_traversal_starts_at_assigned_leaf_and_covers_all_leaves():
    vectors = normalize_rows(generate_clustered_vectors(500))
    tree = KMeansTree.fit(vectors, 4, 10)
    for vector, leaf in zip(vectors[:20], tree.leaves_of(vectors)):
        traversal_order = list(tree.visit(vector))
        assert traversal_order[0] == leaf and sorted(traversal_order) == list(
            range(tree.leaves)
        )


def test_handles_fewer_than_k_candidates_with_mixed_dimensions_and_magnitudes(spark):
    embeddings_df = make_embeddings_df(
        spark, [(0, [1e200]), (1, [3e-200, 4e-200]), (2, [0.0, 0.0, -1.0])]
    )
    result_df = nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id = 0"), 5)
    assert to_multiset(result_df) == to_multiset([(0, 1, 1, 0.6), (0, 2, 2, 0.0)])


@pytest.mark.parametrize("rows", [[], INVALID_EMBEDDINGS, [(0, [1.0])]])
def test_no_candidates_returns_no_rows(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, [(0, [1.0])]), 5
        ).count()
        == 0
    )
