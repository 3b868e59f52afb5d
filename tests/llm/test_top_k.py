"""Tests comparing the top-k threshold algorithm with brute-force pairwise scoring."""

import math

import duckdb
import numpy as np
import pytest

from sheettrail.llm import queries, queries_sql, top_k
from tests.llm.support import make_embeddings_df, with_conflicting_columns
from tests.support import to_multiset, sample_folder

INVALID_EMBEDDINGS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan]),
    (-4, [-math.inf]),
    (-5, [1e30]),
    (None, [9.0]),
]


def brute_force_top_k(rows: list, query_ids: list[int], k: int):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }

    def get_top_matches(query_id):
        scores = [
            (-sum(map(math.prod, zip(quantized[query_id], quantized[vec_id]))), vec_id)
            for vec_id in quantized
            if vec_id != query_id
        ]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]

    return to_multiset(
        row for query_id in query_ids for row in get_top_matches(query_id)
    )


def test_sample_top_scores_match_reference_sql(spark):
    folder = sample_folder("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{folder}/embeddings.parquet'"
        )
        expected = connection.execute(queries_sql.EXACT_TOP_SCORES).fetchall()
    assert expected and to_multiset(
        queries.exact_top_scores(spark, folder)
    ) == to_multiset(expected)


@pytest.mark.parametrize("lists", [1, 3, 20])
def test_handles_ties_duplicates_and_negative_scores_across_tiles(spark, lists):
    rng = np.random.default_rng(lists)
    vectors = [
        *(rng.integers(-2, 3, (150, 8)) / 1024).tolist(),
        *rng.normal(-1, 1, (100, 8)).tolist(),
    ]
    vectors += [[0.5] * 8] * 100 + [
        [0.0] * 8,
        [],
        [3.0],
        [1.0] * 12,
        [4e5] * 8,
        [-4e5 + 0.001] * 8,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_ids = [vec_id for vec_id, _ in rows[::5] + rows[-6:]]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *rows[:9], *INVALID_EMBEDDINGS]),
        "score",
        "query_id",
        "rank",
    )
    queries_df = embeddings_df.filter(
        embeddings_df.vec_id.isin(query_ids) | (embeddings_df.vec_id < 0)
    )
    result_df = top_k.top_inner_products(
        embeddings_df, queries_df, 4, lists=lists, block_rows=60
    )
    assert to_multiset(result_df) == brute_force_top_k(rows, sorted(set(query_ids)), 4)


@pytest.mark.parametrize("count", [0, 1, 4])
def test_fewer_candidates_than_k(spark, count):
    rows = [(vec_id, [vec_id - 2.0, -1.0]) for vec_id in range(count)]
    embeddings_df = make_embeddings_df(spark, rows)
    assert to_multiset(
        top_k.top_inner_products(embeddings_df, embeddings_df, 10)
    ) == brute_force_top_k(rows, range(count), 10)
