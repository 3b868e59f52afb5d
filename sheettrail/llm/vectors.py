"""Shared vector search helpers for filtering invalid embeddings and ranking candidates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    forall,
    pmod,
    row_number,
    size,
    xxhash64,
)

from sheettrail.llm.steps import deduplicate_by_key


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``embedding`` (as doubles) per ``vec_id``, dropping rows with nulls or non-finite components."""
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return deduplicate_by_key(vectors.filter(is_finite), "vec_id")


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    n_rows, width = vectors.agg(count("*"), F.max(size("embedding"))).first()
    return n_rows, width or 0


def hash_bucket(column: str, n_buckets: Column | int) -> Column:
    """Hash the column to a bucket number in ``[0, n_buckets)``."""
    return pmod(xxhash64(column), n_buckets).cast("int")


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores; ties go to the lower column index."""
    kth_index = max(scores.shape[1] - k, 0)
    kth_score = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller id.

    Spark applies the limit within each task first, so a query's full candidate set is not shuffled to one task.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
