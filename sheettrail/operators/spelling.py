"""Fuzzy string matching for typo detection, in time nearly linear in string length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    col,
    concat,
    floor,
    least,
    lit,
    log2,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)


def with_two_edit_distance_flag(
    df: DataFrame, left_col: str, right_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, true if two strings have a Levenshtein distance of at most 2 and false for nulls.

    After stripping the common prefix and suffix, such strings can only differ by one edit at the
    start and one at the end, so they must be equal after dropping at most one character from each
    end of each string. This is exact at any length and avoids the quadratic cost of a full edit distance.
    """
    texts = col(left_col), col(right_col)
    lengths = [F.length(text) for text in texts]
    is_candidate = F.abs(lengths[0] - lengths[1]) <= 2
    min_length = least(*lengths)
    prefix_length = col("_common_start")
    suffix_length = col("_common_end")

    def build_trimmed_variants(text: Column, length: Column) -> Column:
        trim_offsets = [
            (left_trim, right_trim) for left_trim in (0, 1) for right_trim in (0, 1)
        ]
        remaining_length = length - prefix_length - suffix_length
        return array(
            *(
                substr(
                    text,
                    prefix_length + left_trim + 1,
                    remaining_length - left_trim - right_trim,
                )
                for left_trim, right_trim in trim_offsets
            )
        )

    return (
        df.withColumn(
            "_common_start",
            when(is_candidate, _common_affix_length(F.left, *texts, min_length)),
        )
        .withColumn(
            "_common_end",
            when(
                is_candidate,
                _common_affix_length(F.right, *texts, min_length - prefix_length),
            ),
        )
        .withColumn(
            output_col,
            when(
                is_candidate,
                arrays_overlap(*map(build_trimmed_variants, texts, lengths)),
            ).otherwise(False),
        )
        .drop("_common_start", "_common_end")
    )


def spelling_variants(text: str) -> Column:
    """Return the hashes of a string and all of its single-character deletions.

    Two strings share a hash if they differ by one inserted, deleted, substituted or moved character,
    including an adjacent transposition.
    """

    def hash_deletion_variant(position: Column) -> Column:
        return xxhash64(concat(F.left(text, position), substr(text, position + 2)))

    return array_distinct(
        transform(sequence(lit(0), F.length(text)), hash_deletion_variant)
    )


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    max_length: Column,
) -> Column:
    """Binary search for the common prefix (``F.left``) or suffix (``F.right``) length, up to ``max_length``."""

    def extend_match(matched_length: Column, bit: Column) -> Column:
        candidate_length = least(matched_length + F.pow(2, bit), max_length).cast("int")
        return when(
            affix_fn(left, candidate_length) == affix_fn(right, candidate_length),
            candidate_length,
        ).otherwise(matched_length)

    return aggregate(
        sequence(floor(log2(max_length + 1)), lit(0)), lit(0), extend_match
    )
