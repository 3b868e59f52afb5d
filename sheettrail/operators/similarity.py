"""Exact edit-distance similarity joins that avoid comparing all pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from sheettrail.entities import ACCOUNT, KEY
from sheettrail.frames import materialize, materialize_with_count
from sheettrail.functions.columns import named_struct
from sheettrail.functions.text import normalize_alphanumeric
from sheettrail.operators.skew import lookup, salted_join

# A bucket is compared pairwise only if that takes at most this many comparisons per member.
COMPARISONS_PER_TEXT = 32


def find_similar_texts(
    texts_df: DataFrame,
    max_edits: int,
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return all pairs ``text_a`` < ``text_b`` of distinct ``text`` values within ``max_edits``, with their ``distance``.

    If the shorter text is split into ``max_edits + 1`` segments, one segment must appear unchanged
    in the longer text near the same position (Li et al., "Pass-Join", 2011). Texts are bucketed by
    segment. A common segment such as "technologies" would make its bucket quadratic, so oversized
    buckets are split by applying the same rule to the remainder of their texts.
    No pairs are lost, and the cost scales with the number of texts and near matches.
    """
    members_df = _assign_length_buckets(texts_df, max_edits)
    final_bucket_dfs = []
    oversized_row_count = None
    is_oversized = col("is_crowded")
    while oversized_row_count != 0:
        bucketed_df = _filter_candidate_buckets(
            _split_by_segment(members_df, max_edits), max_edits, comparisons_per_text
        )
        bucketed_df, oversized_row_count = materialize_with_count(
            bucketed_df, is_oversized
        )
        final_bucket_dfs.append(bucketed_df.filter(~is_oversized))
        members_df = bucketed_df.filter(is_oversized)

    candidates_df = reduce(DataFrame.union, final_bucket_dfs)
    shorter_df = candidates_df.filter("is_shorter").select(
        "bucket", col("text").alias("one")
    )
    longer_df = candidates_df.filter(~col("is_shorter")).select(
        "bucket", col("text").alias("other")
    )
    return (
        salted_join(shorter_df, longer_df, ["bucket"])
        .filter((length("one") < length("other")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("text_a"),
            greatest("one", "other").alias("text_b"),
            levenshtein("one", "other", max_edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )


def near_duplicate_accounts(
    accounts_df: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return account pairs whose legal names, normalized to lowercase alphanumerics, are within ``max_edits``.

    The search runs on distinct names, so a name shared by many accounts is processed once.
    """
    normalized_df = accounts_df.select(
        normalize_alphanumeric(ACCOUNT), named_struct(uuid=KEY, name=ACCOUNT)
    ).toDF("text", "account")
    normalized_df = materialize(normalized_df.filter(length("text") >= min_length))
    name_counts_df = normalized_df.groupBy("text").count()
    exact_matches_df = name_counts_df.filter(col("count") > 1).select(
        "text", "text", lit(0)
    )
    matches_df = materialize(
        find_similar_texts(name_counts_df.select("text"), max_edits).union(
            exact_matches_df
        )
    )
    partial_pairs_df = materialize(
        salted_join(matches_df, normalized_df.toDF("text_a", "a"), ["text_a"])
    )
    first = least("a", "b")
    second = greatest("a", "b")
    return (
        salted_join(partial_pairs_df, normalized_df.toDF("text_b", "b"), ["text_b"])
        .filter((col("distance") > 0) | (col("a.uuid") < col("b.uuid")))
        .select(first[KEY], second[KEY], first["name"], second["name"], "distance")
        .toDF("uuid_a", "uuid_b", "name_a", "name_b", "distance")
    )


def _assign_length_buckets(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Emit each text once as a pair's shorter side, and once per length difference (``surplus``) as its longer side.

    The initial bucket is keyed on the shorter text's length; ``rest`` holds the text still to be segmented.
    """
    longer_roles = [
        named_struct(is_shorter=lit(False), surplus=lit(length_diff))
        for length_diff in range(max_edits + 1)
    ]
    shorter_length = length("text") - col("surplus")
    return (
        texts_df.select(
            "text",
            inline(
                array(named_struct(is_shorter=lit(True), surplus=lit(0)), *longer_roles)
            ),
        )
        .filter(shorter_length >= 0)
        .withColumns({"rest": col("text"), "bucket": xxhash64(shorter_length)})
    )


def _split_by_segment(members_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one sub-bucket per segment of ``rest``, and remove that segment from ``rest``.

    In the longer text, segment i can be shifted by no more than the i edits before it, and
    the edits after it must account for the remaining length difference.
    """
    remainder, segment, shift, length_diff, start, width = map(
        col, ("rest", "piece", "shift", "surplus", "start", "width")
    )
    max_shift = when(col("is_shorter"), 0).otherwise(segment)
    begin, end = (
        floor((length(remainder) - length_diff) * n / (max_edits + 1)).cast("int")
        for n in (segment, segment + 1)
    )
    return (
        members_df.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .filter(F.abs(length_diff - shift) <= max_edits - segment)
        .withColumns({"start": begin + shift, "width": end - begin})
        .filter((start >= 0) & (start + width <= length(remainder)))
        .select(
            "text",
            "surplus",
            "is_shorter",
            concat(left(remainder, start), substr(remainder, start + width + 1)).alias(
                "rest"
            ),
            xxhash64("bucket", segment, substr(remainder, start + 1, width)).alias(
                "bucket"
            ),
        )
    )


def _filter_candidate_buckets(
    segments_df: DataFrame, max_edits: int, comparisons_per_text: int
) -> DataFrame:
    """Keep members of buckets containing both sides of a pair; ``is_crowded`` flags oversized, splittable buckets."""
    shorter_count = count_if("is_shorter")
    longer_count = count_if(~col("is_shorter"))
    is_splittable = F.min(length("rest")) > max_edits
    should_split = is_splittable & (
        shorter_count.cast("double") * longer_count > comparisons_per_text * count("*")
    )
    buckets_df = segments_df.groupBy("bucket").agg(
        should_split.alias("is_crowded"),
        least(shorter_count, longer_count).alias("fewer"),
    )
    return lookup(
        segments_df,
        buckets_df.filter(col("fewer") > 0).drop("fewer"),
        ["bucket"],
        "inner",
    )
