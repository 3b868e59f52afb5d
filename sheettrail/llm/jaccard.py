"""Exact Jaccard self-join on word n-grams using vertical partitioning, returning links or near-duplicate groups.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017): n-grams are ordered globally, pivots partition that order into fragments, the overlap of two
documents is counted per fragment, and the counts are summed per pair. Candidate pairs come
from the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008), which have no false negatives.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from sheettrail.llm.batches import run_starts, text_bytes, with_computed_columns
from sheettrail.llm.repeats import MIXER, find_repeated_entries
from sheettrail.llm.steps import (
    Materializer,
    deduplicate_by_key,
    settle,
    split_by_ids,
    workspace,
)
from sheettrail.operators.identity import connected_components
from sheettrail.operators.skew import lookup, salted_join

SHINGLE = np.dtype([("key", "<i8")])
# An n-gram's global sort key (``place``) is floor(log2(frequency)) followed by this many bits of its hash.
HASH_BITS = 57


class JaccardJoinResult(NamedTuple):
    """Result of a self-join in which documents with identical shingle sets are represented by their smallest id.

    ``members`` has one row per ``doc_id`` with its ``n_shingles``, its representative (``original``) and the number of
    documents it links to (``n_links``), including exact duplicates. ``links`` has one row per linked pair of
    representatives, with ``doc_id`` < ``other``, their shingle ``overlap`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame, *, words: int = 5, percent: int = 75, fragments: int = 8
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document is treated as the set of its ``words``-word shingles. Text is split on ASCII whitespace, A-Z is
    lowercased, and a shorter text forms one shingle. Two documents are linked if their intersection is at
    least ``percent`` of their union. Shingles are compared by hash. Null or blank text has no shingles
    and no links. Rows with a null id are dropped, duplicate ids keep the lexicographically greatest
    text, and other columns are ignored. Texts may have any length; empty input gives empty output.
    """
    with workspace(documents, "jaccard") as keep:
        members, segments, postings = _build_index(
            documents, words, percent, fragments, keep
        )
        roots = _find_connected_components(segments, postings, percent, keep).toDF(
            "original", "root"
        )
        component_id = coalesce("root", "original", "doc_id").alias("component_id")
        grouped = lookup(members, roots, ["original"])
        return settle(
            grouped.select("doc_id", col("size").alias("n_shingles"), component_id)
        )


def jaccard_join(
    documents: DataFrame, *, words: int = 5, percent: int = 75, fragments: int = 8
) -> JaccardJoinResult:
    """Return every link with its similarity. Matching rules and edge cases follow ``find_near_duplicate_groups``.

    A text without shingles is its own representative. Exact duplicates cost one row each, but a cluster of
    distinct near duplicates has quadratically many links; ``find_near_duplicate_groups`` avoids enumerating them.
    """
    with workspace(documents, "jaccard") as keep:
        members, segments, postings = _build_index(
            documents, words, percent, fragments, keep
        )
        host_postings = _filter_host_postings(postings).toDF(
            "place", "other", "other_size", "other_room"
        )
        is_smaller = struct("other_size", "other") < struct("size", "doc_id")
        candidates = salted_join(postings, host_postings, ["place"]).filter(
            is_smaller & _passes_size_filter("other_size", "other_room")
        )
        verified_pairs = _verify_candidate_pairs(
            candidates.select("doc_id", "other").distinct(), segments, percent
        )
        ordered_ids = (
            "least(doc_id, other) AS doc_id",
            "greatest(doc_id, other) AS other",
        )
        links = settle(
            verified_pairs.selectExpr(
                *ordered_ids,
                "overlap",
                "overlap / (size + other_size - overlap) AS jaccard",
            )
        )
        return JaccardJoinResult(settle(_with_link_counts(members, links)), links)


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop documents whose ``component_id`` in ``groups`` differs from their ``doc_id``, preserving all columns."""
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    possible_duplicates, non_duplicates = split_by_ids(documents, duplicate_ids)
    return non_duplicates.unionByName(
        possible_duplicates.join(duplicate_ids, "doc_id", "left_anti")
    )


def shingle_hashes(data: bytes, words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, data.lower().split()), np.uint64)
    width = min(words, len(word_hashes))
    count = len(word_hashes) - width + 1
    shingles = word_hashes[:count].copy()
    for offset in range(1, width):
        shingles = (shingles ^ (shingles >> 29)) * MIXER + word_hashes[
            offset : offset + count
        ]
    shingles.sort()
    return shingles[run_starts(shingles)]


def _build_index(
    documents: DataFrame, words: int, percent: int, fragments: int, keep: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``size`` and ``original``, plus segments and postings for representatives that may link."""
    if not 0 < percent <= 100 or min(words, fragments) < 1:
        raise ValueError(
            "percent must be from 1 to 100, and words and fragments positive"
        )
    texts = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text_bytes().alias("data")),
        "doc_id",
    )
    compute_digest = partial(_size_and_digest, words)
    digests = keep(
        with_computed_columns(
            texts, [col("data")], compute_digest, "size bigint, digest binary"
        ).drop("data")
    )
    representative_ids = (
        digests.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    members = keep(lookup(digests, representative_ids, ["digest"]).drop("digest"))
    shared = _find_shared_shingles(
        texts, words, members.agg(F.sum("size")).first()[0] or 0
    )
    representatives = members.filter("doc_id = original").select("doc_id", "size")
    ordered_sets = keep(
        _order_shingles_by_frequency(
            shared.join(representatives, "doc_id"), percent, keep
        )
    )
    return (
        members,
        keep(_split_into_segments(ordered_sets, fragments)),
        _build_prefix_postings(ordered_sets, percent),
    )


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, counting a document's exact duplicates and all documents whose set is linked to its own."""
    members = members.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(original, doc_id) AS original"
    )
    member_counts = members.groupBy("original").count()
    symmetric_links = (
        links.select("doc_id", "other")
        .union(links.select("other", "doc_id"))
        .toDF("original", "other")
    )
    neighbor_counts = lookup(
        symmetric_links, member_counts.toDF("other", "count"), ["other"], "inner"
    ).drop("other")
    link_counts = (
        member_counts.union(neighbor_counts)
        .groupBy("original")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    return lookup(members, link_counts, ["original"], "inner")


def _size_and_digest(words: int, data: bytes) -> tuple[int, bytes]:
    shingles = shingle_hashes(data, words)
    return len(shingles), xxh3_128_digest(shingles)


def _find_shared_shingles(texts: DataFrame, words: int, total: int) -> DataFrame:
    """Return, as ``keys``, each document's shingles that also occur in another document."""

    def extract_shingles(data: bytes) -> np.ndarray:
        return shingle_hashes(data, words).view(SHINGLE)

    return find_repeated_entries(
        texts,
        extract_shingles,
        SHINGLE,
        total,
        lambda entries: [(entries["key"],)],
        "keys array<bigint>",
    )


def _order_shingles_by_frequency(
    shared: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Convert each set to a sorted array of its shingles' sort keys (``places``), rarest first.

    Shingles unique to one set add no overlap and are dropped, as are sets left with too few to reach the threshold.
    """

    def has_enough_shingles(column: str) -> Column:
        return F.size(column).cast("long") * 100 >= percent * col("size")

    shingles = keep(shared.filter(has_enough_shingles("keys"))).select(
        "doc_id", "size", explode("keys").alias("key")
    )
    frequencies = shingles.groupBy("key").count().filter("count > 1")
    sort_key = shiftleft(floor(log2("count")), HASH_BITS) + shiftrightunsigned(
        "key", 64 - HASH_BITS
    )
    return (
        lookup(shingles, frequencies, ["key"], "inner")
        .groupBy("doc_id", "size")
        .agg(sort_array(collect_list(sort_key)).alias("places"))
        .filter(has_enough_shingles("places"))
    )


def _split_into_segments(ordered_sets: DataFrame, fragments: int) -> DataFrame:
    """Split each set into one ``segment`` per ``fragment`` of the global order. Pivots only affect load balancing."""
    sampled_key = col("places")[pmod(F.hash("doc_id"), F.size("places"))]
    probabilities = [i / fragments for i in range(1, fragments)]
    pivots = (
        ordered_sets.select(sampled_key.alias("place")).approxQuantile(
            "place", probabilities, 0.01
        )
        if probabilities
        else []
    )
    bounds = sorted({0, *map(int, pivots), 2**63 - 1})

    def filter_to_range(low: int, high: int) -> Column:
        return F.filter(
            "places", lambda sort_key: (sort_key >= low) & (sort_key < high)
        )

    exploded_segments = posexplode(
        array(*map(filter_to_range, bounds, bounds[1:]))
    ).alias("fragment", "segment")
    return ordered_sets.select("doc_id", "size", exploded_segments).filter(
        F.size("segment") > 0
    )


def _verify_candidate_pairs(
    pairs: DataFrame, segments: DataFrame, percent: int
) -> DataFrame:
    """Return the (``doc_id``, ``other``) pairs that meet the Jaccard threshold, with their total overlap and sizes."""
    other_segments = segments.toDF("other", "other_size", "fragment", "other_segment")
    segment_pairs = lookup(
        lookup(pairs, segments, ["doc_id"], "inner"),
        other_segments,
        ["other", "fragment"],
        "inner",
    )
    overlap = col("overlap")
    return (
        segment_pairs.groupBy("doc_id", "other", "size", "other_size")
        .agg(
            F.sum(F.size(array_intersect("segment", "other_segment"))).alias("overlap")
        )
        .filter(100 * overlap >= percent * (col("size") + col("other_size") - overlap))
    )


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    return _verify_candidate_pairs(pairs, segments, percent).select("doc_id", "other")


def _build_prefix_postings(ordered_sets: DataFrame, percent: int) -> DataFrame:
    """Emit a posting per prefix shingle. ``room`` is the maximum size of a match whose overlap starts at that shingle."""
    prefix_length = expr(f"size(places) - ({percent} * size + 99) div 100 + 1").cast(
        "int"
    )
    prefix = posexplode(F.slice("places", 1, prefix_length)).alias("skipped", "place")
    max_match_size = expr(
        f"({100 + percent}L * (shared - skipped) - {percent} * size) div {percent}"
    )
    postings = ordered_sets.select(
        "doc_id", "size", F.size("places").alias("shared"), prefix
    )
    return postings.select("place", "doc_id", "size", max_match_size.alias("room"))


def _find_connected_components(
    segments: DataFrame, postings: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest id in its component. Roots themselves are omitted.

    Sets that are already connected need no comparison, so candidates are verified in three increasingly
    broad passes. The first two connect a cluster of near duplicates with about one pair per member. The
    last checks every cross-group pair that passes the filters, which makes the result exact.
    """
    checked_pairs = keep(_find_best_candidates(postings))
    roots = connected_components(
        _links(checked_pairs, segments, percent).toDF("a", "b")
    )
    for generate_pairs in (_pair_with_group_leaders, _pair_with_group_members):
        grouped = postings.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        grouped = grouped.withColumn("group", coalesce("root", "doc_id"))
        candidate_groups = keep(_find_candidate_groups(grouped))
        if candidate_groups.isEmpty():
            break
        pairs = keep(generate_pairs(candidate_groups, grouped).subtract(checked_pairs))
        links = keep(_links(pairs, segments, percent))
        checked_pairs = checked_pairs.union(pairs)
        if not links.isEmpty():
            roots = connected_components(links.union(roots).toDF("a", "b"))
    return roots


def _filter_host_postings(postings: DataFrame) -> DataFrame:
    """Return the host postings (the indexing prefix): those where a set can be the smaller side of a link."""
    return postings.filter("room >= size")


def _best_host() -> Column:
    """Return an aggregate that picks the host posting with the largest ``room - size`` as ``leader``."""
    return F.min(struct(col("size") - col("room"), "doc_id", "size", "room")).alias(
        "leader"
    )


def _passes_size_filter(size: str, max_match_size: str) -> Column:
    """Check that a posting and the candidate in the given columns are each within the other's size bound."""
    return (col(size) <= col("room")) & (col("size") <= col(max_match_size))


def _find_best_candidates(postings: DataFrame) -> DataFrame:
    """Pair each set with the candidate that is the ``leader`` for the largest number of its prefix shingles."""
    candidates = lookup(
        postings,
        _filter_host_postings(postings).groupBy("place").agg(_best_host()),
        ["place"],
        "inner",
    )
    return (
        candidates.filter(
            _passes_size_filter("leader.size", "leader.room")
            & (col("leader.doc_id") != col("doc_id"))
        )
        .groupBy("doc_id", col("leader.doc_id").alias("other"))
        .count()
        .groupBy("doc_id")
        .agg(F.min(struct(-col("count"), "other"))["other"].alias("other"))
    )


def _find_candidate_groups(grouped: DataFrame) -> DataFrame:
    """Join each posting to every ``host_group``, other than its own, that may contain a match on that shingle."""
    host_groups = (
        _filter_host_postings(grouped)
        .groupBy("place", col("group").alias("host_group"))
        .agg(
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            _best_host(),
        )
    )
    is_candidate = (col("group") != col("host_group")) & (
        col("least_size") <= col("size")
    )
    return (
        salted_join(grouped, host_groups, ["place"])
        .filter(is_candidate & _passes_size_filter("least_size", "most_room"))
        .select(
            "place",
            "host_group",
            "doc_id",
            "size",
            "room",
            col("leader.doc_id").alias("leader"),
        )
    )


def _pair_with_group_leaders(chances: DataFrame, _: DataFrame) -> DataFrame:
    return chances.select("doc_id", col("leader").alias("other"))


def _pair_with_group_members(chances: DataFrame, grouped: DataFrame) -> DataFrame:
    host_postings = _filter_host_postings(grouped).select(
        "place", "group", "doc_id", "size", "room"
    )
    host_postings = host_postings.toDF(
        "place", "host_group", "other", "other_size", "other_room"
    )
    return (
        salted_join(chances, host_postings, ["place", "host_group"])
        .filter(
            _passes_size_filter("other_size", "other_room")
            & (col("other_size") <= col("size"))
        )
        .select("doc_id", "other")
    )
