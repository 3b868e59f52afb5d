"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sheettrail.llm import jaccard, queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, sample_folder


def build_shingle_sets(texts: dict, shingle_size: int) -> dict:
    def extract_shingles(text):
        tokens = (text or "").encode().lower().split()
        return (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )

    return {doc_id: extract_shingles(text) for doc_id, text in texts.items()}


def find_similar_pairs(shingles: dict, threshold_percent: int):
    for left_id, right_id in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        union_size = (
            len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left_id, right_id, intersection_size, intersection_size / union_size


def brute_force_clusters(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 75
):
    shingles = build_shingle_sets(texts, shingle_size)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id, *_ in find_similar_pairs(shingles, threshold_percent):
        merged_cluster = clusters[left_id] | clusters[right_id]
        clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    return to_multiset(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in texts
    )


def edited(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_sample_documents_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert to_multiset(
        queries.near_duplicates(spark, sample_folder("sf0.001"))
    ) == brute_force_clusters(texts)


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    numbered_words = [f"w{number}" for number in range(400)]
    long_text = prose(60_000, 1)
    threshold_texts = [" ".join(numbered_words[:size]) for size in (104, 79, 60)]
    chained_texts = [
        " ".join(numbered_words[start : start + 100]) for start in range(200, 300, 10)
    ]
    short_texts = ["Two Words", "two\twords", "É", "é", "two words too"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *chained_texts,
        *short_texts,
        long_text,
        edited(long_text, 500, 2),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "size", "data", "component_id", "digest"
    )
    assert to_multiset(
        jaccard.find_near_duplicate_groups(documents_df)
    ) == brute_force_clusters(dict(enumerate(texts)))


@pytest.mark.parametrize("percent, fragments", [(60, 1), (75, 5)])
def test_small_vocabulary_has_no_false_negatives(spark, percent, fragments):
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(3, 12)))
        for _ in range(400)
    ]
    groups_df = jaccard.find_near_duplicate_groups(
        make_documents_df(spark, texts), words=1, percent=percent, fragments=fragments
    )
    assert to_multiset(groups_df) == brute_force_clusters(
        dict(enumerate(texts)), 1, percent
    )


def test_duplicates_and_shared_passages_avoid_quadratic_comparisons(spark, monkeypatch):
    original = prose(200, 3)
    passage = prose(70, 4)
    pair_counts = []
    texts = [original] * 200 + [
        edited(original, 1 + seed % 4, seed) for seed in range(300)
    ]
    texts += [f"{passage} {prose(16, 1000 + seed)}" for seed in range(200)]
    original_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_links(pairs_df, *args),
    )
    assert to_multiset(
        jaccard.find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force_clusters(dict(enumerate(texts)))
    assert sum(pair_counts) < 2 * len(texts)


@pytest.mark.parametrize("words, percent", [(1, 60), (5, 75)])
def test_join_returns_all_similar_pairs_of_distinct_sets(spark, words, percent):
    rng = random.Random(words)
    original = prose(120, 5)
    texts = [
        " ".join(rng.sample("abcdefghijklmno", rng.randint(3, 10))) for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(edited(original, seed % 5, seed % 30) for seed in range(60)),
    ]
    shingles = build_shingle_sets(dict(enumerate(texts)), words)
    pairs = list(find_similar_pairs(shingles, percent))
    canonical_ids = {
        i: next(j for j in shingles if shingles[j] == shingles[i]) if shingles[i] else i
        for i in shingles
    }
    degrees = Counter(doc_id for pair in pairs for doc_id in pair[:2])

    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "other", "overlap", "original"
    )
    result = jaccard.jaccard_join(documents_df, words=words, percent=percent)
    assert to_multiset(result.links) == to_multiset(
        pair for pair in pairs if all(canonical_ids[i] == i for i in pair[:2])
    )
    assert to_multiset(result.members) == to_multiset(
        (i, len(shingles[i]), canonical_ids[i], degrees[i]) for i in shingles
    )


def test_drops_null_ids_and_deduplicates_by_id(spark):
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A"), (2, "a b")],
    )
    assert to_multiset(jaccard.find_near_duplicate_groups(documents_df)) == to_multiset(
        [(1, 1, 1), (2, 1, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert all(
        df.isEmpty() for df in jaccard.jaccard_join(make_documents_df(spark, []))
    )
