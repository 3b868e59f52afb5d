"""Tests comparing the difference-cover suffix sort with a naive suffix sort."""

import random
from collections import Counter

import pytest

from sheettrail.llm.steps import workspace
from sheettrail.llm.suffix_array import longest_matches, suffix_ranks
from tests.support import make_df


@pytest.fixture(scope="module")
def strings():
    rng = random.Random(5)
    random_strings = [
        rng.choices([-7, 0, 2**62], [1, 6, 1], k=rng.randint(1, 90)) for _ in range(40)
    ]
    return [
        *random_strings,
        *random_strings[:5],
        [],
        [0],
        [0, 0],
        [0] * 200,
        [1, 2] * 70,
    ]


def make_symbols_df(spark, strings):
    return make_df(spark, "string bigint, symbols array<bigint>", enumerate(strings))


@pytest.mark.parametrize("depth", [2, 7, 200])
def test_ranks_sort_suffixes_lexicographically(spark, strings, depth):
    symbols_df = make_symbols_df(spark, strings)
    with workspace(symbols_df, "test") as materialize:
        ranks = sorted(
            (rank, string_id, offset)
            for string_id, offset, rank in suffix_ranks(
                symbols_df, depth, materialize
            ).collect()
        )
    assert (
        len({rank for rank, _, _ in ranks})
        == len({entry[1:] for entry in ranks})
        == sum(map(len, strings))
    )
    prefixes = [
        strings[string_id][offset : offset + depth] for _, string_id, offset in ranks
    ]
    assert prefixes == sorted(prefixes)


def test_longest_matches_agree_with_brute_force(spark, strings, settings):
    settings({"spark.sql.shuffle.partitions": "23"})

    def get_prefixes(symbols, offset):
        return [
            tuple(symbols[offset:end])
            for end in range(offset + 1, min(offset + 12, len(symbols)) + 1)
        ]

    counts = Counter(
        prefix
        for symbols in strings
        for offset in range(len(symbols))
        for prefix in get_prefixes(symbols, offset)
    )
    expected = {
        string_id: [
            sum(counts[prefix] > 1 for prefix in get_prefixes(symbols, offset))
            for offset in range(len(symbols))
        ]
        for string_id, symbols in enumerate(strings)
        if symbols
    }
    symbols_df = make_symbols_df(spark, strings)
    with workspace(symbols_df, "test") as materialize:
        assert dict(longest_matches(symbols_df, 12, materialize).collect()) == expected
