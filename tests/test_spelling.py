"""Check the fuzzy string matching helpers against edit distance."""

import random

from pyspark.sql.functions import arrays_overlap, coalesce, levenshtein, lit

from sheettrail.operators.spelling import spelling_variants, with_two_edit_distance_flag
from tests.support import to_multiset, make_df

PAIR_SCHEMA = "one string, other string"


def test_two_edit_distance_flag_matches_levenshtein(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab😀", [4, 3, 1], k=rng.randint(0, 7)))
        for _ in range(20_000)
    ]
    pairs_df = make_df(spark, PAIR_SCHEMA, [*zip(texts[::2], texts[1::2]), (None, "a")])
    flagged_df = with_two_edit_distance_flag(pairs_df, "one", "other", "is_near")
    outcomes = to_multiset(
        flagged_df.select(
            "is_near", coalesce(levenshtein("one", "other") <= 2, lit(False))
        )
    )
    assert outcomes.keys() == {(True, True), (False, False)}


def test_two_edit_distance_flag_handles_distant_edits_in_long_strings(spark):
    text = "abcdefg" * 100_000
    edited_twice = f"{text[:10]}x{text[10:600_000]}{text[600_001:]}"
    pairs_df = make_df(
        spark,
        PAIR_SCHEMA,
        [
            (text, edited_twice),
            (text, f"{edited_twice[:300_000]}y{edited_twice[300_001:]}"),
        ],
    )
    assert [
        row.is_near
        for row in with_two_edit_distance_flag(
            pairs_df, "one", "other", "is_near"
        ).collect()
    ] == [True, False]


def test_spelling_variants_overlap_for_single_typo(spark):
    expected = {
        "marten": True,
        "matrin": True,
        "marin": True,
        "martins": True,
        "merten": False,
    }
    pairs_df = make_df(
        spark, PAIR_SCHEMA, [("martin", candidate) for candidate in expected]
    )
    assert (
        dict(
            pairs_df.select(
                "other", arrays_overlap(*map(spelling_variants, pairs_df.columns))
            ).collect()
        )
        == expected
    )
