"""Tests for URL rule matching and boosted-tree accuracy on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest

from sheettrail.llm import queries, urls
from sheettrail.llm.trees import fit_boosted_trees
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import to_multiset, make_df, sample_folder

LABELLED_URL_SCHEMA = "url string, blocked boolean"
CASES = [
    (
        "https://WWW.Example.ORG/es/1?a#b",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://com/de/x", "com", "/de/x", "com/de/", "block"),
    ("http://É.com/fr/\n?to=http://b.com/de/", "É.com", "/fr/\n", "com/fr/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://example.org?x=/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        "https://a.com/de/" + "x1" * 100_000,
        "a.com",
        "/de/" + "x1" * 100_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)

    def generate_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def generate_url(is_blocked):
        host = generate_string("aeilnorst", 4, 12)
        suffix = rng.choice(["test", "example"])
        path = generate_string("aeinst/", 3, 25)
        block_signal = rng.randrange(3) if is_blocked else None
        host += generate_string("0123456789", 5, 9) if block_signal == 0 else ""
        query = "&".join(
            f"{generate_string('abc', 1, 3)}=1"
            for _ in range(6 if block_signal == 1 else rng.randrange(3))
        )
        return f"https://{host}.{'invalid' if block_signal == 2 else suffix}/{path}?{query}"

    return [
        (generate_url(is_blocked), is_blocked)
        for is_blocked in rng.choices([True, False], [1, 2], k=count)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    model = urls.fit_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, [(None, True), ("https://a.test/", None)])
    )
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [case[:1] for case in CASES * 2]),
        "host",
        "rule",
        "block_score",
    )
    classified_df = urls.classify_urls(pages_df, queries.URL_RULES, model)
    assert to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == to_multiset(CASES * 2)
    assert urls.classify_urls(pages_df.limit(0), queries.URL_RULES, model).count() == 0


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [urls.UrlRule(urls.ALLOW, "a.test"), urls.UrlRule(urls.BLOCK, "a.test")]
    assert (
        urls.apply_rules(make_df(spark, "url string", [("http://a.test",)]), rules)
        .first()
        .verdict
        == urls.BLOCK
    )
    with pytest.raises(ValueError):
        urls.UrlRule("maybe", "a.test")


def test_boosted_trees_classify_held_out_urls(spark):
    model = urls.fit_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(3000, 1)),
        sample_rows=1500,
    )
    classified_df = urls.classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1000, 2)), [], model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 980


def test_boosted_trees_learn_feature_interactions():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.4) != (features[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(features[:3000], labels[:3000], trees=20, depth=3)
    assert np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_classifies_sample_pages(spark):
    classified_rows = queries.url_verdicts(spark, sample_folder("sf0.1")).collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(
        row["page_id"] for row in read_sample_rows("pages", "sf0.1")
    )
    unmatched_rows = [row for row in classified_rows if row.rule is None]
    matches_seed_label = [
        (row.verdict == urls.BLOCK) == any(word in row.host for word in urls.SEED_WORDS)
        for row in unmatched_rows
    ]
    assert np.mean(matches_seed_label) > 0.97 and any(
        row.verdict == urls.BLOCK for row in unmatched_rows
    )
