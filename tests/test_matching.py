"""Tests for fuzzy name matching, rename resolution, connected components and prospect record linkage."""

import random
from itertools import combinations, pairwise
from math import log2

import pytest

from sheettrail.entities import ACCOUNT, PROSPECTS
from sheettrail.functions.changes import has_non_blank_uuid
from sheettrail.operators import identity, linkage
from sheettrail.operators.linkage import find_reentered_prospects
from sheettrail.operators.similarity import find_similar_texts
from sheettrail.sources.tables import Tables
from tests.support import (
    to_multiset,
    make_archive_row,
    edit,
    make_df,
    sample_folder,
    make_table_df,
)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    "max_edits, comparisons_per_text", [(0, 32), (1, 2), (2, 32), (2, 4)]
)
def test_similar_texts_match_brute_force(spark, max_edits, comparisons_per_text):
    rng = random.Random(max_edits)
    prefixes = [
        "".join(rng.choices("abé\U0001d400", k=rng.randrange(8))) for _ in range(160)
    ]
    texts = sorted(
        {prefix + rng.choice(["", "technologiesltd"]) for prefix in prefixes}
    )
    distances = (
        (left, right, edit_distance(left, right))
        for left, right in combinations(texts, 2)
    )
    matches_df = find_similar_texts(
        make_df(spark, "text string", zip(texts)), max_edits, comparisons_per_text
    )
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in distances if pair[2] <= max_edits
    )


def test_long_rename_chain_resolves_to_final_name(spark):
    chain = [edit("a", ACCOUNT, f"n{i}", f"n{i + 1}", i, "accounts") for i in range(70)]
    cycle = [
        edit("b", ACCOUNT, "x", "y", 1, "accounts"),
        edit("b", ACCOUNT, "y", "x", 2, "accounts"),
    ]
    log_df = make_table_df(spark, "change_log", chain + cycle)
    resolved_df = identity.resolve_renames(
        log_df, make_table_df(spark, "accounts_main", [{"uuid": "a", ACCOUNT: "n70"}])
    )
    expected = [(f"n{i}", "n70", 70 - i, True) for i in range(70)]
    expected += [("x", "x", 2, False), ("y", "x", 1, False)]
    assert to_multiset(
        resolved_df, "former_name", "final_name", "hops", "is_current"
    ) == to_multiset(expected)


def test_connected_components_converges_quickly_on_path_and_star_graphs(
    spark, monkeypatch
):
    materialize_calls = []
    materialize = identity.materialize
    monkeypatch.setattr(
        identity,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    path_edges = list(pairwise(random.Random(1).sample(range(500), 500)))
    star_edges = [(1_999, node) for node in range(1_000, 2_000)]
    components_df = identity.connected_components(
        make_df(spark, "a int, b int", path_edges + star_edges + star_edges)
    )
    assert to_multiset(components_df) == to_multiset(
        [
            *((node, 0) for node in range(1, 500)),
            *((n, 1_000) for n in range(1_001, 2_000)),
        ]
    )
    assert len(materialize_calls) <= 12


def make_prospect(uuid, name, account="Acme", profile="nan", **attributes):
    """Build a synthetic prospect record."""
    fields = {"full_name": name, "linkedin_url": profile, **attributes}
    return {"uuid": uuid, ACCOUNT: account} | {
        f"prospect_{field}": value for field, value in fields.items()
    }


def links(spark, before, after, log_rows=()):
    archive_df = make_table_df(
        spark,
        "main_history",
        [make_archive_row(10, row, "prospects") for row in before],
    )
    links_df = find_reentered_prospects(
        archive_df,
        make_table_df(spark, "change_log", log_rows),
        make_table_df(spark, "prospects_main", after),
    )
    return {row.old_uuid: row.new_uuid for row in links_df.collect()}


def test_links_prospects_despite_changed_name_employer_or_spelling(spark):
    before = [
        make_prospect("married", "Ana Old", profile="example.org/in/ana"),
        make_prospect("moved", "Bo Lind"),
        make_prospect("respelled", "Cy O'Neil"),
        make_prospect("nameless", "nan", email="d@acme.example"),
        make_prospect("namesake", "Eli Roy", profile="example.org/in/eli-1"),
        make_prospect("unknown", "#N/A", email="N/A"),
        make_prospect("stays", "Fay Wu"),
    ]
    after = [
        make_prospect("married 2", "Ana New", "Zed", profile="example.org/in/ana"),
        make_prospect("moved 2", "Bo Lind", "Zed"),
        make_prospect("respelled 2", "CY  ONEIL\n"),
        make_prospect("nameless 2", "Di Park", email="D@acme.example"),
        make_prospect("namesake 2", "Eli Roy", profile="example.org/in/eli-2"),
        make_prospect("unknown 2", "#N/A", email="N/A"),
        make_prospect("stays", "Fay Wu"),
        make_prospect("colleague", "Fay Wu"),
    ]
    assert links(spark, before, after) == {
        uuid: f"{uuid} 2" for uuid in ("married", "moved", "respelled", "nameless")
    }


def test_linkage_precision_and_recall_on_sample_prospects(spark):
    """Of every six prospects, four change (job, name, city, or job and name), one is deleted and one is new."""
    current_df = (
        Tables(spark, sample_folder("sf0.01"))
        .main(PROSPECTS)
        .filter(has_non_blank_uuid())
    )
    prospects = list({row.uuid: row.asDict() for row in current_df.collect()}.values())
    before, after = [], []
    for i, (old, other) in enumerate(
        zip(prospects, random.Random(1).sample(prospects, len(prospects)))
    ):
        job_change = {
            column: other[column]
            for column in (ACCOUNT, "center_name", "prospect_title")
        } | {"prospect_email": None}
        last_name = other["prospect_last_name"]
        name_change = {
            "prospect_last_name": last_name,
            "prospect_full_name": f"{old['prospect_first_name']} {last_name}",
        }
        changes = [
            job_change,
            name_change,
            {"prospect_city": other["prospect_city"]},
            {},
            {},
            job_change | name_change,
        ][i % 6]
        if i % 6 != 4:
            before.append(old)
        if i % 6 != 3:
            after.append(old | changes | {"uuid": f"{old['uuid']} again"})

    actual = links(spark, before, after)
    true_positives = sum(
        new_uuid == f"{old_uuid} again" for old_uuid, new_uuid in actual.items()
    )
    assert true_positives >= 0.97 * len(actual)
    is_linked = [actual.get(row["uuid"]) == f"{row['uuid']} again" for row in prospects]
    assert (
        sum(sum(is_linked[scenario::6]) for scenario in range(3))
        >= 0.9 * len(prospects) * 3 / 6
    )
    assert sum(is_linked[5::6]) >= 0.6 * len(is_linked[5::6])


def test_links_best_same_name_candidate_in_any_uuid_order_and_tolerates_typos(spark):
    attributes = {"title": "Buyer", "city": "Oslo"}
    before = [
        make_prospect("ana", "Ana Old", **attributes),
        make_prospect("bo", "Bo Lind", **attributes),
        make_prospect("cy", "Cy Marten"),
    ]
    after = [
        make_prospect("a", "Ana Old", "Zed", **attributes),
        make_prospect("b", "Ana Old", "Yew"),
    ]
    after += [
        make_prospect("c", "Bo Lind", "Yew"),
        make_prospect("d", "Bo Lind", "Zed", **attributes),
        make_prospect("e", "Cy Matren"),
    ]
    earlier_insert = edit(
        "f",
        PROSPECTS.new_marker,
        None,
        "Ana Old",
        10,
        "prospects",
        prospect_full_name="Ana Old",
    )
    actual = links(
        spark, before, [*after, make_prospect("f", "Ana Old", "Elm")], [earlier_insert]
    )
    assert actual == {"ana": "a", "bo": "d", "cy": "e"}


def test_blocking_keys_cover_every_field_combination_reaching_match_threshold():
    def compute_score(fields):
        return linkage.PROMPT_POINTS + sum(
            linkage.DETAILS[name].points for name in fields
        )

    sizes = range(1, len(linkage.DETAILS) + 1)
    field_sets = (
        set(names) for size in sizes for names in combinations(linkage.DETAILS, size)
    )
    for matching_fields in (
        names for names in field_sets if compute_score(names) >= linkage.MATCH_POINTS
    ):
        assert any(
            set(blocking_key) <= matching_fields for blocking_key in linkage.TRAITS
        )


def test_log_only_prospects_are_linked_chronologically(spark):
    labels = {ACCOUNT: "Acme", "prospect_full_name": "Ana Old"}
    log_rows = []
    for uuid, start_day in (("first", -300), ("second", -200), ("third", -100)):
        log_rows.append(
            edit(
                uuid,
                PROSPECTS.new_marker,
                None,
                "Ana Old",
                start_day,
                "prospects",
                **labels,
            )
        )
        log_rows.append(
            edit(
                uuid,
                PROSPECTS.deleted_marker,
                "Ana Old",
                None,
                start_day + 100,
                "prospects",
                **labels,
            )
        )
    assert links(spark, [], [], log_rows) == {"first": "second", "second": "third"}


def test_link_for_duplicate_uuid_is_independent_of_row_order(spark):
    before = [make_prospect("shared", "Ana Old"), make_prospect("shared", "Bo Lind")]
    after = [make_prospect("ana", "Ana Old"), make_prospect("bo", "Bo Lind")]
    assert links(spark, before, after) == links(spark, before[::-1], after) != {}


def test_common_name_requires_additional_matching_field(spark):
    def make_same_name_prospects(prefix):
        return [
            make_prospect(
                f"{prefix}{n}",
                "Jo Smith",
                email=f"{n}@acme.example" if n < 40 else "nan",
            )
            for n in range(3_000)
        ]

    assert links(
        spark, make_same_name_prospects("old"), make_same_name_prospects("new")
    ) == {f"old{i}": f"new{i}" for i in range(40)}


# Synthetic attributes shared by duplicate prospect records.
PROSPECT_DETAILS = {
    "profile": "example.org/in/ana",
    "email": "ana@acme.example",
    "title": "Buyer",
    "city": "Oslo",
}


def compute_link_scores(spark, snapshots, current_rows):
    """Return scores by (old uuid, new uuid), given archived (day number, row) pairs and the current rows."""
    archive_df = make_table_df(
        spark,
        "main_history",
        [
            make_archive_row(day_number, row, "prospects")
            for day_number, row in snapshots
        ],
    )
    links_df = find_reentered_prospects(
        archive_df,
        make_table_df(spark, "change_log", []),
        make_table_df(spark, "prospects_main", current_rows),
    )
    return {(row.old_uuid, row.new_uuid): row.score for row in links_df.collect()}


@pytest.mark.parametrize("copies", [32, 33, 4_000])
def test_repeatedly_reentered_prospect_links_to_first_duplicate(spark, copies):
    after = [
        make_prospect(f"new{i}", "Ana Old", **PROSPECT_DETAILS) for i in range(copies)
    ]
    actual = compute_link_scores(
        spark, [(10, make_prospect("old", "Ana Old", **PROSPECT_DETAILS))], after
    )
    assert actual == {("old", "new0"): round(24.5 - log2(copies), 2)}


def test_older_duplicates_do_not_mask_later_match(spark):
    older_duplicates = [
        make_prospect(f"older{i}", "Ana Old", **PROSPECT_DETAILS) for i in range(40)
    ]
    snapshots = [
        *enumerate(older_duplicates, start=-40),
        (10, make_prospect("old", "Ana Old", **PROSPECT_DETAILS)),
    ]
    assert compute_link_scores(
        spark,
        snapshots,
        [*older_duplicates, make_prospect("new", "Ana Old", **PROSPECT_DETAILS)],
    ) == {("old", "new"): 24.5}


def score_pair(old, new):
    def get_deletion_variants(name):
        return {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}

    old, new = (
        {name: row[field.column] for name, field in linkage.DETAILS.items()}
        for row in (old, new)
    )
    matching_fields = {name for name in old if old[name] and old[name] == new[name]}
    has_similar_name = "name" not in matching_fields and bool(
        get_deletion_variants(old["name"]) & get_deletion_variants(new["name"])
    )
    if has_similar_name or "name" in matching_fields:
        matching_fields -= {"first_name", "last_name"}
    has_profile_conflict = (
        bool(old["profile"] and new["profile"]) and "profile" not in matching_fields
    )
    score = sum(linkage.DETAILS[name].points for name in matching_fields)
    return (
        score
        + has_similar_name * linkage.NEAR_NAME_POINTS
        + has_profile_conflict * linkage.OTHER_PROFILE_POINTS
    )


def brute_force_link_scores(snapshots, current_rows):
    latest_day = max(day_number for day_number, _ in snapshots)
    dated_rows = [*snapshots, *((latest_day + 1, row) for row in current_rows)]
    matches_by_new_uuid = {}
    for last_seen, old in snapshots:
        candidates = [
            (
                first_seen,
                score_pair(old, new)
                + linkage.PROMPT_POINTS
                * (min(first_seen, latest_day) - last_seen <= 14),
                new["uuid"],
            )
            for first_seen, new in dated_rows
            if first_seen > last_seen
        ]
        ranked = sorted(
            (
                round(
                    log2(
                        sum(
                            other_day == first_seen and other_score >= score
                            for other_day, other_score, _ in candidates
                        )
                    )
                    - score,
                    2,
                ),
                first_seen,
                uuid,
            )
            for first_seen, score, uuid in candidates
            if score >= linkage.MATCH_POINTS
        )
        if ranked and -ranked[0][0] >= linkage.MATCH_POINTS:
            matches_by_new_uuid.setdefault(ranked[0][2], []).append(
                (ranked[0][0], -last_seen, old["uuid"])
            )
    return {
        (min(matches)[2], uuid): -min(matches)[0]
        for uuid, matches in matches_by_new_uuid.items()
    }


@pytest.mark.parametrize("crowd", [0, 2, 5, linkage.CROWD])
def test_links_match_brute_force_for_any_block_size_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(linkage, "CROWD", crowd)
    rng = random.Random(1)
    snapshots = []
    current_rows = []
    # Generate synthetic prospect groups with low-cardinality attributes and identical, similar and different names.
    for group in range(60):
        prefix = "".join(rng.choices("abcdefghij", k=8))
        values = {
            name: [f"{prefix}x", *rng.choices([f"{prefix}x", f"{prefix}y", None], k=2)]
            for name in linkage.DETAILS
        }
        values["name"] = [
            f"{prefix}{suffix}"
            for suffix in (*"abcdefgh", "xxx", "yyy", "zzz", "vvv", "www")
        ]
        values |= {name: [None] for name in ("profile", "email") if rng.random() < 0.7}
        for i in range(rng.choice([6, 12, 20, 60])):
            row = {
                field.column: rng.choice(values[name])
                for name, field in linkage.DETAILS.items()
            }
            row["uuid"] = f"{group}-{i}"
            if snapshot_day := rng.choice([-30, 1, 10, 30, None, None]):
                snapshots.append((snapshot_day, row))
            else:
                current_rows.append(row)
    expected = brute_force_link_scores(snapshots, current_rows)
    assert (
        len(expected) > 200
        and compute_link_scores(spark, snapshots, current_rows) == expected
    )
