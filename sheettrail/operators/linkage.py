"""Record linkage between deleted prospects and later rows for the same person under a different uuid."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    asc,
    bool_and,
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    nullif,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from sheettrail.entities import KEY
from sheettrail.frames import materialize, materialize_with_count
from sheettrail.functions.changes import has_non_blank_uuid, is_deletion, is_new
from sheettrail.functions.columns import (
    all_of,
    any_of,
    timestamp_ntz_lit,
    null_string,
    named_struct,
)
from sheettrail.functions.text import is_placeholder, normalize_alphanumeric
from sheettrail.operators.skew import lookup
from sheettrail.operators.snapshots import as_table
from sheettrail.operators.spelling import spelling_variants


class MatchField(NamedTuple):
    """A column used to compare two records, and the points awarded when it matches."""

    column: str
    points: float


DETAILS = {
    "profile": MatchField("prospect_linkedin_url", 8.0),
    "email": MatchField("prospect_email", 7.0),
    "name": MatchField("prospect_full_name", 5.0),
    "first_name": MatchField("prospect_first_name", 2.0),
    "last_name": MatchField("prospect_last_name", 2.0),
    "account": MatchField("account_global_legal_name", 1.0),
    "center": MatchField("center_name", 1.0),
    "title": MatchField("prospect_title", 1.0),
    "city": MatchField("prospect_city", 0.5),
}
# Blocking keys: to reach MATCH_POINTS, a pair must match on all fields of one key. A fuzzy name match counts as "name".
TRAITS = (
    ("profile",),
    ("email",),
    ("name",),
    ("first_name", "last_name"),
    ("first_name", "account", "center", "title"),
    ("last_name", "account", "center", "title"),
)
# These fields are scored only when the full name earns no points.
NAME_PARTS = ("first_name", "last_name")
# Blocks with more new records than this are aggregated instead of compared pairwise. Affects cost, never results.
CROWD = 32
NEAR_NAME_POINTS = 4.0
# Minimum length for fuzzy matching: shorter names are too often one edit away from another person's.
NEAR_NAME_LENGTH = 6
PROMPT_POINTS = 2.0
OTHER_PROFILE_POINTS = -6.0
MATCH_POINTS = 7.0

_SIDES = ("old", "new")
_BITS = {name: 1 << position for position, name in enumerate(DETAILS)}
# A candidate stands for ``copies`` records first seen together that score at least ``points``; ``new_uuid`` is the min.
_FIT = ("old_uuid", "last_seen", "first_seen", "points", "new_uuid", "copies")
_STILL_THERE = datetime(9999, 1, 1)
_TICK = timedelta(microseconds=1)


def find_reentered_prospects(
    archive_df: DataFrame,
    log_df: DataFrame,
    main_df: DataFrame,
    reentry_window: timedelta = timedelta(days=14),
) -> DataFrame:
    """Link deleted uuids to later uuids of the same person, using each uuid at most once per side.

    A deleted record's last known values are compared with the first known values of later records. Matching
    fields, a name one edit away and re-entry within ``reentry_window`` add points. A conflicting profile URL is
    penalized, as are competing candidates that appeared at the same time and match at least as well. The result is
    equivalent to scoring all pairs. Identical records are deduplicated and oversized blocks are aggregated by field
    hashes and first-seen time, so the cost stays linear even if a third of all records share a name.
    """
    profiles_df = materialize(
        _build_person_profiles(_sightings(archive_df, log_df, main_df))
    )
    deleted_df = profiles_df.filter(col("last_seen") < timestamp_ntz_lit(_STILL_THERE))
    old_df = materialize(
        _deduplicate_profiles(deleted_df, "latest", "last_seen", "old").drop("copies")
    )
    new_df = materialize(
        _deduplicate_profiles(profiles_df, "earliest", "first_seen", "new")
    )
    latest_run_at = old_df.agg(F.max("last_seen")).first()[0]
    reentered_at = nullif("first_seen", timestamp_ntz_lit(_STILL_THERE))
    # A row found only in the main table was added by the latest run.
    is_within_window = coalesce(reentered_at, timestamp_ntz_lit(latest_run_at)) - col(
        "last_seen"
    ) <= lit(reentry_window)
    members_df = _assign_blocks(old_df, new_df)
    candidates_df = _match_within_blocks(
        members_df.filter("NOT is_crowded"), old_df, new_df
    ).union(_aggregate_block_matches(members_df.filter("is_crowded")))
    candidates_df = candidates_df.withColumn(
        "points", col("points") + _sum_points([(is_within_window, PROMPT_POINTS)])
    )
    matches_df = _score_best_matches(
        candidates_df.filter(col("points") >= MATCH_POINTS)
    ).filter(col("score") >= MATCH_POINTS)
    best_matches_df = _select_best_pair_per_key(
        matches_df, "old_uuid", asc("first_seen"), asc("new_uuid")
    )
    links_df = _select_best_pair_per_key(
        best_matches_df, "new_uuid", desc("last_seen"), asc("old_uuid")
    )
    return _compare_pairs(
        links_df.select("old_uuid", "new_uuid", "score"), old_df, new_df
    ).select(
        "old_uuid",
        "new_uuid",
        col("last_seen").alias("last_seen_at"),
        reentered_at.alias("reentered_at"),
        col("old.shown").alias("old_name"),
        col("new.shown").alias("new_name"),
        "agreeing",
        "score",
    )


def _sightings(
    archive_df: DataFrame, log_df: DataFrame, main_df: DataFrame
) -> DataFrame:
    """Return every observation of a uuid: a time ``seen_at`` when it existed, and the field values known then.

    Snapshots, deletions and old values describe the state just before their timestamp; inserts and
    new values describe the state at the timestamp itself.
    """
    columns = [field.column for field in DETAILS.values()]
    archived_df = as_table(
        archive_df, columns, KEY, (col("snapshot_at") - _TICK).alias("seen_at")
    )
    current_df = main_df.select(*columns, KEY, timestamp_ntz_lit(_STILL_THERE))
    change_images = array(
        when(
            ~is_new(),
            named_struct(seen_at=col("changed_at") - _TICK, value="old_value"),
        ),
        when(~is_deletion(), named_struct(seen_at="changed_at", value="new_value")),
    )

    def get_logged_value(column: str) -> Column:
        label = col(column) if column in log_df.columns else null_string()
        return when(col("field_name") == column, col("value")).otherwise(label)

    logged_df = log_df.select("*", inline(change_images)).select(
        *map(get_logged_value, columns), KEY, "seen_at"
    )
    return (
        archived_df.union(current_df)
        .union(logged_df)
        .filter(has_non_blank_uuid() & isnotnull("seen_at"))
    )


def _build_person_profiles(observations_df: DataFrame) -> DataFrame:
    """Return each uuid's first-seen and last-seen times and its ``earliest`` and ``latest`` known field values.

    Values are normalized to lowercase alphanumerics; ``shown`` holds the raw name.
    """
    seen_at = col("seen_at")
    # Break timestamp ties by value so the result does not depend on row order.
    observed_values = {
        name: when(
            ~is_placeholder(field.column), named_struct(at=seen_at, value=field.column)
        )
        for name, field in DETAILS.items()
    }

    def aggregate_fields(agg_func: Callable[[Column], Column]) -> Column:
        raw = {
            name: agg_func(observation)["value"]
            for name, observation in observed_values.items()
        }
        normalized = {
            name: nullif(normalize_alphanumeric(value), lit(""))
            for name, value in raw.items()
        }
        normalized["name"] = coalesce(
            normalized["name"],
            concat(normalized["first_name"], normalized["last_name"]),
        )
        return named_struct(**normalized, shown=raw["name"])

    return observations_df.groupBy(KEY).agg(
        F.min(seen_at).alias("first_seen"),
        (F.max(seen_at) + _TICK).alias("last_seen"),
        aggregate_fields(F.min).alias("earliest"),
        aggregate_fields(F.max).alias("latest"),
    )


def _deduplicate_profiles(
    profiles_df: DataFrame, fields_col: str, seen: str, side: str
) -> DataFrame:
    """Deduplicate by field values and time, counting ``copies`` and keeping the smallest uuid, which would win ties."""
    first = F.min(named_struct(uuid=KEY, shown=f"{fields_col}.shown")).alias("first")
    grouped = profiles_df.groupBy(col(fields_col).dropFields("shown").alias(side), seen)
    return grouped.agg(first, count("*").alias("copies")).select(
        col("first.uuid").alias(f"{side}_uuid"),
        col(side).withField("shown", col("first.shown")).alias(side),
        seen,
        "copies",
    )


def _assign_blocks(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the members of blocks in which a new record follows a deletion, also splitting ``is_crowded`` blocks.

    Every matching pair thus shares either a small block or an oversized one keyed on exactly the fields it scores on.
    """
    old_members_df = _assign_initial_blocks(
        _expand_name_variants(old_df, new_df).withColumn("copies", lit(1)),
        "old",
        "last_seen",
    )
    members_df = old_members_df.union(
        _assign_initial_blocks(
            new_df.withColumn("is_respelled", lit(False)), "new", "first_seen"
        )
    )
    is_new_side = col("side") == "new"
    seen = col("seen")
    member_dfs = []
    has_candidates = F.max(when(is_new_side, seen)) >= F.min(when(~is_new_side, seen))
    is_oversized = count_if(is_new_side) > CROWD
    while True:
        blocks_df = members_df.groupBy("block").agg(
            has_candidates.alias("is_followed"), is_oversized.alias("is_crowded")
        )
        blocks_df = blocks_df.filter("is_followed").drop("is_followed")
        members_df, oversized_row_count = materialize_with_count(
            lookup(members_df, blocks_df, ["block"], "inner"), col("is_crowded")
        )
        member_dfs.append(members_df)
        if not oversized_row_count:
            return reduce(DataFrame.union, member_dfs)
        members_df = _split_blocks(members_df.filter("is_crowded").drop("is_crowded"))


def _expand_name_variants(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each deleted record under its own name, plus one copy per fuzzy-matching name in ``new_df``."""
    old_names_df, new_names_df = (
        df.select(col(f"{side}.name").alias(f"{side}_name"))
        .filter(length(f"{side}_name") >= NEAR_NAME_LENGTH)
        .distinct()
        .withColumn("variant", explode(spelling_variants(f"{side}_name")))
        for side, df in zip(_SIDES, (old_df, new_df))
    )
    fuzzy_names_df = (
        old_names_df.join(new_names_df, "variant")
        .filter("old_name != new_name")
        .drop("variant")
        .distinct()
    )
    variants_df = lookup(
        old_df.withColumn("old_name", col("old.name")),
        fuzzy_names_df,
        ["old_name"],
        "inner",
    )
    variants_df = variants_df.withColumn(
        "old", col("old").withField("name", col("new_name"))
    )
    variants_df = materialize(variants_df.select(old_df.columns)).withColumn(
        "is_respelled", lit(True)
    )
    return old_df.withColumn("is_respelled", lit(False)).union(variants_df)


def _assign_initial_blocks(profiles_df: DataFrame, side: str, seen: str) -> DataFrame:
    """Assign each uuid one ``block`` per fully populated blocking key, with the remaining field hashes in ``further``.

    ``shared`` is a bitmask of the block's fields. A field combination belongs to the first blocking key it contains.
    """
    values = {name: col(f"{side}.{name}") for name in DETAILS}
    hashes = {
        name: when(value.isNotNull(), xxhash64(lit(name), value))
        for name, value in values.items()
    }

    def build_block(position: int, key_fields: tuple[str, ...]) -> Column:
        excluded = {*key_fields, *(NAME_PARTS if "name" in key_fields else ())}
        excluded |= {
            name
            for name in DETAILS
            for prior_key in TRAITS[:position]
            if set(prior_key) <= {*key_fields, name}
        }
        remaining = array(
            *(
                named_struct(bit=lit(_BITS[name]), value=name)
                for name in DETAILS
                if name not in excluded
            )
        )
        block_struct = named_struct(
            block=xxhash64(*key_fields),
            shared=lit(sum(map(_BITS.get, key_fields))),
            further=remaining,
        )
        return when(all_of(map(isnotnull, key_fields)), block_struct)

    return profiles_df.withColumns(hashes).select(
        lit(side).alias("side"),
        col(f"{side}_uuid").alias(KEY),
        col(seen).alias("seen"),
        isnotnull("profile").alias("has_profile"),
        "name",
        "is_respelled",
        "copies",
        inline(
            array_compact(
                array(*(build_block(*indexed_key) for indexed_key in enumerate(TRAITS)))
            )
        ),
    )


def _split_blocks(members_df: DataFrame) -> DataFrame:
    """Create a sub-block per remaining field. Only later fields carry over, so each combination is generated once."""
    exploded_df = members_df.select(
        "*", posexplode("further").alias("position", "detail")
    )
    sub_block_columns = {
        "block": xxhash64("block", "detail.value"),
        "shared": col("shared") + col("detail.bit"),
        "further": F.slice("further", col("position") + 2, size("further")),
    }
    sub_blocks_df = (
        exploded_df.filter(isnotnull("detail.value"))
        .withColumns(sub_block_columns)
        .select(members_df.columns)
    )
    return sub_blocks_df.filter(
        ~(
            _block_includes_field("name")
            & any_of(map(_block_includes_field, NAME_PARTS))
        )
    )


def _block_includes_field(detail: str) -> Column:
    return col("shared").bitwiseAND(_BITS[detail]) != 0


def _match_within_blocks(
    members_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Score each deleted record against every later record in its blocks."""
    old_members_df = members_df.filter(
        (col("side") == "old") & (_block_includes_field("name") | ~col("is_respelled"))
    )
    old_members_df = old_members_df.select(
        "block", "shared", col(KEY).alias("old_uuid"), col("seen").alias("last_seen")
    )
    new_members_df = members_df.filter("side = 'new'").select(
        "block", col(KEY).alias("new_uuid"), col("seen").alias("first_seen")
    )
    pairs = (
        lookup(old_members_df, new_members_df, ["block"], "inner")
        .filter("first_seen >= last_seen")
        .groupBy("old_uuid", "new_uuid")
    )
    pairs = pairs.agg(
        bool_and(any_of(map(_block_includes_field, NAME_PARTS))).alias("is_by_parts")
    )
    # Full-name matches found only through name-part blocks also share an oversized name block and are counted there.
    return (
        _compare_pairs(pairs, old_df, new_df)
        .filter("NOT (is_by_parts AND is_namesake)")
        .select(*_FIT)
    )


def _aggregate_block_matches(members_df: DataFrame) -> DataFrame:
    """Score each deleted record against later records grouped by block and first-seen time, using the block's fields.

    Records that match on additional fields are underscored, but then this block is not the best match for that time.
    """
    is_name_variant = col("is_respelled")
    has_both_name_parts = all_of(map(_block_includes_field, NAME_PARTS))
    old_members_df = (
        members_df.filter("side = 'old'")
        .drop("copies")
        .withColumnsRenamed({KEY: "old_uuid", "seen": "last_seen"})
    )
    new_members_df = members_df.filter("side = 'new'").withColumnsRenamed(
        {"seen": "first_seen", "has_profile": "have_profiles"}
    )
    is_fuzzy_match = _block_includes_field("name") & is_name_variant
    points = [
        (_block_includes_field(name), field.points) for name, field in DETAILS.items()
    ]
    points += [(is_fuzzy_match, NEAR_NAME_POINTS - DETAILS["name"].points)]
    points += [
        (
            col("has_profile")
            & col("have_profiles")
            & ~_block_includes_field("profile"),
            OTHER_PROFILE_POINTS,
        )
    ]

    def score_groups(old_df: DataFrame, new_df: DataFrame, *keys: str) -> DataFrame:
        groups = new_df.groupBy(*keys, "first_seen", "have_profiles")
        groups = groups.agg(
            F.min(KEY).alias("new_uuid"), F.sum("copies").alias("copies")
        )
        joined_df = lookup(old_df, groups, keys, "inner").filter(
            "first_seen >= last_seen"
        )
        return joined_df.withColumn("points", _sum_points(points)).select(*_FIT)

    candidates_df = score_groups(
        old_members_df.filter(is_fuzzy_match | ~is_name_variant),
        new_members_df,
        "block",
    )
    # A fuzzy name scores no more than both name parts, so a candidate matching all three would be double counted.
    double_counted_df = score_groups(
        old_members_df.filter(has_both_name_parts & is_name_variant),
        new_members_df.filter(has_both_name_parts),
        "block",
        "name",
    )
    return candidates_df.union(double_counted_df.withColumn("copies", -col("copies")))


def _compare_pairs(
    pairs_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Join uuid pairs to both records, and add the matching fields (``agreeing``) and their ``points``."""
    pairs_df = lookup(pairs_df.join(old_df, "old_uuid"), new_df, ["new_uuid"], "inner")
    old, new = col("old"), col("new")
    field_matches = {
        name: coalesce(old[name] == new[name], lit(False)) for name in DETAILS
    }
    meets_min_length = (length(old["name"]) >= NEAR_NAME_LENGTH) & (
        length(new["name"]) >= NEAR_NAME_LENGTH
    )
    is_fuzzy_match = arrays_overlap(
        spelling_variants("old.name"), spelling_variants("new.name")
    )
    pairs_df = pairs_df.withColumn(
        "is_near",
        when(meets_min_length & ~field_matches["name"], is_fuzzy_match).otherwise(
            False
        ),
    )
    field_matches["near_name"] = col("is_near")
    is_name_match = field_matches["name"] | field_matches["near_name"]
    for part in NAME_PARTS:
        field_matches[part] &= ~is_name_match
    points = [(field_matches[name], field.points) for name, field in DETAILS.items()]
    points += [
        (field_matches["near_name"], NEAR_NAME_POINTS),
        (old["profile"] != new["profile"], OTHER_PROFILE_POINTS),
    ]
    matched_fields = concat_ws(
        ",", *(when(condition, name) for name, condition in field_matches.items())
    )
    return pairs_df.withColumns(
        {
            "is_namesake": is_name_match,
            "agreeing": matched_fields,
            "points": _sum_points(points),
        }
    )


def _sum_points(points: list[tuple[Column, float]]) -> Column:
    return sum(when(condition, weight).otherwise(0.0) for condition, weight in points)


def _score_best_matches(candidates_df: DataFrame) -> DataFrame:
    """Score the best candidate per deleted record and first-seen time. Others have fewer points and more competitors."""
    keys = ("old_uuid", "last_seen", "first_seen")
    ties_df = candidates_df.groupBy(*keys, "points").agg(
        F.min("new_uuid").alias("new_uuid"), F.sum("copies").alias("rivals")
    )
    best_df = ties_df.groupBy(*keys).agg(
        F.max(struct("points", "new_uuid", "rivals")).alias("best")
    )
    return best_df.select(
        *keys,
        "best.new_uuid",
        bround(col("best.points") - log2("best.rivals"), 2).alias("score"),
    )


def _select_best_pair_per_key(
    pairs_df: DataFrame, key: str, *tiebreakers: Column
) -> DataFrame:
    """Return the highest-scoring pair per key. Spark keeps only each task's top row per key before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc("score"), *tiebreakers)
    )
    return (
        pairs_df.withColumn("place", row_number).filter(col("place") == 1).drop("place")
    )
