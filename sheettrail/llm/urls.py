"""Allow or block URLs using host and path rules, falling back to boosted trees on lexical URL features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from sheettrail.llm.batches import to_padded_matrix
from sheettrail.llm.steps import hash_sample, workspace
from sheettrail.llm.trees import BoostedTrees, fit_boosted_trees

ALLOW, BLOCK = "allow", "block"
# Hostname keywords that indicate gambling, adult, drug, advertising and spam sites.
SEED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
# The most frequent suffixes get their own block rate, smoothed towards the overall rate with a pseudo-count.
KNOWN_SUFFIXES = 200
SUFFIX_SMOOTHING = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A boosted-tree URL classifier with its training block rates, per top-level suffix and overall."""

    trees: BoostedTrees
    suffix_rates: dict[str, float]
    overall_rate: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host spans from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues to
    ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Block rules win ties on length.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": lowercase_host, "path": path})
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    ):
        is_match = rule.fits(col("host"), col("path"))
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def seed_labels(
    pages: DataFrame, rules: Sequence[UrlRule], words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Generate fallback weak labels: a ``url`` is ``blocked`` if a rule blocks it or its host has a seed word."""
    has_seed_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(words)).cast("array<string>")
    )
    is_blocked = col("verdict").eqNullSafe(BLOCK) | has_seed_word
    return apply_rules(pages.select("url"), rules).select(
        "url", is_blocked.alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame, *, sample_rows: int = 50_000, trees: int = 40, depth: int = 4
) -> UrlModel:
    """Train on a hash-based sample of at most ``sample_rows`` distinct pairs of ``url`` and boolean ``blocked``.

    Rows with a null in either column are ignored. A model trained on no examples allows every URL.
    """
    with workspace(labelled, "url-sample") as materialize:
        examples = (
            labelled.select("url", col("blocked").cast("int")).dropna().distinct()
        )
        sample = apply_rules(
            materialize(hash_sample(examples, examples.columns, sample_rows)), []
        )
        overall_rate = sample.agg(avg("blocked")).first()[0] or 0.0
        rate = (F.sum("blocked") + SUFFIX_SMOOTHING * overall_rate) / (
            count("*") + SUFFIX_SMOOTHING
        )
        suffixes = sample.groupBy(_host_suffix().alias("suffix")).agg(
            rate.alias("rate"), count("*").alias("urls")
        )
        suffix_rates = dict(
            suffixes.orderBy(desc("urls"), "suffix")
            .select("suffix", "rate")
            .take(KNOWN_SUFFIXES)
        )
        features = _build_features(suffix_rates, overall_rate)
        rows = sample.select(
            array(*features.values()).alias("features"), "blocked"
        ).toArrow()
    labels = rows["blocked"].to_numpy().astype(float)
    ensemble = fit_boosted_trees(
        to_padded_matrix(rows["features"], len(features)),
        labels,
        trees=trees,
        depth=depth,
    )
    return UrlModel(ensemble, suffix_rates, overall_rate)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add the model's ``block_score``, and block unmatched URLs that score above ``threshold``.

    Requires no shuffle. Returns one row per input row, including duplicates, and preserves input columns
    unless an added column has the same name. Null URLs are treated as empty; long URLs are not truncated.
    """
    features = _build_features(model.suffix_rates, model.overall_rate)
    trees = model.trees
    n_features = len(features)

    def predict(rows: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(to_padded_matrix(rows, n_features)))

    score = arrow_udf(predict, "double")(array(*features.values()))
    predicted_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = apply_rules(pages, rules).withColumn("block_score", score)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def _host_suffix() -> Column:
    return substring_index(regexp_replace("host", r"\.?(:\d*)?\z", ""), ".", -1)


def _build_features(
    suffix_rates: dict[str, float], overall_rate: float
) -> dict[str, Column]:
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    rates = create_map(
        *(lit(value) for pair in suffix_rates.items() for value in pair)
    ).cast("map<string, double>")
    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "path_depth": _count_characters(path, "/"),
        "host_depth": _count_characters(host, "."),
        "host_hyphens": _count_characters(host, "-"),
        "digit_ratio": _count_characters(url, string.digits)
        / greatest(F.length(url), lit(1)),
        "host_digit_ratio": _count_characters(host, string.digits)
        / greatest(F.length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "query_length": F.length(query),
        "escapes": _count_characters(url, "%@"),
        "suffix_length": F.length(_host_suffix()),
        "suffix_block_rate": coalesce(rates[_host_suffix()], lit(overall_rate)),
        "extension_length": F.length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(translate(text, characters, ""))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's character frequencies, in bits per character."""
    length = F.length(text)
    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    frequencies = transform(
        characters, lambda character: 1 - F.length(replace(text, character)) / length
    )
    return aggregate(
        frequencies, lit(0.0), lambda acc, p: acc - coalesce(p * log2(p), lit(0.0))
    )
