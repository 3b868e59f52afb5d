"""An interpretable quality classifier built from a short list of weighted rules over text statistics.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): each path in a boosted
tree ensemble is a candidate rule, a lasso-penalised logistic regression selects a sparse subset, and
the selected rules are compiled into a single Spark column expression.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, isnotnull, lit, when

from sheettrail.functions.columns import all_of
from sheettrail.llm.batches import to_padded_matrix, text_bytes, with_computed_columns
from sheettrail.llm.steps import hash_sample
from sheettrail.llm.trees import Condition, fit_boosted_trees, logistic, prior_log_odds
from sheettrail.operators.skew import broadcast_if_small

# Byte classes whose fraction of a text is used as a feature.
BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
    "white_space_share": string.whitespace,
}
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES.values()],
    np.float64,
)
STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "stutter_share",
    "distinct_line_share",
    *BYTE_CLASSES,
)
NEWTON_STEPS = 12
COORDINATE_DESCENT_SWEEPS = 30

Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of good quality: ``bias`` plus the weight of every rule whose conditions all hold."""

    bias: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, given an array of ``STATISTICS``."""

        def to_predicate(condition: Condition) -> Column:
            is_above = statistics[condition.feature] > condition.threshold
            return is_above if condition.is_above else ~is_above

        terms = [
            when(all_of(map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.bias))))

    def __str__(self) -> str:
        def format_condition(condition: Condition) -> str:
            return f"{STATISTICS[condition.feature]} {'>' if condition.is_above else '<='} {condition.threshold:.4g}"

        rules = [
            f"{weight:+.2f} if {' and '.join(map(format_condition, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.bias:+.2f}", *rules])


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    trees: int = 30,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble on the texts of at most ``sample_rows`` documents, hash-sampled from ``labels``.

    ``labels`` must have ``doc_id`` and ``quality``; rows with a null id or a quality other than 0 or 1 are
    ignored, as are all other columns. Duplicate rows count as separate examples. A larger ``penalty``
    selects fewer rules. Unless both classes are present, the model has no rules and its score is constant.
    """
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast_if_small(
        hash_sample(valid_labels, valid_labels.columns, sample_rows), sample_rows
    )
    examples = with_statistics(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    ).drop("text")
    sample = examples.orderBy(examples.columns).limit(sample_rows).toArrow()
    features = to_padded_matrix(sample["statistics"], len(STATISTICS))
    quality = sample["quality"].to_numpy().astype(float)

    forest = fit_boosted_trees(
        features, quality, trees=trees, depth=3, feature_share=0.6
    )
    candidate_rules = sorted(
        {tuple(sorted(path)) for path in forest.paths()},
        key=lambda rule: (len(rule), rule),
    )
    rules_by_mask = {}
    for rule in candidate_rules:
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(forest.bias, {})
    bias, *weights = _fit_lasso_logistic(
        np.array([_evaluate_rule(rule, features) for rule in rules]), quality, penalty
    ).tolist()
    return RuleEnsemble(
        bias, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, *, threshold: float = 0.3
) -> DataFrame:
    """Add ``statistics`` for the full ``text``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``).

    No shuffle is needed. All rows are preserved, including duplicates, as are all columns with other
    names. The score depends only on the text; a null text is scored as empty.
    """
    scored = with_statistics(documents).withColumn(
        "score", model.score(col("statistics"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``statistics``, an array in the order of ``STATISTICS``; all values are 0 for an empty text."""
    return with_computed_columns(
        documents, [text_bytes()], _compute_statistics, "statistics array<double>"
    )


def _compute_statistics(data: bytes) -> tuple[list[float]]:
    words = data.lower().split()
    lines = list(filter(None, data.splitlines()))
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    byte_class_fractions = (
        BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        / max(len(data), 1)
    )
    word_and_line_stats = [
        float(len(words)),
        len(data) * per_word,
        len(words) * per_line,
        len(set(words)) * per_word,
        sum(map(operator.eq, words, words[1:])) * per_word,
        len(set(lines)) * per_line,
    ]
    return (word_and_line_stats + byte_class_fractions.tolist(),)


def _evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    return np.all(
        [
            (features[:, condition.feature] > condition.threshold) == condition.is_above
            for condition in rule
        ],
        axis=0,
    )


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit the bias and one weight per row of ``rule_matrix`` with damped Newton steps, each solved by coordinate descent."""
    design = np.vstack([np.ones(len(labels)), rule_matrix])
    penalties = np.append(0, np.full(len(rule_matrix), penalty))
    weights = np.append(prior_log_odds(labels), np.zeros(len(rule_matrix)))

    def loss(candidate: np.ndarray) -> float:
        log_odds = candidate @ design
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    for _ in range(NEWTON_STEPS):
        probs = logistic(weights @ design)
        scaled = design * np.sqrt(np.maximum(probs * (1 - probs), 1e-6) / len(labels))
        hessian, neg_gradient, new_weights = (
            scaled @ scaled.T,
            design @ (labels - probs) / len(labels),
            weights.copy(),
        )
        for index in np.tile(np.arange(len(weights)), COORDINATE_DESCENT_SWEEPS):
            linear_term = (
                neg_gradient[index] + hessian[index, index] * new_weights[index]
            )
            soft_thresholded = (
                np.copysign(max(abs(linear_term) - penalties[index], 0), linear_term)
                / hessian[index, index]
            )
            if soft_thresholded != new_weights[index]:
                neg_gradient -= hessian[index] * (soft_thresholded - new_weights[index])
                new_weights[index] = soft_thresholded
        candidates = (
            new_weights + (weights - new_weights) * (1 - 0.5**halvings)
            for halvings in range(8)
        )
        weights = next(
            (candidate for candidate in candidates if loss(candidate) <= loss(weights)),
            weights,
        )
    return weights
