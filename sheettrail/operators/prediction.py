"""Prediction of upcoming row edits from the change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    lit,
    ln,
    log1p,
    posexplode,
    size,
    when,
)

from sheettrail.frames import materialize, materialize_with_count
from sheettrail.functions.changes import (
    ROW_JOIN_KEYS,
    ROW_KEY,
    has_non_blank_uuid,
    is_deletion,
    is_edit,
)
from sheettrail.functions.columns import (
    timestamp_ntz_lit,
    named_struct,
    seconds_between,
)

_DAY = timedelta(days=1)
# Added to every row's age so that a single edit does not inflate the edit rate of a brand-new row.
_SMOOTHING_DAYS = 30


def predict_edits(
    log_df: DataFrame, cutoff: datetime, horizon: timedelta, training_periods: int = 3
) -> DataFrame:
    """Predict the probability that each row active at ``cutoff`` is edited within ``horizon``.

    The log is first truncated at the cutoff to prevent data leakage. Point-in-time examples are then
    built for each of the ``training_periods`` horizons before the cutoff, and a logistic regression is
    trained on whether an edit followed. The predictive signal is a row's own edit rate, so the
    features are its edit count and its age.
    """
    cutoffs = [cutoff - horizon * period for period in range(training_periods + 1)]
    past_log_df = log_df.filter(
        has_non_blank_uuid() & (col("changed_at") < timestamp_ntz_lit(cutoff))
    )
    examples_df = materialize(_build_labeled_examples(past_log_df, cutoffs, horizon))
    score = _fit_score_expression(examples_df.filter(col("period") > 0), horizon)
    current_df = examples_df.filter(col("period") == 0)
    return current_df.select(
        *ROW_KEY, col("edit_runs").alias("past_edit_runs"), score.alias("score")
    )


def _build_labeled_examples(
    log_df: DataFrame, cutoffs: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Build features for the rows active at each cutoff, with a ``label`` marking an edit within ``horizon``."""
    changed_at = col("changed_at")
    history_df = log_df.groupBy(*ROW_JOIN_KEYS).agg(
        F.min(changed_at).alias("first_at"),
        F.min(when(is_deletion(), changed_at)).alias("deleted_at"),
        collect_set(when(is_edit(), changed_at)).alias("edit_times"),
    )

    def count_edits_before(timestamp: datetime) -> Column:
        return size(
            F.filter(
                "edit_times", lambda edited_at: edited_at < timestamp_ntz_lit(timestamp)
            )
        ).cast("bigint")

    def build_example(cutoff: datetime) -> Column:
        as_of = timestamp_ntz_lit(cutoff)
        edit_runs = count_edits_before(cutoff)
        return named_struct(
            is_alive=(col("first_at") < as_of)
            & coalesce(col("deleted_at") >= as_of, lit(True)),
            edit_runs=edit_runs,
            age_days=ceil(seconds_between("first_at", as_of) / _DAY.total_seconds()),
            label=(count_edits_before(cutoff + horizon) > edit_runs).cast("int"),
        )

    examples_df = history_df.select(
        *ROW_KEY,
        posexplode(array(*map(build_example, cutoffs))).alias("period", "view"),
    )
    return examples_df.filter("view.is_alive").select(*ROW_KEY, "period", "view.*")


def _fit_score_expression(examples_df: DataFrame, horizon: timedelta) -> Column:
    """Fit the model and return it as a column expression over ``edit_runs`` and ``age_days``.

    Identical examples are aggregated into weighted rows. That leaves at most two rows per combination of
    ``edit_runs`` and ``age_days`` regardless of input size, and sorting them makes the fit deterministic.
    """
    example_columns = ("edit_runs", "age_days", "label")
    weighted_df = examples_df.groupBy(*example_columns).agg(
        count("*").cast("double").alias("weight")
    )
    training_df, positive_count = materialize_with_count(
        weighted_df.repartition(1).sortWithinPartitions(*example_columns),
        col("label") == 1,
    )
    smoothed_age_days = col("age_days") + _SMOOTHING_DAYS
    if positive_count in (0, training_df.count()):
        # A single class leaves nothing to fit, so fall back to each row's own edit rate.
        return 1 - exp(-(col("edit_runs") + 0.5) * (horizon / _DAY) / smoothed_age_days)

    features = [log1p("edit_runs"), ln(smoothed_age_days / _SMOOTHING_DAYS)]
    features_df = training_df.withColumn("features", array_to_vector(array(features)))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        features_df
    )
    logit = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-logit))
