"""Mixing sources to target weights by Pareto order sampling, with built-in functions only.

A source's target is some multiple of its size. Every document gets the whole part of that
multiple as certain copies. For the rest, documents are ranked by their random odds divided by
their inclusion odds (Rosén, "On Sampling with Probability Proportional to Size", 1997), and the
first ones get one more copy. The size of that sample is fixed beforehand, in words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sheettrail.functions.columns import sum_if
from sheettrail.llm.steps import Materializer, deduplicate_by_key, settle, workspace
from sheettrail.operators.ordering import add_global_row_number
from sheettrail.operators.skew import broadcast_if_small, lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# How far a preference moves a document's chance from that of its source. Below 1, it never reaches 0 or 1.
TILT = 0.5

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """How much of each source is wanted.

    ``weights`` names sources, the others weighing 0, or is a pattern that repeats over the sources in
    code point order, null last. The sources share ``budget`` times all words. A target stops at
    ``most_copies`` times its source, and the excess is shared again. ``preference``, from 0 to 1, makes
    a document likelier than others of its source to get the last copy; it may use ``size`` and the
    documents' columns. The draw depends on ``seed`` but not on partitioning.
    """

    weights: Weights
    budget: float = 1.0
    most_copies: int = 2
    preference: Column | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        given = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not given or min(*given, self.budget, self.most_copies) < 0:
            raise ValueError(
                "There must be weights, and neither they nor budget nor most_copies may be negative"
            )


def plan_mix(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Per ``doc_id``: its ``size`` in words, ``source_size``, its source's ``target``, words ``taken`` and ``copies``.

    The words taken from a source miss its target by at most half a document, and ties go to the smaller
    id. A null text has size 0, a null source is a source, and a null preference is 0. Texts are never
    cut. Rows without an id are left out, of rows that share one the largest counts, and other
    columns are ignored. No rows give no rows.
    """
    with workspace(documents, "mix") as keep:
        sized = deduplicate_by_key(
            keep(_with_sizes(documents, mix).drop("row")), "doc_id"
        )
        decided = _with_copies(sized, keep(_compute_quotas(sized, mix, keep)), mix)
        return settle(
            decided.selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "copies * size AS taken",
                "copies",
            )
        )


def mix_documents(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """Each row with an id as often as ``plan_mix`` takes it, with all its columns.

    Where each source's draw ends is worked out first, so that the texts themselves are not shuffled.
    """
    rows = _with_sizes(documents, mix).filter(isnotnull("doc_id"))
    with workspace(documents, "mix") as keep:
        quotas = settle(
            _compute_quotas(
                deduplicate_by_key(keep(rows.drop("row")), "doc_id"), mix, keep
            )
        )
    return _with_copies(rows, quotas, mix).select(
        inline(array_repeat("row", col("copies")))
    )


def _with_sizes(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """What the draw goes by, beside the whole ``row``."""
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    liking = (
        lit(0.0)
        if mix.preference is None
        else least(greatest(mix.preference, lit(0.0)), lit(1.0))
    )
    unused_name = "_" * max(map(len, documents.columns)) + "row"
    sized = documents.withColumn(unused_name, struct("*")).withColumn("size", size)
    return sized.select(
        "doc_id",
        "size",
        "source",
        liking.alias("liking"),
        col(unused_name).alias("row"),
    )


def _compute_quotas(sized: DataFrame, mix: MixConfig, keep: Materializer) -> DataFrame:
    """Each source with its ``target`` and the rank and id of the ``last_drawn`` document, if any."""
    sources = keep(
        _with_targets(
            _with_source_weights(sized, mix.weights, keep), mix.budget, mix.most_copies
        )
    )
    drawn = _sample_remainder(_with_pareto_ranks(sized, sources, mix.seed)).groupBy(
        "source"
    )
    ends = drawn.agg(F.max(struct("rank", "doc_id")).alias("last_drawn"))
    return lookup(sources, ends, ["source"], nulls_match=True)


def _with_copies(sized: DataFrame, quotas: DataFrame, mix: MixConfig) -> DataFrame:
    is_drawn = coalesce(struct("rank", "doc_id") <= col("last_drawn"), lit(False))
    return _with_pareto_ranks(sized, quotas, mix.seed).withColumn(
        "copies", (col("whole") + is_drawn.cast("int")).cast("int")
    )


def _with_source_weights(
    sized: DataFrame, weights: Weights, keep: Materializer
) -> DataFrame:
    # Summed as decimals, which give the same total in any order.
    liked = F.sum((col("liking") * col("size")).cast("decimal(24, 6)")).cast("double")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        coalesce(try_divide(liked, F.sum("size")), lit(0.0)).alias("mean_liking"),
    )
    if isinstance(weights, Mapping):
        named = [
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return keep(sources.withColumn("weight", coalesce(*named, lit(0.0))))
    in_turn = lit([float(weight) for weight in weights])[
        (col("number") % len(weights)).cast("int")
    ]
    return add_global_row_number(
        sources, [asc_nulls_last("source")], "number", keep
    ).withColumn("weight", in_turn)


def _with_targets(sources: DataFrame, budget: float, most_copies: int) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its limit."""
    weight = col("weight")
    limit = col("source_size").cast("double") * most_copies
    level, full_before = 0.0, None
    while True:
        is_full = level * weight >= limit
        measures = (
            F.sum("source_size"),
            sum_if(is_full, "source_size"),
            sum_if(~is_full, weight),
            count_if(is_full),
        )
        total, full_size, open_weight, full = sources.agg(*measures).first()
        if full == full_before or not open_weight:
            return sources.withColumn("target", least(level * weight, limit))
        level = max(level, (budget * total - most_copies * full_size) / open_weight)
        full_before = full


def _with_pareto_ranks(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add the certain ``whole`` copies, the ``remainder`` of the target, the Pareto ``rank`` and its ``band``.

    Bands cut a source's order into about the square root of its documents, so none of them is large.
    """

    def odds(chance: Column) -> Column:
        return try_divide(chance, 1 - chance)

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    whole = floor(rate)
    share = rate - whole
    # Weighted by size, these chances average to the source's share.
    inclusion = share + TILT * share * (1 - share) * (
        col("liking") - col("mean_liking")
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    rank = coalesce(try_divide(odds(uniform), odds(inclusion)), odds(uniform))
    evened = col("rank") * when(share > 0, odds(share)).otherwise(1.0)
    remainder = col("target") - whole * col("source_size")
    documents = lookup(
        sized, broadcast_if_small(sources), ["source"], "inner", nulls_match=True
    )
    ranked = documents.withColumns(
        {"whole": whole, "remainder": remainder, "rank": rank}
    )
    return ranked.withColumn("band", floor(sqrt("documents") * (1 - 1 / (1 + evened))))


def _sample_remainder(ranked: DataFrame) -> DataFrame:
    """The documents whose middle lies within the remainder, in their source's order."""
    earlier_bands = F.sum("words").over(
        Window.partitionBy("source").orderBy("band")
    ) - col("words")
    bands = (
        ranked.groupBy("source", "band")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", earlier_bands)
    )
    in_band = F.sum("size").over(
        Window.partitionBy("source", "band").orderBy("rank", "doc_id")
    )
    middle = col("before") + in_band - col("size") / 2
    placed = lookup(ranked, bands, ["source", "band"], "inner", nulls_match=True)
    return placed.withColumn("is_drawn", middle < col("remainder")).filter("is_drawn")
