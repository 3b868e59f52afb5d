"""Distributed suffix array construction over many strings, using the difference cover {1, 2} modulo 3.

Implements the parallel DC3 algorithm from Kulla and Sanders, "Scalable Parallel Suffix Array Construction"
(2007). Triples at the sampled positions are sorted and given lexicographic names, the algorithm recurses
on the strings of names, and the remaining suffixes are merged in with a sample sort. Every step is a
shuffle; no task holds more than one string or one range of the suffix array.

``strings`` always has a unique, non-negative ``string`` id and a ``symbols`` array of longs.
Suffixes do not cross string boundaries and are ordered by their first ``depth`` symbols only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from sheettrail.llm.batches import to_padded_matrix
from sheettrail.llm.steps import Materializer, hash_sample, get_shuffle_partitions
from sheettrail.operators.ordering import ROW_BITS
from sheettrail.operators.skew import lookup

# Pads positions past the end of a string, and sorts before every symbol and rank.
END_SENTINEL = -(2**63)
TRIPLE_COLUMNS = ["first", "second", "third"]
# Sort keys for comparing an unsampled suffix with a sampled one, keyed by the sampled position modulo 3.
MERGE_KEYS = {1: ["first", "next_rank"], 2: ["first", "second", "later_rank"]}
# Target number of suffixes per merge task. MAX_RANGES limits the splitters that are collected and sent
# to tasks; the range count only exceeds it if the number of shuffle partitions does.
SUFFIXES_PER_RANGE = 100_000
MAX_RANGES = 100_000
SAMPLES_PER_SPLITTER = 16


def suffix_ranks(
    strings: DataFrame, depth: int, materialize: Materializer
) -> DataFrame:
    """Return a unique ``rank`` in suffix order for each ``string`` and position ``at``. Ranks are not consecutive."""
    if depth <= len(TRIPLE_COLUMNS):
        sorted_triples = (
            _build_triples(strings)
            .select(*TRIPLE_COLUMNS, "string", "at")
            .orderBy(*TRIPLE_COLUMNS, "string", "at")
        )
        return materialize(
            sorted_triples.select(
                "string", "at", monotonically_increasing_id().alias("rank")
            )
        )
    return _merge_suffixes(
        strings, depth, materialize, [], _ranks_in_range, "rank bigint"
    )


def longest_matches(
    strings: DataFrame, depth: int, materialize: Materializer
) -> DataFrame:
    """Return a ``matched`` array per ``string``: the length of the longest repeated substring at each position.

    A suffix shares its longest common prefix with a neighbour in the suffix array, so only
    adjacent suffixes are compared. Lengths are capped at ``depth``.
    """
    prefix = F.slice("symbols", col("at") + 1, depth).alias("prefix")
    matches = _merge_suffixes(
        strings,
        depth,
        materialize,
        [prefix],
        partial(_compare_adjacent, depth),
        "matched int",
    )
    # Each splitter is compared in both adjacent ranges, so keep its longer match.
    longest = (
        matches.repartition("string")
        .groupBy("string", "at")
        .agg(F.max("matched").alias("matched"))
    )
    return _collect_by_string(longest, "matched", "matched")


def _build_triples(strings: DataFrame) -> DataFrame:
    positions = strings.select("*", posexplode("symbols").alias("at", "first"))
    next_symbols = {
        TRIPLE_COLUMNS[offset]: coalesce(
            get("symbols", col("at") + offset), lit(END_SENTINEL)
        )
        for offset in (1, 2)
    }
    return positions.withColumns(next_symbols)


def _collect_by_string(
    positions: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Collect ``value_column`` into one array per string, ordered by position."""
    return positions.groupBy("string").agg(
        sort_array(collect_list(struct("at", value_column)))[value_column].alias(
            output_column
        )
    )


def _with_sample_ranks(
    strings: DataFrame, depth: int, materialize: Materializer
) -> DataFrame:
    """Add the ``ranks`` of the suffixes at positions 1, 2, 4, 5, 7 and so on."""
    sample = (
        _build_triples(strings)
        .filter("at % 3 > 0")
        .select("string", "at", *TRIPLE_COLUMNS)
    )
    triple_names = materialize(
        sample.select(*TRIPLE_COLUMNS)
        .distinct()
        .orderBy(*TRIPLE_COLUMNS)
        .withColumn("name", monotonically_increasing_id())
    )
    # The names for each residue form a separate reduced string, in which each symbol represents a triple.
    reduced = lookup(sample, triple_names, TRIPLE_COLUMNS, "inner").selectExpr(
        "2 * string + at % 3 - 1 AS string", "at", "name"
    )
    reduced_ranks = suffix_ranks(
        materialize(_collect_by_string(reduced, "name", "symbols")),
        ceil(depth / 3),
        materialize,
    )
    sample_ranks = reduced_ranks.selectExpr(
        "string div 2 AS string", "3 * at + 1 + string % 2 AS at", "rank"
    )
    return materialize(
        strings.join(
            _collect_by_string(sample_ranks, "rank", "ranks"), "string", "left"
        )
    )


def _sample_rank(offset: int) -> Column:
    """Return the rank of the suffix at ``at + offset`` if it is sampled, otherwise ``END_SENTINEL``."""
    position = f"(at + {offset})"
    return coalesce(
        expr(
            f"IF({position} % 3 > 0, get(ranks, int({position} - {position} div 3 - 1)), NULL)"
        ),
        lit(END_SENTINEL),
    )


def _merge_suffixes(
    strings: DataFrame,
    depth: int,
    materialize: Materializer,
    extra_columns: list[Column],
    read: Callable,
    result_schema: str,
) -> DataFrame:
    """Range-partition and merge all suffixes, applying ``read`` to each range to get the ``result_schema`` columns.

    If ``extra_columns`` are given, adjacent ranges overlap: both include the splitter between them.
    """
    ranked = _with_sample_ranks(strings.select("string", "symbols"), depth, materialize)
    rank_columns = [
        _sample_rank(offset).alias(name)
        for offset, name in enumerate(["rank", "next_rank", "later_rank"])
    ]
    suffixes = _build_triples(ranked).select(
        "string", "at", "first", "second", *rank_columns, *extra_columns
    )
    n_suffixes = ranked.agg(F.sum(size("symbols"))).first()[0] or 0
    n_ranges = max(
        get_shuffle_partitions(strings),
        min(ceil(n_suffixes / SUFFIXES_PER_RANGE), MAX_RANGES),
    )
    # Suffixes with residue 1 can be compared with all others, so sample the splitters from them.
    candidates = suffixes.filter("at % 3 = 1").select("rank", *MERGE_KEYS[1])
    candidates = (
        hash_sample(
            candidates, ["rank"], n_ranges * SAMPLES_PER_SPLITTER, total=n_suffixes // 3
        )
        .toArrow()
        .sort_by("rank")
    )
    splitters = candidates.take(
        np.arange(SAMPLES_PER_SPLITTER, candidates.num_rows, SAMPLES_PER_SPLITTER)
    )
    return (
        suffixes.mapInArrow(
            partial(_assign_ranges, splitters, bool(extra_columns)),
            f"{suffixes.schema.toDDL()}, range int",
        )
        .repartitionById(splitters.num_rows + 1, "range")
        .mapInArrow(
            partial(_process_range, read), f"string bigint, at int, {result_schema}"
        )
    )


def _assign_ranges(
    splitters: pa.Table, overlap: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter_ranks = splitters["rank"].to_numpy()
    splitter_keys = np.sort(_sort_keys(splitters, MERGE_KEYS[1]))
    for batch in batches:
        ranks = batch["rank"].to_numpy()
        is_unsampled = batch["at"].to_numpy() % 3 == 0
        range_ids = np.searchsorted(splitter_ranks, ranks).astype(np.int32)
        range_ids[is_unsampled] = np.searchsorted(
            splitter_keys, _sort_keys(batch, MERGE_KEYS[1])[is_unsampled]
        )
        yield batch.append_column("range", pa.array(range_ids))
        is_splitter = np.isin(ranks, splitter_ranks)
        if overlap and is_splitter.any():
            yield batch.filter(is_splitter).append_column(
                "range", pa.array(range_ids[is_splitter] + 1)
            )


def _sort_keys(suffixes: pa.Table | pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Encode the given long columns as one order-preserving byte string per row."""
    unsigned = np.column_stack(
        [suffixes[name].to_numpy() ^ END_SENTINEL for name in columns]
    )
    return unsigned.astype(">i8").view(f"S{8 * len(columns)}").ravel()


def _process_range(
    read: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        suffixes = pa.Table.from_batches(batches)
        order = _merge_order(suffixes)
        positions = {
            name: suffixes[name].to_numpy()[order] for name in ("string", "at")
        }
        yield pa.record_batch(positions | read(suffixes, order))


def _merge_order(suffixes: pa.Table) -> np.ndarray:
    """Return the indices that sort a range, inserting each unsampled suffix after all smaller sampled suffixes."""
    residues = suffixes["at"].to_numpy() % 3
    keys = {
        residue: _sort_keys(suffixes, columns)
        for residue, columns in MERGE_KEYS.items()
    }
    sampled, unsampled = np.flatnonzero(residues > 0), np.flatnonzero(residues == 0)
    sampled = sampled[np.argsort(suffixes["rank"].to_numpy()[sampled])]
    # Break ties by string id. Only the last suffixes of different strings can have equal keys.
    unsampled = unsampled[
        np.lexsort([suffixes["string"].to_numpy()[unsampled], keys[1][unsampled]])
    ]
    insertion_points = sum(
        np.searchsorted(np.sort(key[residues == residue]), key[unsampled])
        for residue, key in keys.items()
    )
    return np.insert(sampled, insertion_points, unsampled)


def _ranks_in_range(suffixes: pa.Table, order: np.ndarray) -> dict[str, np.ndarray]:
    return {
        "rank": (suffixes["range"].to_numpy().astype(np.int64) << ROW_BITS)
        + np.arange(len(order))
    }


def _compare_adjacent(
    depth: int, suffixes: pa.Table, order: np.ndarray
) -> dict[str, np.ndarray]:
    prefixes = suffixes["prefix"].combine_chunks().take(order)
    symbols = to_padded_matrix(prefixes, depth)
    lengths = prefixes.value_lengths().to_numpy()
    match_lengths = np.logical_and.accumulate(symbols[1:] == symbols[:-1], axis=1).sum(
        axis=1
    )
    lcp_lengths = np.pad(
        np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1])), 1
    )
    return {"matched": np.maximum(lcp_lengths[1:], lcp_lengths[:-1]).astype(np.int32)}
