"""Remove passages that occur more than once in a corpus, using a distributed suffix array.

The array is built over phrases, which start every few dozen bytes, rather than over bytes. Unique
phrases are excluded because they cannot be part of a repeat. Adjacent suffixes then locate every
repeat to within one phrase, and an exact check of the substrings near each end finds the byte boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    length,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_64_intdigest

from sheettrail.llm.batches import run_starts, text_bytes, with_computed_columns
from sheettrail.llm.phrases import BYTE_HASHES, PHRASE_DTYPE, PhraseChunker
from sheettrail.llm.repeats import find_repeated_entries
from sheettrail.llm.steps import (
    Materializer,
    deduplicate_by_key,
    settle,
    split_by_ids,
    workspace,
)
from sheettrail.llm.suffix_array import longest_matches
from sheettrail.operators.skew import lookup

WINDOW = np.dtype([("key", "<i8"), ("start", "<i4")])
ANCHOR_DTYPE = np.dtype([("key", "<i8")])
SPANS_TYPE = "array<struct<start: int, end: int>>"
RUN_SCHEMA = "bounds array<int>, symbols array<bigint>"
CUTS_TYPE = "array<struct<core: bigint, first: int, last: int, settled: bigint>>"
# Number of leading phrases used to sort suffixes. If they span less than a repeat, the exact check is the fallback.
DEPTH = 12
MIN_BYTES_LOWER_BOUND = 10


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_bytes: int = 400,
    min_words: int | None = None,
    strict_words: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """Add ``spans``, as in ``find_repeated_spans`` but possibly empty, and ``kept``, the UTF-8 bytes outside them.

    A span may end inside a multi-byte character; ``whole_characters`` drops the rest of it so that ``kept``
    is valid text. All rows and columns are preserved, except that these two columns are overwritten. A null
    text is treated as empty. Nothing is removed from rows with a null id; rows with the same id all have
    the same spans removed.

    ``strict_words`` reuses the suffix array to add a second result, ``strict_spans`` and ``strict_kept``,
    which also removes repeated n-grams of that many words, regardless of their byte length.
    """
    if strict_words is not None and strict_words < 1:
        raise ValueError("strict_words must be at least 1")
    spans = find_repeated_spans(documents, min_bytes=min_bytes, min_words=min_words)
    output_cols = {"spans": "kept"}
    if strict_words:
        spans = _with_strict_spans(
            spans, _prepare_texts(documents), strict_words, min_bytes
        )
        output_cols["strict_spans"] = "strict_kept"
    affected, unaffected = split_by_ids(
        documents.drop(*output_cols, *output_cols.values()), spans
    )
    cleaned = affected.join(spans, "doc_id", "left")
    empty_spans = array().cast(SPANS_TYPE)
    for spans_col, kept_col in output_cols.items():
        with_spans = cleaned.withColumn(spans_col, coalesce(spans_col, empty_spans))
        inputs = [text_bytes(), col(f"{spans_col}.start"), col(f"{spans_col}.end")]
        cleaned = with_computed_columns(
            with_spans,
            inputs,
            partial(_remove_spans, whole_characters),
            f"{kept_col} binary",
        )
        unaffected = unaffected.withColumns(
            {spans_col: empty_spans, kept_col: text_bytes()}
        )
    return unaffected.unionByName(cleaned)


def find_repeated_spans(
    documents: DataFrame, *, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return the maximal byte ``spans`` covered by repeated substrings of ``min_bytes``, per ``doc_id`` that has any.

    A substring is repeated if it also starts at any other position, even in the same document, and all
    occurrences are marked. Matches never cross documents; phrases and substrings are compared by hash.
    Spans are sorted and ``end`` is exclusive. Null, empty and short texts have no spans, and long texts
    are searched in full. Rows with a null id are dropped, duplicate ids keep the greatest text, and
    other columns are ignored. Empty input returns an empty result.

    With ``min_words``, repeated n-grams of that many whole words are also marked, regardless of their byte
    length. Words are delimited by ASCII whitespace, and the whitespace between them must match too.
    """
    if min_bytes < MIN_BYTES_LOWER_BOUND:
        raise ValueError(f"min_bytes must be at least {MIN_BYTES_LOWER_BOUND}")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    phrasing = PhraseChunker(min_bytes)
    texts = _prepare_texts(documents)
    with workspace(documents, "passages") as materialize:
        runs = _runs_of_repeated_phrases(texts, phrasing, materialize)
        matched_runs = runs.join(longest_matches(runs, DEPTH, materialize), "string")
        inputs = [col(name) for name in ("bounds", "symbols", "matched")]
        match_schema = f"spans {SPANS_TYPE}, cuts {CUTS_TYPE}"
        matches = materialize(
            with_computed_columns(
                matched_runs, inputs, partial(_read_matches, phrasing), match_schema
            ).drop(*inputs)
        )
        spans = matches.select("doc_id", inline("spans")).union(
            _find_boundary_repeats(texts, matches, min_bytes, materialize)
        )
        if min_words:
            spans = spans.union(
                _find_short_ngram_repeats(texts, min_words, min_bytes, materialize)
            )
        return settle(_merge_spans_by_document(spans))


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text_bytes().alias("data")),
        "doc_id",
    )


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge rows of ``start`` and ``end`` into the maximal ``spans`` of each ``doc_id``."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    inputs = [col("spans.start"), col("spans.end")]
    return with_computed_columns(
        spans_by_doc,
        inputs,
        lambda *endpoints: (_merge_to_span_pairs(*map(np.array, endpoints)),),
        f"spans {SPANS_TYPE}",
    )


def _runs_of_repeated_phrases(
    texts: DataFrame, phrasing: PhraseChunker, materialize: Materializer
) -> DataFrame:
    """Build the suffix array input: runs of consecutive repeated phrases, as ``symbols`` with their byte ``bounds``."""
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    runs = find_repeated_entries(
        texts,
        phrasing.phrases,
        PHRASE_DTYPE,
        3 * total_bytes // phrasing.gap,
        partial(_iter_phrase_runs, phrasing),
        RUN_SCHEMA,
    )
    # Materialize before assigning ids so that a retried task sees the same row order.
    return materialize(
        materialize(runs).withColumn("string", monotonically_increasing_id())
    )


def _iter_phrase_runs(
    phrasing: PhraseChunker, phrases: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    phrases = phrases.take(phrases["start"].argsort())
    starts = phrases["start"]
    ends = phrases["start"] + phrases["length"]
    for begin, stop in pairwise(
        [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1), len(phrases)]
    ):
        if ends[stop - 1] - starts[begin] >= phrasing.core_bytes:
            yield np.append(starts[begin:stop], ends[stop - 1]), phrases["key"][
                begin:stop
            ].copy()


def _read_matches(
    phrasing: PhraseChunker, bounds: list[int], symbols: list[int], matched: list[int]
) -> tuple:
    """Convert one run's suffix array matches into confirmed spans and candidate cut points where a repeat may start.

    A cut point covers the substrings that start from ``first`` to ``last``, after the previous cut point.
    The cut points of two occurrences of a substring have the same ``core``, a hash of the leading phrases.
    If all of a cut point's substrings lie within a confirmed span, ``settled`` is a hash of the phrases
    that contain them; otherwise it is null and the cut point is unresolved.
    """
    bounds, symbols, matched = (
        np.array(bounds, np.int64),
        np.array(symbols, np.int64),
        np.array(matched),
    )
    cuts = bounds[:-1]
    indices = np.arange(len(symbols))
    match_ends = bounds[indices + matched] + phrasing.overlap
    is_confirmed = match_ends - cuts >= phrasing.min_bytes
    starts, ends = _merge_intervals(cuts[is_confirmed], match_ends[is_confirmed])

    core_ends = np.minimum(
        np.searchsorted(bounds, cuts + phrasing.core_bytes), indices + DEPTH
    )
    candidates = np.flatnonzero(indices + matched >= core_ends)
    first = np.append(max(cuts[0] - phrasing.gap, -1), cuts)[candidates] + 1
    last = cuts[candidates]
    coverage_ends = np.append(0, ends)[np.searchsorted(starts, first, "right")]
    resolved_mask = (coverage_ends >= last + phrasing.min_bytes) & (candidates > 0)
    window_ends = np.searchsorted(bounds, last + phrasing.min_bytes - phrasing.overlap)

    def hash_symbol_ranges(begins: np.ndarray, stops: np.ndarray) -> list[int]:
        return [
            xxh3_64_intdigest(symbols[begin:stop]) >> 1
            for begin, stop in zip(begins.tolist(), stops.tolist())
        ]

    contents = zip(
        hash_symbol_ranges(np.maximum(candidates - 1, 0), window_ends),
        resolved_mask.tolist(),
        (last - first).tolist(),
    )
    resolved_hashes = [
        content_hash ^ width if is_resolved else None
        for content_hash, is_resolved, width in contents
    ]
    cut_records = zip(
        hash_symbol_ranges(candidates, core_ends[candidates]),
        first.tolist(),
        last.tolist(),
        resolved_hashes,
    )
    return _merge_to_span_pairs(starts, ends), list(cut_records)


def _find_boundary_repeats(
    texts: DataFrame, matches: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the spans of repeated substrings at unresolved cut points and at those that share a core with one.

    Resolved cut points only supply the matching occurrence, so those with identical substrings are deduplicated.
    """
    cuts = matches.select("doc_id", inline("cuts"))
    range_cols = ("doc_id", "first", "last")
    unresolved = cuts.filter(isnull("settled"))
    resolved = cuts.filter(isnotnull("settled"))
    core_matches = lookup(
        resolved, unresolved.select("core").distinct(), ["core"], "left_semi"
    )
    core_matches = core_matches.groupBy("core", "settled").agg(
        F.min(struct(*range_cols)).alias("place")
    )
    candidates = unresolved.select(*range_cols).union(core_matches.select("place.*"))
    window_count = F.sum(col("last") - col("first") + 1).alias("strings")
    ranges = materialize(
        candidates.groupBy("doc_id").agg(
            collect_list(struct("first", "last")).alias("ranges"), window_count
        )
    )
    total_windows = ranges.agg(F.sum("strings")).first()[0] or 0
    candidate_texts, _ = split_by_ids(texts, ranges)
    texts_with_ranges = candidate_texts.join(ranges, "doc_id").select(
        "doc_id", "data", "ranges.first", "ranges.last"
    )

    def to_spans(windows: np.ndarray) -> list[tuple[int, int]]:
        return _merge_to_span_pairs(windows["start"], windows["start"] + min_bytes)

    sorted_texts = texts_with_ranges.sortWithinPartitions("doc_id")
    return find_repeated_entries(
        sorted_texts,
        partial(_hash_windows, min_bytes),
        WINDOW,
        total_windows,
        to_spans,
        "start int, end int",
    )


def _hash_windows(
    min_bytes: int, data: bytes, firsts: list[int], lasts: list[int]
) -> np.ndarray:
    """Hash each window of ``min_bytes`` that starts in the given inclusive ranges, once even if the ranges overlap."""
    begins, ends = _merge_intervals(np.array(firsts), np.array(lasts) + 1)
    stop = len(data) - min_bytes + 1
    starts = [
        start
        for begin, end in zip(begins.tolist(), ends.tolist())
        for start in range(begin, min(end, stop))
    ]
    windows = np.empty(len(starts), WINDOW)
    hashes = [xxh3_64_intdigest(data[start : start + min_bytes]) for start in starts]
    windows["key"], windows["start"] = (
        np.array(hashes, np.uint64).view(np.int64),
        starts,
    )
    return windows


def _with_strict_spans(
    spans: DataFrame, texts: DataFrame, words: int, min_bytes: int
) -> DataFrame:
    """Add ``strict_spans``, which also cover repeated n-grams of length ``words``.

    ``spans`` is null for documents that have only n-gram repeats.
    """
    with workspace(texts, "passages") as materialize:
        ngram_spans = _find_short_ngram_repeats(
            _filter_by_repeated_anchor(texts, words, min_bytes, materialize),
            words,
            min_bytes,
            materialize,
        )
        strict_spans = _merge_spans_by_document(
            spans.select("doc_id", inline("spans")).union(ngram_spans)
        )
        return settle(
            strict_spans.withColumnRenamed("spans", "strict_spans").join(
                spans, "doc_id", "left"
            )
        )


def _filter_by_repeated_anchor(
    texts: DataFrame, words: int, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Keep the texts that may contain a short repeated n-gram, to avoid hashing every n-gram of the others."""
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    hash_anchors = partial(_hash_anchors, words, min_bytes)
    anchor_counts = find_repeated_entries(
        texts,
        hash_anchors,
        ANCHOR_DTYPE,
        total_bytes // words,
        lambda anchors: [(len(anchors),)],
        "anchors int",
    )
    candidate_texts, _ = split_by_ids(texts, materialize(anchor_counts))
    return candidate_texts


def _hash_anchors(words: int, min_bytes: int, data: bytes) -> np.ndarray:
    """Hash one shingle of each short n-gram of length ``words``, selected by winnowing (Schleimer et al., 2003).

    Shingles are ranked by content, so identical n-grams select the same one, as do most adjacent n-grams.
    """
    window_size = words // 3 + 1
    starts, ends = _short_ngram_bounds(words - window_size + 1, min_bytes, data)
    if len(starts) < window_size:
        return np.empty(0, ANCHOR_DTYPE)
    byte_values = np.frombuffer(data, np.uint8)
    ranks = (
        BYTE_HASHES.take(byte_values.take(starts)) + (ends - starts)
    ) * BYTE_HASHES.take(byte_values.take(ends - 1))
    # The low 32 bits hold the shingle index, which breaks ties and identifies the shingle behind each minimum.
    window_min = ranks << 32 | np.arange(len(ranks))
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    anchor_idx = window_min.take(run_starts(window_min)) & 0xFFFFFFFF
    hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[anchor_idx].tolist(), ends[anchor_idx].tolist())
    ]
    return np.array(hashes, np.uint64).view(ANCHOR_DTYPE)


def _find_short_ngram_repeats(
    texts: DataFrame, words: int, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the spans of repeated n-grams of length ``words`` that are too short for the byte-level search."""

    def count_ngrams(data: bytes) -> tuple[int]:
        return (len(_short_ngram_bounds(words, min_bytes, data)[0]),)

    def hash_ngrams(data: bytes) -> np.ndarray:
        starts, ends = _short_ngram_bounds(words, min_bytes, data)
        ngrams = np.empty(len(starts), PHRASE_DTYPE)
        hashes = [
            xxh3_64_intdigest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        ngrams["key"] = np.array(hashes, np.uint64).view(np.int64)
        ngrams["start"], ngrams["length"] = starts, ends - starts
        return ngrams

    def to_spans(ngrams: np.ndarray) -> list[tuple[int, int]]:
        return _merge_to_span_pairs(ngrams["start"], ngrams["start"] + ngrams["length"])

    candidate_texts = materialize(
        with_computed_columns(texts, [col("data")], count_ngrams, "strings int").filter(
            "strings > 0"
        )
    )
    total_ngrams = candidate_texts.agg(F.sum("strings")).first()[0] or 0
    return find_repeated_entries(
        candidate_texts.drop("strings"),
        hash_ngrams,
        PHRASE_DTYPE,
        total_ngrams,
        to_spans,
        "start int, end int",
    )


def _short_ngram_bounds(
    words: int, min_bytes: int, data: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all n-grams of length ``words`` that are shorter than ``min_bytes``."""
    byte_values = np.frombuffer(b" " + data + b" ", np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    ends = word_boundaries[2 * words - 1 :: 2]
    starts = word_boundaries[: 2 * len(ends) : 2]
    is_short = ends - starts < min_bytes
    return starts[is_short], ends[is_short]


def _merge_to_span_pairs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Return the result of ``_merge_intervals`` as ``(start, end)`` pairs."""
    return list(
        zip(*(endpoints.tolist() for endpoints in _merge_intervals(starts, ends)))
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals and merge those that overlap or are adjacent."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def _remove_spans(
    whole_characters: bool, data: bytes, starts: list[int], ends: list[int]
) -> tuple[bytes]:
    parts = [data[begin:stop] for begin, stop in zip([0, *ends], [*starts, None])]
    return (
        b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        ),
    )
