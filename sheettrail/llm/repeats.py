"""Find duplicate hashes across a large corpus.

Most hashes in a text are unique in the corpus. Entries are first shuffled by hash, packed into
blocks rather than one per row, and only the duplicates are then shuffled by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from sheettrail.llm.batches import chunk_by_weight, run_starts, iter_rows
from sheettrail.llm.steps import get_shuffle_partitions

# Number of entries a task holds in memory when assigning shards and when searching a shard, respectively.
DEALT_ENTRIES = 2**19
SHARD_ENTRIES = 2**20
# Maximum fan-out per shuffle, to avoid tiny blocks. Higher shard counts take additional shuffle stages.
FAN_OUT = 4096
BLOCK = pa.schema(
    {
        "shard": pa.int32(),
        "is_repeated": pa.bool_(),
        **dict.fromkeys(["id_steps", "counts", "entries"], pa.binary()),
    }
)
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, which is odd and has well-mixed bits.
MIXER = np.uint64(0x9E3779B97F4A7C15)


def find_repeated_entries(
    documents: DataFrame,
    extract: Callable[..., np.ndarray],
    entry: np.dtype,
    expected_entries: int,
    report: Callable[[np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``report`` to each document's duplicate entries, if any, and return its ``schema`` rows with ``doc_id``.

    The first column of ``documents`` must be ``doc_id``. ``extract`` converts a row's remaining values
    to an array of dtype ``entry``, whose ``key`` field is a 64-bit hash. ``expected_entries`` is an
    estimate used to choose the shard count. To avoid skew from hot keys, each batch sends a key to its
    shard at most twice; other occurrences are known duplicates and are sharded by document. A retried
    task must therefore read its rows in the same order, as it does from a file or after a sort.
    """
    n_partitions = get_shuffle_partitions(documents)
    shards = n_partitions * max(
        ceil(expected_entries / SHARD_ENTRIES / n_partitions), 1
    )
    shards_per_stage = [min(shards, FAN_OUT)]
    while shards_per_stage[-1] < shards:
        shards_per_stage.append(min(shards, shards_per_stage[-1] * FAN_OUT))

    def shuffle_to_shards(rows: DataFrame, build_blocks: Callable) -> DataFrame:
        blocks = rows.mapInArrow(
            partial(build_blocks, shards_per_stage[0]), from_arrow_schema(BLOCK)
        )
        for current_shards, next_shards in pairwise(shards_per_stage):
            n_salts = ceil(n_partitions / current_shards)
            salted_blocks = blocks.repartitionById(
                n_partitions, col("shard") * n_salts + spark_partition_id() % n_salts
            )
            blocks = salted_blocks.sortWithinPartitions("shard").mapInArrow(
                partial(_reshard_entries, entry, next_shards), blocks.schema
            )
        return blocks.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "shard"
        )

    duplicates = shuffle_to_shards(
        shuffle_to_shards(documents, partial(_shard_entries, extract)),
        partial(_find_duplicate_keys, entry),
    )
    output_schema = StructType.fromDDL(f"doc_id bigint, {schema}")
    return duplicates.mapInArrow(
        partial(_report_by_document, entry, report, to_arrow_schema(output_schema)),
        output_schema,
    )


def _shard_entries(
    extract: Callable, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extracted = ((doc_id, extract(*values)) for doc_id, *values in iter_rows(batches))
    for chunk in chunk_by_weight(
        (item for item in extracted if len(item[1])),
        lambda item: len(item[1]) + 16,
        DEALT_ENTRIES,
    ):
        doc_ids, arrays = zip(*chunk)
        entries = np.frombuffer(
            b"".join(array.tobytes() for array in arrays), arrays[0].dtype
        )
        entry_doc_ids = np.repeat(
            np.array(doc_ids, np.int64), [len(array) for array in arrays]
        )
        key_order = np.argsort(entries["key"])
        is_repeated = np.ones(len(entries), bool)
        starts = run_starts(entries["key"][key_order])
        # Shard only a key's first and last occurrences by key, regardless of how the sort breaks ties.
        is_repeated[np.minimum.reduceat(key_order, starts)] = is_repeated[
            np.maximum.reduceat(key_order, starts)
        ] = False
        yield _pack_blocks(shards, entry_doc_ids, entries, is_repeated)


def _reshard_entries(
    entry: np.dtype, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in chunk_by_weight(
        iter_rows(batches), lambda block: len(block[-1]), DEALT_ENTRIES * entry.itemsize
    ):
        yield _pack_blocks(shards, *_unpack_blocks(entry, blocks))


def _find_duplicate_keys(
    entry: np.dtype, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, blocks in groupby(iter_rows(batches), itemgetter(0)):
        entry_doc_ids, entries, is_repeated = _unpack_blocks(entry, blocks)
        key_order = np.argsort(entries["key"])
        adjacent_matches = np.flatnonzero(np.diff(entries["key"][key_order]) == 0)
        is_repeated[key_order[adjacent_matches]] = is_repeated[
            key_order[adjacent_matches + 1]
        ] = True
        if len(duplicate_indices := np.flatnonzero(is_repeated)):
            yield _pack_blocks(
                shards,
                entry_doc_ids[duplicate_indices],
                entries.take(duplicate_indices),
                is_repeated[duplicate_indices],
            )


def _report_by_document(
    entry: np.dtype,
    report: Callable,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, blocks in groupby(iter_rows(batches), itemgetter(0)):
        entry_doc_ids, entries, _ = _unpack_blocks(entry, blocks)
        doc_order = np.argsort(entry_doc_ids)
        starts = run_starts(entry_doc_ids[doc_order])
        documents = zip(
            entry_doc_ids[doc_order[starts]].tolist(),
            np.split(entries.take(doc_order), starts[1:]),
        )
        if rows := [
            (doc_id, *row)
            for doc_id, duplicates in documents
            for row in report(duplicates)
        ]:
            yield pa.record_batch(list(zip(*rows)), schema)


def _pack_blocks(
    shards: int, entry_doc_ids: np.ndarray, entries: np.ndarray, is_repeated: np.ndarray
) -> pa.RecordBatch:
    """Pack one block per shard and ``is_repeated`` flag. Shards are 32-bit hash ranges, so finer ones nest in coarser."""
    key_bits = entries["key"].astype(np.uint32)
    shard_hashes = np.where(
        is_repeated,
        (entry_doc_ids.view(np.uint64) * MIXER >> 32).view(np.int64),
        key_bits,
    )
    block_ids = ((shard_hashes * shards >> 32) * 2 + is_repeated).astype(
        np.min_scalar_type(2 * shards)
    )
    block_order = np.argsort(block_ids, kind="stable")
    rows = []
    for indices in np.split(block_order, run_starts(block_ids[block_order])[1:]):
        block_id = int(block_ids[indices[0]])
        doc_ids = entry_doc_ids[indices]
        starts = run_starts(doc_ids)
        # Run-length encode the document ids and store them as deltas, which compress well.
        id_deltas = np.diff(doc_ids[starts], prepend=0)
        counts = np.diff(starts, append=len(indices)).astype(np.int32)
        rows.append(
            (
                block_id // 2,
                block_id % 2 == 1,
                id_deltas.tobytes(),
                counts.tobytes(),
                entries.take(indices).tobytes(),
            )
        )
    return pa.record_batch(list(zip(*rows)), BLOCK)


def _unpack_blocks(
    entry: np.dtype, blocks: Iterable[tuple]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode blocks into parallel arrays of document ids, entries and ``is_repeated`` flags."""
    doc_ids, counts, entries, flags = (bytearray() for _ in range(4))
    for _, is_repeated, id_deltas, block_counts, block_entries in blocks:
        doc_ids += np.frombuffer(id_deltas, np.int64).cumsum().tobytes()
        counts += block_counts
        entries += block_entries
        flags += bytes([is_repeated]) * (len(block_entries) // entry.itemsize)
    entry_doc_ids = np.repeat(
        np.frombuffer(doc_ids, np.int64), np.frombuffer(counts, np.int32)
    )
    return entry_doc_ids, np.frombuffer(entries, entry), np.frombuffer(flags, bool)
