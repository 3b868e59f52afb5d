"""Shared helpers for multi-step jobs: materialization, deduplication, join prefiltering and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from sheettrail.frames import new_scratch_path
from sheettrail.operators.skew import lookup
from sheettrail.sources.files import FileSystem

# Applied during materialization: clean up shuffle files as soon as the write finishes, and keep Arrow batches small.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Number of 64-bit words in the ``split_by_ids`` bitmap. It is broadcast and takes at most 16 bytes per word.
BITMAP_WORDS = 2**21

Materializer = Callable[[DataFrame], DataFrame]


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and clean up their shuffle files."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "result")
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        rows.write.parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(rows: DataFrame, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer for the session of ``rows`` that writes to a new scratch directory, deleted on exit."""
    scratch_dir = new_scratch_path(rows.sparkSession, purpose)
    step_ids = count()
    try:
        yield lambda df: settle(df, f"{scratch_dir}/{next(step_ids)}")
    finally:
        FileSystem(rows.sparkSession, scratch_dir).remove_folder(scratch_dir)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, comparing columns in order.

    Duplicates are detected from the key column alone, so a table without duplicates is not shuffled.
    """
    rows = rows.filter(isnotnull(key))
    duplicate_keys = (
        rows.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .select(key)
    )
    if duplicate_keys.isEmpty():
        return rows
    max_rows = (
        lookup(rows, duplicate_keys, [key], "left_semi")
        .groupBy(key)
        .agg(F.max(struct(*rows.columns)).alias("_row"))
    )
    return lookup(rows, duplicate_keys, [key], "left_anti").unionByName(
        max_rows.select("_row.*")
    )


def split_by_ids(
    documents: DataFrame, doc_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``doc_ids`` and those whose id definitely is not.

    A broadcast bitmap of hashed ids acts as a Bloom filter, so only the first group needs to be shuffled for
    a join. Beyond roughly a hundred million ids, the bitmap saturates and the false positive rate rises.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(id_hash, BITMAP_WORDS)
    bit_index = shiftrightunsigned(id_hash, 58).cast("int")
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    bitmap = broadcast(
        doc_ids.groupBy(word_index.alias("word")).agg(mask.alias("mask"))
    )
    is_bit_set = (word_index == bitmap["word"]) & (
        bit_get(bitmap["mask"], bit_index) == 1
    )
    return documents.join(bitmap, is_bit_set, "left_semi"), documents.join(
        bitmap, is_bit_set, "left_anti"
    )


def hash_sample(
    rows: DataFrame,
    keys: Sequence[str],
    size: int,
    *,
    seed: int = 0,
    total: int | None = None,
) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``keys``, so the result is independent of partitioning.

    The ``total`` row count, computed if not given, sets a hash threshold that filters rows before they are sorted.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    fraction = (2 * size + 100) / max(rows.count() if total is None else total, 1)
    return (
        rows.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash, *keys).limit(size)
    )
