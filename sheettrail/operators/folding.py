"""Remove exact duplicates from large tables whose rows are mostly distinct."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

# Target bytes per task. Smaller tasks, down to LEAST_TASK_BYTES, are used only to keep all cores busy.
TASK_BYTES = 64 * 2**20
LEAST_TASK_BYTES = 4 * 2**20
# Memory overhead per cell, excluding its string data.
CELL_BYTES = 16


def deduplicate_with_counts(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Nulls compare as equal.

    A plain groupBy would hold a whole input split in memory for partial aggregation, with few duplicates
    to remove. Instead, aggregate after shuffling into even range partitions whose count scales with the table.
    Rows with the same ``partition_columns`` values share a partition, or span adjacent ones at a range boundary.
    """
    range_columns = dict.fromkeys([*partition_columns, *rows.columns])
    partitioned_rows = rows.repartitionByRange(
        _estimate_task_count(rows), *range_columns
    )
    return partitioned_rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def _estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the in-memory data size, since compressed file size is a poor proxy."""
    string_sizes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(CELL_BYTES * len(rows.columns)).cast("long"))
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(total_bytes / TASK_BYTES),
        min(parallelism, total_bytes // LEAST_TASK_BYTES),
        1,
    )
