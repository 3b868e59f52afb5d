"""Small-batch appends with periodic compaction to limit a table's part count."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sheettrail.sources.store import Draft, Table

# Part count at which a table's small parts are compacted into one.
MOST_PARTS = 16


def append_batch(
    draft: Draft,
    name: str,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append a batch to a table and return the written rows.

    Recent parts are periodically compacted into one, applying ``combine`` if given. To limit write
    amplification, an older part is included only once the newer parts together reach its row count.
    """
    table = draft.table(name)
    if table and len(table.parts) >= MOST_PARTS:
        row_counts = [part.rows for part in table.parts]
        split_index = 0
        while split_index < len(row_counts) - 2 and row_counts[split_index] > sum(
            row_counts[split_index + 1 :]
        ):
            split_index += 1
        recent_df = Table(table.schema, table.parts[split_index:]).read(draft.spark)
        draft.set_table(name, Table(table.schema, table.parts[:split_index]))
        draft.append(
            name, combine(recent_df) if combine else recent_df.hint("rebalance")
        )
    return draft.append(name, rows)
