"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from sheettrail.frames import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the row index within a partition.
ROW_BITS = 33


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a zero-based row number using a range-partitioned sort that ``persist`` materializes.

    ``order_by`` must have no ties. Only one count per partition is collected to the driver.
    """
    sorted_df = persist(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(output_col, offset + col(output_col) % 2**ROW_BITS)
