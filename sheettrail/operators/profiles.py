"""Column statistics for reconciling a copy of a table with its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, octet_length, when

from sheettrail.functions.columns import named_struct

COLUMN_KEY = ("entity", "table_name", "column_name")


def unpivot_table(
    df: DataFrame,
    entity: Column,
    table_name: str,
    columns: Sequence[str],
    timestamp: Column,
) -> DataFrame:
    """Unpivot the given string columns into one row per cell, with the source row's timestamp."""
    cells = array(
        *(named_struct(column_name=lit(name), value=name) for name in columns)
    )
    return df.select(
        entity.alias("entity"),
        lit(table_name).alias("table_name"),
        timestamp.alias("at"),
        inline(cells),
    )


def profile_cells(cells_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Compute row, null, distinct and byte counts and the time range per column in ``columns_df``, even if empty."""
    value = col("value")
    profiles_df = (
        cells_df.groupBy(value, *COLUMN_KEY)
        .agg(
            count("*").alias("cells"),
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("cells").alias("row_count"),
            F.sum(when(value.isNull(), col("cells"))).alias("null_count"),
            count(value).alias("distinct_values"),
            F.sum(col("cells") * octet_length(value)).alias("text_bytes"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    return columns_df.join(profiles_df, list(COLUMN_KEY), "left").fillna(0)
