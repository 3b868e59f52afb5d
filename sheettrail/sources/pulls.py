"""Pulls: full extracts of a worksheet, each consisting of a header and rows of string cells."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sheettrail.functions.columns import quoted
from sheettrail.functions.text import BLANK, clean_header, has_data


@dataclass(frozen=True)
class Pull:
    """A full worksheet extract. ``source`` holds its ``cells`` and, if it has a ``pull_id``, those of other pulls."""

    pull_id: int
    worksheet: str
    pulled_at: datetime
    header: tuple[str | None, ...]
    source: DataFrame

    @cached_property
    def names(self) -> list[str]:
        """The normalized column name for each header entry."""
        return [clean_header(entry) for entry in self.header]

    @property
    def colliding_names(self) -> list[str]:
        """Column names that are duplicated after header normalization."""
        return [name for name, count in Counter(self.names).items() if count > 1]

    def unknown_names(self, columns: Sequence[str]) -> list[str]:
        """Return the distinct header names that are not in ``columns``."""
        return [name for name in dict.fromkeys(self.names) if name not in columns]

    def widened(self, columns: Sequence[str]) -> list[str]:
        """Return ``columns`` followed by any new columns in the header, ignoring empty names."""
        return [*columns, *filter(None, self.unknown_names(columns))]

    @cached_property
    def rows(self) -> DataFrame:
        """All rows below the header, including blank rows."""
        has_pull_id = "pull_id" in self.source.columns
        return (
            self.source.filter(col("pull_id") == self.pull_id)
            if has_pull_id
            else self.source
        )

    @cached_property
    def data_rows(self) -> DataFrame:
        """Rows with at least one non-blank cell within the header's width."""
        return self.rows.filter(has_data(len(self.header)))

    def as_table(
        self, columns: Sequence[str], fill_value: str | None = BLANK
    ) -> DataFrame:
        """Project the data rows onto ``columns`` by name.

        Null, empty and missing trailing cells become ``fill_value``. Columns absent from the header are null.
        """

        def build_column_expr(column: str) -> str:
            if column not in self.names:
                return "CAST(NULL AS STRING)"
            return (
                f"coalesce(nullif(get(cells, {self.names.index(column)}), ''), _blank)"
            )

        cells_df = self.data_rows.select("cells", lit(fill_value).alias("_blank"))
        return cells_df.selectExpr(
            *(f"{build_column_expr(column)} AS {quoted(column)}" for column in columns)
        )


def read_pulls(headers_df: DataFrame, rows_df: DataFrame) -> list[Pull]:
    """Return the pulls in ``headers_df``, oldest first. Only the headers, one per run, are collected to the driver."""
    pulls = (
        Pull(row.pull_id, row.worksheet, row.pulled_at, tuple(row.header), rows_df)
        for row in headers_df.collect()
    )
    return sorted(pulls, key=lambda pull: (pull.pulled_at, pull.pull_id))
