"""Create and query table snapshots.

A snapshot is taken just before a reload, so it holds the data that was current from the previous
snapshot (exclusive) to its own timestamp (inclusive). The latest state exists only in the main table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from sheettrail.entities import KEY, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.functions.columns import (
    ColumnOrName,
    any_of,
    case_when,
    timestamp_ntz_lit,
)
from sheettrail.functions.documents import parse_document, to_document
from sheettrail.operators.skew import lookup, join_side_table, side_table

SNAPSHOT_KEY = ("entity", "snapshot_at")


def take_snapshot(
    main_df: DataFrame, entity: Entity, snapshot_at: datetime | None
) -> DataFrame:
    """Convert a main table to archive rows, serializing each row as a JSON document."""
    return main_df.select(
        lit(entity.name).alias("entity"),
        timestamp_ntz_lit(snapshot_at).alias("snapshot_at"),
        KEY,
        to_document().alias("data"),
    )


def filter_by_entity(df: DataFrame, *entities: Entity) -> DataFrame:
    """Filter archive or change log rows to the given entities."""
    return df.filter(col("entity").isin([entity.name for entity in entities]))


def as_table(
    archive_df: DataFrame, columns: Sequence[str], *passthrough_cols: ColumnOrName
) -> DataFrame:
    """Parse JSON documents into ``columns``, followed by ``passthrough_cols`` from the archive rows."""
    return archive_df.withColumn("parsed", parse_document(columns)).select(
        "parsed.*", *passthrough_cols
    )


def select_snapshots(
    archive_df: DataFrame, timestamps: Mapping[str, datetime | None]
) -> DataFrame:
    """Select the snapshot at each entity's timestamp. The filter uses literals to allow predicate pushdown."""
    entity = col("entity")
    snapshot_at = col("snapshot_at")
    return archive_df.filter(
        any_of(
            (entity == name) & (snapshot_at == timestamp_ntz_lit(ts))
            for name, ts in timestamps.items()
            if ts
        )
    )


def time_by_entity(timestamps: Mapping[str, datetime]) -> Column:
    """Map each row's ``entity`` to its timestamp, or to null if it has none."""
    return case_when(
        "entity",
        {name: timestamp_ntz_lit(ts) for name, ts in timestamps.items()},
        timestamp_ntz_lit(None),
    )


class Timeline:
    """Query interface for an ``archive`` with any number of snapshots.

    Timestamp lookups run as aggregations and return one timestamp per entity with a matching snapshot.
    """

    def __init__(self, archive_df: DataFrame):
        self.archive = archive_df
        self._states: dict[frozenset[str], DataFrame] = {}

    def sizes(self) -> DataFrame:
        """Return the row count of each snapshot as ``state_rows``."""
        return self.archive.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("state_rows"))

    def rows_at(self, timestamps: Mapping[str, datetime]) -> DataFrame:
        """Return the archive rows of the snapshot at each entity's timestamp."""
        return select_snapshots(self.archive, timestamps)

    def newest(self, until: datetime | None = None) -> dict[str, datetime]:
        """Return each entity's latest snapshot timestamp, at or before ``until`` if given."""
        return self._answer(
            F.max("snapshot_at"),
            col("snapshot_at") <= timestamp_ntz_lit(until) if until else lit(True),
        )

    def oldest(self) -> dict[str, datetime]:
        return self._answer(F.min("snapshot_at"), lit(True))

    def live_at(self, as_of: datetime) -> dict[str, datetime]:
        """Return each entity's snapshot timestamp covering ``as_of``. If there is none, the main table covers it."""
        return self._answer(
            F.min("snapshot_at"), col("snapshot_at") >= timestamp_ntz_lit(as_of)
        )

    def oldest_of_newest(self, n: int) -> dict[str, datetime]:
        """Return the ``n``-th latest snapshot timestamp for each entity with more than ``n`` snapshots."""
        latest_first_window = Window.partitionBy("entity").orderBy(desc("snapshot_at"))
        ranked_df = (
            self.sizes()
            .withColumn("place", row_number().over(latest_first_window))
            .filter(col("place") <= n + 1)
        )
        nth_latest_ts = F.max(when(col("place") == n, col("snapshot_at")))
        return dict(
            ranked_df.groupBy("entity")
            .agg(when(count("*") > n, nth_latest_ts).alias("at"))
            .dropna()
            .collect()
        )

    def newest_rows(self) -> DataFrame:
        """Return the archive rows of each entity's latest snapshot."""
        return self.rows_at(self.newest())

    def snapshots(
        self, start: datetime | None = None
    ) -> Iterator[tuple[str, datetime, int]]:
        """Iterate over each snapshot's (entity, timestamp, row count) in time order, from ``start`` onward."""
        sizes_df = (
            self.sizes().filter(col("snapshot_at") >= timestamp_ntz_lit(start))
            if start
            else self.sizes()
        )
        return map(
            tuple,
            sorted(sizes_df.collect(), key=lambda row: row.snapshot_at or datetime.min),
        )

    def with_live_snapshot(
        self, df: DataFrame, entity: Entity, timestamp_col: str
    ) -> DataFrame:
        """Add the ``snapshot_at`` of the snapshot holding the entity's state as of each row's ``timestamp_col``.

        It is null outside the range from the oldest snapshot to the latest. Each snapshot's validity
        interval is exploded into the days it overlaps, turning the range join into an equi-join on date.
        """
        days = explode(
            sequence(col("previous_at").cast("date"), col("snapshot_at").cast("date"))
        )
        intervals_df = filter_by_entity(self.states(), entity).select(
            days.alias("_day"), struct("previous_at", "snapshot_at")
        )
        daily_intervals_df = (
            intervals_df.toDF("_day", "period")
            .groupBy("_day")
            .agg(collect_list("period").alias("_periods"))
        )
        matching_intervals = F.filter(
            "_periods",
            lambda x: (x["previous_at"] < col(timestamp_col))
            & (col(timestamp_col) <= x["snapshot_at"]),
        )
        joined_df = join_side_table(
            df.withColumn("_day", col(timestamp_col).cast("date")),
            daily_intervals_df,
            ["_day"],
        )
        return joined_df.select(
            *df.columns, get(matching_intervals, 0)["snapshot_at"].alias("snapshot_at")
        )

    def states(self, entities: Iterable[Entity] = ()) -> DataFrame:
        """Return one row per snapshot, plus a final null-timestamp state for the main table of each of ``entities``.

        Each state has a 1-based ``state_no`` and the timestamps of the adjacent states,
        ``previous_at`` and ``next_at``. Snapshots also have a row count, ``state_rows``.
        """
        entity_names = frozenset(entity.name for entity in entities)
        if entity_names not in self._states:
            sizes_df = self.sizes()
            main_states_df = create_metadata_df(
                sizes_df.sparkSession,
                [(name,) for name in entity_names],
                "entity string",
            )
            window = Window.partitionBy("entity").orderBy(asc_nulls_last("snapshot_at"))
            window_exprs = {
                "state_no": row_number(),
                "previous_at": lag("snapshot_at"),
                "next_at": lead("snapshot_at"),
            }
            states_df = sizes_df.unionByName(main_states_df, allowMissingColumns=True)
            self._states[entity_names] = side_table(
                states_df.withColumns(
                    {name: expr.over(window) for name, expr in window_exprs.items()}
                )
            )
        return self._states[entity_names]

    def place(self, df: DataFrame, entities: Iterable[Entity] = ()) -> DataFrame:
        """Join rows to their state metadata. Rows from the main tables of ``entities`` have a null ``snapshot_at``."""
        return lookup(
            df, self.states(entities), SNAPSHOT_KEY, "inner", nulls_match=True
        )

    def _sightings(self) -> DataFrame:
        """Return the cheapest DataFrame that has at least one row per snapshot."""
        return self.archive

    def _answer(self, agg_expr: Column, condition: Column) -> dict[str, datetime]:
        return dict(
            self._sightings()
            .filter(condition)
            .groupBy("entity")
            .agg(agg_expr)
            .collect()
        )
