"""Shared streaming utilities: file sources, exactly-once commits, and merge-on-read upsert tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.streaming import StreamingQuery

from sheettrail.frames import create_empty_df
from sheettrail.operators.skew import Transform
from sheettrail.sources.appending import append_batch
from sheettrail.sources.store import Draft, Store, Table

BATCH_BYTES = 512 * 2**30
# Maximum number of delta rows whose keys are broadcast (as 64-bit hashes) when reading an upsert table.
RECENT_ROWS = 2**21


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet landing directory or a single Parquet file as a stream.

    A large backlog is split into micro-batches, so a restart reprocesses at most one of them.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    # The file source accepts a single file only when its path is a glob pattern.
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path.rstrip("/"))
    parent_dir, _, name = escaped_path.rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{name}}}" if parent_dir else f"{{{name}}}")


def run_stream(
    source_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch and commit its draft together with the batch ID.

    Spark replays the last batch after a restart; the stored ID shows whether it was already committed.
    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query is left running. Otherwise,
    the call blocks until all available data has been processed.
    """
    progress_key = f"streams/{name}"

    def commit_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.begin() as draft:
            last_batch_id = draft.note(progress_key)
            if last_batch_id is not None and batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is behind its tables; was it removed?"
                )
            if batch_id != last_batch_id:
                process_batch(batch_df, draft)
                draft.set_note(progress_key, batch_id)

    query = (
        source_df.writeStream.foreachBatch(commit_batch_once)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    if not every:
        query.awaitTermination()
    return query


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``summarize`` aggregates source rows into table rows. ``combine`` merges related table rows, which
    always have the same ``keys``. It must be commutative and associative, which makes late-arriving
    rows safe. Each batch's aggregate is stored as a separate part and merged when the table is
    read.
    """

    name: str
    keys: Sequence[str]
    source_schema: str
    summarize: Transform
    combine: Transform

    def upsert(self, batch_df: DataFrame, draft: Draft) -> None:
        """Aggregate a batch of source rows and upsert the result."""
        append_batch(draft, self.name, self.summarize(batch_df), self.combine)

    def follow(
        self, source_df: DataFrame, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Incrementally update the table from a stream of source rows."""
        return run_stream(source_df, store, self.name, self.upsert, every=every)

    def read(self, store: Store) -> DataFrame:
        """Read the table, merging all batches committed so far.

        The largest part is the base and the rest are deltas. Each part is already aggregated, so only keys
        present in the deltas need a shuffle. If there are too many to broadcast, all rows are re-aggregated.
        """
        table = store.begin().table(self.name)
        if table is None:
            return self.summarize(create_empty_df(store.spark, self.source_schema))
        if len(table.parts) <= 1:
            return table.read(store.spark)
        *delta_parts, base_part = sorted(table.parts, key=lambda part: part.rows)
        if sum(part.rows for part in delta_parts) > RECENT_ROWS:
            return self.combine(table.read(store.spark))
        base_df, delta_df = (
            Table(table.schema).plus(*parts).read(store.spark)
            for parts in ([base_part], delta_parts)
        )
        key_hash = xxhash64(*self.keys)
        delta_keys_df = broadcast(delta_df.select(key_hash.alias("recent_key")))
        unmatched_df, matched_df = (
            base_df.join(delta_keys_df, key_hash == col("recent_key"), how)
            for how in ("anti", "semi")
        )
        return self.combine(matched_df.union(delta_df)).unionByName(unmatched_df)
