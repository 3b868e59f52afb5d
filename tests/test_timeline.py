"""Tests for snapshot lookup at scale and for pruning unneeded snapshots when reading a store."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col, lit, struct, to_json

from sheettrail.entities import FUNCTIONS, SERVICES, TECH
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.jobs import repair, retention
from sheettrail.jobs.setup import adopt_tables, copy_tables
from sheettrail.jobs.sketches import update_key_sketches
from sheettrail.jobs.sync import sync_pull
from sheettrail.plans import comparisons, estimates, history
from sheettrail.sources.ledger import (
    ARCHIVE,
    LOG,
    Ledger,
    append_snapshots,
    open_ledgers,
)
from sheettrail.sources.tables import Tables
from tests.support import (
    to_multiset,
    day,
    make_archive_row,
    edit,
    make_pull,
    read_stored_rows,
    make_table_df,
    write_table,
)


def corrupt_part_files(parts):
    """Corrupt the Parquet files of the given parts so that any job that reads them fails."""
    for part in parts:
        for file in Path(urlparse(part.path).path).glob("*.parquet"):
            file.write_bytes(b"corrupted for the test")


def test_handles_more_than_100k_snapshots(spark, store, tmp_path):
    snapshot_at = (
        timestamp_ntz_lit(day(1)) + col("id") * lit(timedelta(hours=1))
    ).alias("snapshot_at")
    uuid = col("id").cast("string").alias("uuid")
    columns = (
        lit("tech").alias("entity"),
        snapshot_at,
        uuid,
        to_json(struct(uuid)).alias("data"),
    )
    spark.range(100_001).select(*columns).write.parquet(
        str(tmp_path / "main_history.parquet")
    )
    write_table(tmp_path / "tech_main.parquet", "tech_main", [])

    as_of = day(1) + timedelta(hours=70_000, minutes=1)
    assert to_multiset(
        history.state_as_of(spark, str(tmp_path), TECH, as_of), "uuid"
    ) == to_multiset([["70001"]])
    assert (
        history.snapshot_churn(spark, str(tmp_path))
        .filter("added_keys = 1 AND removed_keys = 1")
        .count()
        == 100_000
    )
    adopt_tables(store, Tables(spark, str(tmp_path)), [TECH], [ARCHIVE])
    assert retention.expire_snapshots(store, keep=2).count() == 99_999
    assert read_stored_rows(store, TECH, ARCHIVE, "uuid") == to_multiset(
        [["99999"], ["100000"]]
    )


def test_store_reads_skip_unneeded_snapshots(spark, store, tables_of):
    archive_rows = [
        make_archive_row(day_number, {"uuid": uuid})
        for day_number, uuid in enumerate("abc", start=1)
    ]
    copy_tables(
        store, tables_of(main_history=archive_rows, tech_main=[{"uuid": "a"}]), [TECH]
    )
    with store.begin() as txn:
        Ledger(txn, TECH).index_keys()
    corrupt_part_files(Ledger(store.begin(), TECH).table(ARCHIVE).parts[:1])

    assert to_multiset(
        history.state_as_of(spark, store.root, TECH, day(1.5)), "uuid"
    ) == to_multiset("b")
    assert to_multiset(
        history.snapshot_cells(spark, store.root), "uuid"
    ) == to_multiset("c")
    assert to_multiset(
        comparisons.diff_snapshots(spark, store.root, day(2), day(3)), "uuid"
    ) == to_multiset("bc")
    assert to_multiset(
        repair.log_pending_changes(store, day(4)), "uuid", "field_name"
    ) == to_multiset([("c", TECH.deleted_marker)])


def test_append_snapshots_scans_once_and_preserves_duplicate_null_and_blank_keys(
    spark, store
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tech_rows = [(3, "a"), (3, "a"), (3, None), (1.000001, ""), (2, "nan"), (2, None)]
    rows = [
        *(
            make_archive_row(day_number, {"uuid": uuid})
            for day_number, uuid in tech_rows
        ),
        make_archive_row(2, {}, "functions"),
    ]
    archive_df = make_table_df(spark, "main_history", rows)
    with store.begin() as txn:
        ledgers = open_ledgers(txn, [TECH, FUNCTIONS, SERVICES])
        append_snapshots(ledgers, archive_df.mapInArrow(count_rows, archive_df.schema))
        append_snapshots(ledgers, make_table_df(spark, "main_history", []))

    part_row_counts = [
        [(part.snapshot_at, part.rows) for part in ledger.table(ARCHIVE).parts]
        for ledger in ledgers
    ]
    first_ts, second_ts, third_ts = (
        day(day_number).isoformat() for day_number in (1.000001, 2, 3)
    )
    assert part_row_counts == [
        [(first_ts, 1), (second_ts, 2), (third_ts, 3)],
        [(second_ts, 1)],
        [],
    ]
    assert read_stored_rows(store, TECH, ARCHIVE, "snapshot_at", "uuid") == to_multiset(
        (day(day_number), uuid) for day_number, uuid in tech_rows
    )
    assert rows_read.value == len(rows)


def test_sketch_query_reads_only_log_rows_not_covered_by_sketches(
    spark, store, tables_of
):
    def estimate_changed_keys():
        return to_multiset(
            estimates.approx_changed_keys_in_period(
                spark, store.root, date(2025, 6, 1), date(2025, 7, 1)
            )
        )

    log_rows = [
        edit(uuid, "f", "x", "y", day_number)
        for uuid, day_number in (("old", -40), ("a", 1), ("a", 35), ("b", 35))
    ]
    copy_tables(
        store, tables_of(change_log=log_rows, tech_main=[{"uuid": "c"}]), [TECH]
    )
    update_key_sketches(store)
    corrupt_part_files(Ledger(store.begin(), TECH).table(LOG).parts)
    assert estimate_changed_keys() == to_multiset([("tech", 3, 2)])
    sync_pull(
        store, TECH, make_pull(spark, TECH, 40, ["uuid", "software_vendor"], ["cx"])
    )
    assert estimate_changed_keys() == to_multiset([("tech", 4, 3)])
    update_key_sketches(store)
    corrupt_part_files(Ledger(store.begin(), TECH).table(LOG).parts)
    assert estimate_changed_keys() == to_multiset([("tech", 4, 3)])
