"""Tests for store commits, write conflicts, file cleanup and the underlying shared storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from sheettrail import frames
from sheettrail.session import run_concurrently
from sheettrail.sources.files import FileSystem
from sheettrail.sources.store import ConcurrentModificationError, Part, Store, Table
from tests.support import to_multiset


def read_ids(store, table_name):
    return sorted(
        row.id for row in Store(store.spark, store.root).read(table_name).collect()
    )


def exists(path):
    return Path(urlparse(path).path).exists()


def test_multi_table_commit_is_atomic(spark, store):
    txn = store.begin()
    txn.replace("one", spark.range(2))
    txn.append("other", spark.range(3))
    assert Store(spark, store.root).is_new
    txn.publish()
    assert (read_ids(store, "one"), read_ids(store, "other")) == ([0, 1], [0, 1, 2])


def test_exception_aborts_transaction(spark, store):
    with store.begin() as txn:
        txn.replace("one", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.begin() as txn:
        txn.replace("one", spark.range(5))
        raise ZeroDivisionError
    assert read_ids(store, "one") == [0, 1]


def test_reader_has_snapshot_isolation_when_table_is_replaced(spark, store):
    with store.begin() as txn:
        original_df = txn.replace("one", spark.range(2))
    with store.begin() as txn:
        txn.replace("one", txn.read("one").filter("id > 0"))
    assert (original_df.count(), read_ids(store, "one")) == (2, [1])


def test_conflicting_commit_to_same_table_is_rejected(spark, store):
    first_txn = store.begin()
    second_txn = Store(spark, store.root).begin()
    first_txn.replace("one", spark.range(1))
    second_txn.replace("one", spark.range(2))
    second_txn.replace("other", spark.range(2))
    first_txn.publish()
    with pytest.raises(ConcurrentModificationError):
        second_txn.publish()
    assert read_ids(store, "one") == [0]
    assert store.begin().table("other") is None


def test_non_conflicting_concurrent_commits_lose_no_updates(spark, store):
    def write_note(writer_id):
        with Store(spark, store.root).begin() as txn:
            txn.set_note(f"note{writer_id}", writer_id)

    run_concurrently(spark, write_note, range(12))
    assert [store.begin().note(f"note{writer_id}") for writer_id in range(12)] == list(
        range(12)
    )


def test_create_whole_does_not_overwrite_existing_file(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "é.json")
    assert fs.create_whole(path, "first ü", str(tmp_path))
    assert not fs.create_whole(path, "second", str(tmp_path))
    assert fs.read_text(path) == "first ü"
    assert [entry.name for entry in tmp_path.iterdir()] == ["é.json"]


def test_store_supports_non_default_hadoop_file_system(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    store = Store(session, "viewfs://cluster/data/store")
    for _ in range(2):
        with store.begin() as txn:
            txn.append("one", session.range(2))
    assert read_ids(store, "one") == [0, 0, 1, 1]


def test_reading_missing_table_raises_unless_schema_is_given(store):
    with pytest.raises(KeyError):
        store.read("nothing")
    empty_df = store.read("nothing", "`a b` string, at timestamp_ntz")
    assert (empty_df.dtypes, to_multiset(empty_df)) == (
        [("a b", "string"), ("at", "timestamp_ntz")],
        {},
    )


def test_discard_deletes_only_retired_paths_from_same_run(spark, store, tmp_path):
    external_path = str(tmp_path / "foreign")
    spark.range(1).write.parquet(external_path)
    prior_run_path = Store(spark, store.root).write("one", spark.range(1)).path
    retired_path, current_path = (
        store.write("one", spark.range(1)).path for _ in range(2)
    )
    for paths in ([external_path, prior_run_path, retired_path], [current_path]):
        with store.begin() as txn:
            txn.set_table("one", Table("id bigint").plus(*map(Part, paths)))

    store.discard([external_path, prior_run_path, retired_path, current_path])
    assert [
        exists(path)
        for path in (external_path, prior_run_path, retired_path, current_path)
    ] == [True, True, False, True]
    assert set(store.retired_paths()) == {external_path, prior_run_path}


def test_replacing_table_twice_in_transaction_keeps_only_final_directory(spark, store):
    with store.begin() as txn:
        txn.replace("one", txn.replace("one", spark.range(3)).filter("id > 0"))
    assert read_ids(store, "one") == [1, 2]
    assert len(list(Path(urlparse(store.root).path, "one").iterdir())) == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = frames.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://example.org:7077"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        frames.get_shared_dir(session)
