"""Tests for the helpers shared by the corpus operators."""

import pickle
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sheettrail.llm import batches, repeats
from sheettrail.llm.phrases import PhraseChunker
from sheettrail.llm.steps import STEP_SETTINGS, hash_sample, workspace
from tests.support import to_multiset, make_df

ENTRY_DTYPE = np.dtype([("key", "<i8")])


def test_workspace_removes_tables_and_restores_config_on_error(spark):
    df = spark.range(5)
    original_settings = list(map(spark.conf.get, STEP_SETTINGS))
    with pytest.raises(ZeroDivisionError), workspace(df, "test") as materialize:
        files = [
            Path(name.removeprefix("file://")) for name in materialize(df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert (
        not any(file.exists() for file in files)
        and list(map(spark.conf.get, STEP_SETTINGS)) == original_settings
    )


@pytest.mark.parametrize("fan_out", [3, 4096])
def test_returns_only_duplicate_keys_regardless_of_fan_out(spark, monkeypatch, fan_out):
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "SHARD_ENTRIES", 500)
    rng = np.random.default_rng(0)
    rows = [
        (doc_id, [7, *rng.integers(-9000, 9000, doc_id % 30).tolist()])
        for doc_id in range(500)
    ] + [(500, [])]
    counts = Counter(key for _, keys in rows for key in keys)
    documents_df = make_df(
        spark, "doc_id bigint, keys array<bigint>", rows
    ).repartition(3)
    duplicates_df = repeats.find_repeated_entries(
        documents_df,
        lambda keys: np.array(keys, "<i8").view(ENTRY_DTYPE),
        ENTRY_DTYPE,
        10_000,
        np.ndarray.tolist,
        "key bigint",
    )
    expected = [
        (doc_id, key) for doc_id, keys in rows for key in keys if counts[key] > 1
    ]
    assert to_multiset(duplicates_df) == to_multiset(expected)


def test_hot_key_is_distributed_across_all_shards():
    batch = pa.record_batch({"doc_id": np.arange(8000), "key": np.full(8000, 7)})
    blocks = pa.Table.from_batches(
        repeats._shard_entries(lambda key: np.array([(key,)], ENTRY_DTYPE), 8, [batch])
    ).to_pylist()
    assert {block["shard"] for block in blocks} == set(range(8))
    assert max(len(block["entries"]) for block in blocks) <= 1100 * ENTRY_DTYPE.itemsize


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first_sample, second_sample = (
        to_multiset(hash_sample(spark.range(0, 100_000, 1, num_partitions), ["id"], 50))
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 50


def test_pickle_by_value_loads_without_library_installed():
    script = "import pickle, sys; sys.modules['sheettrail'] = None; print(pickle.load(sys.stdin.buffer).gap)"
    payload = pickle.dumps(batches._PickleByValue(PhraseChunker(400)))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload).strip()
        == b"80"
    )
