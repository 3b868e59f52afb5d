"""Named Parquet tables with atomic multi-table commits.

Spark writes each batch to a new directory and never overwrites existing data. A small versioned
manifest lists the directories that make up each table. Changes become visible to readers only
when the next manifest is written, so a job that fails at any point leaves the previous version intact.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from sheettrail.frames import create_empty_df, new_scratch_path, write_with_metrics
from sheettrail.functions.columns import quoted
from sheettrail.sources.files import FileSystem

logger = logging.getLogger(__name__)

# Maps each section, "tables" and "notes" (metadata), to its entries by name.
Manifest = dict[str, dict[str, Any]]

MANIFESTS = "manifests"

_PUBLISH_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified the same table or metadata entry. Nothing is committed."""

    def __init__(self, name: str):
        super().__init__(f"Another job has changed {name} in the meantime; run again.")


@dataclass(frozen=True)
class Part:
    """A data directory with its write metrics and, for a snapshot, its timestamp."""

    path: str
    counts: dict[str, int] = field(default_factory=dict)
    snapshot_at: str | None = None

    @property
    def rows(self) -> int | None:
        """The row count, or None for external files that were not written by a store."""
        return self.counts.get("rows")


@dataclass(frozen=True)
class Table:
    """A table's schema and the parts that hold its data."""

    schema: str
    parts: tuple[Part, ...] = ()

    def plus(self, *parts: Part) -> Table:
        """Return a copy with ``parts`` appended, skipping those known to be empty."""
        return Table(
            self.schema, (*self.parts, *(part for part in parts if part.rows != 0))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.parts:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(part.path for part in self.parts)
        )


class Store:
    """A collection of versioned tables under one root directory.

    Threads can share a store. Writing from multiple processes is safe only on file systems with
    exclusive file creation, such as HDFS or a mounted directory. Use a single writer on object stores.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._written: set[str] = set()
        self._number = 0
        self._manifest = {"tables": {}, "notes": {}}
        self._catch_up()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self._number == 0

    def begin(self) -> Draft:
        """Begin a transaction on the latest version and return a draft for staging changes.

        As a context manager, the draft commits on exit unless an exception was raised.
        """
        with _PUBLISH_LOCK:
            self._catch_up()
            return Draft(self, self._manifest)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the latest version of a table. If ``schema`` is given, a missing table reads as empty."""
        return self.begin().read(name, schema)

    def new_folder(self, name: str) -> str:
        """Allocate a unique path for a table's next part."""
        path = f"{self.root}/{name}/{uuid4().hex}"
        self._written.add(path)
        return path

    def write(
        self,
        name: str,
        rows: DataFrame,
        *metrics: Column,
        partition_by: Sequence[str] = (),
    ) -> Part:
        """Write ``rows`` to a new part, which readers see only after a draft that references it is committed."""
        path = self.new_folder(name)
        return Part(
            path, write_with_metrics(rows, path, *metrics, partition_by=partition_by)
        )

    def discard(self, paths: Iterable[str]) -> None:
        """Delete the given directories if they are unreferenced and were written by this instance.

        Directories from earlier runs or external sources are left for the storage owner to clean up.
        """
        referenced_paths = _get_referenced_paths(self.begin().base)
        for path in dict.fromkeys(paths):
            if path not in referenced_paths and any(
                f"{path}/".startswith(f"{prefix}/") for prefix in self._written
            ):
                self._files.remove_folder(path)
            else:
                logger.warning(
                    "Retired rows remain in %s, which is left for its owner to delete",
                    path,
                )

    def retired_paths(self) -> list[str]:
        """List directories referenced only by older versions. They can be deleted once no job reads those versions."""
        referenced_paths = _get_referenced_paths(self.begin().base)
        historical_paths = set().union(
            *(
                _get_referenced_paths(self._load(version))
                for version in range(1, self._number)
            )
        )
        return sorted(filter(self._files.exists, historical_paths - referenced_paths))

    def commit(self, base: Manifest, changes: Manifest) -> None:
        """Write the next manifest version, failing if any entry in ``changes`` was modified since ``base``."""
        with _PUBLISH_LOCK:
            while True:
                self._catch_up()
                for section, entries in changes.items():
                    for name in entries:
                        if self._manifest[section].get(name) != base[section].get(name):
                            raise ConcurrentModificationError(name)
                manifest_json = json.dumps(
                    {
                        section: self._manifest[section] | changes[section]
                        for section in changes
                    }
                )
                if self.is_new:
                    self._files.make_folder(f"{self.root}/{MANIFESTS}")
                manifest_path = self._manifest_path(self._number + 1)
                if self._files.create_whole(
                    manifest_path, manifest_json, staging_folder=self.root
                ):
                    self._number, self._manifest = self._number + 1, json.loads(
                        manifest_json
                    )
                    return
                if not self._files.exists(manifest_path):
                    raise OSError(f"Could not create {manifest_path}")

    def _catch_up(self) -> None:
        """Load the latest manifest, using exponential search to avoid listing the directory."""
        version, step = self._number, 1
        while step:
            exists = self._files.exists(self._manifest_path(version + step))
            version, step = (
                (version + step, step * 2) if exists else (version, step // 2)
            )
        if version > self._number:
            self._number, self._manifest = version, self._load(version)

    def _load(self, version: int) -> Manifest:
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:010d}.json"


class Draft:
    """A transaction: a consistent view of one store version, plus staged changes that ``publish`` commits."""

    def __init__(self, store: Store, base: Manifest):
        self.store = store
        self.spark = store.spark
        self.base = base
        self._changes: Manifest = {"tables": {}, "notes": {}}
        self._replacements: dict[str, str] = {}

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self.publish()

    def table(self, name: str) -> Table | None:
        entry = self._get("tables", name)
        return entry and Table(
            entry["schema"], tuple(Part(**part) for part in entry["parts"])
        )

    def has_rows(self, name: str) -> bool:
        """Return whether a table has any parts. Empty parts are not tracked, so no Spark job is needed."""
        table = self.table(name)
        return bool(table and table.parts)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table reads as empty."""
        table = self.table(name)
        if table is None and schema is None:
            raise KeyError(f"The store at {self.store.root} has no table {name!r}")
        return (table or Table(schema)).read(self.spark)

    def set_table(self, name: str, table: Table) -> None:
        self._changes["tables"][name] = {
            "schema": table.schema,
            "parts": [asdict(part) for part in table.parts],
        }

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data.

        Data from an earlier overwrite in this draft was never visible to readers, so it is deleted.
        """
        part = self.store.write(name, rows, partition_by=partition_by)
        self.set_table(name, Table(_get_schema_ddl(rows)).plus(part))
        if name in self._replacements:
            self.store.discard([self._replacements[name]])
        self._replacements[name] = part.path
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the written data."""
        table = self.table(name) or Table(_get_schema_ddl(rows))
        part = self.store.write(name, rows)
        self.set_table(name, table.plus(part))
        return Table(table.schema).plus(part).read(self.spark)

    def note(self, name: str) -> Any:
        """Return a metadata entry: a small JSON value committed with the tables, such as a job's progress."""
        return self._get("notes", name)

    def set_note(self, name: str, value: Any) -> None:
        self._changes["notes"][name] = value

    def publish(self) -> None:
        """Commit all staged changes atomically, or raise ``ConcurrentModificationError`` and commit nothing."""
        if any(self._changes.values()):
            self.store.commit(self.base, self._changes)

    def _get(self, section: str, name: str) -> Any:
        return self._changes[section].get(name, self.base[section].get(name))


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}"
        for column in rows.schema
    )


def _get_referenced_paths(entry: Any) -> set[str]:
    """Recursively collect every ``path`` in a manifest's tables and metadata, such as an unfinished run's entry."""
    if isinstance(entry, dict):
        return (
            {entry["path"]} - {""}
            if isinstance(entry.get("path"), str)
            else _get_referenced_paths(list(entry.values()))
        )
    return (
        set().union(*map(_get_referenced_paths, entry))
        if isinstance(entry, list)
        else set()
    )
