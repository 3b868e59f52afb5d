"""Utilities for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a location, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, path: str, content: str, staging_folder: str) -> bool:
        """Atomically create ``path`` with the given content. Return False if it already exists."""
        staging_path = self._path(f"{staging_folder}/.{uuid4().hex}")
        target = self._path(path)
        if self._fs.getUri().getScheme() == "file":
            return _create_via_hard_link(
                Path(target.toUri().getPath()),
                content,
                Path(staging_path.toUri().getPath()),
            )
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        return not self._fs.exists(target) and self._fs.rename(staging_path, target)

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


def _create_via_hard_link(target: Path, content: str, staging_path: Path) -> bool:
    """Implement ``create_whole`` for local paths, where a rename would overwrite the target but a hard link won't."""
    staging_path.write_bytes(content.encode())
    try:
        target.hardlink_to(staging_path)
    except OSError:
        if target.exists():
            return False
        staging_path.rename(target)
    finally:
        staging_path.unlink(missing_ok=True)
    return True
