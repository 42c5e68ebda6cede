"""Write-once folders and their manifests, on any file system that Spark can write to.

Plain Parquet has no transactions, so each write goes to a new folder and is committed by a small
manifest. Nothing is ever overwritten or deleted. Each location supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A wrapper around a path and its Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI of the path."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def byte_count(self) -> int:
        """Return the total size in bytes of the files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as file:
            return file.readAllBytes().decode()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising FileExistsError if it already exists."""
        temp_path = self._path.suffix(f"/{name}.{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as file:
            file.write(text.encode())
        if self.holds(name) or not self._files.rename(
            temp_path, self._path.suffix(f"/{name}")
        ):
            raise FileExistsError(f"another writer has created {name} in {self._path}")


class ManifestLog:
    """A location's JSON manifests, numbered consecutively from 1 to avoid directory listings."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, f"{location}/_manifests")

    def count(self) -> int:
        """Find the latest manifest number by exponential search; return 0 if there is none."""

        def is_missing(version: int) -> bool:
            return not self._folder.holds(f"{version:09d}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"{version:09d}.json"))

    def add(self, version: int, manifest: dict) -> None:
        self._folder.add_text(f"{version:09d}.json", json.dumps(manifest))


def new_version_folder_name(version: int) -> str:
    """Return a unique folder name for a version, so retries don't collide with failed attempts."""
    return f"v{version:09d}-{uuid.uuid4().hex[:8]}"


class Version(NamedTuple):
    """A committed write. A partial version is a delta on earlier versions, not a replacement.

    The tag is an idempotency key that lets a restarted job recognise completed work.
    """

    path: str
    tag: str
    is_partial: bool


class VersionLog:
    """The commit log of the versions written to one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._manifests = ManifestLog(spark, location)

    def _entries(self, version: int) -> list[list]:
        return self._manifests.read(version)["current"] if version else []

    def _version(self, folder_name: str, tag: str, is_partial: bool) -> Version:
        return Version(f"{self.location}/{folder_name}", tag, is_partial)

    def newest_first(self) -> Iterator[Version]:
        for version in range(self._manifests.count(), 0, -1):
            yield self._version(*self._entries(version)[0])

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> list[Version]:
        """Return the current snapshot's versions, from the latest back to the last full write."""
        return [
            self._version(*entry) for entry in self._entries(self._manifests.count())
        ]

    def add(
        self, writer: DataFrameWriter, tag: str = "", is_partial: bool = False
    ) -> Version:
        """Write to a new folder and commit it as the next version."""
        version = self._manifests.count() + 1
        entry = [new_version_folder_name(version), tag, is_partial]
        writer.save(self._version(*entry).path)
        previous_entries = self._entries(version - 1) if is_partial else []
        self._manifests.add(version, {"current": [entry, *previous_entries]})
        return self._version(*entry)
