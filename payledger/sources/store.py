"""A Parquet store with atomic multi-table commits.

Jobs only write to new folders. Changes become visible when a small commit file listing every
table's folders is published, so a job that fails before then leaves the store unchanged:

    ROOT/TABLE/FOLDER/part-*.parquet
    ROOT/_commits/0000000007.json

Nothing is overwritten or deleted, so readers keep a consistent snapshot while later runs commit.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from payledger.errors import ConcurrentCommit
from payledger.sources.files import HadoopFiles
from payledger.sources.schemas import Table
from payledger.sources.scratch import HEX_CODEC, WriteResult, scratch_scope, write_table

# Commit files use paths relative to the root, so that a store can be moved or copied as a whole.
RELATIVE_ROOT = "."


def _rebase_path(path: str, old_root: str, new_root: str) -> str:
    """Rebase a path onto `new_root`, leaving paths outside `old_root` unchanged."""
    return (
        new_root + path.removeprefix(old_root)
        if path.startswith(f"{old_root}/")
        else path
    )


class Store:
    """The committed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = HadoopFiles(spark)
        self.root = self.files.qualify(str(root))

    def commit_path(self, version: int) -> str:
        """Return the path of the commit file that publishes a version."""
        return f"{self.root}/_commits/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version, using exponential search to avoid listing all commits."""

        def is_uncommitted(version: int) -> bool:
            return not self.files.exists(self.commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of the given version, defaulting to the latest."""
        return Snapshot(self, self.latest_version() if version is None else version)

    @contextmanager
    def transaction(self) -> Iterator["Draft"]:
        """Yield a draft of the next version and commit it if the block exits without an error."""
        with scratch_scope(self.spark):
            draft = Draft(self, self.latest_version())
            yield draft
            draft.commit()


class Snapshot:
    """One version of a store: its tables and key-value properties, such as the cursor."""

    def __init__(self, store: Store, version: int) -> None:
        self.store = store
        self.spark = store.spark
        self.version = version
        manifest = (
            json.loads(store.files.read_text(store.commit_path(version)))
            if version
            else {}
        )
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self.folders = {
            name: [
                _rebase_path(folder, RELATIVE_ROOT, store.root) for folder in folders
            ]
            for name, folders in manifest.get("tables", {}).items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.folders

    def read(self, table: Table, written: Column | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist.

        The `written` predicate is applied before changes are resolved, so old files can be skipped.
        If it matches one version of a row, it must match all later versions.
        """
        folders = self.folders.get(table.name, [])
        df = table.read(self.spark, *folders)
        if written is not None:
            df = df.filter(written)
        return (
            table.conform(table.resolve(df))
            if table.resolve and len(folders) > 1
            else df
        )


class Draft(Snapshot):
    """The next version of a store. Its writes are visible only to itself until committed."""

    def __init__(self, store: Store, version: int) -> None:
        super().__init__(store, version)
        self._unchanged = deepcopy((self.folders, self.properties))

    def new_path(self, table: Table) -> str:
        """Return a unique table path, so retries never collide with files from failed attempts."""
        return (
            f"{self.store.root}/{table.name}/{self.version + 1:010d}-{uuid4().hex[:12]}"
        )

    def _write(
        self, table: Table, df: DataFrame, **measures: Column
    ) -> tuple[str, WriteResult]:
        path = self.new_path(table)
        df = table.conform(df)
        if table.sorted_by:
            df = df.sortWithinPartitions(table.sorted_by)
        return path, write_table(df, path, codec=HEX_CODEC, **measures)

    def append(self, table: Table, df: DataFrame, **measures: Column) -> WriteResult:
        """Append rows to a table, creating it if it does not exist."""
        folder, result = self._write(table, df, **measures)
        folders = self.folders.setdefault(table.name, [])
        if result.count:
            folders.append(folder)
        return result

    def replace(self, table: Table, df: DataFrame, **measures: Column) -> WriteResult:
        """Replace the table's contents with `df`."""
        folder, result = self._write(table, df, **measures)
        self.folders[table.name] = [folder]
        return result

    def clear(self, table: Table) -> None:
        """Truncate the table, preserving its schema."""
        self.replace(table, table.read(self.spark))

    def adopt(self, table: Table, *paths: str) -> None:
        """Replace the table with existing Parquet files. Pass a folder only if it is immutable."""
        self.folders[table.name] = list(paths)

    def branch_from(self, source: Snapshot) -> None:
        """Shallow clone another store's snapshot, sharing its files without modifying them."""
        self.folders, self.properties = deepcopy((source.folders, source.properties))

    def drop(self, table_name: str) -> None:
        """Drop a table from the next version, if it exists."""
        self.folders.pop(table_name, None)

    def commit(self) -> None:
        """Commit any changes atomically. Raises `ConcurrentCommit` if another run commits first."""
        if (self.folders, self.properties) == self._unchanged:
            return
        tables = {
            name: [
                _rebase_path(folder, self.store.root, RELATIVE_ROOT)
                for folder in folders
            ]
            for name, folders in self.folders.items()
        }
        manifest = json.dumps(
            {"tables": tables, "properties": self.properties}, indent=1
        )
        try:
            self.store.files.publish_text(
                self.store.commit_path(self.version + 1), manifest
            )
        except FileExistsError as error:
            raise ConcurrentCommit(
                f"another run has committed to {self.store.root}"
            ) from error
