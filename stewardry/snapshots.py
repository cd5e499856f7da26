"""Atomic multi-table commits using versioned snapshots.

Parquet tables cannot be updated in place, so each change writes new folders and then one manifest
that lists them. Readers use the latest manifest, so they never see a partial commit::

    <root>/tables/<draft>/<table>/part-*.parquet
    <root>/_snapshots/<version>.json

A folder without manifests is version 0, in which each table is ``<root>/<table>.parquet``.
"""

import json
import re
from collections.abc import Mapping, Sequence
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Self
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stewardry import storage
from stewardry.concurrency import run_concurrently
from stewardry.errors import PublishConflict
from stewardry.schemas import TABLES, TableSet

_MANIFESTS = "_snapshots"

_own_folders: ContextVar[list[str]] = ContextVar("own_folders")


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a set of tables."""

    spark: SparkSession = field(repr=False, compare=False)
    root: str
    version: int
    folders: Mapping[str, Sequence[str]]
    notes: Mapping[str, Any]

    def read(self, table_name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as of this version. Passing ``schema`` skips schema inference."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*self.folders[table_name])


def open_snapshot(
    spark: SparkSession, root: str, version: int | None = None
) -> Snapshot:
    """Open the given version of the tables under ``root``, defaulting to the latest."""
    root = storage.qualify_path(spark, root)
    if version is None:
        version = _get_latest_version(spark, root)
    if version == 0:
        return Snapshot(
            spark, root, 0, {name: [f"{root}/{name}.parquet"] for name in TABLES}, {}
        )
    manifest = json.loads(storage.read_text(spark, _manifest_path(root, version)))
    folders = {
        table_name: [
            folder if urlparse(folder).scheme else f"{root}/{folder}"
            for folder in paths
        ]
        for table_name, paths in manifest["tables"].items()
    }
    return Snapshot(spark, root, version, folders, manifest["notes"])


class Draft:
    """The next version under ``root``, invisible to readers until it is committed.

    Tables that the draft does not write are inherited from ``base`` without being copied. A
    ``base`` from a different folder supersedes the existing snapshot under ``root``, which is only
    allowed for a rerun of the same ``job``.
    """

    def __init__(
        self, base: Snapshot, root: str | None = None, job: str | None = None
    ) -> None:
        self._spark, self._job = base.spark, job
        self._root = (
            base.root if root is None else storage.qualify_path(base.spark, root)
        )
        current = (
            base if self._root == base.root else open_snapshot(base.spark, self._root)
        )
        if current is not base and current.version and current.notes.get("job") != job:
            raise PublishConflict(
                f"this would hide what another job published in {self._root};"
                " read from that folder to build on it, or choose a new output folder"
            )
        self._version = current.version + 1
        self._folders = dict(base.folders)
        self._name = storage.generate_unique_name()
        self._own_folders = _own_folders.get([])

    def write(
        self,
        table_name: str,
        rows: DataFrame,
        keep: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Stage ``rows`` as the table's contents, appended to any existing folders in ``keep``."""
        folder = f"{self._root}/tables/{self._name}/{table_name}"
        rows.write.save(folder, file_format)
        self._own_folders.append(folder)
        self._folders[table_name] = [*keep, folder]

    def write_all(self, tables: TableSet) -> None:
        """Replace multiple tables, writing them concurrently."""
        run_concurrently(
            self._spark, [partial(self.write, name, df) for name, df in tables.items()]
        )

    def commit(self, notes: Mapping[str, Any] | None = None) -> Snapshot:
        """Publish the draft with ``notes`` as metadata. Fails if another writer committed first."""
        # Store folders under the root as relative paths so that the root can be copied or moved.
        relative_folders = {
            table_name: [folder.removeprefix(f"{self._root}/") for folder in folders]
            for table_name, folders in self._folders.items()
        }
        manifest = {
            "tables": relative_folders,
            "notes": {"job": self._job, **(notes or {})},
        }
        path = _manifest_path(self._root, self._version)
        try:
            storage.create_text_atomically(
                self._spark, path, json.dumps(manifest, indent=2)
            )
        except FileExistsError as error:
            raise PublishConflict(
                f"another writer has already published {path}"
            ) from error
        return Snapshot(
            self._spark, self._root, self._version, self._folders, manifest["notes"]
        )


def write_snapshot(
    tables: TableSet, base: Snapshot, root: str | None = None, job: str | None = None
) -> Snapshot:
    """Publish ``base`` with ``tables`` replaced, under ``root`` (default: ``base.root``)."""
    draft = Draft(base, root, job)
    draft.write_all(tables)
    return draft.commit()


def list_superseded_folders(
    spark: SparkSession, root: str, keep_versions: int = 1
) -> list[str]:
    """List table folders under ``root`` not referenced by its latest ``keep_versions`` versions.

    Purged rows remain in these folders until the folders are deleted. Call this only while no job
    is writing to ``root``. A snapshot under another root may still reference an older version.
    """
    latest = open_snapshot(spark, root)
    older_versions = range(max(1, latest.version - keep_versions + 1), latest.version)
    retained = [
        latest,
        *(open_snapshot(spark, root, version) for version in older_versions),
    ]
    in_use = {
        path
        for snapshot in retained
        for paths in snapshot.folders.values()
        for path in paths
    }
    return sorted(set(list_table_folders(spark, root)) - in_use)


def list_table_folders(spark: SparkSession, root: str) -> list[str]:
    """List every table folder written by a draft under ``root``, committed or not."""
    tables_root = f"{storage.qualify_path(spark, root)}/tables"
    return [
        f"{tables_root}/{draft_name}/{table_name}"
        for draft_name in storage.list_names(spark, tables_root)
        for table_name in storage.list_names(spark, f"{tables_root}/{draft_name}")
    ]


class TableFolderCleaner:
    """Context manager that tracks the table folders written in its block for later cleanup.

    It only deletes tracked folders, so input data and other runs' output are never affected.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._written: list[str] = []

    def __enter__(self) -> Self:
        self._token = _own_folders.set(self._written)
        return self

    def __exit__(self, *_: object) -> None:
        _own_folders.reset(self._token)

    def erasable(self) -> list[str]:
        """List the tracked folders under the root that its latest version does not reference."""
        superseded = list_superseded_folders(self._spark, self._root)
        return [folder for folder in self._written if folder in superseded]

    def erase(self) -> None:
        """Permanently delete :meth:`erasable` folders. The latest version always stays intact."""
        for folder in self.erasable():
            storage.remove_owned_folder(self._spark, folder)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/{_MANIFESTS}/{version:010d}.json"


def _get_latest_version(spark: SparkSession, root: str) -> int:
    names = storage.list_names(spark, f"{root}/{_MANIFESTS}")
    matches = [re.fullmatch(r"(\d+)\.json", name) for name in names]
    return max((int(match[1]) for match in matches if match), default=0)
