"""Atomically upsert into a Parquet dataset by key without rewriting it.

Each update is a new directory under ``<location>/_revisions`` that becomes visible only once Spark
commits it, so an interrupted write leaves either the old or the new contents. A single writer is
assumed. It deletes its own superseded revisions beyond the retention limit, but not those of
earlier runs; :meth:`VersionedTable.superseded` lists the ones that a retention job may delete.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from pixelfold.runtime import storage
from pixelfold.runtime.bounded import broadcast_if_small
from pixelfold.runtime.frames import create_empty_df
from pixelfold.runtime.skew import top_per_group
from pixelfold.sources.tables import DATA_FILE, FILE_ROW, scan_parquet, with_data_file

# Readers open at most this many change sets; beyond that, they are merged into one.
MAX_CHANGE_SETS = 16

# Changes are compacted into a new snapshot once they exceed this fraction of the current
# snapshot's size, which bounds write amplification to a constant factor.
FOLD_SHARE = 0.5

# A snapshot holds the whole table, "changes" one update, "merged" all updates since a snapshot.
_REVISION = re.compile(r"(?P<number>\d{10})-(snapshot|changes|merged)")


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table in which a later row replaces earlier rows with the same ``key``.

    A committed Parquet dataset at ``location`` itself serves as the initial snapshot; columns of
    ``schema`` missing from it read as null. Streaming sink output is read-only. The last ``retain``
    superseded revisions written by this instance are kept for in-flight readers.
    """

    spark: SparkSession
    location: str
    schema: str
    key: Sequence[str] = ()
    retain: int = 2 * MAX_CHANGE_SETS
    _own: storage.CreatedDirectories = field(
        default_factory=storage.CreatedDirectories, init=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        snapshot, _ = self._current()
        return snapshot is not None

    def required(self) -> VersionedTable:
        """Return this table, raising if it is missing instead of treating it as empty input."""
        if not self.exists():
            raise FileNotFoundError(f"No committed table at {self.location}")
        return self

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        return self.read_with_files().drop(DATA_FILE, FILE_ROW)

    def scan_files(self) -> DataFrame:
        """Scan the data files behind :meth:`read_with_files`, including superseded rows."""
        snapshot, change_sets = self.required()._current()
        df = self._scan(snapshot)
        return df.unionByName(self._scan(*change_sets)) if change_sets else df

    def read_with_files(self) -> DataFrame:
        """Like :meth:`read`, with the ``data_file`` and ``file_row`` of each row."""
        snapshot, change_sets = self._current()
        if snapshot is None:
            return create_empty_df(self.spark, f"{self.schema}, {DATA_FILE} string")
        df = self._scan(snapshot)
        if not change_sets:
            return df
        # Broadcasting the changed keys avoids shuffling the snapshot.
        changed_keys = broadcast_if_small(self._scan(*change_sets).select(*self.key))
        join_cond = [df[name].eqNullSafe(changed_keys[name]) for name in self.key]
        return df.join(changed_keys, join_cond, "left_anti").unionByName(
            self._latest(change_sets)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df, "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. It must contain at most one row per key."""
        snapshot, change_sets = self._current()
        if snapshot is None:
            self.replace(df)
            return
        change_sets.append(self._commit(df, "changes"))
        changed_bytes = sum(
            storage.get_size_bytes(self.spark, path) for path in change_sets
        )
        if changed_bytes > FOLD_SHARE * self._snapshot_bytes(snapshot):
            self.replace(self.read())
        elif len(change_sets) > MAX_CHANGE_SETS:
            self._commit(self._latest(change_sets).drop(DATA_FILE, FILE_ROW), "merged")

    def superseded(self) -> list[str]:
        """List the revision directories that new readers no longer open."""
        snapshot, change_sets = self._current()
        if snapshot is None:
            return []
        active_paths = [snapshot, *change_sets]
        # A revision newer than the last active one may be a write in progress.
        older_paths = [path for path in self._revisions() if path < active_paths[-1]]
        return [path for path in older_paths if path not in active_paths]

    @property
    def _folder(self) -> str:
        return storage.child(self.location, "_revisions")

    def _revisions(self) -> list[str]:
        names = storage.list_child_names(self.spark, self._folder)
        return [
            storage.child(self._folder, name)
            for name in names
            if _REVISION.fullmatch(name)
        ]

    def _current(self) -> tuple[str | None, list[str]]:
        """Return the latest committed snapshot and its subsequent change sets, oldest first."""
        spark, location = self.spark, self.location
        change_sets: list[str] = []
        has_all_changes = False
        for path in reversed(self._revisions()):
            if path.endswith("snapshot"):
                if storage.is_committed(spark, path):
                    return path, change_sets
            elif not has_all_changes and storage.is_committed(spark, path):
                change_sets.insert(0, path)
                has_all_changes = path.endswith("merged")
        if storage.is_committed(spark, location) or storage.is_stream_output(
            spark, location
        ):
            return location, change_sets
        return None, []

    def _snapshot_bytes(self, snapshot: str) -> int:
        size = storage.get_size_bytes(self.spark, snapshot)
        if snapshot == self.location:
            size -= storage.get_size_bytes(self.spark, self._folder)
        return size

    def _scan(self, *paths: str) -> DataFrame:
        # Exclude partition columns that Spark infers for the initial snapshot; revisions lack them.
        df = with_data_file(scan_parquet(self.spark, *paths, schema=self.schema))
        return df.select(*StructType.fromDDL(self.schema).names, DATA_FILE, FILE_ROW)

    def _latest(self, change_sets: list[str]) -> DataFrame:
        changes = self._scan(*change_sets)
        if len(change_sets) == 1:
            return changes
        return top_per_group(changes, self.key, [desc(DATA_FILE)], 1)

    def _commit(self, df: DataFrame, kind: str) -> str:
        if storage.is_stream_output(self.spark, self.location):
            raise ValueError(
                f"A revision would hide what a stream appends to {self.location}"
            )
        revisions = self._revisions()
        last_number = (
            int(_REVISION.fullmatch(revisions[-1].rsplit("/", 1)[1])["number"])
            if revisions
            else 0
        )
        revision_dir = storage.child(self._folder, f"{last_number + 1:010d}-{kind}")
        self._own.write(df, revision_dir)
        if len(revisions) > self.retain:
            superseded_paths = [
                path for path in reversed(self.superseded()) if path in self._own
            ]
            for path in superseded_paths[self.retain :]:
                self._own.remove(self.spark, path)
        return revision_dir


def filter_deleted_rows(df: DataFrame) -> DataFrame:
    """Filter out tombstone rows, marked by the ``deleted`` column, and drop that column."""
    return df.filter(~col("deleted").eqNullSafe(True)).drop("deleted")
