"""A month-partitioned Parquet table with atomic commits, for jobs that must be restartable.

Each write puts its rows in a new directory, then commits a versioned manifest listing the current
directories of every month. A failure at any point leaves the previous manifest, and therefore the
previous table version, intact. Concurrent writers are not supported.

A micro-batch only appends a directory to each month it affects, and these are merged on read.
Tiered compaction merges each full level into one directory at the next level, so after n batches a
month has O(log n) directories and each row has been rewritten O(log n) times.
"""

from __future__ import annotations

import bisect
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from hailgrid.runtime.snapshots import create_snapshot
from hailgrid.sources.files import SharedPath

# Key in ``Manifest.notes`` for the ID of the last committed micro-batch.
LAST_BATCH = "last_batch"

# A version stays readable until this many newer versions have been committed.
RETAINED_VERSIONS = 2

_FOLDERS_PER_LEVEL = 4
_FOLDER_COLUMN = "part"

Transform = Callable[[DataFrame], DataFrame]

# Maps one month's data directories, relative to the table root, to their compaction levels.
Folders = dict[str, int]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version.

    Attributes:
        version: version number, 0 before the first write.
        folders: data directories of each non-empty month.
        stamps: fingerprint of the inputs used to build each replaced month.
        notes: custom metadata committed with the data, such as the loads applied.
    """

    version: int = 0
    folders: dict[str, Folders] = field(default_factory=dict)
    stamps: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been committed."""
        return batch_id <= self.notes.get(LAST_BATCH, -1)

    def folders_of(self, months: Iterable[str] | None = None) -> list[str]:
        """Return the data directories for the given months (default: all)."""
        selected_months = self.folders if months is None else sorted(set(months))
        return [
            folder
            for month in selected_months
            for folder in self.folders.get(month, ())
        ]


def _compact_all(folders: Folders) -> tuple[Folders, int]:
    return {}, 0


def _compact_full_levels(folders: Folders) -> tuple[Folders, int]:
    """Plan compaction for an append: return the directories to retain and the output's level."""
    levels, target_level = list(folders.values()), 0
    while levels.count(target_level) == _FOLDERS_PER_LEVEL - 1:
        target_level += 1
    return {
        path: level for path, level in folders.items() if level >= target_level
    }, target_level


class MonthlyTable:
    """A table with a fixed ``schema`` under ``folder``, partitioned by the string column ``month``.

    ``combine`` reduces any union of existing and new rows to the table's merged representation.
    Its result must not depend on how the rows were previously grouped or ordered.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        month: str = "month",
        combine: Transform = lambda rows: rows,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._month = month
        self._combine = combine
        # Maps each directory written by this instance to the last version that references it.
        self._made: dict[str, int] = {}

    def _manifest_path(self, version: int) -> SharedPath:
        return self._root / "manifests" / f"{version:010d}.json"

    def manifest(self) -> Manifest:
        """Load the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest_path(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        return (
            Manifest(**self._manifest_path(version).read_json())
            if version
            else Manifest()
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [(self._root / folder).uri for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(column.name).cast(column.dataType) for column in self._schema)
        )

    def read_parts(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given months (default: all) unmerged, so callers can filter before merging."""
        return self._scan(self.manifest().folders_of(months))

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the current merged rows, scanning only the given months (default: all)."""
        latest = self.manifest()
        selected = (
            latest.folders.keys()
            if months is None
            else latest.folders.keys() & set(months)
        )
        unmerged = {month for month in selected if len(latest.folders[month]) > 1}
        df = self._scan(latest.folders_of(selected - unmerged))
        if not unmerged:
            return df
        return df.union(
            self._typed(self._combine(self._scan(latest.folders_of(unmerged))))
        )

    def _write(self, base: Manifest, rows: DataFrame) -> dict[str, str]:
        """Write rows to an uncommitted location and return each month's data directory."""
        attempt_dir = f"data/{base.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        output_df = self._typed(rows).withColumn(_FOLDER_COLUMN, col(self._month))
        # Rebalance to avoid small files while still splitting large months.
        writer = output_df.hint("rebalance", _FOLDER_COLUMN).write.partitionBy(
            _FOLDER_COLUMN
        )
        writer.parquet((self._root / attempt_dir).uri)
        partitions = (self._root / attempt_dir).partitions(_FOLDER_COLUMN)
        return {month: f"{attempt_dir}/{name}" for month, name in partitions.items()}

    def _commit(
        self,
        base: Manifest,
        updates: Mapping[str, Folders],
        stamps: Mapping[str, str],
        metadata: Mapping[str, Any],
    ) -> None:
        """Commit the version after ``base``. Raises ``FileExistsError`` on a write conflict."""
        latest = Manifest(
            version=base.version + 1,
            folders={
                month: dirs
                for month, dirs in {**base.folders, **updates}.items()
                if dirs
            },
            stamps={**base.stamps, **stamps},
            notes={**base.notes, **metadata},
        )
        self._manifest_path(latest.version).write_json(asdict(latest))
        inherited = set(base.folders_of()) - self._made.keys()
        self._made |= dict.fromkeys(
            set(latest.folders_of()) - inherited, latest.version
        )
        self._expire(latest.version - RETAINED_VERSIONS)

    def _expire(self, version: int) -> None:
        """Delete directories written by this instance that are unreferenced after ``version``."""
        for folder in [
            folder for folder, last_used in self._made.items() if last_used <= version
        ]:
            del self._made[folder]
            path = self._root / folder
            (path if len(path.parent.names()) > 1 else path.parent).remove()

    def replace(self, rows: DataFrame, stamps: Mapping[str, str]) -> None:
        """Overwrite the month partitions in ``stamps`` with ``rows``, leaving others unchanged."""
        base = self.manifest()
        written = {
            month: {folder: 0} for month, folder in self._write(base, rows).items()
        }
        if unexpected := written.keys() - stamps.keys():
            raise ValueError(
                f"rows for months that are not being replaced: {sorted(unexpected)}"
            )
        self._commit(base, {month: {} for month in stamps} | written, stamps, {})

    def overwrite(self, rows: DataFrame, metadata: Mapping[str, Any]) -> None:
        """Overwrite the whole table with ``rows``, recording ``metadata`` in the same commit."""
        base = self.manifest()
        written = {
            month: {folder: 0} for month, folder in self._write(base, rows).items()
        }
        self._commit(
            base, {month: {} for month in base.folders} | written, {}, metadata
        )

    def _add(
        self,
        delta_df: DataFrame,
        plan_compaction: Callable[[Folders], tuple[Folders, int]],
        metadata: Mapping[str, Any],
    ) -> None:
        base = self.manifest()
        plans = {
            month: plan_compaction(folders) for month, folders in base.folders.items()
        }
        all_retained = {folder for retained, _ in plans.values() for folder in retained}
        if len(all_retained) < len(base.folders_of()):
            snapshot = create_snapshot(
                self._typed(delta_df), months=collect_set(self._month)
            )
            to_compact = sorted(
                set(base.folders_of(snapshot.totals["months"])) - all_retained
            )
            delta_df = self._combine(self._scan(to_compact).union(snapshot.rows))
        updates = {}
        for month, folder in self._write(base, delta_df).items():
            retained, level = plans.get(month, ({}, 0))
            updates[month] = {**retained, folder: level}
        self._commit(base, updates, {}, metadata)

    def merge(self, delta_df: DataFrame, metadata: Mapping[str, Any]) -> None:
        """Merge a bulk load by rewriting the affected months, and commit ``metadata`` with it.

        ``delta_df`` must already be combined, as it would be stored in an empty table.
        """
        self._add(delta_df, _compact_all, metadata)

    def merge_batch(self, delta_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping committed batches replayed after a restart."""
        if not self.manifest().has_batch(batch_id):
            self._add(delta_df, _compact_full_levels, {LAST_BATCH: batch_id})

    def superseded_folders(self) -> list[str]:
        """List the directories not referenced by the latest version, for cleanup.

        A writer deletes only its own output, so each restart may orphan a few directories.
        """
        latest = self.manifest()
        data_dir = self._root / "data"
        stored = {
            f"data/{attempt_dir}/{name}"
            for attempt_dir in data_dir.names()
            if int(attempt_dir.partition("-")[0]) <= latest.version
            for name in (data_dir / attempt_dir).names()
        }
        return [
            (self._root / folder).uri
            for folder in sorted(stored - {*latest.folders_of()})
        ]
