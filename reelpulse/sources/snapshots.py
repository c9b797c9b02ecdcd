"""Versioned Parquet tables with atomic updates for incremental jobs.

An update writes new folders, then commits a small version file (a manifest of the table's current folders). Readers
use the latest version file, so a partial update is never visible. The file also stores the job's progress, such as
its last batch, which makes loads idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelpulse.sources.files import ManagedFolder, SharedPath, limit_listing_parallelism
from reelpulse.sources.tables import empty_table

# Compact existing data with later changes once those changes reach a quarter of its size.
REWRITE_RATIO = 4
# Number of recent versions to retain, so that an update does not delete files that a reader is still using.
KEPT_VERSIONS = 10

CombineFn = Callable[[DataFrame], DataFrame]
# Maps a partition's folders to their sizes in bytes, oldest first.
Folders = dict[str, int]


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    partitions: dict[str, Folders] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)

    def top_folders(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for folders in self.partitions.values()
            for folder in folders
        }


class VersionPointer:
    """Tracks a table's current folders and job progress through atomically committed version files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._version = (self._newest_versions(1) or [_TableVersion()])[0]
        self._last_uses: dict[ManagedFolder, int] = {}
        self._withdrawals: deque[Callable[[], object]] = deque()

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._version.number > 0

    @property
    def progress(self) -> dict:
        """The job progress metadata accumulated across commits."""
        return self._version.progress

    def unused_folders(self) -> list[str]:
        """List folders from earlier runs that no retained version references. Delete only while no job is writing."""
        referenced = {
            folder
            for version in self._newest_versions(KEPT_VERSIONS)
            for folder in version.top_folders()
        }
        names = SharedPath(self._spark, self._path).names()
        return [
            f"{self._path}/{name}"
            for name in names
            if name.startswith("v") and name not in referenced
        ]

    def _newest_versions(self, count: int) -> list[_TableVersion]:
        folder = f"{self._path}/_versions"
        names = [
            name
            for name in SharedPath(self._spark, folder).names()
            if name.endswith(".json")
        ]
        manifests = [
            SharedPath(self._spark, f"{folder}/{name}").read_text()
            for name in names[-count:]
        ]
        return [_TableVersion(**json.loads(manifest)) for manifest in manifests]

    def _scan(self, partitions: Iterable[Folders], schema: StructType) -> DataFrame:
        paths = [
            f"{self._path}/{folder}" for folders in partitions for folder in folders
        ]
        with limit_listing_parallelism(self._spark):
            return (
                self._spark.read.schema(schema).parquet(*paths)
                if paths
                else empty_table(self._spark, schema)
            )

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self._path}")
        return StructType.fromJson(self._version.schema)

    def _new_folder(self) -> ManagedFolder:
        folder = ManagedFolder(self._spark, self._path, f"v{self._version.number + 1}")
        self._last_uses[folder] = -KEPT_VERSIONS
        return folder

    def _publish(
        self, schema: StructType, partitions: dict[str, Folders], progress: dict
    ) -> None:
        """Commit a new version, then delete files written by this instance that no retained version needs."""
        version = _TableVersion(
            self._version.number + 1,
            schema.jsonValue(),
            partitions,
            self.progress | progress,
        )
        version_file = SharedPath(
            self._spark, f"{self._path}/_versions/{version.number:012}.json"
        )
        self._withdrawals.append(version_file.publish_text(json.dumps(asdict(version))))
        if len(self._withdrawals) > KEPT_VERSIONS:
            self._withdrawals.popleft()()
        self._version, referenced = version, version.top_folders()
        for folder, last_used_version in list(self._last_uses.items()):
            if folder.name in referenced:
                self._last_uses[folder] = version.number
            elif last_used_version <= version.number - KEPT_VERSIONS:
                folder.remove()
                del self._last_uses[folder]


class SnapshotTable(VersionPointer):
    """A snapshot of the table at ``path``, as of when this instance opened or last updated it.

    ``combine`` merges changes by reducing rows to one per key. It must give the same result whether it is applied to
    all rows at once or to partially reduced results. ``partition`` is a date expression derived from the key. It
    partitions the table so that a merge only touches the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFn | None = None,
        partition: Column | None = None,
    ):
        super().__init__(spark, path)
        self._combine = combine
        self._partition = partition

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the named partitions, merging uncompacted changes on read."""
        schema = self._schema()
        selected = [
            folders
            for name, folders in self._version.partitions.items()
            if partitions is None or name in partitions
        ]
        compacted_df = self._scan(
            [folders for folders in selected if len(folders) == 1], schema
        )
        uncompacted = [folders for folders in selected if len(folders) > 1]
        if uncompacted and self._combine is None:
            raise ValueError(
                f"{self._path} holds changes that only its job's own reader can apply"
            )
        return (
            compacted_df.unionByName(self._combine(self._scan(uncompacted, schema)))
            if uncompacted
            else compacted_df
        )

    def replace(self, rows: DataFrame, **progress: object) -> None:
        """Overwrite the table with ``rows`` and record ``progress`` in the same commit."""
        self._publish(rows.schema, self._write(rows), progress)

    def merge(self, changes_df: DataFrame, **progress: object) -> list[str]:
        """Merge ``changes_df``, record ``progress`` in the same commit, and return the affected partitions.

        Changes that are small relative to the existing data are stored separately and compacted once more accumulate.
        The amortized cost of a merge therefore scales with the size of the changes rather than the table.
        """
        combined_df = self._combine(changes_df)
        existing = self._version.partitions
        updated = {
            name: existing.get(name, {}) | added
            for name, added in self._write(combined_df).items()
        }
        to_compact = {
            name: selected
            for name, folders in updated.items()
            if len(selected := _select_folders_to_compact(folders)) > 1
        }
        if to_compact:
            for name, compacted in self._write(
                self._combine(self._scan(to_compact.values(), combined_df.schema))
            ).items():
                retained = {
                    folder: size
                    for folder, size in updated[name].items()
                    if folder not in to_compact[name]
                }
                updated[name] = retained | compacted
        self._publish(combined_df.schema, existing | updated, progress)
        return sorted(updated)

    def _write(self, rows: DataFrame) -> dict[str, Folders]:
        folder = self._new_folder()
        if self._partition is None:
            rows.write.parquet(folder.location)
            partition_paths = {"all": folder.name}
        else:
            partitioned_df = rows.withColumn("part", self._partition).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(folder.location)
            names = [
                name.removeprefix("part=")
                for name in folder.names()
                if name.startswith("part=")
            ]
            partition_paths = {name: f"{folder.name}/part={name}" for name in names}
        sizes = {
            path: SharedPath(self._spark, f"{self._path}/{path}").size()
            for path in partition_paths.values()
        }
        return {name: {path: sizes[path]} for name, path in partition_paths.items()}


def _select_folders_to_compact(folders: Folders) -> Folders:
    """Select folders newest first, stopping before one over ``REWRITE_RATIO`` times the total size selected so far."""
    selected: Folders = {}
    for folder, size in reversed(folders.items()):
        if selected and size > REWRITE_RATIO * sum(selected.values()):
            break
        selected[folder] = size
    return selected
