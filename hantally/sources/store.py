"""Parquet tables with exactly-once commits, for incremental and streaming jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from copy import deepcopy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hantally.sources import storage
from hantally.sources.tables import empty_table
from hantally.sources.versions import VersionedFolder

# Compact once a size tier has this many parts, so a row is rewritten only as its part grows eightfold.
MAX_PARTS = 8
_SMALLEST_TIER_BYTES = 1 << 20


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and merge strategy.

    `merge` reduces the union of existing rows and changes to the new rows. Its result must not
    depend on how the rows are grouped or ordered. Without it, changes are appended or, with
    `replace`, overwrite the existing rows.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    partition_by: str | None = None
    replace: bool = False


class TableStore:
    """A set of tables with atomic, idempotent commits.

    Each commit writes a new version whose manifest lists the Parquet directories ("parts") of every
    table and each source's last sequence number. Data and progress are published atomically, so a
    change replayed after a restart is detected, and a partial write is never read.

    A change is written as new parts, one per affected partition, and parts are merged on read.
    The cost of a commit is therefore roughly proportional to the change, and other partitions are untouched.
    """

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, TableSpec]):
        self.spark = spark
        self.tables = tables
        self.folder = VersionedFolder(spark, root)

    def read(self, name: str) -> DataFrame:
        """Read the table as of the last commit."""
        table = self.tables[name]
        parts = self._manifest()["parts"].get(name, [])
        if not parts:
            return empty_table(self.spark, table.schema)
        df = self._read_parts(table, parts)
        has_overlap = len({part["partition"] for part in parts}) < len(parts)
        return table.merge(df) if table.merge and has_overlap else df

    def read_touched(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Read only the table partitions affected by the changes."""
        partition_col = self.tables[name].partition_by
        return self.read(name).where(
            F.col(partition_col).isin(
                changes_df.agg(F.collect_set(partition_col)).first()[0]
            )
        )

    def has_applied(self, source: str, sequence: int = 0) -> bool:
        """Return whether the source has committed this sequence number or a later one."""
        return self._manifest()["applied"].get(source, -1) >= sequence

    def notes(self) -> dict[str, str]:
        """Return the note from each source's last commit."""
        return self._manifest()["notes"]

    def commit(
        self,
        changes: Mapping[str, DataFrame],
        source: str,
        sequence: int = 0,
        note: str = "",
        arranged: Collection[str] = (),
    ) -> bool:
        """Merge changes into the named tables. A replayed commit is a no-op and returns False.

        Changes to tables in `arranged` are written without merging or rebalancing. They must be pre-merged, and
        each task should hold rows of one table partition, because a task writes one file per partition it holds.
        """
        base_manifest = self._manifest()
        if base_manifest["applied"].get(source, -1) >= sequence:
            return False
        manifest = deepcopy(base_manifest)
        version_path = self.folder.next_path()
        for name, df in changes.items():
            table = self.tables[name]
            parts = [] if table.replace else manifest["parts"].get(name, [])
            parts = parts + self._write_parts(
                table, df, f"{version_path}/{name}", name in arranged
            )
            manifest["parts"][name] = self._fold_parts(
                table, parts, f"{version_path}/{name}-folded"
            )
        manifest["applied"][source], manifest["notes"][source] = sequence, note
        if self._manifest() != base_manifest:
            raise RuntimeError(
                f"another writer committed to {self.folder.root} meanwhile; nothing was changed"
            )
        self.folder.publish(version_path, manifest)
        return True

    def next_sequence(self, source: str) -> int:
        return self._manifest()["applied"].get(source, -1) + 1

    def superseded_versions(self) -> list[str]:
        """List older versions that the current manifest no longer references, for a retention job to delete."""
        current = self.folder.current()
        if current is None:
            return []
        referenced = {
            part["path"].split("/")[0]
            for parts in current.manifest["parts"].values()
            for part in parts
        }
        return [
            path
            for path in self.folder.paths()
            if path < current.path and path.rsplit("/")[-1] not in referenced
        ]

    def _manifest(self) -> dict:
        current = self.folder.current()
        return (
            current.manifest if current else {"parts": {}, "applied": {}, "notes": {}}
        )

    def _read_parts(self, table: TableSpec, parts: list[dict]) -> DataFrame:
        # These options enable partition discovery and pruning across versions in a single scan.
        options = (
            {"basePath": self.folder.root, "ignoreInvalidPartitionPaths": True}
            if table.partition_by
            else {}
        )
        reader = self.spark.read.schema(table.schema).options(**options)
        df = reader.parquet(*(f"{self.folder.root}/{part['path']}" for part in parts))
        return df.select(*StructType.fromDDL(table.schema).names)

    def _write_parts(
        self, table: TableSpec, df: DataFrame, path: str, write_as_is: bool = False
    ) -> list[dict]:
        if not write_as_is:
            if table.merge:
                df = table.merge(df)
            if table.partition_by:
                df = df.hint("rebalance", table.partition_by)
            elif not table.merge:
                df = df.hint("rebalance")
        df.write.parquet(path, partitionBy=table.partition_by)

        def build_entry(partition: str) -> dict:
            part_dir = f"{path}/{partition}"
            n_bytes = storage.size_in_bytes(self.spark, part_dir)
            return {
                "path": part_dir.removeprefix(f"{self.folder.root}/"),
                "partition": partition,
                "bytes": n_bytes,
            }

        if table.partition_by is None:
            return [build_entry("")]
        return [
            build_entry(name)
            for name in storage.list_names(self.spark, path)
            if name.startswith(table.partition_by)
        ]

    def _fold_parts(self, table: TableSpec, parts: list[dict], path: str) -> list[dict]:
        """Run size-tiered compaction within each partition and return the table's resulting parts."""
        tiers = defaultdict(list)
        for part in parts:
            tier = int(
                math.log(max(1, part["bytes"] / _SMALLEST_TIER_BYTES), MAX_PARTS)
            )
            tiers[part["partition"], tier].append(part)
        to_compact = [
            part
            for tier_parts in tiers.values()
            if len(tier_parts) >= MAX_PARTS
            for part in tier_parts
        ]
        unchanged = [
            part
            for tier_parts in tiers.values()
            if len(tier_parts) < MAX_PARTS
            for part in tier_parts
        ]
        return unchanged + (
            self._write_parts(table, self._read_parts(table, to_compact), path)
            if to_compact
            else []
        )
