"""Versioned output directories. Updates publish a new version and never delete existing data."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hantally.sources import storage

_MANIFEST_FILE = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Version:
    path: str
    manifest: dict


class VersionedFolder:
    """A directory of numbered versions, starting at `v00000001`. Supports one writer at a time.

    A version is published once its manifest is written, and the latest published version is current.
    Readers therefore never see partial output, and an interrupted writer leaves the previous
    version in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def paths(self) -> list[str]:
        """List all version paths, including unpublished ones, oldest first."""
        names = storage.list_names(self.spark, self.root)
        return [
            f"{self.root}/{name}" for name in names if _VERSION_PATTERN.fullmatch(name)
        ]

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        for path in reversed(self.paths()):
            if storage.exists(self.spark, f"{path}/{_MANIFEST_FILE}"):
                return Version(
                    path,
                    json.loads(
                        storage.read_small_file(self.spark, f"{path}/{_MANIFEST_FILE}")
                    ),
                )
        return None

    def next_path(self) -> str:
        """Return the path for the next version. Numbers of abandoned versions are not reused."""
        version_numbers = [int(path[-8:]) for path in self.paths()]
        return f"{self.root}/v{max(version_numbers, default=0) + 1:08d}"

    def publish(self, path: str, manifest: dict | None = None) -> None:
        storage.write_small_file(
            self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest or {})
        )


def resolve_current(spark: SparkSession, path: str) -> str:
    """Resolve a path to its current version.

    A versioned directory resolves to its latest published version, and a name directly under one resolves
    to that name within the version. Any other path is returned unchanged.
    """
    if storage.exists(spark, path):
        current = VersionedFolder(spark, path).current()
        return current.path if current else path
    parent, _, name = path.rstrip("/").rpartition("/")
    current = VersionedFolder(spark, parent).current() if parent else None
    return f"{current.path}/{name}" if current else path
