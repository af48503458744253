"""Manage the landing, archive and failed folders for incoming order files."""

from __future__ import annotations

import itertools
import posixpath
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from orderlake.functions.rules import ORDER_FILE_PATTERN
from orderlake.sources.files import FileEntry, FileSystemClient


class LandingFolder:
    """The landing zone for order deliveries.

    A delivery is a file, or a folder of part files, moved in under its final name once fully
    written. `archive` and `failed` default to subfolders of the landing folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: str | None = None,
        failed: str | None = None,
    ):
        self.path = path
        self.archive_path = archive or posixpath.join(path, "archive")
        self.failed_path = failed or posixpath.join(path, "failed")
        self._files = FileSystemClient(spark)

    def waiting(self) -> list[FileEntry]:
        """List pending order files, including empty ones, in processing order (by name)."""
        entries = self._files.entries(self.path)
        return [
            entry for entry in entries if fnmatchcase(entry.name, ORDER_FILE_PATTERN)
        ]

    def archive(self, delivery: FileEntry) -> str:
        """Move a processed delivery to the archive and return its new path."""
        return self._move(delivery, self.archive_path)

    def set_aside(self, delivery: FileEntry, reason: str) -> str:
        """Quarantine a delivery in the failed folder and write `reason` to a sidecar file."""
        destination = self._move(delivery, self.failed_path)
        self._files.create_text(
            self._free_path(f"{destination}.reason.txt"), reason + "\n"
        )
        return destination

    def _move(self, delivery: FileEntry, folder: str) -> str:
        destination = self._free_path(posixpath.join(folder, delivery.name))
        self._files.move(delivery.path, destination)
        return destination

    def _free_path(self, path: str) -> str:
        """Return `path`, with a numeric suffix if needed to avoid overwriting an earlier delivery."""
        candidates = itertools.chain(
            [path], (f"{path}.{suffix}" for suffix in itertools.count(1))
        )
        return next(
            candidate for candidate in candidates if not self._files.exists(candidate)
        )
