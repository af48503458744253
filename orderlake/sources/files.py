"""List folders, move files and write small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. `modified` is in milliseconds since the epoch."""

    path: str
    size: int
    modified: int
    is_folder: bool

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


class FileSystemClient:
    """A Hadoop FileSystem wrapper that uses the Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def describe(self, path: str) -> FileEntry:
        """Return the metadata for `path`. Raise FileNotFoundError if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"no such file or folder: {path}")
        return _to_file_entry(fs.getFileStatus(hadoop_path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's entries sorted by name, excluding the hidden ones that Spark ignores."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        all_entries = (_to_file_entry(status) for status in fs.listStatus(hadoop_path))
        visible_entries = (
            entry
            for entry in all_entries
            if not entry.name.startswith(_HIDDEN_PREFIXES)
        )
        return sorted(visible_entries, key=lambda entry: entry.name)

    def require_only(self, folder: str, pattern: str) -> None:
        """Guard an overwrite: raise FileExistsError if a visible entry does not match `pattern`."""
        if unexpected := [
            name for name in self.names(folder) if not fnmatchcase(name, pattern)
        ]:
            raise FileExistsError(
                f"{folder} holds {unexpected[0]}, which is no part of an export"
            )

    def names(self, folder: str) -> list[str]:
        """Return the names of `entries`, fetched in bulk to avoid a JVM round trip per entry."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        base_names = map(posixpath.basename, listing.split("\0"))
        return sorted(
            name
            for name in base_names
            if name and not name.startswith(_HIDDEN_PREFIXES)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder. Raise FileExistsError if `destination` already exists."""
        fs, target = self._locate(destination)
        if fs.exists(target):
            raise FileExistsError(f"{destination} already exists")
        fs.mkdirs(target.getParent())
        if not fs.rename(self._locate(source)[1], target):
            raise OSError(f"could not move {source} to {destination}")

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a text file, decompressing it if necessary."""
        with self._open(path) as reader:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), None
            )

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing to a temporary path and renaming it."""
        temp_path = temp_sibling_path(path)
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(folder)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {folder}")
        fs.deleteOnExit(hadoop_path)
        return folder

    @cached_property
    def _settings(self) -> Any:
        return self._spark._jsparkSession.sessionState().newHadoopConf()

    @cached_property
    def _path_class(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark.sparkContext._jvm, class_name)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    @contextmanager
    def _open(self, path: str) -> Iterator[Any]:
        fs, hadoop_path = self._locate(path)
        codec_factory_class = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory_class(self._settings).getCodec(hadoop_path)
        with closing(fs.open(hadoop_path)) as stream:
            decompressed_stream = (
                stream if codec is None else codec.createInputStream(stream)
            )
            reader = self._java("java.io.InputStreamReader")(
                decompressed_stream, "UTF-8"
            )
            yield self._java("java.io.BufferedReader")(reader)


def temp_sibling_path(path: str) -> str:
    """Return a unique hidden path in the same folder, to write to before renaming to `path`."""
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")


def _to_file_entry(status: Any) -> FileEntry:
    return FileEntry(
        path=status.getPath().toString(),
        size=status.getLen(),
        modified=status.getModificationTime(),
        is_folder=status.isDirectory(),
    )
