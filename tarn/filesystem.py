"""File operations not covered by the DataFrame API, for any Hadoop-compatible filesystem."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from copy import copy
from datetime import UTC, datetime
from typing import NamedTuple, TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Subject = TypeVar("Subject")
Answer = TypeVar("Answer")

_MAX_CONCURRENT_REQUESTS = 16


def map_concurrently(
    func: Callable[[Subject], Answer], items: Iterable[Subject]
) -> list[Answer]:
    """Apply `func` to each item in a thread pool, since storage requests are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


class Entry(NamedTuple):
    """Metadata for a file or directory in a listing."""

    uri: str
    name: str
    is_folder: bool
    size: int
    modified: datetime


class Location:
    """A fully qualified file or directory path, which need not exist."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        path = self._path_class(uri)
        self.filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self.filesystem.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.uri = f"{self.uri}/{name}".rstrip("/")
        return child

    @property
    def parent(self) -> Location:
        directory = copy(self)
        directory.uri = self.uri.rpartition("/")[0]
        return directory

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def hadoop_path(self) -> JavaObject:
        return self._path_class(self.uri)

    @property
    def path(self) -> str:
        """The URI without its scheme and authority."""
        return self.hadoop_path.toUri().getPath().rstrip("/")

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the total bytes of all files under this directory, or 0 if it does not exist."""
        if not self.exists():
            return 0
        return self.filesystem.getContentSummary(self.hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self.filesystem.globStatus((self / pattern).hadoop_path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def any_data_file(self) -> str | None:
        """Return the name of a non-empty, non-hidden file in this directory, or None.

        Listing stops at the first match, so a directory with a million files costs one request.
        """
        statuses = self.filesystem.listStatusIterator(self.hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if not is_hidden(name) and status.isFile() and status.getLen() > 0:
                return name
        return None

    def hides_checksums(self) -> bool:
        """Return whether the filesystem keeps checksum files that only its raw filesystem lists."""
        checksum_fs_class = getattr(
            self._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        return checksum_fs_class._java_lang_class.isInstance(self.filesystem)

    def walk(
        self, should_descend: Callable[[str], bool] = lambda name: True
    ) -> Iterator[Entry]:
        """Recursively yield files, plus any directories for which `should_descend` is false."""
        if not self.exists():
            return
        filesystem = self.filesystem
        if self.hides_checksums():
            filesystem = filesystem.getRawFileSystem()

        def walk_directory(directory: Location) -> Iterator[Entry]:
            statuses = filesystem.listStatusIterator(directory.hadoop_path)
            while statuses.hasNext():
                status = statuses.next()
                child = directory / status.getPath().getName()
                is_directory = status.isDirectory()
                if is_directory and should_descend(child.name):
                    yield from walk_directory(child)
                else:
                    modified = datetime.fromtimestamp(
                        status.getModificationTime() / 1000, UTC
                    )
                    yield Entry(
                        child.uri, child.name, is_directory, status.getLen(), modified
                    )

        yield from walk_directory(self)

    def holds_bytes(self) -> bool:
        """Return whether this is or contains a non-empty file, ignoring checksum files."""
        return any(
            entry.size and not entry.name.endswith(".crc") for entry in self.walk()
        )

    def move_to(self, target: Location) -> bool:
        """Move this file without overwriting. Return False if `target` already exists."""
        if target.exists():
            return False
        self.filesystem.mkdirs(target.parent.hadoop_path)
        if not self.filesystem.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")
        return True

    def read_text(self) -> str:
        with closing(self.filesystem.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self.filesystem.create(self.hadoop_path)) as stream:
            stream.write(text.encode())

    def mark(self, name: str) -> None:
        """Create an empty marker file in this directory."""
        self.filesystem.create((self / name).hadoop_path, False).close()
