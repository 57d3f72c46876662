"""File operations missing from the DataFrame API, for any storage that Spark supports."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path so that Spark readers do not treat a name like ``books [2024]`` as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def beside(self, base_file: str, path: str) -> str:
        """Resolve ``path`` against the parent directory of ``base_file`` and return it fully qualified."""
        return self.absolute(
            self._path(self._path(base_file).getParent(), path).toString()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return (
            self.exists(path) and self._files.getFileStatus(self._path(path)).isFile()
        )

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]

    def last_name(self, directory: str, suffix: str) -> str | None:
        """Return the lexicographically last entry name ending in ``suffix``, or None if nothing matches."""
        # Glob results are already sorted, so the number of JVM calls does not grow with the listing.
        matches = self._files.globStatus(
            self._path(f"{escape_glob(directory)}/*{suffix}")
        )
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(directory)).getLength()

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._files.mkdirs(self._path(directory))
        self._files.deleteOnExit(self._path(directory))

    @contextmanager
    def folder_for_now(self, directory: str) -> Iterator[None]:
        """Create a directory that is deleted when the context exits. It must not already exist."""
        self.make_temporary_folder(directory)
        try:
            yield
        finally:
            self._files.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file. It must not already exist."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, contents: bytes) -> None:
        """Write a small binary file. It must not already exist."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(contents)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a directory, creating parent directories as needed. The target must not already exist."""
        self._files.mkdirs(self._path(target).getParent())
        if not self.rename_if_absent(source, target):
            raise OSError(f"{source} could not be moved to {target}")

    def rename_if_absent(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether it was renamed."""
        return not self.exists(target) and self._files.rename(
            self._path(source), self._path(target)
        )
