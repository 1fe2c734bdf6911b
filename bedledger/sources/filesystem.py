"""File system operations that Spark's readers and writers don't provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from bedledger.errors import InvalidInputError


def escape_globs(path: str) -> str:
    """Escape glob characters such as `[` so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system at `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """List the sorted names in a folder, if it exists, excluding those hidden from Spark."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        """Create the folder and its parents if they don't exist."""
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def remove_folder(self, folder: str) -> None:
        """Delete a folder recursively."""
        self._fs.delete(self._path(folder), True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` when the `with` block succeeds.

    The existing folder is never deleted. It is moved to a sibling `_replaced/` folder as a backup,
    or left in place if the block raises.
    """
    fs = FileSystem(spark, folder)
    parent, unique_name = posixpath.split(
        f"{fs.absolute(folder)}-{uuid.uuid4().hex[:12]}"
    )
    staging_path = f"{parent}/_draft-{unique_name}"
    backup_path = f"{parent}/_replaced/{unique_name}"
    try:
        yield staging_path
        if fs.exists(folder):
            fs.make_folder(posixpath.dirname(backup_path))
            fs.rename(folder, backup_path)
        fs.rename(staging_path, folder)
    except BaseException:
        fs.remove_folder(staging_path)
        if fs.exists(backup_path) and not fs.exists(folder):
            fs.rename(backup_path, folder)
        raise


def resolve_input_path(spark: SparkSession, path: str) -> str:
    """Validate that a user-supplied path exists and return it fully qualified."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise InvalidInputError(f"there is no file or folder at {path}")
    return fs.absolute(path)
