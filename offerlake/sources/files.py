"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Maps a folder URI to the relative paths that this process created under it. Only these paths are ever deleted.
_CREATED_PATHS: dict[str, set[str]] = {}


class Folder:
    """A folder on HDFS, in an object store or on a mounted disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def has(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return bool(self._system.globStatus(self._child(pattern)))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._child(pattern))
        if not matches:
            return []
        # Transfer all paths from the JVM as one string to avoid two Py4J calls per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def next_id(self, partition_key: str) -> str:
        """Return a new id for a `<partition_key>=<id>` subfolder. It sorts after earlier ids regardless of the clock."""
        numbers = (
            int(folder.partition("=")[2].partition("-")[0])
            for folder in self.find(f"{partition_key}=*")
        )
        return f"{max(numbers, default=0) + 1:010d}-{uuid.uuid4().hex}"

    def create(self) -> None:
        """Create the folder if it is missing."""
        self._system.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file, which must not exist yet."""
        self._system.create(self._child(name), False).close()

    def get(self, name: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def put(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a hidden temporary file and renaming it."""
        folder, _, file_name = f"./{name}".rpartition("/")
        temp_path = f"{folder}/.{file_name}.draft"
        stream = self._system.create(self._child(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder. Both paths are relative to this folder."""
        if not self._system.rename(self._child(src), self._child(dst)):
            raise OSError(f"Could not rename {src} to {dst} in {self._root.toString()}")

    def note_made(self, names: Iterable[str]) -> None:
        """Register files and folders that this process has just created, so `remove_if_made_here` can delete them."""
        _CREATED_PATHS.setdefault(self.uri, set()).update(names)

    def remove_if_made_here(self, name: str) -> bool:
        """Delete a file or folder only if this process created it. Return whether it was deleted."""
        created_paths = _CREATED_PATHS.get(self.uri, set())
        if name not in created_paths or not self._system.delete(
            self._child(name), True
        ):
            return False
        created_paths.remove(name)
        return True

    def _child(self, name: str):
        return self._path_type(self._root, name)
