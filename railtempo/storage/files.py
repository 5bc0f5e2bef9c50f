"""File operations that the DataFrame API lacks, for any file system Spark supports."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for libraries that don't use Spark's default file system."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to `directory`."""
        statuses = self._statuses(directory, pattern)
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def sizes(self, directory: str, pattern: str) -> list[int]:
        """Return the size in bytes of each file under `directory` that matches a glob pattern."""
        return [status.getLen() for status in self._statuses(directory, pattern)]

    def _statuses(self, directory: str, pattern: str) -> list:
        return list(
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def create_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def remove_scratch(self, path: str) -> None:
        """Recursively delete a table that this run wrote to its own temporary directory."""
        self._system.delete(self._path(path), True)
