"""File system utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system for ``root``. All paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def url(self, relative_path: str) -> str:
        """Return the full path to pass to a Spark reader or writer."""
        return f"{self.root}/{relative_path}"

    def qualified(self, relative_path: str) -> str:
        """Return the fully qualified URI, including the scheme, for readers that don't use Spark's defaults."""
        return self._files.makeQualified(self._path(relative_path)).toString()

    def _path(self, relative_path: str):
        return self._hadoop_path(self.url(relative_path))

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path(relative_path))

    def require_root(self) -> None:
        """Raise ``FileNotFoundError`` if the root is missing, so a mistyped path isn't treated as empty input."""
        if not self.exists(""):
            raise FileNotFoundError(f"There is no folder {self.root}")

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it doesn't exist."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and any missing parents."""
        self._files.mkdirs(self._path(directory))

    def read_text(self, file_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(file_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, file_path: str, content: str | bytes) -> None:
        """Write a small file atomically via a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = posixpath.join(
            posixpath.dirname(file_path), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.move(temp_path, file_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the target already exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(self.url(target))
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {self.url(source)} to {self.url(target)}")
