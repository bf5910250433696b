"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path_class(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths matching a glob pattern relative to this directory."""
        statuses = self._system.globStatus(self._below(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def write_text(self, name: str, text: str = "") -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._below(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._below(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename output files ending in ``old_suffix`` to end in ``new_suffix``."""
        for path in self.find(f"*{old_suffix}"):
            target = self._path_class(path.removesuffix(old_suffix) + new_suffix)
            if not self._system.rename(self._path_class(path), target):
                raise OSError(f"could not rename {path}")

    def _below(self, name: str):
        return self._path_class(f"{self.path}/{name}")
