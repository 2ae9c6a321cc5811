"""Access to folders and small files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file with the same guarantees as ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, contents: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        staging_path = self._draft(name)
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(bytearray(contents))
        finally:
            stream.close()
        self._publish(staging_path, name)

    def create_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Create a subfolder atomically by calling ``write`` on a hidden staging path and then renaming it."""
        staging_path = self._draft(name)
        write(staging_path.toString())
        self._publish(staging_path, name)

    def _draft(self, name: str) -> JavaObject:
        return self._path.suffix(f"/.{name}.{uuid.uuid4().hex}")

    def _publish(self, staging_path: JavaObject, name: str) -> None:
        if self.has(name) or not self._fs.rename(
            staging_path, self._path.suffix(f"/{name}")
        ):
            raise FileExistsError(f"{self._path}/{name} was created by another writer")
