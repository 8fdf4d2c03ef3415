"""Paths on any file system that the Spark session can access, such as HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory, accessed via the Hadoop FileSystem API with the session's configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(
            self.spark, self.path.rstrip("/").removesuffix(self.name) or "."
        )

    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop_path()
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def data_names(self) -> list[str]:
        """Return the entry names in this directory, excluding the hidden ones that Spark's readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file. Raises ``OSError`` on failure."""
        try:
            file_system, path = self._resolve()
            stream = file_system.create(path, True)
            try:
                stream.write(bytearray(text, "utf-8"))
            finally:
                stream.close()
        except (Py4JJavaError, PySparkException) as error:
            raise OSError(f"cannot write {self.path}") from error

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory. The target must be on the same file system and must not exist."""
        file_system, path = self._resolve()
        destination = target._hadoop_path()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(path, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def working_folder(self, prefix: str) -> TemporaryFolder:
        """Create a temporary subdirectory named ``<prefix>.<random>``."""
        temp_dir = TemporaryFolder(
            self.spark, (self / f"{prefix}.{uuid.uuid4().hex}").path
        )
        temp_dir.make_folder()
        return temp_dir


class TemporaryFolder(HadoopPath):
    """A temporary directory, deleted on exit from a ``with`` block. A run only deletes its own temporary directories."""

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
