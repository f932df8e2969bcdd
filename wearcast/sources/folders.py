"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory path or URI accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: Folder) -> None:
        """Rename the directory. The target must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")
