"""Directory operations on any file system accessible to Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory path on a Hadoop-compatible file system. The directory does not have to exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients not configured with the cluster's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self) -> list[str]:
        """Return the names of the direct children."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def numbers(self, partition_key: str) -> list[int]:
        """Return the values of children named ``<partition_key>=<number>``, in ascending order."""
        prefix = f"{partition_key}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def date_in_name_order(self) -> None:
        """Set the children's modification times to increase in the numeric order of their names."""
        file_system, path = self._resolve()
        children = {
            status.getPath().getName(): status
            for status in file_system.listStatus(path)
        }
        if len(children) > 1:
            latest_mtime = max(
                status.getModificationTime() for status in children.values()
            )
            for offset_ms, name in enumerate(
                sorted(children, key=lambda name: (len(name), name), reverse=True)
            ):
                file_system.setTimes(
                    children[name].getPath(), latest_mtime - offset_ms, -1
                )

    def draft(self) -> Folder:
        """Return a unique staging subdirectory that readers ignore until it is published."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: Folder) -> None:
        """Rename this directory to ``target`` so that all of its files become visible at once."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(f"{target} was already published")
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not publish {self} as {target}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories the caller created in this run."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
