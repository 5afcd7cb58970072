"""Folder operations on any Hadoop-compatible file system, such as HDFS or an object store."""

import json
from collections.abc import Container

from pyspark.sql import SparkSession

# Parquet readers skip files whose names start with an underscore.
_METADATA_FILE = "_note.json"


class Folder:
    """A folder path accessed through a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the total size of all files in the folder, in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    def write_note(self, metadata: dict) -> None:
        """Write metadata to a JSON sidecar file in the folder."""
        stream = self._files.create((self / _METADATA_FILE)._location, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()

    def read_note(self) -> dict:
        stream = self._files.open((self / _METADATA_FILE)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder, so that all of its files appear at ``target`` at once."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")


class OwnFolders:
    """A registry of folders created by this run. The library never deletes any other folders."""

    def __init__(self) -> None:
        self._folders: list[Folder] = []

    def claim(self, folder: Folder) -> Folder:
        """Register a folder before it is created. Raise ``FileExistsError`` if it already exists."""
        if folder.exists():
            raise FileExistsError(folder.path)
        self._folders.append(folder)
        return folder

    def remove(self, keep_latest: int = 0, in_use: Container[str] = ()) -> None:
        """Delete the registered folders, except for the ``keep_latest`` newest and those named in ``in_use``."""
        for folder in self._folders[: max(len(self._folders) - keep_latest, 0)]:
            if folder.name not in in_use:
                folder._files.delete(folder._location, True)
                self._folders.remove(folder)

    def hand_over(self, new_owner: "OwnFolders") -> None:
        """Transfer the registered folders to another registry in this run, which takes over their cleanup."""
        new_owner._folders += self._folders
        self._folders = []
