"""File operations using the Hadoop FileSystem API, so paths resolve as they do in Spark."""

import posixpath
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileSystemClient:
    """Client for the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists at `location`."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def require(self, location: str) -> None:
        """Raise `FileNotFoundError` if `location` does not exist."""
        if not self.exists(location):
            raise FileNotFoundError(f"there is nothing at {location}")

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        fs, path = self._locate(directory)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self, location: str) -> int:
        """Return the file size in bytes."""
        fs, path = self._locate(location)
        return fs.getFileStatus(path).getLen()

    def total_size(self, directory: str) -> int:
        """Return the total size in bytes of all files under `directory`."""
        fs, path = self._locate(directory)
        return fs.getContentSummary(path).getLength()

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        self.create_bytes(location, text.encode())

    def create_bytes(self, location: str, content: bytes) -> None:
        """Write a new binary file, failing if it already exists."""
        fs, path = self._locate(location)
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_temporary_folder(self, location: str) -> None:
        """Create a directory that is deleted on application exit, failing if it already exists."""
        fs, path = self._locate(location)
        if fs.exists(path):
            raise FileExistsError(location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        fs, path = self._locate(target)
        if fs.exists(path):
            raise FileExistsError(target)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"could not move {source} to {target}")

    def archive(self, location: str, archive_dir: str, name: str | None = None) -> str:
        """Move a loaded file to `archive_dir` with a UTC timestamp suffix; return the new path."""
        stem, extension = posixpath.splitext(name or posixpath.basename(location))
        base_path = f"{archive_dir}/{stem}_{datetime.now(timezone.utc):%Y%m%d-%H%M%S}"
        target, copy_number = base_path + extension, 1
        while self.exists(target):
            copy_number += 1
            target = f"{base_path}-{copy_number}{extension}"
        self.move(location, target)
        return target


def iter_input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Return a lazy iterator over the size in bytes of each input file of `df`."""
    return map(FileSystemClient(df.sparkSession).size, map(unquote, df.inputFiles()))
