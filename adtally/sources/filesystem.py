"""Directory listings and small-file I/O on any file system Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Without these options, Hadoop writes a checksum file next to each local file. That doubles the I/O cost of small
# files and fails for names that contain a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class FileEntry:
    name: str
    is_file: bool
    n_bytes: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in RAW_LOCAL_FS_OPTIONS.items():
            hadoop_conf.set(key, value)
        self._fs = self._locate().getFileSystem(hadoop_conf)

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return a file's fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._locate(name)).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._list(subfolder))

    def entries(self) -> list[FileEntry]:
        return [
            FileEntry(
                status.getPath().getName(),
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._list()
        ]

    def _list(self, subfolder: str = ""):
        return (
            self._fs.listStatus(self._locate(subfolder))
            if self.exists(subfolder)
            else []
        )

    def read(self, name: str, n_bytes: int | None = None) -> bytes:
        """Read a small file in full, or the first ``n_bytes`` of any file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(
                stream.readAllBytes() if n_bytes is None else stream.readNBytes(n_bytes)
            )
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` rather than overwriting an existing file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.rename(temp_name, name)
        except FileExistsError:
            self._fs.delete(self._locate(temp_name), False)
            raise

    def rename(self, src: str, dst: str) -> None:
        """Move a file or subfolder within the folder. An existing destination is never overwritten."""
        if self.exists(dst) or not self._fs.rename(
            self._locate(src), self._locate(dst)
        ):
            raise FileExistsError(f"{self.path}/{dst}")

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._locate(name), True)
