"""File system operations for output tables on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class AppendOnlyFolder:
    """A directory whose entries are added atomically and never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        # Fetch each listing as a single string; one Py4J call per entry would be far slower.
        self._as_text = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._root = self._path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._at(name))

    def files(self, name: str = ".") -> list[tuple[str, int]]:
        """List file names and sizes in this directory or a given subdirectory, sorted by name."""
        listing = self._as_text(self._files.listStatus(self._at(name)))
        matches = re.findall(r"/([^/;]+); isDirectory=false; length=(\d+)", listing)
        return sorted((file, int(size)) for file, size in matches)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        with closing(self._files.open(self._at(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        with self.adding(name) as staging_path, closing(
            self._files.create(self._path(staging_path))
        ) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry to the relative path ``new_name``, which must not exist."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise OSError(
                f"Could not move {self.path}/{name} to {new_name}; is another writer on?"
            )

    def date_in_order(self) -> None:
        """Set increasing modification times on this directory's files, in file name order."""
        for name, _ in self.files():
            time.sleep(0.001)
            self._files.setTimes(self._at(name), time.time_ns() // 1_000_000, -1)

    def find(self, glob: str, pattern: str) -> list:
        """Return sorted matches of the regex ``pattern`` at the end of paths matching ``glob``."""
        statuses = self._files.globStatus(self._at(glob))
        if statuses is None:
            return []
        listing = self._as_text(self._hadoop.FileUtil.stat2Paths(statuses))
        return sorted(re.findall(rf"/{pattern}[,}}]", listing))

    @contextmanager
    def adding(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, and rename it to ``name`` if the block succeeds."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self.move(staging_name, name)

    def _at(self, name: str) -> object:
        return self._path(self._root, name)
