"""Path and directory utilities for any file system supported by the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

# The directory name Spark uses for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


@dataclass(frozen=True)
class SharedPath:
    """A file or directory that Spark can read and write."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partition(self, column: str, value: str) -> SharedPath:
        """Return the path of the Hive-style partition directory ``column=value``."""
        return self / f"{column}={quote(value, safe='') or _NULL_PARTITION}"

    def partitions(self, column: str) -> dict[str, str]:
        """Map each partition value of ``column`` to its directory name."""
        prefix = f"{column}="
        names = (name for name in self.names() if name.startswith(prefix))
        dirs = {unquote(name.removeprefix(prefix)): name for name in names}
        return {
            "" if value == _NULL_PARTITION else value: name
            for value, name in dirs.items()
        }

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(f"{target.uri} exists")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the running job."""
        self._fs.delete(self._path, True)

    @contextmanager
    def staging(self) -> Iterator[SharedPath]:
        """Yield a unique hidden staging path in this directory and clean it up on exit."""
        staging_path = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path.remove()

    @contextmanager
    def publishing(self) -> Iterator[SharedPath]:
        """Yield a staging path that is renamed to this path only if the block succeeds.

        Output at the final path is therefore always complete, so a restarted job can rely on it.
        """
        if self.exists():
            raise FileExistsError(f"{self.uri} exists")
        with self.parent.staging() as staging_path:
            yield staging_path
            staging_path.move_to(self)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically."""
        with self.publishing() as staging_path:
            stream = self._fs.create(staging_path._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file atomically."""
        self.write_bytes(text.encode())

    def write_json(self, value: Any) -> None:
        """Write a small JSON document atomically."""
        self.write_text(json.dumps(value, indent=1))

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
