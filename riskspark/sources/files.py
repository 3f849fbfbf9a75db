"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Return a file name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def safe_folder_name(text: str) -> str:
    """Return a short, path-safe slug with a hash suffix that distinguishes case variants."""
    slug = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")[:40] or "model"
    return f"{slug}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


class Folder:
    """A folder at a path or URI. Files are written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def locate(self, name: str = "") -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder or an entry in it."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        fs, path = self.locate(name)
        return fs.exists(path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden files such as in-progress writes."""
        fs, path = self.locate()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        fs, path = self.locate()
        fs.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename the folder atomically; ``target`` must not exist."""
        fs, source = self.locate()
        destination = target.locate()[1]
        if fs.exists(destination) or not fs.rename(source, destination):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write to a hidden temporary file, then rename it to ``name``."""
        temp_file = self / unique_name(".draft")
        fs, path = temp_file.locate()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_bytes(self, name: str) -> bytes:
        """Read a file's contents as bytes."""
        fs, path = self.locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a new JSON file."""
        self.write_bytes(name, json.dumps(document, indent=1).encode())

    def read_json(self, name: str) -> Any:
        """Parse a JSON file."""
        return json.loads(self.read_bytes(name))

    def write_arrow(self, name: str, table: pa.Table) -> None:
        """Write an in-memory Arrow table, such as a model, as a single Parquet file."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write_bytes(name, buffer.getvalue().to_pybytes())

    def read_arrow(self, name: str) -> pa.Table:
        """Load a file written by :meth:`write_arrow`."""
        return pq.read_table(pa.BufferReader(self.read_bytes(name)))


class ManifestLog:
    """A log of versioned JSON manifests; the latest describes the folder's current contents.

    Data is written to a new subfolder and then committed in a new manifest. If a run fails between
    the two steps, readers see no change. Assumes a single writer at a time.
    """

    def __init__(self, folder: Folder) -> None:
        self._notes = folder / "_versions"
        self._newest: tuple[int, dict[str, Any]] | None = None

    def newest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its manifest, or ``(0, {})`` if the log is empty."""
        if self._newest is None or self._notes.has(self._name(self._newest[0] + 1)):
            names = self._notes.names()
            version = int(names[-1].removesuffix(".json")) if names else 0
            self._newest = version, self._notes.read_json(names[-1]) if names else {}
        return self._newest

    def commit(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as ``version``; fails if another writer has already committed it."""
        self._notes.write_json(self._name(version), manifest)
        self._newest = version, manifest

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
