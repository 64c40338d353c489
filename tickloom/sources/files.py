"""Directory operations on any Hadoop-compatible file system."""

import json
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_METADATA_FILE = "_note.json"
_STAGING_DIR = "_staging"


class Folder:
    """A directory that can be published atomically, with a JSON metadata file beside its data.

    Like Spark's own streaming checkpoints, this relies on atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Folder") -> bool:
        return self._fs.rename(self._path, target._path)

    def contents(self) -> tuple[int, int]:
        """Return the number of files under this path and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def note(self) -> Any:
        """Read the JSON metadata that was published with this directory."""
        stream = self._fs.open((self / _METADATA_FILE)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, write_fn: Callable[["Folder"], Any]) -> None:
        """Run ``write_fn`` on a hidden staging directory, then atomically rename it to this path.

        The return value of ``write_fn``, unless None, is saved as metadata. If the write fails or
        the application crashes, this directory is not created.
        """
        staging_name = uuid4().hex
        staging_dir = self.parent / f"{_STAGING_DIR}/{staging_name}"
        staging_dir.create()
        try:
            metadata = write_fn(staging_dir)
            if metadata is not None:
                staging_dir._write_note(metadata)
            # If another writer just created the target, the rename nests the staging directory in it.
            if (
                self.exists()
                or not staging_dir.move_to(self)
                or (staging_dir := self / staging_name).exists()
            ):
                raise FileExistsError(f"{self.path} was published by another writer")
        except Exception:
            staging_dir.discard()
            raise

    def remember(self, compute_fn: Callable[[], Any]) -> Any:
        """Return the persisted value, calling ``compute_fn`` and saving its result on first use."""
        if not self.exists():
            self.publish(lambda _: {"value": compute_fn()})
        return self.note()["value"]

    def discard(self, at_exit: bool = False) -> None:
        """Delete this directory recursively. Use only if the caller created it in this run."""
        if at_exit:
            self._fs.deleteOnExit(self._path)
        else:
            self._fs.delete(self._path, True)

    def _write_note(self, metadata: Any) -> None:
        stream = self._fs.create((self / _METADATA_FILE)._path, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
