"""Versioned directories and the Parquet snapshot tables built on them."""

from collections.abc import Callable, Collection, Iterable
from time import monotonic
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from tickloom.plans.scratch import cached
from tickloom.session import configure
from tickloom.sources.files import Folder
from tickloom.sources.loads import Load

# Retention period for superseded files, which lets in-flight readers finish.
RETAIN_SECONDS_SETTING = "spark.tickloom.retainSeconds"
RETAIN_SECONDS = 6 * 3600

_VERSION = "version-"
_PART = "part"
_WHOLE_TABLE = "all"


class VersionLog:
    """A commit log of sequentially numbered version directories.

    If two writers commit the same version, the second fails. The latest version's metadata records
    each source's last load, so data and progress are committed atomically. A marker points to a
    recent version so that readers do not have to list them all.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._markers = folder / "_recent"
        self._newest: dict[str, Any] = {"number": 0, "loads": {}}
        # Maps this writer's directories (latest version last) to when they became unreferenced.
        self._own: dict[str, float | None] = {}

    def current(self) -> dict[str, Any]:
        """Return the latest metadata, including ``number`` and the directory name, ``version``."""
        names = (
            self._markers.names() or self.folder.names(_VERSION) or [_version_name(0)]
        )
        number = max(int(names[-1].removeprefix(_VERSION)), self._newest["number"])
        while (self.folder / _version_name(number + 1)).exists():
            number += 1
        if number > self._newest["number"]:
            self._newest = (self.folder / _version_name(number)).note()
        return self._newest

    def has(self, load: Load) -> bool:
        return self.current()["loads"].get(load.source, -1) >= load.number

    def add(
        self, write_version: Callable[[Folder, dict], dict], load: Load | None = None
    ) -> None:
        """Commit the next version.

        ``write_version`` receives the staging directory and metadata, and returns metadata updates.
        """
        metadata = dict(self.current())
        metadata |= {
            "number": metadata["number"] + 1,
            "version": _version_name(metadata["number"] + 1),
        }
        metadata["loads"] = metadata["loads"] | (
            {load.source: load.number} if load else {}
        )
        version_dir = self.folder / metadata["version"]
        marker = self._markers / metadata["version"]
        version_dir.publish(
            lambda staging_dir: metadata | write_version(staging_dir, metadata)
        )
        self._own[version_dir.path] = None
        if not any(
            (self._markers / name).move_to(marker) for name in self._markers.names()
        ):
            marker.create()

    def tidy(
        self, active_paths: Iterable[str] = (), created_paths: Iterable[str] = ()
    ) -> None:
        """Delete this writer's unreferenced directories past retention. Call after `add`."""
        retention_seconds = float(
            self.folder.spark.conf.get(RETAIN_SECONDS_SETTING, str(RETAIN_SECONDS))
        )
        self._own = dict.fromkeys(created_paths) | self._own
        for path in set(list(self._own)[:-1]).difference(active_paths):
            self._own[path] = self._own[path] or monotonic()
            if monotonic() - self._own[path] >= retention_seconds:
                Folder(self.folder.spark, path).discard()
                del self._own[path]


class SnapshotTable:
    """A Parquet table whose partitions are overwritten atomically by committing a new version.

    ``partition`` must evaluate to a path-safe value, such as a date or an hour index.
    Each version stores only the partitions that changed.
    """

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.partition = partition
        self.versions = VersionLog(self.folder)

    def has(self, load: Load) -> bool:
        """Return whether ``load`` has already been committed."""
        return self.versions.has(load)

    def partitions(self) -> list[str]:
        return sorted(self.versions.current().get("partitions", {}))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.versions.current()["number"]:
            self.versions.add(
                lambda *_: {"schema": schema.jsonValue(), "partitions": {}}
            )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        metadata = self.versions.current()
        if "schema" not in metadata:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        paths = [
            f"{self.folder.path}/{version}/{_PART}={name}"
            for name, version in metadata["partitions"].items()
            if partitions is None or name in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )

    def replace(
        self,
        df: DataFrame,
        load: Load | None = None,
        partitions: Collection[str] | None = None,
        **extra_metadata: Any,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        previous_versions = self.versions.current().get("partitions", {})
        replaced = previous_versions if partitions is None else partitions
        partition_versions = {
            name: version
            for name, version in previous_versions.items()
            if name not in replaced
        }

        def write_version(staging_dir: Folder, metadata: dict) -> dict:
            output_df = df.withColumn(_PART, self._partition_name())
            output_df.write.mode("append").partitionBy(_PART).parquet(staging_dir.path)
            written = {name.split("=")[1] for name in staging_dir.names(f"{_PART}=")}
            if conflicts := written & partition_versions.keys():
                raise ValueError(
                    f"rows belong to partitions that are kept: {sorted(conflicts)}"
                )
            partition_versions.update(dict.fromkeys(written, metadata["version"]))
            return {
                "schema": df.schema.jsonValue(),
                "partitions": partition_versions,
                **extra_metadata,
            }

        self.versions.add(write_version, load)
        self.versions.tidy(
            f"{self.folder.path}/{version}" for version in partition_versions.values()
        )

    def upsert(
        self, changes: DataFrame, load: Load, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``changes`` into the affected partitions, unless ``load`` is already committed."""
        if self.has(load):
            return
        self.create(changes.schema)
        if self.partition is None:
            self.replace(merge(changes.unionByName(self.read())), load)
            return
        with cached(changes):
            partitions = changes.agg(collect_set(self._partition_name())).first()[0]
            self.replace(
                merge(changes.unionByName(self.read(partitions))), load, partitions
            )

    def _partition_name(self) -> Column:
        return (
            lit(_WHOLE_TABLE)
            if self.partition is None
            else self.partition.cast("string")
        )


def _version_name(number: int) -> str:
    return f"{_VERSION}{number:012d}"
