"""Tables published in whole versions.

A published table is a folder of data folders (``published=<id>/...``) and a
numbered list in ``_versions`` for each version, which names the partition
folders that belong to it. Publishing writes new data folders first and then one
small list, which appears all at once. So readers find the last whole version
whenever they look, a run that stops anywhere changes nothing, and partitions
that stay as they are need no copying. A list also carries notes, such as how far
a stream has got, which thereby always agree with the data.

One writer at a time is assumed; a second one that publishes the same number fails.

Data that only older versions use is removed if this process wrote it. What
earlier runs left is never removed here: :meth:`PublishedTable.superseded` names it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTS = "_versions"
PUBLISHED = "published"
# The current version and the one before it, which running readers may still use.
KEPT_VERSIONS = 2

# Partition folders and version lists that this process wrote, by table.
_written_here: dict[str, set[str]] = {}


class PublishConflict(RuntimeError):
    """Another writer has published the same version."""


@dataclass(frozen=True)
class Version:
    number: int
    schema: T.StructType
    partition_by: tuple[str, ...]
    folders: tuple[str, ...]
    notes: Mapping[str, object] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({"schema": self.schema.jsonValue(), "partition_by": self.partition_by, "folders": self.folders, "notes": dict(self.notes)})


def partition_values(folder: str) -> dict[str, str]:
    """``{'grain': 'W', 'period_id': '202501'}`` of a partition folder."""
    pairs = [part.split("=", 1) for part in folder.split("/")[1:]]
    return {k: v for k, v in pairs}


class PublishedTable:
    """A table under ``path`` that changes from one whole version to the next."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _names(self, folder: str) -> list[str]:
        where = self._at(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(where)] if self._fs.exists(where) else []

    def numbers(self) -> list[int]:
        """The numbers of all versions listed, in order."""
        return sorted(int(n.removesuffix(".json")) for n in self._names(LISTS) if n.removesuffix(".json").isdigit())

    def version(self, number: int) -> Version:
        stream = self._fs.open(self._at(f"{LISTS}/{number}.json"))
        try:
            stored = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(number, T.StructType.fromJson(stored["schema"]), tuple(stored["partition_by"]), tuple(stored["folders"]), stored["notes"])

    def current(self) -> Version | None:
        """The version that readers see; ``None`` before the first one."""
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def read(self, version: Version | None = None, only: Callable[[dict[str, str]], bool] | None = None) -> DataFrame:
        """The rows of ``version``, or of the current one; ``only`` chooses partitions by their values."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        folders = [f for f in version.folders if only is None or only(partition_values(f))]
        if not folders:
            return self.spark.createDataFrame([], version.schema)
        reader = self.spark.read.schema(version.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{f}" for f in folders]).select(*version.schema.names)

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), *, keep: Callable[[dict[str, str]], bool] | None = None,
        notes: Mapping[str, object] | None = None, clustered: bool = False,
    ) -> Version:
        """Make ``df``, with the current version's partitions that ``keep`` accepts, the next version.

        ``df`` may read the current version. Rows are dealt out by partition
        first unless they are ``clustered`` so already.
        """
        before = self.current()
        number = before.number + 1 if before else 1
        data = f"{PUBLISHED}={number}-{uuid.uuid4().hex[:12]}"
        writer = (df if clustered or not partition_by else df.hint("rebalance", *partition_by)).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.path}/{data}")
        written = self._leaves(data, len(partition_by))
        own = _written_here.setdefault(self.path, set())
        own.update(written)
        kept = [f for f in before.folders if keep(partition_values(f))] if before and keep else []
        version = Version(number, df.schema, tuple(partition_by), (*kept, *written), dict(notes or {}))
        self._list(version)
        own.add(f"{LISTS}/{number}.json")
        self._clean_up()
        return version

    def _leaves(self, folder: str, depth: int) -> list[str]:
        if not depth:
            return [folder]
        return [leaf for name in sorted(self._names(folder)) if "=" in name for leaf in self._leaves(f"{folder}/{name}", depth - 1)]

    def _list(self, version: Version) -> None:
        """Write the version's list under another name and give it its own at once."""
        target, draft = self._at(f"{LISTS}/{version.number}.json"), self._at(f"{LISTS}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(version.to_json().encode()))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            self._fs.delete(draft, False)
            raise PublishConflict(f"version {version.number} of {self.path} exists already")

    def _unused(self) -> tuple[list[str], set[str]]:
        numbers = self.numbers()
        recent = {f for n in numbers[-KEPT_VERSIONS:] for f in self.version(n).folders}
        return [f"{LISTS}/{n}.json" for n in numbers[:-KEPT_VERSIONS]], recent

    def _clean_up(self) -> None:
        own = _written_here[self.path]
        lists, recent = self._unused()
        for name in sorted(own):
            if name in lists or (name.startswith(PUBLISHED) and name not in recent):
                self._fs.delete(self._at(name), True)
                own.discard(name)

    def superseded(self) -> list[str]:
        """Partition folders and lists that neither the current version nor the one before it uses, for a retention job to remove."""
        lists, recent = self._unused()
        version = self.current()
        depth = len(version.partition_by) if version else 0
        folders = [leaf for top in self._names("") if top.startswith(f"{PUBLISHED}=") for leaf in self._leaves(top, depth)]
        return [f"{self.path}/{name}" for name in (*lists, *(f for f in folders if f not in recent))]
