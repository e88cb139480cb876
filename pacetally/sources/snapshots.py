"""Parquet tables with atomic merges.

Plain Spark can't overwrite a table while reading it, and an interrupted overwrite loses rows. Here a merge writes
to a new directory and then publishes a numbered manifest listing the directories that make up the table. Until that
atomic rename, readers and reruns see the complete previous version.

A ``SnapshotTable`` is copy-on-write: it rewrites the affected partitions, which suits updates clustered by period. A
``KeyedTable`` is merge-on-read: it appends only changed rows, which suits updates scattered across keys such as users.
"""

import dataclasses
import json
import threading
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from pacetally.session import cached
from pacetally.sources.filesystem import OwnFolder, StoragePath
from pacetally.sources.text_files import small_file_settings

RETAINED_VERSIONS = 100
MAX_LAYERS = 32

CombineFn = Callable[[DataFrame], DataFrame]

# File listing temporarily changes the session config, so it must be serialized across threads.
_LISTING = threading.Lock()


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    partitioning: str | None = None
    # Partition value -> directory, or delta layer directory -> size in bytes (oldest layer first).
    partitions: dict[str, str] = field(default_factory=dict)
    layers: dict[str, int] = field(default_factory=dict)
    ledger: str | None = None
    notes: dict[str, int] = field(default_factory=dict)

    def folders(self) -> set[str | None]:
        return {*self.partitions.values(), *self.layers, self.ledger}


class _MergedTable(ABC):
    """A single-writer table at ``path``. Readers must finish within ``retained`` subsequent commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str, retained: int):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._recent = deque([_Manifest()], maxlen=retained)
        self._written: list[OwnFolder] = []

    def merge(self, changes: DataFrame, combine_fn: CombineFn) -> None:
        """Merge ``changes`` with the stored rows they may affect, reducing to one row per key with ``combine_fn``."""
        base = self._latest()
        if not base.version:
            self._commit(
                base, combine_fn(changes.unionByName(self._scan([], self._schema)))
            )
            return
        with cached(changes):
            if not changes.isEmpty():
                self._commit(
                    base, combine_fn(changes.unionByName(self._affected(base, changes)))
                )

    def merge_once(self, changes: DataFrame, combine_fn: CombineFn) -> None:
        """Idempotently ``merge`` changes that must not be applied twice, such as increments to a sum.

        The extra string column ``source`` identifies the file or delivery that each change came from. Sources are
        recorded in the same commit as their changes, and sources that were already processed are skipped.
        """
        base = self._latest()
        applied_sources = self._scan(
            [f"{base.ledger}/ledger"] if base.ledger else [], "source string"
        )
        with cached(
            changes.join(applied_sources, "source", "left_anti")
        ) as new_changes:
            if not new_changes.isEmpty():
                merged = combine_fn(
                    new_changes.drop("source").unionByName(
                        self._affected(base, new_changes)
                    )
                )
                self._commit(
                    base,
                    merged,
                    ledger=applied_sources.union(
                        new_changes.select("source").distinct()
                    ),
                )

    @abstractmethod
    def _affected(self, base: _Manifest, changes: DataFrame) -> DataFrame:
        """Return the stored rows that must be rewritten together with ``changes``."""

    @abstractmethod
    def _write(self, base: _Manifest, rows: DataFrame, folder: OwnFolder) -> _Manifest:
        """Write ``rows`` and return a copy of ``base`` that references the new directory."""

    def _scan(self, folders: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self._root}/data/{folder}" for folder in folders]
        with _LISTING, small_file_settings(self._spark):
            rows = self._spark.read.schema(schema).parquet(*paths)
        # Unlike a scan of zero files, limit(0) is known to be empty, so Catalyst eliminates joins and unions with it.
        return rows if paths else rows.limit(0)

    def _manifest_file(self, version: int) -> StoragePath:
        return self._root / f"manifests/{version:012d}.json"

    def _latest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids listing them all."""
        version, step = self._recent[-1].version, 1
        while step:
            if self._manifest_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._recent[-1].version:
            self._recent.append(
                _Manifest(**json.loads(self._manifest_file(version).read_text()))
            )
        return self._recent[-1]

    def _commit(
        self, base: _Manifest, rows: DataFrame, ledger: DataFrame | None = None
    ) -> None:
        folder = OwnFolder(self._spark, f"{self._root}/data", f"v{base.version + 1}")
        self._written.append(folder)
        manifest = dataclasses.replace(
            self._write(base, rows, folder), version=base.version + 1
        )
        if ledger is not None:
            ledger.hint("rebalance").write.parquet(f"{folder}/ledger")
            manifest = dataclasses.replace(manifest, ledger=folder.name)
        self._manifest_file(manifest.version).create(
            json.dumps(dataclasses.asdict(manifest))
        )
        self._recent.append(manifest)
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        """Delete the directories written by this instance that no retained version references."""
        referenced = set().union(*(manifest.folders() for manifest in self._recent))
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)


class SnapshotTable(_MergedTable):
    """A copy-on-write table that rewrites whole partitions.

    ``partitioning`` is an integer-valued SQL expression over the key columns. An existing table keeps the
    partitioning it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: str = "0",
        retained: int = RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema, retained)
        self._partitioning = partitioning

    def read(self) -> DataFrame:
        return self._partitions(self._latest().partitions.items())

    def notes(self) -> dict[str, int]:
        """Return the commit metadata recorded by the last ``replace``."""
        return self._latest().notes

    def replace(self, rows: DataFrame, **notes: int) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(
            dataclasses.replace(
                self._latest(), partitions={}, ledger=None, notes=notes
            ),
            rows,
        )

    def _affected(self, base: _Manifest, changes: DataFrame) -> DataFrame:
        affected_partitions = set(
            changes.agg(collect_set(self._partition(base))).first()[0]
        )
        return self._partitions(
            entry
            for entry in base.partitions.items()
            if int(entry[0]) in affected_partitions
        )

    def _write(self, base: _Manifest, rows: DataFrame, folder: OwnFolder) -> _Manifest:
        partitioned = rows.select(*self._columns, self._partition(base)).hint(
            "rebalance", "partition"
        )
        partitioned.write.partitionBy("partition").parquet(f"{folder}/rows")
        written_partitions = {
            name.removeprefix("partition="): folder.name
            for name in (folder / "rows").children()
        }
        partitioning = base.partitioning or self._partitioning
        return dataclasses.replace(
            base,
            partitioning=partitioning,
            partitions=base.partitions | written_partitions,
        )

    def _partition(self, base: _Manifest) -> Column:
        return (
            expr(base.partitioning or self._partitioning)
            .cast("bigint")
            .alias("partition")
        )

    def _partitions(self, entries: Iterable[tuple[str, str]]) -> DataFrame:
        return self._scan(
            (f"{folder}/rows/partition={partition}" for partition, folder in entries),
            self._schema,
        )


class KeyedTable(_MergedTable):
    """A merge-on-read table with the non-null primary key ``keys``. Write cost is proportional to the rows changed.

    Each write adds a delta layer, and a key's current row is in the newest layer that contains the key. At
    ``MAX_LAYERS``, the newest layers are compacted into one, stopping at the first layer that exceeds their combined
    size. A row is therefore rewritten only about once each time the table doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        retained: int = RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema, retained)
        self._keys = list(keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key. The oldest layer, usually most of the table, isn't aggregated."""
        layers = list(self._latest().layers)
        deltas = self._layers(layers[1:])
        unchanged = self._layers(layers[:1]).join(deltas, self._keys, "left_anti")
        return self._current(deltas).unionByName(unchanged.drop("version"))

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have one row per key, without reading the table."""
        self._commit(self._latest(), changes)

    def _latest(self) -> _Manifest:
        manifest = super()._latest()
        if manifest.partitions:
            raise ValueError(
                f"{self._root} is a SnapshotTable; read it as one and upsert its rows at a new path"
            )
        return manifest

    def _affected(self, base: _Manifest, changes: DataFrame) -> DataFrame:
        return self._current(
            self._layers(base.layers).join(
                changes.select(*self._keys), self._keys, "left_semi"
            )
        )

    def _write(self, base: _Manifest, rows: DataFrame, folder: OwnFolder) -> _Manifest:
        layer = (
            rows.select(*self._columns)
            .to(StructType.fromDDL(self._schema))
            .hint("rebalance")
        )
        layer.withColumn("version", lit(base.version + 1).cast("bigint")).write.parquet(
            f"{folder}/rows"
        )
        return dataclasses.replace(
            base, layers=base.layers | {folder.name: folder.size()}
        )

    def _commit(
        self, base: _Manifest, rows: DataFrame, ledger: DataFrame | None = None
    ) -> None:
        super()._commit(base, rows, ledger)
        manifest = self._recent[-1]
        if len(manifest.layers) >= MAX_LAYERS:
            remaining, to_compact = dict(manifest.layers), {}
            while (
                len(to_compact) < 2
                or remaining
                and next(reversed(remaining.values())) <= sum(to_compact.values())
            ):
                to_compact.update([remaining.popitem()])
            super()._commit(
                dataclasses.replace(manifest, layers=remaining),
                self._current(self._layers(to_compact)),
            )

    def _layers(self, folders: Iterable[str]) -> DataFrame:
        return self._scan(
            (f"{folder}/rows" for folder in folders), f"{self._schema}, version bigint"
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self._keys)
            .agg(max_by(struct(*self._columns), "version").alias("row"))
            .select("row.*")
        )
