"""Versioned directories that producers append files to and a maintenance job rewrites.

Source files are never modified or deleted. A job writes their replacements under ``<folder>.revisions`` and then
publishes a numbered manifest of the replacements. Until that atomic rename, readers see the complete previous revision.
"""

import json
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    url_decode,
    when,
)

from pacetally.functions.text import BYTE_ORDER_MARK
from pacetally.functions.times import utc_date
from pacetally.sources.filesystem import OwnFolder, StoragePath
from pacetally.sources.text_files import small_file_settings

DATE_FOLDER = "compacted_date"
NO_DATE = "none"


class _VersionedFolder:
    """A directory at its latest revision. If two jobs revise it concurrently, the second to commit fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._published = StoragePath(spark, f"{self._root}.revisions/published")
        self._number = int(max(self._published.children(), default=0))
        self._note = (
            json.loads(self._note_file(self._number).read_text())
            if self._number
            else {}
        )

    def _note_file(self, version: int) -> StoragePath:
        return self._published / f"{version:012d}"

    def _folder(self, name: str) -> str:
        return f"{self._root}.revisions/{name}"

    def draft(self) -> AbstractContextManager[OwnFolder]:
        """Create a staging directory for rewritten files, which is deleted if the ``with`` block fails."""
        return OwnFolder(
            self._spark, f"{self._root}.revisions", "revision"
        ).removed_on_failure()

    def _publish(self, manifest: dict) -> None:
        self._note_file(self._number + 1).create(json.dumps(manifest))
        self._number, self._note = self._number + 1, manifest


class DatePartitionedTable(_VersionedFolder):
    """A Parquet directory compacted into date partitions. If ``schema`` is omitted, it is inferred from the files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        schema: str | None = None,
    ):
        super().__init__(spark, path)
        if self._note.get("time_column", time_column) != time_column:
            raise ValueError(
                f"{path} is compacted by {self._note['time_column']}, not by {time_column}"
            )
        self._time_column = time_column
        self._schema = schema

    def date_label(self) -> Column:
        """Return the partition value for a row's UTC date."""
        return coalesce(utc_date(self._time_column).cast("string"), lit(NO_DATE)).alias(
            DATE_FOLDER
        )

    def read(self) -> DataFrame:
        """Read all rows, both compacted and uncompacted."""
        return self.rows_of(self.new_files(), self._note.get("dates", {}))

    def read_date(self, day: date | None) -> DataFrame:
        """Read one UTC date, or rows with a null timestamp for ``None``. Other compacted partitions are pruned."""
        partition = str(day or NO_DATE)
        files = self.new_files()
        if not files and partition not in self._note.get("dates", {}):
            return self.read().limit(0)
        return self.rows_of(files, [partition]).where(self.date_label() == partition)

    def new_files(self) -> list[str]:
        """List the source files that have not been compacted yet."""
        return sorted(self._delivered() - set(self._note.get("absorbed", [])))

    def superseded_files(self) -> list[str]:
        """List the source files that are no longer read and can be expired."""
        return sorted(self._delivered() & set(self._note.get("absorbed", [])))

    def rows_of(self, files: list[str], partitions: Iterable[str] = ()) -> DataFrame:
        """Return the union of the given source files and compacted date partitions."""
        revision_by_date = self._note.get("dates", {})
        dfs = []
        partition_dirs = [
            f"{self._folder(revision_by_date[day])}/{DATE_FOLDER}={day}"
            for day in partitions
            if day in revision_by_date
        ]
        if files:
            dfs.append(
                self._scan(
                    [f"{self._root}/{file}" for file in files], basePath=str(self._root)
                )
            )
        if partition_dirs or not files:
            dfs.append(self._scan(partition_dirs))
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def absorb(
        self, files: list[str], partitions: Iterable[str], folder: OwnFolder
    ) -> None:
        """Commit a compaction: point ``partitions`` at ``folder``, which also contains the rows of ``files``."""
        dates = self._note.get("dates", {}) | dict.fromkeys(partitions, folder.name)
        self._publish(
            {
                "time_column": self._time_column,
                "dates": dates,
                "absorbed": self.superseded_files() + files,
            }
        )

    def _delivered(self) -> set[str]:
        """List source files as relative paths. Listing through Spark excludes a streaming sink's uncommitted files."""
        with small_file_settings(self._spark):
            uris = (
                self._spark.read.schema("unread int")
                .parquet(_escape_glob(str(self._root)))
                .inputFiles()
            )
        depth = len(_path_segments(self._root.uri()))
        return {"/".join(_path_segments(uri)[depth:]) for uri in uris}

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        reader = self._spark.read.options(mergeSchema=True, **options)
        with small_file_settings(self._spark):
            return (reader.schema(self._schema) if self._schema else reader).parquet(
                *map(_escape_glob, paths)
            )


class LogFolder(_VersionedFolder):
    """A directory of completed text logs. Rewritten logs are stored as numbered splits to allow parallel writes."""

    def read(self) -> DataFrame:
        """Read ``(log, piece, position, line)``. ``log`` is the file name; piece and position give the line order."""
        raw_paths = [
            _escape_glob(f"{self._root}/{name}")
            for name in self._root.children()
            if name not in self._note
        ]
        block_start = col("_metadata.file_block_start")
        position = struct(
            block_start.alias("block"), monotonically_increasing_id().alias("row")
        ).alias("position")
        # Spark percent-encodes the file name but leaves plus signs, which URL decoding would turn into spaces.
        file_name = url_decode(F.replace("_metadata.file_name", lit("+"), lit("%2B")))
        with small_file_settings(self._spark):
            dfs = [
                self._spark.read.text(raw_paths).select(
                    file_name, block_start, position, "value"
                )
            ]
            for revision in sorted(set(self._note.values())):
                names = [
                    name
                    for name, log_revision in self._note.items()
                    if log_revision == revision
                ]
                dfs.append(self._rewritten(revision, names, position))
        return reduce(DataFrame.union, filter(None, dfs)).toDF(
            "log", "piece", "position", "line"
        )

    def replace(self, lines: DataFrame, names: list[str]) -> None:
        """Overwrite the named logs with ``lines``, which has the schema of ``read``. Logs with no lines are emptied."""
        sort_columns = ["log", "piece", "position"]
        is_first_line = (
            row_number().over(Window.partitionBy("log", "piece").orderBy("position"))
            == 1
        )
        # Readers strip a file's leading byte-order mark, so prepend another if the first line starts with one.
        prefix = when(
            is_first_line & col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
        ).otherwise("")
        escaped = lines.where(col("log").isin(names)).withColumn(
            "line", concat(prefix, "line")
        )
        writer = (
            escaped.sortWithinPartitions(*sort_columns)
            .select("log", "piece", "line")
            .write.mode("append")
        )
        with self.draft() as folder:
            writer.option("maxRecordsPerFile", 0).partitionBy("log", "piece").text(
                str(folder)
            )
        self._publish(self._note | dict.fromkeys(names, folder.name))

    def superseded_files(self) -> list[str]:
        """List the source files that are no longer read and can be expired."""
        return [name for name in self._root.children() if name in self._note]

    def _rewritten(
        self, revision: str, names: list[str], position: Column
    ) -> DataFrame | None:
        folder = self._folder(revision)
        if not StoragePath(self._spark, folder).children():
            return None
        text_df = self._spark.read.schema(
            "value string, log string, piece bigint"
        ).text(_escape_glob(folder))
        return text_df.where(col("log").isin(names)).select(
            "log", "piece", position, "value"
        )


def _path_segments(uri: str) -> list[str]:
    return [unquote(segment) for segment in uri.split("/") if segment]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
