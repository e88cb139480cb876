"""Working space on the shared storage named by ``spark.checkpoint.dir``, where it outlives any executor."""

import itertools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from pacetally.session import SKEW_JOIN_SETTINGS, configured
from pacetally.sources.filesystem import OwnFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pacetally-"))
    return checkpoint_dir or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create an empty scratch directory. It is cleaned up only when used as a context manager."""
    return OwnFolder(spark, get_checkpoint_root(spark), prefix)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a job output path that does not exist yet."""
    return f"{scratch_folder(spark, prefix)}/output"


def scratch_table(spark: SparkSession, name: str) -> str:
    """Create an empty database and return a qualified table name, or table prefix, in it."""
    folder = scratch_folder(spark, name)
    location = str(folder).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {folder.name} LOCATION '{location}'")
    return f"{folder.name}.{name}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by materializing them as Parquet on shared storage and reading them back.

    ``DataFrame.checkpoint`` would keep the size estimate of the plan that it replaces. In iterative self-joins those
    estimates multiply until planning stalls, whereas files have an exact size. Parquet is also compressed and columnar.
    """
    return Workspace(rows.sparkSession, "stage").save(rows)


class Workspace(OwnFolder):
    """A scratch directory for one computation's intermediate tables, which are deleted on exiting a ``with`` block."""

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        super().__init__(spark, parent or get_checkpoint_root(spark), prefix)
        self._numbers = itertools.count()

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like ``cut_lineage``, but only for the lifetime of the workspace."""
        path = f"{self}/{next(self._numbers)}"
        with configured(rows.sparkSession, SKEW_JOIN_SETTINGS):
            rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
