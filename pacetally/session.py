"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Settings = Mapping[str, str | int | bool]

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Without this, Spark leaves a skewed join key in one task if the next operator could reuse the join's partitioning.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": True}


def build_session(
    app_name: str, master: str | None = None, settings: Settings | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_total_cores(spark: SparkSession) -> int:
    """Return how many tasks the cluster can run concurrently, including on executors not yet allocated."""
    executors = spark.conf.get(
        "spark.dynamicAllocation.maxExecutors",
        spark.conf.get("spark.executor.instances", "0"),
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(executors) * int(spark.conf.get("spark.executor.cores", "1")),
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of total cores and shuffle partitions, as the cluster may scale up."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


@contextmanager
def configured(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost cache blocks are recomputed from their lineage."""
    # Without this, AQE can't coalesce the small shuffle partitions of a cached result.
    with configured(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
