"""Job health metrics collected through Spark observations, without an extra pass over the data."""

import logging
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pacetally.session import configured

log = logging.getLogger(__name__)

# This AQE rule prunes empty stages from the plan, along with the metrics that would explain why they are empty.
_KEEP_EMPTY_STAGES = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


class Counters:
    """Context manager that collects metrics from DataFrames observed and then written inside it.

    ``totals`` is populated and logged on a successful exit. A stage retried after executor loss is counted again, so
    use the totals for monitoring only.
    """

    def __init__(self, spark: SparkSession):
        self.totals: dict[str, int] = {}
        self._spark = spark
        self._observations: list[Observation] = []
        self._settings = ExitStack()

    def watch(self, df: DataFrame, *metrics: Column) -> DataFrame:
        """Return ``df`` with an observation attached, so its next action also computes the named aggregates."""
        self._observations.append(Observation())
        return df.observe(self._observations[-1], *metrics)

    def __enter__(self) -> "Counters":
        self._settings.enter_context(configured(self._spark, _KEEP_EMPTY_STAGES))
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        self._settings.close()
        if exc_type is None:
            for observation in self._observations:
                self.totals.update(observation.get)
            log.info("counted %s", self.totals)
