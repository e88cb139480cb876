"""Cluster members by their sleep, calorie intake and exercise."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from pacetally.session import cached
from pacetally.sources.scratch import cut_lineage

FEATURE_SOURCE_COLUMNS = {
    "mean_sleep": "hours_sleep",
    "mean_consumed": "calories_consumed",
    "mean_burned": "exercise_calories_burned",
}
# K-means can converge to a local optimum with two centroids in one cluster, so keep the best of several runs.
KMEANS_RUNS = 3


def segment_members(
    member_days: DataFrame, num_segments: int = 4, min_days: int = 7, seed: int = 0
) -> DataFrame:
    """Return each member's three mean readings and their ``segment``, assigned by k-means on the standardised means.

    Days missing any reading are dropped, as are members with fewer than ``min_days`` complete days.
    """
    means = (
        member_days.dropna(subset=list(FEATURE_SOURCE_COLUMNS.values()))
        .groupBy("member_id")
        .agg(
            count("*").alias("days"),
            *(
                avg(column).alias(name)
                for name, column in FEATURE_SOURCE_COLUMNS.items()
            )
        )
    )
    members = cut_lineage(means.where(col("days") >= min_days).drop("days"))
    stats = members.agg(
        *(
            struct(avg(name), stddev_pop(name)).alias(name)
            for name in FEATURE_SOURCE_COLUMNS
        )
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    ]
    if not z_scores:
        return members.withColumn("segment", lit(0))
    assembled = members.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(k=num_segments, maxIter=200, tol=2e-3, predictionCol="segment")
    with cached(assembled.select("features")) as features:
        models = [
            kmeans.setSeed(seed + run).fit(features) for run in range(KMEANS_RUNS)
        ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(assembled)
        .drop("features")
    )
