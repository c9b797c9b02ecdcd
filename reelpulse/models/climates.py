"""Cluster publishers by their reported temperature and humidity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.sorting import repartition_deterministically
from reelpulse.sources.scratch import cached, stage
from reelpulse.telemetry.readings import PUBLISHER_KEYS
from reelpulse.telemetry.series import distinct_readings

MEAN_COLUMNS = {"avg_temperature": "temperature", "avg_humidity": "humidity"}
PUBLISHERS_PER_TASK = 100_000


def cluster_climates(log: DataFrame, k: int = 4, n_init: int = 3) -> DataFrame:
    """Return each publisher's mean temperature, mean humidity and ``cluster``, numbered from coldest to warmest.

    K-means runs on the standardised means with ``n_init`` seeds, and the model with the lowest training cost is kept.
    """
    means = [F.avg(measure).alias(name) for name, measure in MEAN_COLUMNS.items()]
    publishers = stage(
        distinct_readings(log, list(MEAN_COLUMNS.values()))
        .groupBy(*PUBLISHER_KEYS)
        .agg(*means)
        .dropna()
    )
    stat_exprs = [F.struct(F.avg(name), F.stddev_pop(name)) for name in MEAN_COLUMNS]
    n_publishers, *stats = publishers.agg(F.count("*"), *stat_exprs).first()
    if n_publishers < 2:
        return publishers.withColumn("cluster", F.lit(0))

    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(MEAN_COLUMNS, stats)
    ]
    partitioned_df = repartition_deterministically(
        publishers, PUBLISHER_KEYS, n_publishers // PUBLISHERS_PER_TASK + 1
    )
    with cached(
        partitioned_df.withColumn("features", array_to_vector(F.array(*scaled)))
    ) as features_df:
        models = [
            KMeans(k=k, seed=seed, initSteps=3, maxIter=100, tol=1e-6).fit(features_df)
            for seed in range(n_init)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *publishers.columns, F.get(cluster_ids, "prediction").alias("cluster")
    )
