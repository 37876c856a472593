"""Cluster hosts by daily activity profile and forecast hourly log volume."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.clock import HOUR, add_microseconds
from loglens.operators.lines import deduplicate_records
from loglens.operators.timeline import placed_records
from loglens.settings import LEVELS, SEED
from loglens.sources.scratch import checkpoint

_HOURS = range(24)


def cluster_hosts(
    records: DataFrame, max_clusters: int = 4, n_init: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster hosts with k-means on the fraction of their records in each hour of the day.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used. Returns each host's
    ``n_records``, its ``cluster`` and its ``distance`` from the cluster centroid.
    """
    host_hours = deduplicate_records(
        placed_records(records), "host", F.hour("ts").alias("hour")
    )
    profile = F.array(
        *(F.expr(f"count_if(hour = {hour}) / count(*)") for hour in _HOURS)
    )
    profiles = checkpoint(
        host_hours.groupBy("host").agg(
            F.count("*").alias("n_records"), profile.alias("profile")
        )
    )

    # Spark's k-means fails if it is initialized with fewer than k distinct centroids.
    k = profiles.select("profile").distinct().limit(max_clusters).count()
    if k < 2:
        assignments = profiles.withColumn("cluster", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(k=k, initSteps=k, predictionCol="cluster")
        models = (kmeans.setSeed(seed + run).fit(features) for run in range(n_init))
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    centroid = F.array(*(F.expr(f"avg(profile[{hour}])") for hour in _HOURS))
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "host", "n_records", F.col("cluster").cast("long"), distance.alias("distance")
    )


def forecast_volume(records: DataFrame, start_date: date, days: int = 3) -> DataFrame:
    """Return ``n_forecast`` and ``n_actual`` per level and hour for ``days`` days, fitted on all days before ``start_date``.

    The forecast is the median weekday or weekend daily volume, multiplied by the average daily share of that
    level and hour. All days are weighted equally, so a single spike does not shift the baseline.
    """
    valid_records = records.filter(
        F.col("ts").isNotNull() & F.col("level").isin(*LEVELS)
    )
    group_keys = ["level", "day", "hour"]
    deduplicated = deduplicate_records(
        valid_records,
        "level",
        F.col("ts").cast("date").alias("day"),
        F.hour("ts").alias("hour"),
    )
    counts = checkpoint(deduplicated.groupBy(*group_keys).agg(F.count("*").alias("n")))

    history = counts.filter(F.col("day") < F.lit(start_date))
    daily_volumes = history.groupBy("day").agg(F.sum("n").alias("volume"))
    is_weekend = (F.weekday("day") >= 5).alias("is_weekend")
    median_volumes = daily_volumes.groupBy(is_weekend).agg(
        F.median("volume").alias("volume")
    )
    shares = (
        history.join(daily_volumes, "day")
        .groupBy("level", "hour")
        .agg(F.sum(F.col("n") / F.col("volume")).alias("share"))
        .withColumn("share", F.col("share") / daily_volumes.agg(F.count("*")).scalar())
    )
    baseline_volume = F.coalesce(
        "volume", daily_volumes.agg(F.median("volume")).scalar()
    )

    grid = records.sparkSession.range(days * len(_HOURS), numPartitions=1).select(
        F.explode(F.lit(list(LEVELS))).alias("level"),
        F.date_add(F.lit(start_date), (F.col("id") / len(_HOURS)).cast("int")).alias(
            "day"
        ),
        (F.col("id") % len(_HOURS)).alias("hour"),
    )
    return (
        grid.select("*", is_weekend)
        .join(counts, group_keys, "left")
        .join(shares, ["level", "hour"], "left")
        .join(median_volumes, "is_weekend", "left")
        .select(
            "level",
            add_microseconds(
                F.col("day").cast("timestamp_ntz"), F.col("hour") * HOUR
            ).alias("hour_start"),
            F.coalesce("n", F.lit(0)).alias("n_actual"),
            F.coalesce(baseline_volume * F.col("share"), F.lit(0.0)).alias(
                "n_forecast"
            ),
        )
    )
