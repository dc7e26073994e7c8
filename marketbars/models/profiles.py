"""Clustering of instruments by intraday volume profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    min_by,
    struct,
    transform,
    try_element_at,
)

from marketbars.functions.days import DAY_MS, HOUR_MS
from marketbars.functions.numbers import floor_div
from marketbars.schemas import INSTRUMENT
from marketbars.session import checkpoint

HOURS = range(24)


def volume_profiles(bars: DataFrame) -> DataFrame:
    """Compute each instrument's share of volume per UTC hour (`profile`) and its `peak_hour` (earliest on ties)."""
    hour = floor_div(col("t") % DAY_MS, HOUR_MS).alias("hour")
    hourly = bars.filter((col("t") > 0) & (col("v") > 0)).groupBy(*INSTRUMENT, hour)
    volumes = hourly.agg(F.sum(col("v").cast("decimal(28,0)")).alias("v"))
    instruments = volumes.groupBy(*INSTRUMENT).agg(
        map_from_entries(collect_list(struct("hour", col("v").cast("double")))).alias(
            "by_hour"
        ),
        F.sum(col("v").cast("double")).alias("total"),
        min_by("hour", struct(-col("v"), "hour")).cast("int").alias("peak_hour"),
    )
    profile = transform(
        lit(list(HOURS)),
        lambda h: coalesce(try_element_at("by_hour", h) / col("total"), lit(0.0)),
    )
    return instruments.select(*INSTRUMENT, "peak_hour", profile.alias("profile"))


def with_clusters(
    profiles: DataFrame, *, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each profile a `cluster` using k-means."""
    vectors = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    if vectors.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    model = KMeans(
        k=clusters, seed=seed, maxIter=50, solver="row", predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's number of `instruments` and mean `profile`."""
    mean_profile = array(*(avg(col("profile")[hour]) for hour in HOURS))
    return clustered.groupBy("cluster").agg(
        count("*").alias("instruments"), mean_profile.alias("profile")
    )
