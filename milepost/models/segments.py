"""K-means segmentation of drivers by driving style, for targeted driver training."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import with_known
from milepost.core.scratch import checkpoint_df
from milepost.functions.pings import is_idling, is_risky
from milepost.models.features import Scaling, assemble_features

STYLE_FEATURES = ("risk_rate", "idling_rate", "avg_velocity", "avg_mpg")
MIN_TASKS = 8
DRIVERS_PER_TASK = 1_000_000


def build_style_features(pings: DataFrame, driver_mpg: DataFrame) -> DataFrame:
    """Compute ``STYLE_FEATURES`` per driver, dropping drivers with any missing feature."""
    ping_stats = with_known(pings, "driverid").groupBy("driverid")
    ping_stats = ping_stats.agg(
        (F.count_if(is_risky()) / F.count("*")).alias("risk_rate"),
        (F.count_if(is_idling()) / F.count("*")).alias("idling_rate"),
        F.avg("velocity").alias("avg_velocity"),
    )
    return with_known(
        ping_stats.join(driver_mpg.select("driverid", "avg_mpg"), "driverid"),
        *STYLE_FEATURES,
    )


def driver_segments(
    pings: DataFrame, driver_mpg: DataFrame, k: int = 4, seed: int = 1
) -> DataFrame:
    """Return each driver's style features and assigned ``segment``, from 0 to ``k - 1``."""
    features = checkpoint_df(build_style_features(pings, driver_mpg))
    scaling = Scaling.of(features, STYLE_FEATURES)
    if not scaling.rows:
        return features.withColumn("segment", F.lit(0))

    def scale_and_assemble(df: DataFrame) -> DataFrame:
        return assemble_features(
            scaling.standardise(df, "z_"), [f"z_{name}" for name in STYLE_FEATURES]
        )

    # K-means samples its initial centroids per partition, so partitioning must depend only on the data.
    num_partitions = max(MIN_TASKS, math.ceil(scaling.rows / DRIVERS_PER_TASK))
    repartitioned = features.repartition(
        num_partitions, "driverid"
    ).sortWithinPartitions("driverid")
    k_means = KMeans(k=k, seed=seed, maxIter=100, tol=0.005, predictionCol="segment")
    model = k_means.fit(scale_and_assemble(repartitioned))
    return model.transform(scale_and_assemble(features)).select(
        *features.columns, "segment"
    )
