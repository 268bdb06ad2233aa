"""Cluster channels into segments by the duration, views and like rate of their videos."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import safe_divide, decimal_sum
from channelhouse.model import Tables
from channelhouse.reports.links import with_channel
from channelhouse.session import run_concurrently
from channelhouse.sources.scratch import checkpoint

FEATURES = ["log_duration", "log_views", "like_rate"]


def build_channel_profiles(warehouse: Tables) -> DataFrame:
    """Compute ``FEATURES`` per channel from videos with views and valid likes and duration."""
    views = F.col("view_count")
    likes = F.col("like_count")
    duration = F.col("duration_secs")
    playlist_totals = (
        warehouse.videos.filter((views > 0) & (likes >= 0) & (duration >= 0))
        .groupBy("playlist_id")
        .agg(
            F.count("*").alias("videos"),
            decimal_sum(views).alias("views"),
            decimal_sum(likes).alias("likes"),
            decimal_sum(duration).alias("duration"),
        )
    )
    return (
        with_channel(playlist_totals, warehouse)
        .groupBy("channel_id")
        .agg(
            F.log1p(safe_divide(F.sum("duration"), F.sum("videos"))).alias(
                "log_duration"
            ),
            F.log1p(safe_divide(F.sum("views"), F.sum("videos"))).alias("log_views"),
            safe_divide(F.sum("likes"), F.sum("views")).alias("like_rate"),
        )
    )


def segment_channels(
    warehouse: Tables, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each channel's profile and k-means ``segment``, with features scaled to unit variance.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is kept.
    """
    profiles = checkpoint(build_channel_profiles(warehouse))
    channel_count, *stddevs = profiles.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    if channel_count < 2:
        return profiles.withColumn("segment", F.lit(0))
    scaled_features = {
        f"scaled_{name}": F.col(name) / stddev if stddev > 1e-12 else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    features_df = assembler.transform(profiles.withColumns(scaled_features))

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01, solver="row")
        return kmeans.setPredictionCol("segment").fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*profiles.columns, "segment")
