"""Predict each video's view count as a baseline for evaluating its actual views."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.walltime import midnight
from channelhouse.model import Tables
from channelhouse.operators.joins import lookup
from channelhouse.reports.links import playlist_channels
from channelhouse.sources.scratch import checkpoint

# Shrinks each channel's offset towards 0, as if it had this many extra videos with zero residual.
CHANNEL_PRIOR_VIDEOS = 1.0
RIDGE_PENALTY = 0.01


def predict_views(warehouse: Tables, train_before: str = "2023-01-01") -> DataFrame:
    """Return actual and predicted ``ln(1 + views)`` for videos published since ``train_before``.

    A ridge regression on subscribers, duration, captions, text length and a weekend flag gives the
    baseline for channels with no history. For channels with training videos, the prediction is
    offset by their smoothed mean residual. A scored video's own counters are never features.
    """
    videos = warehouse.videos.filter(
        F.isnotnull("published_date") & (F.col("view_count") >= 0)
    )
    features = _build_features()
    examples = checkpoint(
        videos.join(
            playlist_channels(warehouse, "subscription_count"), "playlist_id"
        ).select(
            "video_id",
            "channel_id",
            (F.col("published_date") < midnight(train_before)).alias("is_old"),
            F.log1p("view_count").alias("actual_log_views"),
            *(
                F.coalesce(f.cast("double"), F.lit(0.0)).alias(name)
                for name, f in features.items()
            ),
        )
    )
    train_df = examples.filter("is_old")
    scoring_df = examples.filter(~F.col("is_old"))
    baseline = _fit_ridge_regression(train_df, list(features), "actual_log_views")
    residual_sum = F.sum(F.col("actual_log_views") - baseline)
    channel_offsets = train_df.groupBy("channel_id").agg(
        (residual_sum / (F.count("*") + CHANNEL_PRIOR_VIDEOS)).alias("offset")
    )
    predicted = F.greatest(baseline + F.coalesce("offset", F.lit(0.0)), F.lit(0.0))
    return lookup(scoring_df, channel_offsets, ["channel_id"], "left").select(
        "video_id", "actual_log_views", predicted.alias("predicted_log_views")
    )


def _build_features() -> dict[str, Column]:
    subscribers = F.col("subscription_count")
    duration = F.col("duration_secs")
    return {
        "has_subscriber_count": subscribers > 0,
        "log_subscribers": F.when(subscribers > 0, F.log(subscribers)),
        "has_duration": duration > 0,
        "log_duration": F.when(duration > 0, F.log(duration)),
        "has_captions": F.col("caption_status") == "true",
        "log_title_length": F.log1p(F.length("video_name")),
        "log_description_length": F.log1p(F.length("video_description")),
        "on_weekend": F.weekday("published_date") >= 5,
    }


def _fit_ridge_regression(
    train_df: DataFrame, feature_cols: list[str], label_col: str
) -> Column:
    """Fit a ridge regression in one pass and return its prediction as a column expression."""
    if train_df.isEmpty():
        return F.lit(0.0)
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        labelCol=label_col, regParam=RIDGE_PENALTY, solver="normal"
    ).fit(features_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
