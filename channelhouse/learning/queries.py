"""Entry points that train and apply the models on a data directory's lake and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.learning import recommendations, segments, tagging, topics, views
from channelhouse.sources.tables import read_lake_tables, read_warehouse_tables


def predict_video_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual log views for videos published since 2023."""
    return views.predict_views(read_warehouse_tables(spark, data_dir))


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by video duration, views and like rate."""
    return segments.segment_channels(read_warehouse_tables(spark, data_dir))


def recommend_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen channels to each author who commented before July 2023."""
    return recommendations.recommend_channels(read_warehouse_tables(spark, data_dir))


def suggest_video_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each video published since 2023."""
    return tagging.suggest_tags(read_lake_tables(spark, data_dir).videos)


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to thirty comment topics and their share in each channel."""
    return topics.comment_topics(read_warehouse_tables(spark, data_dir))
