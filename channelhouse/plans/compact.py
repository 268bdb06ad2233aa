"""Compact: deduplicate the lake's comments, which every harvest appends again, by comment id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.model import COMMENT, column_names
from channelhouse.operators.groups import recency_key
from channelhouse.sources.store import Store

_TABLE = "compacted_comments"
_NULL_ID_TABLE = "comments_without_id"
_SCHEMA = (
    f"{COMMENT.lake_fields}, record_count bigint, first_seen timestamp_ntz, "
    "last_seen timestamp_ntz, edited boolean"
)


def deduplicate_comments(records: DataFrame) -> DataFrame:
    """Return each comment's latest values, record count, first/last seen times and edited flag."""
    comments = (
        records.filter(F.isnotnull("comment_id"))
        .groupBy("comment_id")
        .agg(
            F.max_by(F.struct(COMMENT.value_columns), recency_key()).alias("latest"),
            F.count("*").alias("record_count"),
            F.min("harvested_at").alias("first_seen"),
            F.max("harvested_at").alias("last_seen"),
            (~F.min("comment_text").eqNullSafe(F.max("comment_text"))).alias("edited"),
        )
    )
    return comments.select("*", "latest.*").select(column_names(_SCHEMA))


def compact_comments(records: DataFrame, store: Store) -> None:
    """Write the deduplicated comments, and write records with a null id to a separate table."""
    version = store.current()
    null_id_records = records.filter(F.isnull("comment_id"))
    version.replace_all(
        {_TABLE: deduplicate_comments(records), _NULL_ID_TABLE: null_id_records}
    )
    version.commit()


def read_compacted(store: Store) -> DataFrame:
    """Read the comments written by the latest compaction."""
    return store.current().read(_TABLE, _SCHEMA)


def read_null_id_comments(store: Store) -> DataFrame:
    """Read the records that had a null ``comment_id`` in the latest compaction."""
    return store.current().read(_NULL_ID_TABLE, COMMENT.lake_schema)
