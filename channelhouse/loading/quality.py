"""Data quality checks other than key audits: column limits and lake/warehouse reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.model import (
    CHANNEL,
    COMMENT,
    ENTITIES,
    VIDEO,
    Entity,
    Tables,
    union_all,
)
from channelhouse.operators.groups import get_latest_records

# Limits of the SQL types INT, VARCHAR(255) and TEXT, and the columns that would map to TEXT.
INT_RANGE = (-2_147_483_648, 2_147_483_647)
MAX_VARCHAR_LENGTH = 255
MAX_TEXT_BYTES = 65_535
TEXT_COLUMNS = ("channel_description", "video_description", "comment_text")


def column_limit_violations(lake: Tables) -> DataFrame:
    """Report the values that would exceed SQL column type limits, along with their sizes.

    This warehouse has no such limits; the check is for teams exporting to a database that does.
    """
    return union_all(
        _find_limit_violations(lake[entity], entity) for entity in ENTITIES
    )


def _find_limit_violations(records: DataFrame, entity: Entity) -> DataFrame:
    column_types = dict(records.dtypes)
    checks = [
        _check_column_limit(name, column_types[name])
        for name in (entity.key, *entity.value_columns)
        if column_types[name] in ("bigint", "string")
    ]
    invalid_records = records.filter(F.coalesce(*checks).isNotNull())
    return invalid_records.select(
        F.lit(entity.name).alias("entity"),
        "record_id",
        F.inline(F.array_compact(F.array(*checks))),
    )


def _check_column_limit(name: str, column_type: str) -> Column:
    """Return a ``column_name, measured`` struct if the value exceeds its limit, otherwise null."""
    if column_type == "bigint":
        measured, limits = F.col(name), INT_RANGE
    elif name in TEXT_COLUMNS:
        measured = F.octet_length(name)
        limits = (0, MAX_TEXT_BYTES)
    else:
        measured = F.length(name)
        limits = (0, MAX_VARCHAR_LENGTH)
    violation = F.struct(
        F.lit(name).alias("column_name"), measured.cast("bigint").alias("measured")
    )
    return F.when(~measured.between(*limits), violation)


def reconcile(lake: Tables, warehouse: Tables) -> DataFrame:
    """Return channels, videos and comments whose latest lake record differs from the warehouse."""
    return union_all(
        _diff_entity(lake[e], warehouse[e], e) for e in (CHANNEL, VIDEO, COMMENT)
    )


def _diff_entity(
    lake_df: DataFrame, warehouse_df: DataFrame, entity: Entity
) -> DataFrame:
    values = F.struct(entity.value_columns)
    key = F.col(entity.key).alias("id")
    latest = get_latest_records(lake_df.filter(F.isnotnull(entity.key)), entity.key)
    joined = latest.select(key, values.alias("lake")).join(
        warehouse_df.select(key, values.alias("warehouse")), "id", "full"
    )
    differing_columns = [
        F.when(~F.col("lake")[name].eqNullSafe(F.col("warehouse")[name]), name)
        for name in sorted(entity.value_columns)
    ]
    status = (
        F.when(F.isnull("warehouse"), "lake_only")
        .when(F.isnull("lake"), "warehouse_only")
        .otherwise("different")
    )
    return joined.filter(~F.col("lake").eqNullSafe(F.col("warehouse"))).select(
        F.lit(entity.name).alias("entity"),
        "id",
        status.alias("status"),
        F.when(status == "different", F.concat_ws(",", *differing_columns)).alias(
            "differing_columns"
        ),
    )
