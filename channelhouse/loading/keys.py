"""Primary-key and foreign-key audits of lake batches against the warehouse.

The four entities are unioned into one DataFrame keyed by ``entity, id``, so an audit runs as a
single job regardless of the number of tables and batches, and reads only key columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.loading.shape import with_unique_sentinel_id
from channelhouse.model import COMMENT, ENTITIES, PLAYLIST, Entity, Tables, union_all
from channelhouse.operators.joins import lookup, prefilter_by_keys, salted_lookup
from channelhouse.sources.scratch import staged_table

ENTITY_KEY = ["id", "entity"]

# Videos can't be orphaned: their playlist either comes from the same batch or is null.
NULLABLE_PARENT_ENTITIES = (PLAYLIST, COMMENT)


def select_record_keys(
    records: DataFrame, entity: Entity, *extra_cols: str
) -> DataFrame:
    """Select ``batch_id, entity, record_id, id`` and ``extra_cols`` from lake records."""
    return records.select(
        "batch_id",
        F.lit(entity.name).alias("entity"),
        "record_id",
        F.col(entity.key).alias("id"),
        *extra_cols,
    )


def get_candidate_keys(lake: Tables, *extra_cols: str) -> DataFrame:
    """Return the warehouse primary key that each record in the four lake tables would have."""
    return union_all(
        select_record_keys(
            with_unique_sentinel_id(lake[e]) if e is PLAYLIST else lake[e],
            e,
            *extra_cols,
        )
        for e in ENTITIES
    )


def with_warehouse_presence(
    keys: DataFrame, warehouse: Tables, filter_keys: DataFrame
) -> DataFrame:
    """Add ``in_warehouse`` to a DataFrame with at most one row per ``entity, id`` and batch.

    ``filter_keys`` contains the same ids, possibly with duplicates. It is used to prefilter the
    warehouse so that unrelated keys are not shuffled.
    """
    existing_keys = prefilter_by_keys(warehouse.inventory(), filter_keys.select("id"))
    existing_keys = existing_keys.select(*ENTITY_KEY, F.lit(True).alias("in_warehouse"))
    return keys.join(existing_keys, ENTITY_KEY, "left").fillna({"in_warehouse": False})


def primary_key_violations(lake: Tables, warehouse: Tables) -> DataFrame:
    """Return the ids in each batch that are null, duplicated within the batch or already loaded."""
    candidate_keys = get_candidate_keys(lake)
    counts = candidate_keys.groupBy("batch_id", *ENTITY_KEY).agg(
        F.count("*").alias("batch_records")
    )
    return (
        with_warehouse_presence(counts, warehouse, candidate_keys)
        .filter(F.isnull("id") | (F.col("batch_records") > 1) | F.col("in_warehouse"))
        .select("batch_id", "entity", "id", "batch_records", "in_warehouse")
    )


def foreign_key_violations(lake: Tables, warehouse: Tables) -> DataFrame:
    """Return the records whose parent is in neither their own batch nor the warehouse.

    Parent keys are deduplicated before the lookup. Missing parents are usually rare, so they are
    staged to give Spark an accurate size estimate and avoid shuffling the child records.
    """

    def find_orphans(entity: Entity) -> DataFrame:
        parent = entity.parent
        join_keys = [parent.key, "batch_id"]
        parent_refs = lake[entity].select(join_keys).distinct()
        missing_parents = parent_refs.join(
            lake[parent].select(join_keys).distinct(), join_keys, "left_anti"
        ).join(warehouse[parent], parent.key, "left_anti")
        orphans = lookup(
            lake[entity], staged_table(missing_parents), join_keys, "left_semi"
        )
        return select_record_keys(orphans, entity, parent.key).select(
            "entity",
            "record_id",
            "batch_id",
            "id",
            F.col(parent.key).alias("parent_id"),
        )

    return union_all(find_orphans(entity) for entity in NULLABLE_PARENT_ENTITIES)


def find_broken_links(warehouse: Tables) -> DataFrame:
    """Return warehouse rows that can't be joined to a channel and so drop out of channel reports.

    ``problem`` is ``null_link``, ``parent_missing``, or ``parent_cut_off`` if the parent exists
    but the foreign-key chain is broken further up the hierarchy.
    """
    parents = warehouse.channels.select("channel_id", F.lit(True).alias("reaches"))
    results = []
    for entity in ENTITIES[1:]:
        foreign_key = entity.parent.key
        problem = (
            F.when(F.isnull(foreign_key), "null_link")
            .when(F.isnull("reaches"), "parent_missing")
            .when(~F.col("reaches"), "parent_cut_off")
        )
        joined = salted_lookup(
            warehouse[entity], parents, foreign_key, entity.key, "left"
        )
        checked = joined.select(
            F.lit(entity.name), entity.key, foreign_key, "batch_id", problem
        )
        results.append(checked.toDF("entity", "id", "parent_id", "batch_id", "problem"))
        parents = joined.select(entity.key, problem.isNull().alias("reaches"))
    return union_all(results).filter(F.isnotnull("problem"))
