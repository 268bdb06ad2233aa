"""Test that exact duplicates are grouped at any Bloom filter size and unique rows skip the shuffle."""

import pytest
from pyspark.sql import functions as F

from channelhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_filter,
)
from tests.llm.corpus import (
    PYTHON_NODES,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_multiset, rows

LONG_TEXT = "long " * 200_000
EDGE_CASE_ROWS = [
    *[(1, "Café"), (2, "CAFé"), (3, "CAFÉ"), (4, "café "), (None, "café")],
    *[
        (5, None),
        (6, ""),
        (7, "twice"),
        (7, "twice"),
        (8, f"{LONG_TEXT}a"),
        (9, f"{LONG_TEXT}b"),
    ],
]


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_groups_duplicates_in_edge_case_rows(spark, filter_words):
    result_df = find_exact_duplicates(
        create_documents_df(spark, EDGE_CASE_ROWS), filter_words
    )
    assert set(
        collect_multiset(result_df, "doc_id", "keep_id", "group_size", "kept")
    ) == {
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (None, 2, 3, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
        ],
        *[(5, 6, 2, False), (6, 6, 2, True), (7, 7, 2, True), (7, 7, 2, False)],
        *[(8, 8, 1, True), (9, 9, 1, True)],
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert sorted(rows(deduped_df, "doc_id")) == [
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)
    assert not any(node in get_executed_plan(deduped_df) for node in PYTHON_NODES)


def test_handles_empty_table(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        find_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    values_df = spark.range(30_000).withColumn(
        "value", F.greatest(F.col("id") % 29_000, F.lit(100))
    )
    hash_col = F.xxhash64("value")
    candidates_df, unique_df = build_duplicate_filter(values_df, hash_col, 2000).split(
        values_df, hash_col
    )
    assert candidates_df.filter("value < 1000").count() == 2000
    assert 27_500 < unique_df.count() == 30_000 - candidates_df.count()
    assert "hashpartitioning" not in get_executed_plan(unique_df)
