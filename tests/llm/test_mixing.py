"""Test that source targets are proportional to weights, subject to caps, and that sampling meets them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from channelhouse.llm import queries, tables
from channelhouse.llm.mixing import (
    mix_sources,
    explode_copies,
    assign_round_robin_weights,
)
from tests.llm.corpus import (
    PYTHON_NODES,
    assert_conflicting_columns_preserved,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, rows

SCHEMA = "doc_id bigint, source string, size bigint"


def weights(spark, *pairs):
    return create_df(spark, "source string, weight int", pairs)


def compute_redistributed_targets(sizes, source_weights):
    targets, capped_sources = {}, set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            source_weights[source] for source in sizes.keys() - capped_sources
        )
        for source, size in sizes.items():
            targets[source] = (
                3 * size
                if source in capped_sources
                else remaining_budget * source_weights[source] / uncapped_weight
            )
        if not (
            sources_over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        SCHEMA,
        [(1, source, 1) for source in ["b", None, "a", "B", "", "é", "a"]],
    )
    source_weights = dict(rows(assign_round_robin_weights(docs_df, (5, 2, 1))))
    assert source_weights == {"": 5, "B": 2, "a": 1, "b": 5, "é": 2, None: 1}


def test_redistributes_excess_and_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    doc_counts = {"tiny": 20, "small": 330, "mid": 2000, "large": 9000, None: 1500}
    source_weights = {"tiny": 5, "small": 1, "mid": 3, "large": 2, None: 2}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        (i, source, int(rng.lognormvariate(5, 1.2))) for i, source in enumerate(sources)
    ]
    sizes = {
        name: sum(size for _, source, size in docs if source == name)
        for name in doc_counts
    }
    expected = compute_redistributed_targets(sizes, source_weights)
    assert expected["small"] == 3 * sizes["small"]

    def run_mix(num_partitions):
        docs_df = create_df(spark, SCHEMA, docs).repartition(num_partitions)
        return sorted(
            rows(mix_sources(docs_df, weights(spark, *source_weights.items())))
        )

    mixed_rows, sampled_sizes = run_mix(1), Counter()
    for _, source, size, source_size, target, copies in mixed_rows:
        sampled_sizes[source] += copies * size
        assert source_size == sizes[source] and abs(target - expected[source]) < 1e-3
        assert copies <= 3 and (size == 0 or abs(copies - target / source_size) < 1)
    assert sampled_sizes == pytest.approx(expected, rel=0.02)
    assert run_mix(7) == mixed_rows


def test_sample_size_is_fixed_and_inclusion_probability_follows_preference(spark):
    docs_df = create_df(spark, SCHEMA, [(i, "a", 100) for i in range(4000)])
    mixed_df = mix_sources(
        docs_df, weights(spark, ("a", 1)), 0.5, preference=F.col("doc_id") % 2, seed=3
    )
    counts_by_preference = Counter(
        doc_id % 2 for (doc_id,) in rows(explode_copies(mixed_df), "doc_id")
    )
    assert counts_by_preference.total() == 2000
    assert counts_by_preference[1] / 2000 == pytest.approx(0.625, abs=0.03)
    assert not any(node in get_executed_plan(mixed_df) for node in PYTHON_NODES)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = [
        (None, "a", 5),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "b", 0),
        (4, "c", 85),
    ]
    docs_df = with_conflicting_columns(create_df(spark, SCHEMA, docs), "copies")
    mixed_df = mix_sources(
        docs_df, weights(spark, ("a", 1), ("a", 1), ("b", 1), ("c", None))
    )
    assert_conflicting_columns_preserved(mixed_df)
    assert collect_multiset(mixed_df, "doc_id", "source_size", "target", "copies") == {
        (None, 15, 45.0, 3): 1,
        (1, 15, 45.0, 3): 2,
        (2, 15, 45.0, 0): 1,
        (3, 0, 0.0, 0): 1,
        (4, 85, 0.0, 0): 1,
    }


def test_handles_empty_table(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert mix_sources(empty_df, assign_round_robin_weights(empty_df, [1])).count() == 0


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    docs_by_id = {
        row.doc_id: row for row in tables.read_documents(spark, sample_dir).collect()
    }
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in queries.source_mix(spark, sample_dir).collect():
        source = docs_by_id[row.doc_id].source
        assert row.size == len(docs_by_id.pop(row.doc_id).text.encode().split())
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        targets[source] = row.target
    source_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))
    }
    assert not docs_by_id and targets == pytest.approx(
        compute_redistributed_targets(sizes, source_weights)
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.15)
