"""Test operators against brute force on skewed data, where one key has a third or more of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from channelhouse.operators.graph import connected_components, pagerank
from channelhouse.operators.joins import (
    find_hot_keys,
    filter_by_keys,
    prefilter_by_keys,
    salted_lookup,
)
from channelhouse.operators.neighbours import find_similar_items
from channelhouse.operators.ordered import median_per_group, ordered_scan
from channelhouse.operators.overlap import find_overlapping_sets, find_spanning_edges
from tests.support import (
    collect_multiset,
    create_df,
    disable_partition_coalescing,
    rows,
    settings,
)

KEYS = ["hot"] * 12 + [None] * 6 + ["", "a", "b", "y", "z"]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_reduces_skew_and_matches_plain_join(spark, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    fact_df = spark.range(0, 30_000, 1, 4).selectExpr(key_expr, "id")
    lookup_df = spark.range(400).selectExpr("id AS key", "concat('name ', id) AS name")
    assert set(find_hot_keys(fact_df, "key")) == {0, None}
    with disable_partition_coalescing(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        salted_df = salted_lookup(fact_df, lookup_df, "key", "id", how)
        assert collect_multiset(salted_df) == collect_multiset(
            fact_df.join(lookup_df, "key", how)
        )
        partition_sizes = collect_multiset(salted_df, F.spark_partition_id())
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_key_filters_stay_selective_with_duplicate_keys(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 7) AS id")
    keys_df = spark.range(1_000_000).selectExpr("nullif(id % 1000, 7) AS id")
    assert (
        1000
        == filter_by_keys(df, keys_df).count()
        <= prefilter_by_keys(df, keys_df).count()
        < 1010
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scan_handles_groups_spanning_partitions(spark, keys):
    rng = random.Random(0)
    data = [
        (rng.choice(KEYS), position, rng.randint(-5, 5), rng.choice([None, "p", "q"]))
        for position in range(400)
    ]
    data.append(("alone", 400, 1, "p"))
    groups, expected = defaultdict(list), Counter()
    for row in data:
        groups[row[0] if keys else None].append(row)
    for group in groups.values():
        amounts = [row[2] for row in group]
        notes = [None, *(row[3] for row in group), None]
        for i, row in enumerate(group):
            sums = sum(amounts[: i + 1]), sum(amounts)
            expected[(*row, i + 1, notes[i], notes[i + 2], *sums)] += 1
    input_df = create_df(
        spark, "key string, turn int, amount bigint, note string", data
    )
    with disable_partition_coalescing(spark):
        result_df = ordered_scan(
            input_df,
            keys,
            ["turn"],
            previous=["note"],
            following=["note"],
            running=["amount"],
        )
        assert collect_multiset(result_df) == expected


def test_medians_are_exact(spark):
    rng = random.Random(1)
    data = [
        (rng.choice(KEYS), rng.choice([None, 7, rng.randint(-99, 99)]))
        for _ in range(600)
    ]
    data += [
        ("one", 4),
        ("two", 1),
        ("two", 2),
        ("even", 1),
        ("even", 1),
        ("even", 5),
        ("even", 5),
    ]
    values = defaultdict(list)
    for key, value in data:
        if value is not None:
            values[key].append(value)
    input_df = create_df(spark, "key string, value bigint", [*data, ("none", None)])
    with disable_partition_coalescing(spark):
        assert collect_multiset(
            median_per_group(input_df, ["key"], "value")
        ) == Counter(
            (key, len(group), statistics.median(group)) for key, group in values.items()
        )


def generate_skewed_sets(seed, count, universe, sizes):
    """Generate sets whose members follow a Zipf distribution, so low values are the most common."""
    rng = random.Random(seed)
    weights = [1 / (member + 1) for member in range(universe)]
    return {
        f"s{i:03d}": set(rng.choices(range(universe), weights, k=rng.choice(sizes)))
        for i in range(count)
    }


@pytest.mark.parametrize(
    "min_shared, similarity, popular_above",
    [(3, "1/10", 1), (3, "1/10", 9), (3, "0", 20), (1, "2/5", 9)],
)
def test_overlapping_sets_match_brute_force(
    spark, min_shared, similarity, popular_above
):
    sets = generate_skewed_sets(
        2, count=80, universe=150, sizes=[1, 3, 5, 10, 30, 60, 400]
    )
    min_jaccard = Fraction(similarity)
    expected = Counter(
        (a, b, shared, len(sets[a]), len(sets[b]))
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and Fraction(shared, len(sets[a] | sets[b])) >= min_jaccard
    )
    data = [(set_id, member) for set_id, members in sets.items() for member in members]
    memberships = create_df(spark, "set_id string, member int", data)
    assert (
        collect_multiset(
            find_overlapping_sets(memberships, min_shared, min_jaccard, popular_above)
        )
        == expected
    )
    assert 0 < len(expected) < 80 * 79 / 2


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("min_shared, similarity", [(3, "1/5"), (2, "1/4")])
def test_spanning_edges_preserve_connected_components(spark, min_shared, similarity):
    rng = random.Random(4)
    min_jaccard = Fraction(similarity)
    sets = {
        f"s{i:03d}": {
            *(
                i % 4 * 5 + hot_member
                for hot_member in rng.sample(range(5), rng.randint(1, 4))
            ),
            *rng.sample(range(100, 900), rng.randint(2, 14)),
        }
        for i in range(300)
    }
    expected = {
        (a, b)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and Fraction(shared, len(sets[a] | sets[b])) >= min_jaccard
    }
    data = [(set_id, member) for set_id, members in sets.items() for member in members]
    memberships = create_df(spark, "set_id string, member int", data)
    edges = {
        tuple(sorted(p))
        for p in rows(find_spanning_edges(memberships, min_shared, min_jaccard, 15))
    }
    assert edges < expected and find_connected_components(
        edges
    ) == find_connected_components(expected)


def test_spanning_edges_form_star_when_all_sets_share_hot_members(spark):
    members = (
        "explode(concat(array(-1, -2, -3), sequence(id * 5, id * 5 + 4))) AS member"
    )
    memberships = spark.range(100_000).selectExpr("id AS set_id", members)
    edges = find_spanning_edges(memberships, 3, Fraction(1, 10))
    assert rows(edges.groupBy("b").count()) == [(0, 99_999)]


def test_hot_members_do_not_cause_all_pairs_comparison(spark):
    """A self-join on the three shared members would take over ten billion comparisons."""
    members = (
        "explode(concat(array(-1, -2, -3), sequence(id * 20, id * 20 + 19))) AS member"
    )
    memberships = spark.range(60_000).selectExpr("id AS set_id", members)
    assert find_overlapping_sets(memberships, 3, Fraction(1, 10)).isEmpty()


@pytest.mark.parametrize("lane_size", [1, 32])
def test_similar_items_returns_all_neighbours_up_to_limit(spark, lane_size):
    sets = generate_skewed_sets(3, count=400, universe=30, sizes=[0, 1, 2, 3, 4, 6, 12])
    for start, size in [
        (0, 16),
        (0, 17),
        (0, 24),
        (8, 24),
        (0, 32),
        (1, 33),
        (0, 64),
        (20, 70),
    ]:
        sets[f"long {start} {size}"] = set(range(100 + start, 100 + start + size))
    similarity = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in sets
        for b in sets
        if a != b and sets[a]
    }
    neighbour_counts = Counter(
        a for (a, _), value in similarity.items() if value >= 0.5
    )
    data = [(item, sorted(map(str, tokens))) for item, tokens in sets.items()]
    items = create_df(spark, "item_id string, tokens array<string>", data)
    result = rows(find_similar_items(items, count=5, lane_size=lane_size))
    assert len(set(result)) == len(result)
    assert all(value == similarity[a, b] >= 0.5 for a, b, value in result)
    assert Counter(a for a, _, _ in result) == {
        a: min(n, 5) for a, n in neighbour_counts.items()
    }


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(200, 300), 100)
    edges = [(n, n + 1) for n in range(150)] + list(zip(shuffled, shuffled[1:]))
    edges += [(499, n) for n in range(300, 499)]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(60)]
    expected = {node: node for edge in edges for node in edge}
    for a, b in edges:
        merged = {expected[a], expected[b]}
        expected = {
            node: min(merged) if c in merged else c for node, c in expected.items()
        }
    components = connected_components(create_df(spark, "a int, b int", edges * 2))
    assert sorted(rows(components)) == sorted(expected.items())


def test_pagerank_handles_high_degree_and_dangling_nodes(spark):
    rng, num_nodes = random.Random(5), 20
    edge_list = [(0, target) for target in range(1, 15)]
    edge_list += [(rng.randrange(12), rng.randrange(18)) for _ in range(25)]
    weights = {edge: rng.randint(1, 9) for edge in edge_list}
    out_weights, expected = Counter(), [1 / num_nodes] * num_nodes
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    for _ in range(4):
        dangling_mass = sum(
            rank for node, rank in enumerate(expected) if node not in out_weights
        )
        contributions = [dangling_mass / num_nodes] * num_nodes
        for (source, target), weight in weights.items():
            contributions[target] += expected[source] * weight / out_weights[source]
        expected = [
            0.15 / num_nodes + 0.85 * contribution for contribution in contributions
        ]
    data = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_df(spark, "source bigint, target bigint, weight bigint", data)
    ranks = pagerank(
        spark.range(num_nodes).toDF("node"), edges, iterations=4, lane_size=3
    )
    assert [rank for _, rank in sorted(rows(ranks))] == pytest.approx(
        expected, rel=1e-12
    )
