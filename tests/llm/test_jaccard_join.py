"""Test that the Jaccard join finds the same edges and clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from channelhouse.llm import lsh_forest, verification
from channelhouse.llm.fingerprints import shingle_set
from channelhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from channelhouse.llm.lsh_forest import LSHForest
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, rows, count_shuffle_write_rows

LONG_TEXT = generate_text(1, 100_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "too short"),
        (5, "Too\tSHORT"),
        (6, "too shorts"),
    ],
    *[
        (7, generate_text(2, 50)),
        (7, generate_text(2, 50)),
        (None, generate_text(2, 51)),
        (7, generate_text(3, 50)),
    ],
    *[(9, LONG_TEXT), (8, f"{LONG_TEXT} and more")],
]


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def brute_force_clusters(texts):
    tokenized_texts = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in tokenized_texts
    ]
    degrees, cluster_ids = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if len(ids_to_merge := {cluster_ids[a], cluster_ids[b]}) > 1:
                cluster_ids = [
                    min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                    for cluster_id in cluster_ids
                ]
    return [
        (i, cluster_ids[i], degrees[i], cluster_ids.count(cluster_ids[i]))
        for i in range(len(texts))
    ]


def test_matches_brute_force_when_groups_exceed_tile_size(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "TILE_LEAVES", 40)
    monkeypatch.setattr(verification, "TILE_SETS", 50)
    words = generate_text(7, 400).split()
    texts = [mutate_text(generate_text(0, 150), seed, seed % 4) for seed in range(240)]
    texts += [
        mutate_text(generate_text(10 + seed // 3, 100), seed, seed % 3)
        for seed in range(150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(5, 70)} {generate_text(100 + seed, 8 + seed % 9)}"
        for seed in range(100)
    ]
    texts += [
        generate_text(6, 14),
        generate_text(6, 12),
        generate_text(8, 14),
        generate_text(8, 11),
    ]
    random.Random(1).shuffle(texts)
    assert sorted(
        rows(jaccard_join(create_documents_df(spark, texts)))
    ) == brute_force_clusters(texts)


def test_shuffle_volume_scales_linearly_with_cluster_size(spark):
    def measure_shuffle_rows(cluster_size):
        def run_join():
            cluster_df = spark.range(cluster_size).selectExpr(
                "id doc_id", f"'{generate_text(0, 120)} ' || id text"
            )
            assert collect_multiset(
                jaccard_join(cluster_df), "class_id", "n_links"
            ) == {(0, cluster_size - 1): cluster_size}

        return count_shuffle_write_rows(spark, run_join)

    assert measure_shuffle_rows(20_000) < 5 * measure_shuffle_rows(5000)


def test_handles_edge_case_rows(spark):
    assert collect_multiset(
        jaccard_join(create_documents_df(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "class_id",
        "n_links",
    ) == {
        **dict.fromkeys(
            [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 4, 1), (5, 4, 1), (6, 6, 0)], 1
        ),
        **{(7, 7, 2): 2, (None, 7, 2): 1, (7, 7, 0): 1, (8, 8, 1): 1, (9, 8, 1): 1},
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(doc_id for (doc_id,) in rows(deduped_df, "doc_id")) == [
        1,
        2,
        3,
        4,
        6,
        7,
        7,
        8,
    ]
    assert deduped_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduped_df)


def test_saturated_bloom_filter_does_not_change_results(spark):
    duplicate_rows = [(10 + i // 2, generate_text(1, 20)) for i in range(600)]
    docs_df = create_documents_df(
        spark, [(1, None), (1, None), (2, generate_text(2, 20)), *duplicate_rows]
    )
    assert collect_multiset(
        drop_near_duplicates(docs_df, filter_words=1), "doc_id"
    ) == {(1,): 2, (2,): 1, (10,): 1}


def test_handles_empty_table(spark):
    assert rows(jaccard_join(create_documents_df(spark, []))) == []


def test_prefix_length_decreases_as_target_recall_increases():
    lengths = [
        LSHForest(recall=recall).shortest_prefix for recall in (0.9, 0.999, 0.99999)
    ]
    assert lengths == [8, 6, 5]
    with pytest.raises(ValueError, match="recall"):
        assert LSHForest(threshold=0.1, trees=2).shortest_prefix


def test_signature_collision_rate_matches_recall_assumption():
    def compute_signature(text):
        return np.frombuffer(forest.signature(shingle_set(text, 5)), np.uint8)

    forest = LSHForest()
    hash_matches = np.array(
        [
            compute_signature(generate_text(n, 104))
            == compute_signature(generate_text(n, 84))
            for n in range(2000)
        ]
    )
    prefix_matches = hash_matches.reshape(2000, forest.trees, -1)[
        :, :, : forest.shortest_prefix
    ].all(axis=2)
    assert prefix_matches.mean() == pytest.approx(0.8**forest.shortest_prefix, abs=0.01)
    assert (
        prefix_matches.any(axis=1).all()
        and hash_matches.sum(axis=1).min() >= forest.least_agreement
    )
