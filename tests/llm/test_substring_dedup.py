"""Test that prefix doubling removes the same words as a brute-force comparison of all windows."""

from unittest.mock import patch

import pytest

from channelhouse.llm import substring_dedup
from channelhouse.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset


def brute_force_substring_dedup(texts, window):
    first_doc_ids, deduped_rows = {}, []
    for doc_id, text in enumerate(texts):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        deduped_rows.append(
            (
                [word for i, word in enumerate(words) if i not in removed_positions],
                len(removed_positions),
            )
        )
    return deduped_rows


@pytest.mark.parametrize(
    "window, first_length, block_bytes",
    [(13, 4, 1500), (13, 4, 2**22), (7, 1, 4000), (3, 4, 900)],
)
def test_matches_brute_force(spark, window, first_length, block_bytes):
    shared_words = generate_text(0, 60).split()
    texts = [generate_text(seed, 10 * seed, vocabulary=2) for seed in range(25)]
    texts += [
        " ".join(
            [generate_text(n, 9), *shared_words[n : 2 * n], generate_text(-n - 99, 3)]
        )
        for n in range(1, 30)
    ]
    result_df = dedup_substrings(
        create_documents_df(spark, texts), window, first_length, block_bytes
    )
    actual = [
        (row.kept_text.split(), row.n_removed) for row in sorted(result_df.collect())
    ]
    assert actual == brute_force_substring_dedup(texts, window)


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    long_text = generate_text(1, 150_000, vocabulary=10**6)
    docs = [
        *[
            (1, "a b c a b c"),
            (1, "a b c a b c"),
            (2, " x\n\ta\vb  c\nA b é\xa0"),
            (None, "a b c"),
        ],
        *[
            (3, None),
            (4, ""),
            (5, "a b"),
            (6, "c a"),
            (7, long_text),
            (8, f"new {long_text} end"),
        ],
    ]
    result_df = dedup_substrings(
        with_conflicting_columns(create_documents_df(spark, docs), "n_words"),
        3,
        2,
        2**16,
    )
    assert collect_multiset(result_df, "doc_id", "n_words", "removed", "kept_text") == {
        (1, 6, (), "a b c a b c"): 2,
        (2, 7, ((1, 4),), " x\n\tA b é\xa0"): 1,
        (None, 3, ((0, 3),), ""): 1,
        (3, 0, (), ""): 1,
        (4, 0, (), ""): 1,
        (5, 2, (), "a b"): 1,
        (6, 2, (), "c a"): 1,
        (7, 150_000, (), long_text): 1,
        (8, 150_002, ((1, 150_001),), "new end"): 1,
    }


def test_prefix_doubling_stops_early_when_no_candidates_remain(spark):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 2000, vocabulary=10**6) for seed in range(3)]
    )
    with patch.object(
        substring_dedup, "staged_table", wraps=substring_dedup.staged_table
    ) as staged_table_spy:
        assert collect_multiset(
            dedup_substrings(docs_df, window=1024), "n_removed"
        ) == {(0,): 3}
    assert staged_table_spy.call_count == 2


def test_handles_empty_table(spark):
    assert dedup_substrings(create_documents_df(spark, [])).count() == 0
