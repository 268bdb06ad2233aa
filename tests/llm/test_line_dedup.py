"""Test that duplicate lines are kept only in their first document, within a corpus and across batches."""

import random

import pytest

from channelhouse.llm.line_dedup import LineIndex, dedup_lines
from channelhouse.sources.store import Store
from tests.llm.corpus import (
    PYTHON_NODES,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import collect_multiset, rows, stopping


def brute_force_line_dedup(texts):
    first_doc_ids, deduped_rows = {}, []
    for doc_id, text in enumerate(texts):
        keyed_lines = [(line, line.strip().lower()) for line in text.split("\n")]
        kept_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        deduped_rows.append(("\n".join(kept_lines),))
    return deduped_rows


@pytest.mark.parametrize("batches, fanout", [(1, 3), (5, 2)])
def test_matches_brute_force_for_any_batch_count(spark, batches, fanout):
    rng = random.Random(1)
    templates = ["the line {}", " The LINE {}\r", "\vthe line {}\t", "short {}", ""]
    texts = [
        "\n".join(
            rng.choice(templates).format(rng.randrange(150)) for _ in range(1 + i % 9)
        )
        for i in range(80)
    ]
    result_df = dedup_lines(
        create_documents_df(spark, texts), batches=batches, fanout=fanout
    )
    assert rows(result_df.orderBy("doc_id"), "kept_text") == brute_force_line_dedup(
        texts
    )
    assert not any(node in get_executed_plan(result_df) for node in PYTHON_NODES)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    ten_chars, nine_chars = "😀" * 10, "😀" * 9
    long_text = "\n".join(f"line number {i}" for i in range(30_000))
    docs = [
        *[
            (1, f"{ten_chars}\n{ten_chars}\n{nine_chars}"),
            (1, ten_chars),
            (2, f"{nine_chars}\n{ten_chars}\n"),
            (2, f"{nine_chars}\n{ten_chars}\n"),
        ],
        *[
            (None, ten_chars),
            (3, None),
            (4, ""),
            (5, long_text),
            (6, f"{long_text}\nend"),
        ],
    ]
    result_df = dedup_lines(
        with_conflicting_columns(create_documents_df(spark, docs), "kept_text"),
        batches=2,
    )
    assert_conflicting_columns_preserved(result_df)
    assert collect_multiset(result_df, "doc_id", "n_lines", "kept_text") == {
        (1, 3, f"{ten_chars}\n{ten_chars}\n{nine_chars}"): 1,
        (1, 1, ten_chars): 1,
        (2, 3, f"{nine_chars}\n"): 2,
        (None, 1, ""): 1,
        (3, 1, ""): 1,
        (4, 1, ""): 1,
        (5, 30_000, long_text): 1,
        (6, 30_001, "end"): 1,
    }


def test_handles_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0


def test_index_compacts_and_handles_crashes_and_replays(spark, tmp_path):
    def process_batch(batch_no):
        text = "\n".join(f"said in batch {i}" for i in range(batch_no + 1))
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2 + batch_no)
        batch_df = create_documents_df(spark, [(100 - batch_no, text)], partitions=1)
        return rows(index.dedup(batch_df, f"b{batch_no}"), "kept_text", "dropped_lines")

    for batch_no in range(4):
        assert process_batch(batch_no) == [
            (f"said in batch {batch_no}", list(range(batch_no)))
        ]
    with stopping(Store, "write_marker"):
        process_batch(4)
    assert process_batch(4) == [("said in batch 4", [0, 1, 2, 3])]
    assert process_batch(1) == [("said in batch 1", [0])]
    assert LineIndex(spark, str(tmp_path)).runs_per_level() == [1, 0, 1]
