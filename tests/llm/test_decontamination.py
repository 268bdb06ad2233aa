"""Tests for matching benchmark n-grams at any position and mapping them to spans of the original text."""

import re

import pytest

from channelhouse.llm.decontamination import (
    ContaminationScanner,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset, create_df, rows


def items(spark, *pairs):
    return create_df(spark, "item_id bigint, text string", pairs)


def brute_force_contamination(text, benchmark, window):
    def tokenize(value):
        return re.findall("[a-z0-9]+", value.lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        ngram_size = min(window, len(item))
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        ]
        for start in range(len(words)):
            if ngram_size and words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("max_item_bytes", [2**19, 80])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_item_bytes):
    benchmark = [(i, generate_text(100 + i, 2 + i, vocabulary=4)) for i in range(12)]
    texts = [
        generate_text(seed, seed * 3, vocabulary=5).upper().replace("1 ", "1,\n")
        for seed in range(30)
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        items(spark, *benchmark),
        5,
        max_item_bytes=max_item_bytes,
    )
    expected = [brute_force_contamination(text, benchmark, 5) for text in texts]
    assert rows(result_df.orderBy("doc_id"), "n_words", "n_hit", "item_ids") == expected


@pytest.mark.parametrize("window", [1, 2, 3, 4, 12, 13])
def test_finds_ngram_at_any_offset_across_chunk_boundaries(window):
    words = [f"w{i}" for i in range(3 * window + 2)]
    benchmark = [
        ("long", " ".join(words)),
        ("piece", " ".join(words[: (window + 1) // 2])),
    ]
    scanner = ContaminationScanner(
        [(item_id, text.encode()) for item_id, text in benchmark], window
    )
    for start in range(len(words)):
        for length in (window - 1, window, window + 1):
            passage = " ".join(words[start : start + length])
            for text in (passage, f"before {passage}", f"{passage} between {passage}"):
                result = scanner.scan(text.encode())
                expected = brute_force_contamination(text, benchmark, window)
                assert (
                    result["n_words"],
                    result["n_hit"],
                    result["item_ids"],
                ) == expected


def test_automaton_stores_each_word_once():
    text = " ".join(f"w{i}" for i in range(5000)).encode()
    assert ContaminationScanner([("1", text)], 13).automaton.get_stats()[
        "nodes_count"
    ] < 1.1 * len(text)


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = "😀 é -- Wie   GROß, ist\nÄgypten?! Sowie groß ist Ägypten, wie groß ist ägypten"
    result_df = find_contamination(
        create_documents_df(spark, [text]), items(spark, (1, "wie groß ist Ägypten"))
    )
    (span,) = result_df.first().spans
    assert text[span.start : span.stop] == "Wie   GROß, ist\nÄgypten"
    assert (span.first_word, span.stop_word) == (2, 6)


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = create_documents_df(
        spark, [f"a b c {generate_text(1, 57)}", f"a b c {generate_text(1, 58)}"]
    )
    assert rows(drop_contaminated(docs_df, items(spark, (1, "a b c"))), "doc_id") == [
        (1,)
    ]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 200_000)} x y"
    docs_df = create_documents_df(
        spark, [(1, None), (2, ""), (3, "x y"), (3, "x y"), (None, "z"), (4, long_text)]
    )
    benchmark_df = items(
        spark, (10, "x y"), (9, "X, Y"), (9, "X, Y"), (None, "z"), (1, None), (2, "?")
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert collect_multiset(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == {
        (1, 0, 0, (), False): 1,
        (2, 0, 0, (), False): 1,
        (3, 2, 2, ("10", "9"), True): 2,
        (None, 1, 1, (), True): 1,
        (4, 200_002, 2, ("10", "9"), False): 1,
    }


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), items(spark, (1, "a"))
        ).count()
        == 0
    )
    result_df = find_contamination(
        with_conflicting_columns(create_documents_df(spark, ["a"]), "N_hit"),
        items(spark),
    )
    assert_conflicting_columns_preserved(result_df)
    assert rows(result_df, "n_words", "n_hit") == [(1, 0)]


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark):
    docs_df = create_df(spark, "doc_id bigint, text string", [(1, "a")])
    plan = get_executed_plan(drop_contaminated(docs_df, items(spark, (1, "a"))))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
