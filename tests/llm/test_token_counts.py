"""Test that token counts match the encoding lengths from the ``tokenizers`` library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from channelhouse.llm import queries, tables
from channelhouse.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, rows

TEXT_FRAGMENTS = [
    *[
        "a",
        "The",
        "ing",
        "'s",
        "'",
        "ll",
        "1",
        "2024",
        ",",
        "...",
        "é",
        "ß",
        "漢字",
        "😀",
        "٣",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        chr(0x2028),
        chr(0x3000),
    ],
    *[
        chr(0x301),
        chr(0x200B),
        chr(0x10940),
        "\xad",
        "×",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


def get_tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_counts(texts):
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (len(text.encode()), len(encoding.ids))
        for text, encoding in zip(texts, encodings)
    ]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abc", {"b": {"c": 0}, "a": {"b": 1}, "ab": {"c": 2}}) == 2
    assert count_bpe_tokens("aaab", {"a": {"a": 0, "b": 1}}) == 2
    assert count_bpe_tokens("", {}) == 0


def test_edge_case_texts_match_reference_when_cache_overflows(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts += ["a" * 200_000, " " * 50_000, "word " * 100_000]
    counts_df = count_tokens(
        create_documents_df(spark, texts), get_tokenizer_path(), cache_size=50
    )
    assert [
        row[1:] for row in sorted(rows(counts_df, "doc_id", "n_bytes", "n_tokens"))
    ] == (compute_reference_counts(texts))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(rows(tables.read_documents(spark, sample_dir), "doc_id", "text"))
    )
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 1024)
        for doc_id, (n_bytes, n_tokens) in zip(doc_ids, compute_reference_counts(texts))
    ]
    assert sorted(rows(queries.token_counts(spark, sample_dir))) == expected


def test_handles_edge_case_rows_empty_table_and_conflicting_columns(spark):
    docs_df = create_documents_df(spark, [(None, "hello"), (1, None), (2, ""), (2, "")])
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, "n_tokens"), get_tokenizer_path()
    )
    assert_conflicting_columns_preserved(counts_df)
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == {
        (None, 1): 1,
        (1, 0): 1,
        (2, 0): 2,
    }
    assert (
        rows(count_tokens(create_documents_df(spark, []), get_tokenizer_path())) == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, ["a"]), get_tokenizer_path("word_bpe_49k.json")
        )
