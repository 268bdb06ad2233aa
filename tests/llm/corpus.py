"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PYTHON_NODES = ("Python", "Pandas", "Arrow")
# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "digest",
        "order",
        "owner",
        "text_hash",
        "found",
        "band",
        "lot",
        "key",
        "count",
    ),
    *(
        "filter_word",
        "filter_bits",
        "block",
        "node",
        "raw",
        "label",
        "lines",
        "odd.name",
    ),
)


def create_documents_df(spark, texts, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with their index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, pairs).repartition(partitions)


def with_conflicting_columns(df, *output_columns):
    """Add ``CONFLICTING_COLUMNS`` and ``output_columns``, each set to the sentinel value ``mine``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(df):
    assert len(set(df.columns)) == len(df.columns)
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
