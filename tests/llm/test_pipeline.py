"""Test that each pipeline stage drops exactly the rows seeded to trigger it."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from channelhouse.llm import tables
from channelhouse.sources.scratch import staged_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, collect_multiset, rows

BENCHMARK_QUESTION = generate_text(9000, 20)
# "grobble" is a placeholder for an insult.
TOXIC_TEXTS = {
    doc_id: f"{generate_text(doc_id, 60)} grobble grobble"
    for doc_id in range(0, 200, 5)
}
TEXTS = [
    *(
        {doc_id: generate_text(doc_id, 60) for doc_id in range(200)} | TOXIC_TEXTS
    ).items(),
    *[
        (201, generate_text(1, 60).upper()),
        (202, generate_text(2, 61)),
        (203, f"{generate_text(203, 60)} {BENCHMARK_QUESTION}"),
    ],
    *[
        (204, None),
        (205, ""),
        (None, generate_text(206, 60)),
        (207, generate_text(207, 9)),
        (207, generate_text(207, 9)),
    ],
    (208, f"{generate_text(208, 50_000)} {BENCHMARK_QUESTION}"),
]


@pytest.fixture
def data_dir(tmp_path):
    docs = [
        (doc_id, text, ("a", "b", None)[i % 3])
        for i, (doc_id, text) in enumerate(TEXTS)
    ]
    for name, schema, records in [
        ("documents", "doc_id bigint, text string, source string", docs),
        (
            "labels",
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in range(150)],
        ),
        ("benchmark", "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]),
    ]:
        pq.write_table(
            create_arrow_table(schema, records), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_stages_handle_seeded_and_edge_case_rows(spark, data_dir):
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    docs_df = with_conflicting_columns(
        tables.read_documents(spark, data_dir), "score", "contaminated", "size"
    )
    for (name, stage), expected_dropped_ids in zip(
        filter_stages, [TOXIC_TEXTS, [1, 204, 207], [202], [203]], strict=True
    ):
        filtered_df = staged_table(stage(spark, docs_df, data_dir))
        assert filtered_df.columns == docs_df.columns and not collect_multiset(
            filtered_df
        ) - collect_multiset(docs_df)
        assert sorted(
            row[0]
            for row in (
                collect_multiset(docs_df) - collect_multiset(filtered_df)
            ).elements()
        ) == list(expected_dropped_ids), name
        docs_df = filtered_df
    mixed_df = staged_table(mixing_stage(spark, docs_df, data_dir))
    assert_conflicting_columns_preserved(mixed_df)
    assert all(
        row_count == copies
        for (_, copies), row_count in collect_multiset(
            mixed_df, "doc_id", "copies"
        ).items()
    )
    # Source b has the only long text, so the other two sources are small and hit the upsampling cap.
    assert set(rows(mixed_df.filter("source = 'a' OR source IS NULL"), "copies")) == {
        (3,)
    }


def test_pipeline_handles_empty_table(spark, data_dir):
    path = f"{data_dir}/documents.parquet"
    pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert rows(corpus_pipeline.run_pipeline(spark, data_dir)) == []
