"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_toxic_text,
    generate_low_quality_text,
    generate_prose,
    write_corpus,
)

CLEAN_DOCUMENTS = [(n, generate_prose(n, 40 + n)) for n in range(1000, 1200)]
TOXIC_DOCUMENTS = [(n, generate_toxic_text(n, 200)) for n in range(2000, 2060)]
LOW_QUALITY_DOCUMENTS = [
    (n, generate_low_quality_text(n, 200)) for n in range(3000, 3040)
]
DUPLICATE_DOCUMENTS = [
    (4000, CLEAN_DOCUMENTS[0][1]),
    (4001, CLEAN_DOCUMENTS[1][1] + " The end."),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [
        (n, int(n < 3000), int(2000 <= n < 3000))
        for n, _ in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + LOW_QUALITY_DOCUMENTS
        if n % 4
    ]
    return write_corpus(
        tmp_path_factory.mktemp("pipeline"),
        CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + LOW_QUALITY_DOCUMENTS + DUPLICATE_DOCUMENTS,
        labels,
    )


def test_packs_only_clean_deduplicated_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == {
        doc_id for doc_id, _ in CLEAN_DOCUMENTS
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [1, 2, 3, 4, 5, 5, 6, 8]),
        ("quality", [5, 5, 6]),
        ("near_duplicates", [1, 2, 3, 4, 5, 8]),
        ("packing", [1, 2, 3, 4, 5, 5, 6, 8]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, expected):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    ids = [row.doc_id for row in result_df.collect()]
    assert sorted(n for n in ids if n in (1, 2, 3, 4, 5, 6, 8)) == expected
    assert None in ids and -(2**63) in ids
    assert name == "packing" or result_df.dtypes == docs.dtypes


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
