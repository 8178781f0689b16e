"""Tests for toxic passage detection. The toxic terms are made-up words."""

import zlib
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    TOXIC_WORDS,
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_toxic_text,
    get_executed_plan,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_dataframe


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        f"{generate_toxic_text(999, 200)} harmless {n}" for n in range(60)
    ]
    texts = [generate_prose(n, 200) for n in range(240)] + [
        generate_toxic_text(n, 200) for n in range(240, 300)
    ]
    labels = [(doc_id, 1, int(doc_id >= 240)) for doc_id in range(360)]
    docs = documents(spark, list(enumerate(texts + near_duplicates)))
    return fit_toxicity(docs, make_dataframe(spark, LABELS_SCHEMA, labels))


def reference_maximal_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties) by brute force, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, end + 1), 2)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, a),
        (a, b - 1),
        *reference_maximal_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b]) for a, b in segments
    ] == reference_maximal_segments(scores, 0, len(scores))


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert {*model.lexicon.words, *model.lexicon.stems} == set(
        map(str.encode, TOXIC_WORDS)
    )


def test_stem_learned_from_rare_variants_matches_unseen_forms(spark):
    texts = [
        f"blorfing{n} " * 2 * (n % 5 == 0) + generate_prose(n, 60) for n in range(150)
    ]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, 1, int(n % 5 == 0)) for n in range(150)]
    )
    model = fit_toxicity(documents(spark, list(enumerate(texts))), labels_df)
    docs = documents(
        spark, [(1, "Blorfings! Such blorfingers."), (2, "Blorbs! Such blorbers.")]
    )
    assert_same_rows(drop_toxic(docs, model).select("doc_id"), [(2,)])


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnik, you snarfle", "dunderwit é dunderwit"]
    text = f"{generate_prose(1, 50_000)} {passages[0]} {generate_prose(2, 50_000)} {passages[1]}"
    docs = documents(spark, [(1, text), (2, generate_prose(3, 100_000))])
    toxic, clean = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert toxic.score > 0.5 > clean.score and clean.passages == []


def test_filter_preserves_clean_edge_case_rows_and_evaluates_udf_once(spark, model):
    clean_df = drop_toxic(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (9, generate_toxic_text(5000, 80))]),
        model,
    )
    assert_same_rows(clean_df, documents(spark, EDGE_CASE_DOCUMENTS))
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1


def test_job_scores_all_edge_case_rows(spark, odd_corpus, empty_corpus):
    scores = jobs.toxicity_scores(spark, odd_corpus).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 < row.score < 1 for row in scores
    )
    assert jobs.toxicity_scores(spark, empty_corpus).collect() == []


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = {n for n in range(400) if zlib.crc32(str(n).encode()) % 5 == 0}
    docs = [
        (n, generate_toxic_text(n, 50) if n in held_out_ids else generate_prose(n, 50))
        for n in range(400)
    ]
    data_dir = write_corpus(
        tmp_path, docs, [(n, 1, int(n in held_out_ids)) for n in range(400)]
    )
    assert jobs.toxicity_scores(spark, data_dir).filter("predicted = 1").count() == 0


def test_held_out_accuracy(spark, larger_sample_dir):
    labels = dict(read_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    scores = jobs.toxicity_scores(spark, larger_sample_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) == 0
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
