"""Tests for document statistics, boosted trees and quality classification."""

from collections import Counter

import numpy as np

from starmart.llm import jobs
from starmart.llm.quality import assess_quality, fit_quality
from starmart.llm.trees import fit_forest
from tests.llm.corpus import (
    LABELS_SCHEMA,
    VOCABULARY,
    documents,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, make_dataframe


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        s + k
        for s, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference(spark, odd_corpus, empty_corpus, sample_dir):
    for data_dir in (odd_corpus, empty_corpus, sample_dir):
        docs = read_rows(data_dir, "documents", "doc_id", "text")
        verdicts = jobs.quality_verdicts(spark, data_dir).collect()
        expected = [(doc_id, *reference_statistics(text)) for doc_id, text in docs]
        assert_same_rows([row[:7] for row in verdicts], expected)
        assert not any(row.kept and row.base_failed for row in verdicts)


def test_falls_back_to_heuristic_rules_without_labels(spark):
    repeated_phrase = VOCABULARY[:9] + ["x"] + VOCABULARY[:9]
    texts = [
        VOCABULARY[:19],
        VOCABULARY[:20],
        repeated_phrase + VOCABULARY[9:49],
        repeated_phrase + VOCABULARY[9:50],
    ]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    verdicts_df = assess_quality(
        docs, fit_quality(docs, make_dataframe(spark, LABELS_SCHEMA, []))
    )
    assert [row.kept for row in verdicts_df.orderBy("doc_id").collect()] == [
        False,
        True,
        False,
        True,
    ]


def test_held_out_accuracy(spark, larger_sample_dir):
    docs, labels_df = (
        jobs.read_table(spark, larger_sample_dir, n) for n in ("documents", "labels")
    )
    verdicts_df = assess_quality(
        docs, fit_quality(docs, labels_df.filter(~jobs.held_out(3)))
    )
    held_out_rows = verdicts_df.join(
        labels_df.filter(jobs.held_out(3)), "doc_id"
    ).collect()
    assert np.mean([row.kept == bool(row.quality) for row in held_out_rows]) > 0.97
    assert any(not row.kept and not row.base_failed for row in held_out_rows)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(size=(4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    forest = fit_forest(features[:3000], labels[:3000], [0, 0, 0])
    assert (
        np.mean((forest.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.97
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(3000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        + np.cos(7 * features[:, 1]) * features[:, 2]
    )
    labels = (signal + rng.normal(size=3000) > 1).astype(float)

    def get_prediction_deltas(forest, feature_index):
        grid = np.repeat(features[:50, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(0, 1, 100)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(50, 100))

    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert (
        get_prediction_deltas(unconstrained, 0).min() < -0.01
        and get_prediction_deltas(unconstrained, 1).max() > 0.01
    )
    assert (
        get_prediction_deltas(constrained, 0).min() > -1e-12
        and get_prediction_deltas(constrained, 0).max() > 0.01
    )
    assert get_prediction_deltas(constrained, 1).max() < 1e-12
