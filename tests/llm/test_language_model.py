"""Tests for the attention network, context windows, and unigram and attention scores."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.attention import AttentionNetwork, ModelDimensions, Windows
from starmart.llm.cluster import stored
from starmart.llm.language_model import Vocabulary, score_documents
from starmart.llm.subwords import resolve_tokenizer_path
from starmart.llm.texts import lengths_to_offsets
from starmart.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    load_reference_tokenizer,
    lowered,
    generate_prose,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows

SMALL_SHAPE = ModelDimensions(embeddings=6, width=4, classes=3, overlap=2, stride=3)


def make_random_network(prior):
    shape = SMALL_SHAPE.initial_weights(0).shape
    return AttentionNetwork(
        SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.7, shape), np.array(prior)
    )


def is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0


def reference_unigram_scores(docs):
    tokenized_docs = [
        (doc_id, [*split_words(lowered(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_gradient_matches_finite_differences():
    network = make_random_network([0.5, 0.3, 0.2])
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, 6, (7, 5))
    targets = rng.integers(0, 3, (7, 3))
    loss_mask = rng.random((7, 3)) < 0.8
    gradient = network.gradient(inputs, targets, loss_mask)
    for index in np.ndindex(gradient.shape):
        before = network.log_probabilities(inputs, targets)[loss_mask].sum()
        network.weights[index] += 1e-7
        numerical_gradient = (
            before - network.log_probabilities(inputs, targets)[loss_mask].sum()
        ) / 1e-7
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-3)


def test_attention_is_causal():
    inputs = np.array([[0, 1, 2, 3, 4], [0, 1, 2, 3, 5], [5, 1, 2, 3, 4]])
    network = make_random_network([0.5, 0.3, 0.2])
    baseline, last_changed, first_changed = network.log_probabilities(
        inputs, np.zeros((3, 3), int)
    )
    assert np.isclose(baseline, last_changed, rtol=1e-12).tolist() == [
        True,
        True,
        False,
    ]
    assert (baseline != first_changed).all()


def test_next_token_probabilities_sum_to_one():
    vocabulary = Vocabulary.from_counts(
        np.array([5, 0, 90, 7, 1, 30, 2]), list("gfedcba"), SMALL_SHAPE
    )
    inputs = np.tile(np.arange(5), (7, 1))
    targets = np.tile(vocabulary.classes, (3, 1)).T
    class_log_probs = make_random_network(vocabulary.class_prior).log_probabilities(
        inputs, targets
    )
    assert np.exp(class_log_probs.T + vocabulary.log_shares).sum(
        axis=1
    ) == pytest.approx([1, 1, 1])


def test_windows_overlap_but_predict_each_token_once():
    sequences = [list(range(1, 1 + length)) for length in (0, 1, 2, 3, 4, 11)]
    ids = np.array(sum(sequences, []))
    windows = Windows.over(
        ids, lengths_to_offsets(list(map(len, sequences))), 0, SMALL_SHAPE
    )
    assert windows.targets[windows.is_token].tolist() == sum(
        ([*sequence, 0] for sequence in sequences), []
    )
    assert windows.inputs[-4:-2].tolist() == [[0, 0, 0, 1, 2], [1, 2, 3, 4, 5]]
    assert windows.targets[-4:-2].tolist() == [[1, 2, 3], [4, 5, 6]]


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_unigram_scores_do_not_depend_on_broadcast_size(spread_out, broadcast_words):
    docs = documents(
        spread_out, [(n, text) for n, (_, text) in enumerate(EDGE_CASE_DOCUMENTS)]
    )
    model = UnigramModel(
        docs.select("text", jobs.held_out(10).alias("held_out")), broadcast_words
    )
    words_df = stored(
        docs.select("doc_id", model.look_up("text")).toDF("row", "words"), "words"
    )
    expected = reference_unigram_scores(docs.select("doc_id", "text").collect())
    assert_same_rows(model.scores(words_df), [(row[0], *row[2:]) for row in expected])


@pytest.mark.parametrize("source", ["odd_corpus", "empty_corpus"])
def test_job_scores_all_edge_case_rows(spark, request, source):
    data_dir = request.getfixturevalue(source)
    scores = jobs.language_model_scores(spark, data_dir).collect()
    expected = reference_unigram_scores(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


def test_attention_outperforms_subword_unigrams_on_held_out_texts(
    spark, larger_sample_dir
):
    docs = read_rows(larger_sample_dir, "documents", "doc_id", "text")
    scores = jobs.language_model_scores(spark, larger_sample_dir).collect()
    assert_same_rows([row[:6] for row in scores], reference_unigram_scores(docs))

    tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER)
    encoded_docs = [
        (doc_id, " ".join(map(str, tokenizer.encode(text).ids)))
        for doc_id, text in docs
    ]
    baseline_score = sum(
        row[5] for row in reference_unigram_scores(encoded_docs) if row[1]
    )
    assert sum(row.score for row in scores if row.held_out) > 0.85 * baseline_score


def test_scores_do_not_depend_on_partitioning_or_held_out_texts(spark):
    def get_training_scores(rows, num_partitions):
        docs = documents(spark, rows)
        path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
        scores_df = score_documents(
            docs.repartition(num_partitions), path, F.col("doc_id") >= 60
        )
        return scores_df.filter("doc_id < 60").select("doc_id", "base_score", "score")

    rows = [(n, generate_prose(n, 50)) for n in range(90)]
    assert_same_rows(get_training_scores(rows, 5), get_training_scores(rows[:60], 1))


def test_token_distribution_is_uniform_without_training_data(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    scores = score_documents(
        docs, resolve_tokenizer_path(jobs.BYTE_TOKENIZER), F.lit(True)
    ).collect()
    assert [row.perplexity for row in scores] == pytest.approx([50_258] * 2, rel=1e-3)
