"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import cluster, jobs
from starmart.llm.components import find_connected_components
from starmart.llm.minhash import CirculantMinHash
from starmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from starmart.llm.texts import mix64
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    lowered,
    generate_prose,
    read_rows,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, make_dataframe


def get_shingles(text):
    words = split_words(lowered(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_deduplicate(docs):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    group_ids = {doc_id: doc_id for doc_id, _ in docs}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        intersection_size = len(a & b)
        if intersection_size and 100 * intersection_size >= 75 * (
            len(a) + len(b) - intersection_size
        ):
            merged = group_ids[id_a], group_ids[id_b]
            group_ids = {
                key: min(merged) if group_id in merged else group_id
                for key, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_borderline_corpus():
    """Build exact duplicates, edits above and below the threshold, a transitive chain and shared boilerplate."""
    rng = random.Random(0)
    texts = [generate_prose(1, 80)] * 60 + [
        generate_prose(1, 80).upper(),
        "A b",
        "a  B",
    ]
    for i in range(150):
        words = split_words(generate_prose(2 + i % 2, 100))
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(100)] = rng.choice(VOCABULARY)
        texts.append(" ".join(words))
    texts += [" ".join(VOCABULARY[start : start + 74]) for start in range(0, 300, 10)]
    texts += [" ".join(VOCABULARY[start : start + 73]) for start in range(500, 600, 10)]
    texts += [
        f"{generate_prose(4, 90)} {generate_prose(i, i % 25 + 5)}"
        for i in range(100, 180)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_signature_is_the_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(4, 3, bits=6)
    elements = mix64(np.arange(1, 9, dtype=np.uint64))
    rng = np.random.default_rng(minhash.seed)
    initial_permutation = rng.permutation(64)
    ranks = rng.permutation(64)
    expected = [
        np.roll(ranks, -shift)[initial_permutation[elements >> 58]].min()
        for shift in range(12)
    ]
    assert minhash.signatures(elements, np.array([0, 8])).tolist() == [expected]


def test_signatures_approximate_jaccard_similarity():
    elements = mix64(np.r_[0:700, 100:800].astype(np.uint64))
    signature_a, signature_b = CirculantMinHash().signatures(
        elements, np.array([0, 700, 1400])
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(0.75, abs=0.07)


@pytest.mark.parametrize("task_links", [0, 1000])
def test_component_id_is_minimum_node_id(spark, task_links):
    chain = random.Random(0).sample(range(10, 70), 60)
    edges_df = make_dataframe(
        spark, "a bigint, b bigint", [*zip(chain, chain[1:]), (3, 2), (2, 3), (7, 7)]
    )
    expected = [(node, 10) for node in chain] + [(2, 2), (3, 2), (7, 7)]
    assert_same_rows(find_connected_components(edges_df, task_links), expected)


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    spread_out, monkeypatch
):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", -1)
    docs = make_borderline_corpus()
    result_df = find_near_duplicates(documents(spread_out, docs), block_bytes=10_000)
    assert_same_rows(result_df, brute_force_deduplicate(docs))


@pytest.mark.parametrize("source", ["odd_corpus", "empty_corpus"])
def test_job_handles_edge_case_rows(spark, request, source):
    data_dir = request.getfixturevalue(source)
    expected = brute_force_deduplicate(
        read_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(jobs.near_duplicate_groups(spark, data_dir), expected)


def test_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, "documents", jobs.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(jobs.near_duplicate_groups(spark, larger_sample_dir), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 100)
    expected = [(1, text), (4, None), (5, None), (6, "a"), (None, text)]
    docs = documents(
        spark,
        [*expected, (1, text), (2, text), (3, f"{text} more"), (6, "b"), (7, "B")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, documents(spark, expected))
