"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import jobs
from starmart.llm.search import SEGMENT_LENGTHS, segment_statistics, top_inner_products
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_top_k(queries, candidates, k):
    scores_by_query = {}
    for query_id, query in queries:
        for vec_id, vector in candidates:
            score = min(
                max(sum(a * b for a, b in zip(query, vector)), -(2**63)), 2**63 - 1
            )
            if vec_id != query_id:
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        )
    ]


def table(rows, vector_column, element_type):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            vector_column: pa.array(vectors, pa.list_(element_type)),
        }
    )


def test_upper_bounds_tighten_and_never_underestimate():
    vectors = np.random.default_rng(0).integers(-99, 99, (60, 32)).astype(float)
    levels = [segment_statistics(vectors, length) for length in SEGMENT_LENGTHS] + [
        vectors
    ]
    assert (np.diff([level @ level.T for level in levels], axis=0) < 1e-6).all()


@pytest.mark.parametrize("spread", [2, 100])
def test_blockwise_search_matches_brute_force_with_ties(spread_out, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (900, 7)).tolist()
    vectors[::3] = [vectors[0]] * 300
    rows = list(enumerate(vectors))
    vectors_df = spread_out.createDataFrame(table(rows, "vector", pa.int64()))
    candidates_df = with_conflicting_columns(vectors_df)
    result_df = top_inner_products(
        candidates_df.filter("vec_id < 400"), candidates_df, 4, 300 * 16
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:400], rows, 4))


VALID_VECTORS = [
    (0, [0.5, -0.001]),
    (0, [0.5, -0.001]),
    (-50, [1e9, 3e38]),
    (100, []),
    (1, [0.25, 0.25, 7.0]),
    (1, [-1.0, 0.0]),
    (2, [1e9, 0.0]),
    (3, [0.0, -0.0]),
]
INVALID_VECTORS = [
    (50, None),
    (150, [None, 1]),
    (4, [math.nan, 1]),
    (5, [-math.inf, 1]),
    (None, [1, 1]),
]


@pytest.mark.parametrize(
    "usable", [VALID_VECTORS, VALID_VECTORS[:1], VALID_VECTORS[4:], []]
)
def test_job_handles_edge_case_vectors(spark, tmp_path, usable):
    rows = usable + INVALID_VECTORS if usable else []
    pq.write_table(
        table(rows, "embedding", pa.float32()), tmp_path / "embeddings.parquet"
    )
    quantized = [
        (i, [math.floor(256 * float(np.float32(x))) for x in vector])
        for i, vector in usable
    ]
    expected = brute_force_top_k(
        [row for row in quantized if row[0] % 50 == 0], quantized, 5
    )
    assert_same_rows(jobs.nearest_embeddings(spark, str(tmp_path)), expected)


def test_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, "embeddings", jobs.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(jobs.nearest_embeddings(spark, larger_sample_dir), expected)
