"""Exact top-k inner product search, pruned using segment means and standard deviations.

When two vectors are split into the same segments of ``m`` components, their squared distance is at
least ``m`` times the squared distance between their segment means and standard deviations (Hwang,
Han and Ahn, 2012). Finer segments tighten that bound. The statistics preserve a vector's norm, so
the lower bound on the distance gives an upper bound on the inner product. A candidate is scored
exactly only if its bound at the finest resolution still reaches the query's k-th best score.
"""

import math
import operator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.llm.texts import ranges

SEGMENT_LENGTHS = (16, 4, 2)
# Approximate vector components per block. Each task holds one query block and one candidate block.
BLOCK_COMPONENTS = 1 << 21

_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 1024
_PAIRS_AT_ONCE = 4096
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: float) -> Column:
    """Compute ``floor(scale * x)`` for each component, as a double to avoid integer overflow."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("int")

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``; other columns are ignored.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id,
    and a query never matches its own id. Scores are exact, but clamped to the int64 range.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows with the same id are treated as a single
    query or candidate, using their maximum score.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    )
    rows_per_block = max(
        block_components // max(query_dim or 1, candidate_dim or 1, SEGMENT_LENGTHS[0]),
        1,
    )
    n_query_blocks = math.ceil(n_queries / rows_per_block) or 1
    min_candidate_blocks = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    n_candidate_blocks = max(
        math.ceil(n_candidates / rows_per_block), min_candidate_blocks
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        return df.select(
            "*",
            F.pmod(F.hash("vec_id"), n_blocks).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))).alias(other_col),
        ).groupBy("query_block", "block")

    tile_top_k = (
        group_by_tile(
            queries, "query_block", n_query_blocks, "block", n_candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled to upper-bound inner products."""
    segments = vectors.reshape(
        len(vectors), vectors.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class _VectorBlock:
    """Vectors sorted by id, with their segment statistics from coarsest to finest."""

    def __init__(self, rows: pa.Table, width: int) -> None:
        rows = rows.sort_by("vec_id")
        vectors = rows["vector"].combine_chunks()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width))
        has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
        self.vectors[has_value] = vectors.flatten().to_numpy()
        self.norms = np.linalg.norm(self.vectors, axis=1)
        # The last column adds a margin to each bound that exceeds any floating-point error.
        self.levels = [
            np.hstack(
                [segment_statistics(self.vectors, length), 1e-5 * self.norms[:, None]]
            )
            for length in SEGMENT_LENGTHS
        ]


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    tables = query_rows, candidate_rows
    dims = pc.list_value_length(
        pa.concat_tables([t.select(["vector"]) for t in tables])["vector"]
    )
    width = SEGMENT_LENGTHS[0] * math.ceil(
        (pc.max(dims).as_py() or 1) / SEGMENT_LENGTHS[0]
    )
    queries, candidates = (_VectorBlock(table, width) for table in tables)

    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        query_idx = np.arange(start, min(start + _QUERIES_AT_ONCE, len(queries.ids)))
        results.append(_search_block(queries, query_idx, candidates, k))
    return pa.table(
        list(_top_k_per_query(np.hstack(results), k)[0]),
        ["query_id", "vec_id", "score"],
    )


def _search_block(
    queries: _VectorBlock, query_idx: np.ndarray, candidates: _VectorBlock, k: int
) -> np.ndarray:
    """Scan candidates in batches of increasing size, pruning each against the running top k."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(query_idx), -np.inf)
    query_ids, start = queries.ids[query_idx], 0
    while start < len(candidates.ids):
        end = min(start + min(start + 4 * k, _CANDIDATES_AT_ONCE), len(candidates.ids))
        rows, columns = _prune_by_upper_bound(
            queries, query_idx, candidates, np.arange(start, end), thresholds
        )
        scores = _exact_scores(queries, rows, candidates, columns)
        hits = np.array([queries.ids[rows], candidates.ids[columns], scores])
        is_eligible = (scores >= thresholds[rows - query_idx[0]]) & (hits[0] != hits[1])
        top_k, ranks = _top_k_per_query(np.hstack([top_k, hits[:, is_eligible]]), k)

        # Candidates are sorted by id, so later ones lose ties and must exceed the k-th score.
        full_query_ids, _, kth_scores = top_k[:, ranks == k - 1]
        has_k_hits = np.isin(query_ids, full_query_ids)
        thresholds[has_k_hits] = (
            kth_scores[np.searchsorted(full_query_ids, query_ids[has_k_hits])] + 0.5
        )
        start = end
    return top_k


def _prune_by_upper_bound(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose upper bounds all meet ``thresholds``.

    Vectors with no remaining pairs are skipped at finer levels.
    """
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        pair_mask = (
            query_level[rows] @ candidate_level[columns].T >= thresholds[:, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        thresholds = thresholds[row_mask]
        columns = columns[column_mask]
    row_idx, column_idx = np.nonzero(pair_mask[row_mask][:, column_mask])
    return rows[row_idx], columns[column_idx]


def _exact_scores(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner product of each pair, clamped to the int64 range.

    Doubles are exact when the norms keep every sum below 2**53; other pairs use Python integers.
    """
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        scores[batch] = np.vecdot(
            queries.vectors[rows[batch]], candidates.vectors[columns[batch]]
        )
    may_lose_precision = queries.norms[rows] * candidates.norms[columns] >= 2.0**52
    scores = np.where(may_lose_precision, 0, scores).astype(np.int64)
    for pair_idx in np.flatnonzero(may_lose_precision):
        left = queries.vectors[rows[pair_idx]]
        right = candidates.vectors[columns[pair_idx]]
        exact_score = sum(map(operator.mul, map(int, left), map(int, right)))
        scores[pair_idx] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` hits for each query and their 0-based ranks.

    Each column of ``hits`` is (query id, candidate id, score). Duplicate pairs keep the best score.
    """
    hits = hits[:, np.lexsort((~hits[2], hits[1], hits[0]))]
    is_first = np.ones(hits.shape[1], bool)
    is_first[1:] = (hits[:2, 1:] != hits[:2, :-1]).any(axis=0)
    hits = hits[:, is_first]
    hits = hits[:, np.lexsort((~hits[2], hits[0]))]
    ranks = ranges(0, np.unique(hits[0], return_counts=True)[1])
    return hits[:, ranks < k], ranks[ranks < k]
