"""Near-duplicate detection using MinHash LSH buckets and exact Jaccard similarity.

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Link documents with identical shingle sets to the one with the smallest id, and continue with
   only that document.
2. Compare each document with its most frequent bucket leader (the smallest id in a bucket). This
   takes one comparison per document and resolves nearly every bucket, regardless of size.
3. A bucket is unresolved if it spans several connected components. Prune its documents that share
   too few shingles with other components to reach the similarity threshold.
4. Compare the rest exactly, in blocks of bounded size, with the documents connected to them through
   unresolved buckets. Pairs within the largest component of each such group are skipped.

Steps 2 to 4 lose no link between documents that share a bucket.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.functions.names import quoted
from starmart.llm.cluster import WorkerSingleton, broadcast_if_small, scratch, stored
from starmart.llm.components import find_local_components, find_connected_components
from starmart.llm.minhash import CirculantMinHash
from starmart.llm.shingles import ShingleSimilarity
from starmart.llm.texts import Texts, to_list_array, mix64, segmented_sum, make_text_udf
from starmart.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 1 << 21
# Per-document overhead added to the block size, so that blocks of short texts are bounded too.
_ROW_BYTES = 256
# Block pairs (tiles) are hash-partitioned, which is balanced only if each task gets several.
_TILES_PER_TASK = 4


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each integer ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    are never truncated. A null, empty or wordless text forms its own component. Every row produces
    one output row, and other columns are ignored. Rows with the same id are treated as one document
    that can match on any of their texts. A row with a null id has no component and is kept.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    sketches = _compute_sketches(docs, similarity, minhash)
    with scratch() as retained:
        components = _find_components(docs, sketches, similarity, block_bytes)
        retained.append(components)
    labeled = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return labeled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``.

    Among rows sharing a kept id, the one whose text sorts first is kept. All null-id rows are kept.
    """
    duplicate_ids = stored(
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)"),
        "dropped",
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    unique_docs = unique_docs.select(*map(quoted, docs.columns))
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    first_row = F.min_by(F.struct(*map(quoted, docs.columns)), F.struct("text")).alias(
        "row"
    )
    return unique_docs.union(
        repeated_docs.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _compute_sketches(
    docs: DataFrame, similarity: ShingleSimilarity, minhash: CirculantMinHash
) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH buckets."""
    worker_minhash = WorkerSingleton(docs.sparkSession, lambda: minhash)

    def sketch_texts(texts: Texts) -> dict:
        hasher, (shingles, offsets) = (
            worker_minhash.get(),
            similarity.fingerprinted_sets(texts),
        )
        buckets = hasher.buckets(hasher.signatures(shingles, offsets))
        return {
            "n_shingles": np.diff(offsets),
            "digest_high": segmented_sum(shingles, offsets, np.uint64).view(np.int64),
            "digest_low": segmented_sum(mix64(shingles), offsets, np.uint64).view(
                np.int64
            ),
            "buckets": to_list_array(
                np.arange(len(texts) + 1) * hasher.bands, buckets.ravel()
            ),
        }

    schema = "n_shingles long, digest_high long, digest_low long, buckets array<long>"
    sketches = docs.select(
        "doc_id", make_text_udf(sketch_texts, schema)("text").alias("sketch")
    )
    return stored(sketches.select("doc_id", "sketch.*"), "sketches")


def _find_components(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: ShingleSimilarity,
    block_bytes: int,
) -> DataFrame:
    """Return the ``component_id`` of every document with at least one edge."""
    duplicate_edges, members = _build_lsh_buckets(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    top_leader = F.mode(F.nullif("leader", "doc_id"), deterministic=True).alias(
        "leader"
    )
    candidates = stored(members.groupBy("doc_id").agg(top_leader), "candidates")
    texts = stored(
        docs.join(broadcast_if_small(candidates), "doc_id").distinct(), "texts"
    )
    components = find_connected_components(
        duplicate_edges.union(_find_leader_edges(texts, similarity))
    )

    unresolved = _filter_unresolved_buckets(
        _with_component_id(members.drop("leader"), components)
    )
    if unresolved.isEmpty():
        return components
    cross_edges = _find_cross_component_edges(
        unresolved, texts.drop("leader"), similarity, block_bytes
    )
    return find_connected_components(components.union(cross_edges))


def _build_lsh_buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return exact-duplicate edges, and the remaining documents' shared buckets and leaders."""
    digest_cols = ["digest_high", "digest_low"]
    originals = _find_shared_keys(sketches, digest_cols, "doc_id", "original")
    duplicates = stored(
        sketches.join(originals, digest_cols)
        .filter("doc_id != original")
        .select("doc_id", "original", *digest_cols),
        "copies",
    )
    deduplicated = sketches.join(
        broadcast_if_small(duplicates), ["doc_id", *digest_cols], "left_anti"
    )
    doc_buckets = deduplicated.select("doc_id", F.explode("buckets").alias("bucket"))
    members = doc_buckets.join(
        _find_shared_keys(doc_buckets, ["bucket"], "doc_id", "leader"), "bucket"
    )
    return duplicates.select("doc_id", "original"), stored(members, "members")


def _find_shared_keys(
    df: DataFrame, key_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Return keys with multiple distinct ``value_col`` values and the minimum as ``output_col``."""
    groups = df.groupBy(key_cols).agg(
        F.min(value_col).alias(output_col), F.max(value_col).alias("largest")
    )
    shared_keys = groups.filter(F.col(output_col) != F.col("largest")).drop("largest")
    return broadcast_if_small(stored(shared_keys, f"{output_col}s"))


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets, adding the smallest component id as ``anchor``."""
    anchors = _find_shared_keys(members, ["bucket"], "component_id", "anchor")
    return stored(members.drop("anchor").join(anchors, "bucket"), "undecided")


def _find_leader_edges(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    leaders = texts.selectExpr("doc_id AS leader", "text AS leader_text")
    verify_udf = make_text_udf(
        lambda left, right: {"linked": similarity.linked_rows(left, right)},
        "linked boolean",
    )
    pairs = texts.join(leaders, "leader")
    return pairs.filter(verify_udf("text", "leader_text")["linked"]).select(
        "doc_id", "leader"
    )


def _find_cross_component_edges(
    unresolved: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    block_bytes: int,
) -> DataFrame:
    """Find edges between components that share unresolved buckets."""
    ids = stored(
        unresolved.select("doc_id", "component_id").distinct(), "undecided-ids"
    )
    texts = texts.join(broadcast_if_small(ids), "doc_id")
    candidate_ids = broadcast_if_small(_filter_by_shingle_overlap(texts, similarity))
    unresolved = _filter_unresolved_buckets(
        unresolved.join(candidate_ids, "doc_id", "left_semi")
    )
    component_groups = find_connected_components(
        unresolved.select("component_id", "anchor").distinct()
    )
    texts = texts.join(candidate_ids, "doc_id", "left_semi").join(
        broadcast_if_small(component_groups.toDF("component_id", "area")),
        "component_id",
    )
    return _compare_in_blocks(stored(texts, "areas"), similarity, block_bytes)


def _filter_by_shingle_overlap(
    texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the ids that share enough shingles with other components to possibly match."""

    def compute_shingles(chunk: Texts) -> dict:
        shingles, offsets = similarity.fingerprinted_sets(chunk)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(offsets, shingles.view(np.int64)),
        }

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each inferred null check.
    shingles_udf = make_text_udf(
        compute_shingles, "size long, shingles array<long>"
    ).asNondeterministic()
    shingles = texts.select(
        "doc_id", "component_id", shingles_udf("text").alias("set")
    ).selectExpr(
        "doc_id", "component_id", "set.size", "explode(set.shingles) AS shingle"
    )
    candidates = (
        shingles.join(
            _find_shared_keys(shingles, ["shingle"], "component_id", "holder"),
            "shingle",
        )
        .groupBy("doc_id", "size")
        .count()
        .filter(f"100 * count >= {similarity.percent} * size")
    )
    return stored(candidates.select("doc_id"), "hopeful")


def _compare_in_blocks(
    texts: DataFrame, similarity: ShingleSimilarity, block_bytes: int
) -> DataFrame:
    """Within each ``area``, match the documents outside its largest component against all others.

    The block size is reduced below ``block_bytes`` if tasks would otherwise be idle.
    """
    area_sizes = stored(
        texts.groupBy("area", "component_id")
        .agg(F.sum(F.octet_length("text") + _ROW_BYTES).alias("bytes"))
        .groupBy("area")
        .agg(
            F.expr("max_by(component_id, struct(bytes, component_id)) AS largest"),
            F.expr("double(sum(bytes) - max(bytes)) AS outside"),
            F.sum("bytes").alias("bytes"),
        ),
        "area-sizes",
    )
    (total_cost,) = area_sizes.selectExpr("coalesce(sum(outside * bytes), 0)").first()
    n_tiles = _TILES_PER_TASK * get_shuffle_partitions(texts.sparkSession)
    block_size = min(block_bytes, math.sqrt(total_cost / n_tiles) + _ROW_BYTES)
    texts = texts.join(broadcast_if_small(area_sizes), "area").withColumns(
        {
            "rows": F.ceil(F.col("outside") / block_size),
            "columns": F.ceil(F.col("bytes") / block_size),
        }
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicated_axis: str
    ) -> GroupedData:
        """Group one side by tile, aliasing its columns to avoid self-join ambiguity."""
        return df.selectExpr(
            *(f"{name} AS {name}" for name in ("area", "component_id", "text")),
            f"pmod(xxhash64(doc_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replicated_axis}s - 1)) AS {replicated_axis}",
        ).groupBy("area", "row", "column")

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        right_components = right["component_id"].to_numpy()
        matches = similarity.linked_across(
            Texts.of(left["text"]), Texts.of(right["text"])
        )
        targets = [np.unique(right_components[indices]) for indices in matches]
        sources = np.repeat(left["component_id"].to_numpy(), list(map(len, targets)))
        edges = find_local_components(
            sources, np.concatenate([right_components[:0], *targets])
        )
        return pa.table(list(edges), ["doc_id", "component_id"])

    left_tiles = group_by_tile(texts.filter("component_id != largest"), "row", "column")
    right_tiles = group_by_tile(texts, "column", "row")
    return left_tiles.cogroup(right_tiles).applyInArrow(
        compare_blocks, "doc_id long, component_id long"
    )
