"""A corpus-wide word unigram model, used as the baseline for language model scores.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Frequent words would skew a
join, so they are looked up in a size-limited broadcast table and only rare words are joined. Words
are identified by their 64-bit fingerprints.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.cluster import WorkerSingleton, is_frequent, stored
from starmart.llm.lookup import FingerprintTable
from starmart.llm.texts import (
    Texts,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
    segmented_sum,
    make_text_udf,
)

PSEUDO_COUNT = 0.1
_CHUNKS_PER_AGGREGATION = 32


class UnigramModel:
    """A unigram model trained on every ``text`` that is not ``held_out``.

    A text is tokenized into ASCII-lowercased words plus one end-of-text token. ``base_score`` is
    the sum of their log10 probabilities with additive smoothing. ``n_known`` counts how many of the
    text's ``n_tokens`` occur in the training data, whose total size is ``train_tokens``.
    """

    COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")

    def __init__(self, docs: DataFrame, broadcast_words: int = 1_000_000) -> None:
        self._counts = stored(
            docs.select("text", "held_out")
            .mapInArrow(_count_words, "word long, seen long, trained long")
            .groupBy("word")
            .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
            "unigrams",
        )
        n_words, n_vocab = self._counts.selectExpr(
            "sum(trained)", "count_if(trained > 0)"
        ).first()
        self._ends = docs.filter("NOT held_out").count()
        self._tokens = (n_words or 0) + self._ends
        self._mass = self._tokens + PSEUDO_COUNT * (n_vocab + bool(self._ends) + 1)
        self._is_frequent = is_frequent(self._counts, "seen", broadcast_words)

    def look_up(self, text_col: str) -> Column:
        """Compute partial scores from each text's frequent words, and list its rare words."""
        keys, counts = (
            self._counts.filter(self._is_frequent).select("word", "trained").toArrow()
        )
        keys, counts = keys.to_numpy().view(np.uint64), counts.to_numpy()
        table = WorkerSingleton(
            self._counts.sparkSession, lambda: FingerprintTable(keys, counts, -1)
        )

        def score_frequent_words(texts: Texts) -> dict:
            words = texts.lowered().split()
            fingerprints = words.fingerprints()
            train_counts = table.get().get(fingerprints)
            is_rare = train_counts < 0
            log_counts = np.log10(np.where(is_rare, 1, train_counts + PSEUDO_COUNT))
            rare_offsets = lengths_to_offsets(segmented_sum(is_rare, words.offsets))
            return {
                "words": words.counts,
                "known": segmented_sum(train_counts > 0, words.offsets),
                "logs": segmented_sum(log_counts, words.offsets, float),
                "rare": to_list_array(
                    rare_offsets, fingerprints[is_rare].view(np.int64)
                ),
            }

        return make_text_udf(
            score_frequent_words,
            "words long, known long, logs double, rare array<long>",
        )(text_col)

    def scores(self, df: DataFrame) -> DataFrame:
        """Join in the rare-word counts and compute the final scores.

        ``df`` must be materialized, with a unique ``row`` key and ``look_up`` results in ``words``.
        """
        rare_scores = (
            df.select("row", F.explode("words.rare").alias("word"))
            .join(self._counts.filter(~self._is_frequent).filter("trained > 0"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("trained") / PSEUDO_COUNT)).alias("rare_gain"),
            )
        )
        n_tokens = F.col("words.words") + 1
        log_count_sum = (
            F.col("words.logs")
            + F.col("n_rare") * math.log10(PSEUDO_COUNT)
            + F.coalesce("rare_gain", F.lit(0.0))
            + math.log10(self._ends + PSEUDO_COUNT)
        )
        n_known = (
            F.col("words.known")
            + F.coalesce("rare_known", F.lit(0))
            + int(self._ends > 0)
        )
        partial_scores = df.select(
            "row",
            F.size("words.rare").alias("n_rare"),
            F.col("words").dropFields("rare").alias("words"),
        )
        return partial_scores.join(rare_scores, "row", "left").select(
            "row",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            F.lit(self._tokens).cast("long").alias("train_tokens"),
            (log_count_sum - n_tokens * math.log10(self._mass)).alias("base_score"),
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def fingerprint_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Texts.of(batch["text"]).lowered().split()
        keys = words.fingerprints().view(np.int64)
        return keys, keys[np.repeat(np.asarray(batch["held_out"]), words.counts)]

    chunks = (
        fingerprint_words(batch[rows])
        for batch in batches
        for rows in iter_chunk_slices(batch["text"])
    )
    for group in batched(chunks, _CHUNKS_PER_AGGREGATION):
        (keys, counts), (held_out_keys, held_out_counts) = (
            np.unique(np.concatenate(key_arrays), return_counts=True)
            for key_arrays in zip(*group)
        )
        train_counts = counts.copy()
        train_counts[np.searchsorted(keys, held_out_keys)] -= held_out_counts
        yield pa.record_batch({"word": keys, "seen": counts, "trained": train_counts})
