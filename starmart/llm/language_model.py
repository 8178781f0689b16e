"""Score documents with a small causal self-attention model trained on the corpus itself.

The model uses a class-based softmax, which is cheap enough to train on every token. A token's
probability is its class probability, predicted from the preceding tokens, times its relative
frequency within that class in the corpus. Training uses local SGD: document shards start from the
same weights and train independently, and the resulting weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.attention import (
    BATCH_WINDOWS,
    AttentionNetwork,
    RMSProp,
    ModelDimensions,
    Windows,
)
from starmart.llm.cluster import WorkerSingleton, stored
from starmart.llm.subwords import WordCache, load_tokenizer
from starmart.llm.texts import (
    Texts,
    to_binary_array,
    iter_chunk_slices,
    segmented_sum,
    make_text_udf,
)
from starmart.llm.unigrams import UnigramModel
from starmart.runtime.session import get_shuffle_partitions

# Fractions of an epoch after which shard weights are averaged. Averaging is more frequent early
# on, when diverging shards would still cancel each other out.
AVERAGING_SCHEDULE = (1 / 16, 1 / 4, 1.0)
SHARD_TOKENS = 2_000_000
LEARNING_RATE = 0.03
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token id to its embedding row, class and within-class log probability.

    The last id is the boundary token, which marks the start and end of every text.
    """

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_prior: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, tokens: list[str], shape: ModelDimensions
    ) -> "Vocabulary":
        """Bin tokens alphabetically into equally likely classes; rare ids share embedding rows."""
        probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        n_dedicated = shape.embeddings // 2
        rows = np.where(ranks < n_dedicated, ranks, n_dedicated + ranks % n_dedicated)

        order = sorted(range(len(counts)), key=tokens.__getitem__)
        classes = np.empty(len(counts), np.intp)
        classes[order] = (np.cumsum(probs[order]) - probs[order]) * shape.classes
        classes = classes.clip(max=shape.classes - 1)
        prior = np.bincount(classes, probs, shape.classes)
        return cls(rows, classes, np.log(probs / prior[classes]), prior)


def _id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size).newbyteorder("<")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. Its methods take texts as the raw bytes of their token ids."""

    shape: ModelDimensions
    vocabulary: Vocabulary
    weights: np.ndarray

    def _windows(self, encoded: Texts) -> Windows:
        ids = encoded.bytes.view(_id_dtype(len(self.vocabulary.rows)))
        boundary_id = len(self.vocabulary.rows) - 1
        return Windows.over(
            ids, encoded.offsets // ids.itemsize, boundary_id, self.shape
        )

    def _batch(
        self, windows: Windows, indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = self.vocabulary.rows
        classes = self.vocabulary.classes
        return rows.take(windows.inputs[indices]), classes.take(
            windows.targets[indices]
        )

    def log10_probabilities(self, encoded: Texts) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        network = AttentionNetwork(
            self.shape, self.weights, self.vocabulary.class_prior
        )
        windows = self._windows(encoded)
        scores = self.vocabulary.log_shares.take(windows.targets)
        for start in range(0, len(scores), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            scores[batch] += network.log_probabilities(*self._batch(windows, batch))
        return segmented_sum(
            np.vecdot(scores, windows.is_token), windows.offsets, float
        ) / math.log(10)

    def trained_weights(self, encoded: Texts, learning_rate: float) -> np.ndarray:
        """Return the weights after one pass over all windows, decaying ``learning_rate`` to 0."""
        network = AttentionNetwork(
            self.shape, self.weights, self.vocabulary.class_prior
        )
        optimizer = RMSProp(network.weights)
        windows = self._windows(encoded)
        order = np.random.default_rng(0).permutation(len(windows.inputs))
        for start in range(0, len(order), BATCH_WINDOWS):
            batch = order[start : start + BATCH_WINDOWS]
            gradient = network.gradient(
                *self._batch(windows, batch), windows.is_token[batch]
            )
            optimizer.step(gradient, learning_rate * (1 - start / len(order)))
        return network.weights


def score_documents(
    docs: DataFrame,
    tokenizer_path: str,
    held_out: Column,
    shape: ModelDimensions = ModelDimensions(),
    epochs: int = 1,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every ``text`` in full.

    Returns ``doc_id``, ``held_out``, the columns of ``UnigramModel`` as a baseline, and the
    attention model's log10 probability as ``score``, with its ``n_subwords`` and ``perplexity``.

    A null or empty text has only the end-of-text token, and a null ``held_out`` is treated as true.
    Without training documents, all token ids are equally likely. Every row is used and produces one
    output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    docs = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    baseline = UnigramModel(docs)

    id_type = _id_dtype(tokenizer.get_vocab_size() + 1)
    cache = WorkerSingleton(spark, lambda: WordCache(tokenizer))

    def encode(texts: Texts) -> dict:
        ids, offsets = cache.get().encode(texts)
        return {
            "ids": to_binary_array(offsets, ids.astype(id_type)),
            "n_subwords": np.diff(offsets) + 1,
        }

    tokenized = docs.select(
        "doc_id",
        "held_out",
        F.xxhash64("doc_id", "text").alias("lot"),
        baseline.look_up("text").alias("words"),
        make_text_udf(encode, "ids binary, n_subwords long")("text").alias("encoded"),
    ).select("*", "encoded.*", F.monotonically_increasing_id().alias("row"))
    corpus = stored(tokenized.drop("encoded"), "subwords")

    model = train(corpus.filter("NOT held_out"), tokenizer, shape, epochs)
    worker_model = WorkerSingleton(spark, lambda: model)
    score = make_text_udf(
        lambda ids: {"score": worker_model.get().log10_probabilities(ids)},
        "score double",
    )("ids")["score"]
    scored = corpus.select(
        "row", "doc_id", "held_out", score.alias("score"), "n_subwords"
    )
    return scored.join(baseline.scores(corpus.select("row", "words")), "row").select(
        "doc_id",
        "held_out",
        *UnigramModel.COLUMNS,
        "score",
        "n_subwords",
        F.expr("pow(10, -score / n_subwords) AS perplexity"),
    )


def train(
    corpus: DataFrame, tokenizer: Tokenizer, shape: ModelDimensions, epochs: int
) -> LanguageModel:
    """Fit a model to a corpus with columns ``ids``, ``n_subwords`` and ``lot`` (a random long).

    ``lot`` is both the shard key and the sort key, so results do not depend on the partitioning.
    """
    tokens = [*map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), ""]
    counts = _count_ids(corpus, len(tokens))
    vocabulary = Vocabulary.from_counts(counts, tokens, shape)
    model = LanguageModel(shape, vocabulary, shape.initial_weights(seed=0))

    for epoch in range(epochs):
        epoch_position = F.pmod(F.xxhash64("lot", F.lit(epoch)), 1024) / 1024
        for start, end in pairwise((0, *AVERAGING_SCHEDULE)):
            n_shards = math.ceil(counts.sum() * (end - start) / SHARD_TOKENS) or 1
            learning_rate = LEARNING_RATE * (1 - (epoch + start) / epochs)
            subset = corpus.filter((epoch_position >= start) & (epoch_position < end))
            model = _train_and_average(model, subset, n_shards, learning_rate)
    return model


def _count_ids(corpus: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for column in (batch["ids"] for batch in batches):
            counts[-1] += len(column)
            for chunk in iter_chunk_slices(column):
                counts += np.bincount(
                    Texts.of(column[chunk]).bytes.view(_id_dtype(vocab_size)),
                    None,
                    vocab_size,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = corpus.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), totals.to_numpy(), vocab_size)


def _train_and_average(
    model: LanguageModel, corpus: DataFrame, n_shards: int, learning_rate: float
) -> LanguageModel:
    worker_model = WorkerSingleton(corpus.sparkSession, lambda: model)

    def train_shard(shard: pa.Table) -> pa.Table:
        encoded = Texts.of(shard.sort_by("lot")["ids"])
        weights = worker_model.get().trained_weights(encoded, learning_rate)
        n_tokens = np.full(len(weights), shard["n_subwords"].to_numpy().sum())
        return pa.table(
            [np.arange(len(weights)), n_tokens, *weights.T],
            ["row", "tokens", *weight_cols],
        )

    weight_cols = [f"weight_{i}" for i in range(model.shape.width)]
    averaged = (
        corpus.select(
            F.pmod("lot", n_shards).cast("int").alias("shard"),
            "lot",
            "ids",
            "n_subwords",
        )
        .repartitionById(
            min(n_shards, get_shuffle_partitions(corpus.sparkSession)), "shard"
        )
        .groupBy("shard")
        .applyInArrow(
            train_shard,
            "row long, tokens long, " + ", ".join(f"{c} float" for c in weight_cols),
        )
        .groupBy("row")
        .agg(
            *(
                F.expr(f"sum(double({name}) * tokens) / sum(tokens)")
                for name in weight_cols
            )
        )
        .toArrow()
        .sort_by("row")
    )
    if not len(averaged):
        return model
    weights = np.stack([column.to_numpy() for column in averaged.columns[1:]], axis=1)
    return LanguageModel(model.shape, model.vocabulary, weights.astype(np.float32))
