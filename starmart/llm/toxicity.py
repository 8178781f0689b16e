"""Toxic passage detection, using local alignment statistics from protein sequence analysis.

Each word is scored by its log-odds of coming from a toxic rather than a clean document. A single
pass finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999). Extreme-value statistics
(Karlin and Altschul, 1990) give each segment an E-value: the expected number of segments scoring at
least as high in a clean text of the same length. This controls false positives on long clean texts
without diluting a short insult in a long text.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.cluster import WorkerSingleton, sample_labelled_docs, scratch, stored
from starmart.llm.lookup import FingerprintTable
from starmart.llm.texts import (
    WHITE_SPACE,
    Spans,
    Texts,
    iter_chunk_slices,
    first_occurrence_mask,
    to_list_array,
    mix64,
    per_text_keys,
    make_text_udf,
)

# Cross-validation folds. Calibration scores each training document with an out-of-fold lexicon.
FOLDS = 3
# A passage is significant if its E-value is below this threshold.
SIGNIFICANCE = 0.05
# Words too rare to score individually are grouped by a prefix of this many bytes.
STEM_BYTES = 6
# Maximum score of an out-of-vocabulary word. Negative so that every segment terminates.
_WEAKEST_PENALTY = -1e-3
_FAMILY_KEYS = 4
_CLASSES = ("clean", "toxic")


def split_toxicity_words(texts: Texts) -> Spans:
    return texts.lowered().split(WHITE_SPACE + string.punctuation.encode())


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words and stems associated with toxicity; ``other`` is the default score."""

    words: dict[bytes, float]
    stems: dict[bytes, float]
    other: float

    def scorer(self) -> Callable[[Spans], np.ndarray]:
        def build_table(scores: dict[bytes, float], default: float) -> FingerprintTable:
            keys = Texts.of(list(scores)).whole().fingerprints()
            return FingerprintTable(
                keys, np.array(list(scores.values()), float), default
            )

        by_word = build_table(self.words, np.nan)
        by_stem = build_table(self.stems, self.other)

        def score_words(words: Spans) -> np.ndarray:
            stems = replace(
                words, ends=np.minimum(words.ends, words.starts + STEM_BYTES)
            )
            word_scores = by_word.get(words.fingerprints())
            return np.where(
                np.isnan(word_scores), by_stem.get(stems.fingerprints()), word_scores
            )

        return score_words


class Calibration(NamedTuple):
    """Parameters that convert segment scores to a toxicity probability.

    A segment's E-value is ``rate * n_words * exp(-decay * score)``. A text's evidence is the sum of
    ``log(SIGNIFICANCE / E-value)`` over its significant segments, and its log-odds of being toxic
    are ``intercept + slope * log(1 + evidence)``.
    """

    rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    def _surprise(self, scan: Column, segment: Column) -> Column:
        return self.decay * segment.score - F.log(
            self.rate / SIGNIFICANCE * scan.n_words
        )

    def passages(self, scan: Column) -> Column:
        return F.filter(
            scan.segments, lambda segment: self._surprise(scan, segment) > 0
        )

    def log_evidence(self, scan: Column) -> Column:
        def add_evidence(acc: Column, segment: Column) -> Column:
            return acc + self._surprise(scan, segment)

        return F.log1p(F.aggregate(self.passages(scan), F.lit(0.0), add_evidence))

    def probability(self, scan: Column) -> Column:
        return 1 / (1 + F.exp(-self.intercept - self.slope * self.log_evidence(scan)))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    calibration: Calibration


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with the probability that its ``text`` is toxic, as ``score``.

    ``passages`` lists every significant segment with its ``start`` and ``end`` character offsets
    and its log-odds ``score``. Texts are never truncated; a null or empty text has no passages and
    gets the minimum probability. Returns one row per input row, including duplicates and rows with
    a null id. Other columns are ignored.
    """
    scan_udf = _make_scan_udf(docs.sparkSession, model.lexicon)
    calibration = model.calibration
    return docs.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id",
        calibration.probability(F.col("scan")).alias("score"),
        calibration.passages(F.col("scan")).alias("passages"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""
    scan_udf = _make_scan_udf(docs.sparkSession, model.lexicon)
    scanned = docs.select(F.struct("*").alias("row"), scan_udf("text").alias("scan"))
    return scanned.filter(
        model.calibration.probability(F.col("scan")) < threshold
    ).select("row.*")


def find_maximal_segments(
    lows: Sequence[float], highs: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the inclusive start and end index of every maximal-scoring segment, in linear time.

    ``lows`` and ``highs`` are the cumulative sums before and after each positive score. Ties are
    broken in favour of shorter segments.
    """
    starts, ends, nearest_lower = [], [], []
    for end, high in enumerate(highs):
        start, left = end, len(starts) - 1
        while True:
            while left >= 0 and lows[starts[left]] >= lows[start]:
                left = nearest_lower[left]
            if left < 0 or highs[ends[left]] >= high:
                break
            start = starts[left]
            merge_from = left
            left = nearest_lower[left]
            del starts[merge_from:], ends[merge_from:], nearest_lower[merge_from:]
        starts.append(start)
        ends.append(end)
        nearest_lower.append(left)
    return list(zip(starts, ends))


def _make_scan_udf(spark: SparkSession, lexicon: Lexicon) -> Callable[..., Column]:
    scorer = WorkerSingleton(spark, lexicon.scorer)

    def scan_texts(texts: Texts) -> dict:
        words = split_toxicity_words(texts)
        scores = scorer.get()(words)
        segments = [[] for _ in range(len(texts))]
        for text_idx in np.unique(words.owners[scores > 0]):
            span = slice(*words.offsets[text_idx : text_idx + 2])
            positive_idx = np.flatnonzero(scores[span] > 0)
            highs = np.cumsum(scores[span])[positive_idx]
            lows = highs - scores[span][positive_idx]
            starts, ends = texts.characters_before(
                text_idx, words.starts[span], words.ends[span]
            )
            segments[text_idx] = [
                (
                    starts[positive_idx[first]],
                    ends[positive_idx[last]],
                    highs[last] - lows[first],
                )
                for first, last in find_maximal_segments(lows.tolist(), highs.tolist())
            ]
        return {"n_words": words.counts, "segments": segments}

    segment_schema = "struct<start long, end long, score double>"
    return make_text_udf(scan_texts, f"n_words long, segments array<{segment_schema}>")


@scratch()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 1_000_000,
    max_words: int = 100_000,
    prior: float = 0.5,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that have a ``toxic`` label in ``labels``.

    At most ``max_labels`` labelled ids are used, and the lexicon keeps at most the ``max_words``
    most significant words and stems. ``prior`` is the Dirichlet pseudo-count per word, split
    between the two classes in proportion to their sizes. With no toxic examples, the model
    classifies everything as clean.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_labels)
    examples = sample.join(
        F.broadcast(_compute_duplicate_weights(sample)), "doc_id"
    ).withColumn("fold", F.pmod(F.hash("doc_id"), FOLDS))
    cols = [f"{label}_{fold}" for label in _CLASSES for fold in range(FOLDS)]
    counts = stored(
        examples.select("text", "weight", F.expr(f"int(label) * {FOLDS} + fold"))
        .mapInArrow(_count_words, "word binary, counts array<float>")
        .groupBy("word")
        .agg(*(F.sum(F.col("counts")[i]).alias(name) for i, name in enumerate(cols))),
        "toxicity-counts",
    )
    totals = counts.agg(
        F.count("*").alias("words"), *(F.sum(c).alias(c) for c in cols)
    ).first()

    def fit_on_folds(folds: set[int]) -> Lexicon:
        return _fit_lexicon(counts, totals.asDict(), sorted(folds), max_words, prior)

    folds = set(range(FOLDS))
    scans = [
        examples.filter(F.col("fold") == fold).select(
            "label",
            "weight",
            _make_scan_udf(docs.sparkSession, fit_on_folds(folds - {fold}))("text"),
        )
        for fold in folds
    ]
    out_of_fold = reduce(DataFrame.union, scans).toDF("label", "weight", "scan")
    return ToxicityModel(
        fit_on_folds(folds), _calibrate(stored(out_of_fold, "toxicity-scans"))
    )


def _compute_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Return a ``weight`` per id so that each group of exact or near-duplicates sums to about 1.

    Otherwise every rare word in a heavily duplicated toxic document would be learned as toxic.
    """

    def compute_lsh_keys(texts: Texts) -> dict:
        words = split_toxicity_words(texts)
        shingle_starts, hashes = words.windows(3)
        minhashes = np.full(
            (2 * _FAMILY_KEYS, len(texts)), np.iinfo(np.uint64).max, np.uint64
        )
        for minhash in minhashes:
            np.minimum.at(
                minhash, words.owners[shingle_starts], hashes := mix64(hashes)
            )
        keys = (mix64(minhashes[::2]) + minhashes[1::2]).T.ravel().view(np.int64)
        return {"keys": to_list_array(np.arange(len(texts) + 1) * _FAMILY_KEYS, keys)}

    keys = make_text_udf(compute_lsh_keys, "keys array<long>")("text")["keys"]
    buckets = stored(sample.select("doc_id", F.explode(keys).alias("key")), "families")
    sizes = stored(buckets.groupBy("key").count().filter("count > 1"), "family-sizes")
    weight = F.expr("1 / coalesce(max(count), 1) AS weight")
    return stored(
        buckets.join(sizes, "key", "left").groupBy("doc_id").agg(weight), "weights"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, yield every word's weighted document frequency by class and fold."""
    for batch in batches:
        text, weights, class_folds = batch.column(0), *map(
            np.asarray, batch.columns[1:]
        )
        chunks, doc_idx = [], []
        for rows in iter_chunk_slices(text):
            words = split_toxicity_words(Texts.of(text[rows]))
            is_first = first_occurrence_mask(
                per_text_keys(words.fingerprints(), words.owners)
            )
            chunks.append(words[is_first].to_arrow())
            doc_idx.append((words.owners[is_first] + rows.start).astype(np.int32))
        encoded = pa.concat_arrays(chunks).dictionary_encode()
        doc_idx = np.concatenate(doc_idx)
        flat_idx = encoded.indices.to_numpy() * (2 * FOLDS) + class_folds[doc_idx]
        offsets = np.arange(len(encoded.dictionary) + 1) * (2 * FOLDS)
        counts = np.bincount(flat_idx, weights[doc_idx], offsets[-1]).astype(np.float32)
        yield pa.record_batch(
            {"word": encoded.dictionary, "counts": to_list_array(offsets, counts)}
        )


def _fit_lexicon(
    counts: DataFrame, totals: dict, folds: list[int], max_words: int, prior: float
) -> Lexicon:
    """Fit log-odds for the words that are significantly associated with the toxic class.

    Uses a likelihood-ratio test, corrected for multiple comparisons across the vocabulary. Words
    that fail the test are grouped by stem and retested.
    """
    total_clean, total_toxic = (
        sum(totals[f"{label}_{fold}"] or 0 for fold in folds) for label in _CLASSES
    )
    if not total_clean or not total_toxic:
        return Lexicon({}, {}, _WEAKEST_PENALTY)
    base_rate = total_toxic / (total_clean + total_toxic)

    def log_odds(toxic: float, clean: float) -> float:
        toxic_freq = (toxic + prior * base_rate) / total_toxic
        return math.log(toxic_freq * total_clean / (clean + prior * (1 - base_rate)))

    clean, toxic = F.col("clean"), F.col("toxic")
    log_ratio = sum(
        F.when(
            count > 0, count * F.log(count / (expected * (clean + toxic)))
        ).otherwise(0.0)
        for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_significant = (toxic > base_rate * (clean + toxic)) & (
        log_ratio > math.log(totals["words"])
    )
    by_word = counts.select(
        "word",
        *(
            sum(counts[f"{name}_{fold}"] for fold in folds).alias(name)
            for name in _CLASSES
        ),
    )
    by_stem = (
        by_word.filter(~is_significant)
        .groupBy(F.substring("word", 1, STEM_BYTES).alias("word"))
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )
    words, stems = (
        df.filter(is_significant)
        .orderBy(log_ratio.desc(), "word")
        .limit(max_words)
        .collect()
        for df in (by_word, by_stem)
    )
    other_toxic = max(total_toxic - sum(row.toxic for row in words + stems), 0)
    other_clean = max(total_clean - sum(row.clean for row in words + stems), 0)
    return Lexicon(
        *(
            {bytes(r.word): log_odds(r.toxic, r.clean) for r in rows}
            for rows in (words, stems)
        ),
        other=min(log_odds(other_toxic, other_clean), _WEAKEST_PENALTY),
    )


def _calibrate(scans: DataFrame) -> Calibration:
    """Fit the tail of clean documents' segment scores, then a logistic regression on the evidence.

    The tail is a shifted exponential, fitted by the method of moments. The theoretical decay rate
    for log-odds scores is 1, and word burstiness can only lower it. One pseudo-segment with score 1
    keeps the fit defined when clean documents have no segments.
    """
    powers = [
        f"aggregate(scan.segments.score, 0D, (t, s) -> t + pow(s, {n}))"
        for n in range(3)
    ]
    sums = (
        f"1 + coalesce(sum(weight * {value}), 0)" for value in ("scan.n_words", *powers)
    )
    n_words, n_segments, score_sum, sum_squares = (
        scans.filter("NOT label").selectExpr(*sums).first()
    )
    mean = score_sum / n_segments
    scale = math.sqrt(max(sum_squares / n_segments - mean**2, 1))
    tail = Calibration(
        rate=n_segments / n_words * math.exp(mean / scale - 1), decay=1 / scale
    )

    evidence_bin = F.round(tail.log_evidence(F.col("scan")), 2)
    histogram = scans.groupBy(evidence_bin, "label").agg(F.sum("weight")).collect()
    # Add one clean pseudo-observation so the model defaults to "not toxic" when there is no data.
    evidence, toxic, weight = np.array([(0, 0, 1), *sorted(histogram)], float).T
    design = np.stack([np.ones_like(evidence), evidence], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
        hessian = design.T * (weight * probs * (1 - probs)) @ design + np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (weight * (toxic - probs)) - coefs)
    return tail._replace(intercept=float(coefs[0]), slope=max(float(coefs[1]), 0.0))
