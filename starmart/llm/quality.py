"""Quality filtering: two heuristic rules, then gradient-boosted trees over document statistics.

The trees have monotonic constraints, so more symbols, uppercase letters or repetition can never
increase a document's score, even with noisy labels.
"""

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.cluster import sample_labelled_docs, scratch
from starmart.llm.texts import (
    WHITE_SPACE,
    Spans,
    Texts,
    first_occurrence_mask,
    to_list_array,
    per_text_keys,
    segmented_sum,
    make_text_udf,
)
from starmart.llm.trees import Forest, fit_forest

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Feature name -> (numerator, denominator, monotonic constraint).
# The score is non-decreasing (1), non-increasing (-1) or unconstrained (0) in the feature.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars", -1),
    "capital_share": ("n_capitals", "word_chars", -1),
    "digit_share": ("n_digits", "word_chars", -1),
    "exclamations_per_word": ("n_exclamations", "n_words", -1),
    "repeated_line_share": ("n_dup_lines", "n_lines", -1),
    "repeated_word_share": ("n_repeat_words", "n_words", -1),
    "finished_line_share": ("n_finished_lines", "n_lines", 1),
    "punctuation_share": ("n_punctuation", "word_chars", 0),
    "distinct_word_share": ("n_distinct_words", "n_words", 0),
    "short_word_share": ("n_short_words", "n_words", 0),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
}


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute per-text counts, splitting words on ASCII whitespace and ignoring blank lines."""
    words, lines = texts.split(), texts.split(b"\n")
    last_word_idx = np.searchsorted(words.starts, lines.ends) - 1
    has_words = last_word_idx >= np.searchsorted(words.starts, lines.starts)
    lines = lines[has_words]
    last_word_idx = last_word_idx[has_words]
    has_terminal_punct = np.isin(
        texts.bytes[words.ends[last_word_idx] - 1], list(b'.!?"')
    )

    def count_distinct(spans: Spans) -> np.ndarray:
        keys = per_text_keys(spans.fingerprints(), spans.owners)
        return segmented_sum(first_occurrence_mask(keys), spans.offsets)

    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.offsets)
        - texts.count([*WHITE_SPACE, *range(0x80, 0xC0)]),
        "n_symbols": texts.count(SYMBOLS),
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
        "n_digits": texts.count(string.digits.encode()),
        "n_exclamations": texts.count(b"!"),
        "n_punctuation": texts.count(string.punctuation.encode()),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - count_distinct(lines),
        "n_finished_lines": segmented_sum(has_terminal_punct, lines.offsets),
        "n_distinct_words": count_distinct(words),
        "n_short_words": segmented_sum(words.ends - words.starts <= 3, words.offsets),
        "n_repeat_words": segmented_sum(_in_repeated_window(words), words.offsets),
    }


def _in_repeated_window(words: Spans) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = per_text_keys(hashes, words.owners[window_starts])
    _, inverse, occurrences = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_starts = window_starts[occurrences[inverse] > 1]
    coverage_deltas = np.zeros(len(words) + REPEAT_WINDOW, np.int8)
    coverage_deltas[repeated_starts] += 1
    coverage_deltas[repeated_starts + REPEAT_WINDOW] -= 1
    return np.cumsum(coverage_deltas[: len(words)]) > 0


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[num] / np.maximum(statistics[den], 1)
        for num, den, _ in FEATURES.values()
    ]
    return np.stack(ratios, axis=1)


@scratch()
def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> Forest:
    """Train a classifier on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Training uses the statistics of at most ``max_labels`` labelled ids, one row per id.
    With no labels, the model rejects nothing.
    """

    def extract_features(texts: Texts) -> dict:
        matrix = _build_features(compute_text_statistics(texts))
        return {
            "features": to_list_array(
                np.arange(len(matrix) + 1) * len(FEATURES), matrix.ravel()
            )
        }

    features = make_text_udf(extract_features, "features array<double>")("text")[
        "features"
    ]
    examples = (
        sample_labelled_docs(docs, labels, "quality", max_labels)
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_forest(matrix, examples["label"].to_numpy().astype(float), constraints)


def _quality_assessment_column(forest: Forest, threshold: float) -> Column:
    def assess_batch(texts: Texts) -> dict:
        statistics = compute_text_statistics(texts)
        n_words = statistics["n_words"]
        n_repeated = statistics["n_repeat_words"]
        fails_rules = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        score = forest.probabilities(_build_features(statistics))
        passes_filter = ~fails_rules & (score >= threshold)
        return {
            **statistics,
            "base_failed": fails_rules,
            "kept": passes_filter,
            "score": score,
        }

    stats_ddl = "".join(f"{name} long, " for name in REPORTED_STATISTICS)
    return make_text_udf(
        assess_batch, stats_ddl + "base_failed boolean, kept boolean, score double"
    )("text")


def assess_quality(
    docs: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return each ``doc_id`` with statistics for its full ``text`` and the quality filter result.

    The statistics count words, word characters, symbols, duplicates of earlier lines, and words
    covered by a repeated 8-gram. ``base_failed`` is true if the document has fewer than 20 words
    or more than 30 percent of them are repeated. ``kept`` is true if it passes both rules and its
    ``score``, the predicted probability of good quality, is at least ``threshold``.

    A null or empty text has all counts 0 and is not kept. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    assessed = docs.select(
        "doc_id", _quality_assessment_column(forest, threshold).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(_quality_assessment_column(forest, threshold)["kept"])
