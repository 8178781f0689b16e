"""Token counting that avoids encoding most of the text and never shuffles it.

A few hundred thousand pre-tokens make up nearly all of any corpus. Their token counts are broadcast
as a compact hash table. Each worker encodes the remaining pre-tokens on demand and caches the
results.
"""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.cluster import WorkerSingleton
from starmart.llm.lookup import FingerprintTable
from starmart.llm.subwords import (
    WORD_COUNT_SCHEMA,
    WordCache,
    merge_word_counts,
    count_pre_tokens,
    encode_words,
    load_tokenizer,
    pre_tokenize,
)
from starmart.llm.texts import Texts, segmented_sum, make_text_udf

# Exclude longer pre-tokens so that the lookup table is bounded in bytes as well as in entries.
_MAX_FREQUENT_WORD_BYTES = 32
_SUMMARIES_PER_MERGE = 8


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_size: int = 250_000
) -> DataFrame:
    """Return each ``doc_id`` with the UTF-8 ``n_bytes`` and ``n_tokens`` of its full ``text``.

    Counts match the tokenizer's with ``add_special_tokens=False``; a special token that appears
    literally in a text counts as one token. ``table_size`` limits the number of broadcast
    pre-tokens and does not affect the result. A null or empty text has 0 bytes and 0 tokens. Each
    input row produces one output row, including duplicates and rows with a null id. Other columns
    are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    token_count_lookup = build_token_count_lookup(docs, tokenizer, table_size)
    worker_state = WorkerSingleton(
        docs.sparkSession, lambda: (token_count_lookup, WordCache(tokenizer))
    )

    def count_batch(texts: Texts) -> dict:
        lookup, cache = worker_state.get()
        words = pre_tokenize(texts)
        keys = words.fingerprints()
        lengths = lookup.get(keys).astype(np.int64)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = cache.lengths(words[misses], keys[misses])
        return {
            "n_bytes": np.diff(texts.offsets),
            "n_tokens": segmented_sum(lengths, words.offsets),
        }

    counts = make_text_udf(count_batch, "n_bytes long, n_tokens long")("text")
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def build_token_count_lookup(
    docs: DataFrame, tokenizer: Tokenizer, max_entries: int
) -> FingerprintTable:
    """Build a token count lookup for the approximate top ``max_entries`` pre-tokens by frequency.

    All other pre-tokens map to -1. Each task aggregates its whole partition into a summary of at
    most ``max_entries`` entries, and the summaries are merged by tree aggregation.
    """
    is_short = pc.binary_length(pc.field("word")) <= _MAX_FREQUENT_WORD_BYTES

    def merge_summaries(*summaries: pa.Table) -> pa.Table:
        merged = merge_word_counts(*summaries)
        return merged.take(
            pc.array_sort_indices(merged["count"], "descending")[:max_entries]
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = WORD_COUNT_SCHEMA.empty_table()
        for batch in batches:
            summary = merge_summaries(
                summary, count_pre_tokens(batch["text"]).filter(is_short)
            )
        yield pa.record_batch(
            {"summary": [pickle.dumps(summary.filter(pc.field("count") > 1))]}
        )

    summaries = (
        docs.select("text").mapInArrow(summarise_partition, "summary binary").rdd
    )
    depth = math.ceil(math.log(summaries.getNumPartitions() + 2, _SUMMARIES_PER_MERGE))
    tables = summaries.map(lambda row: pickle.loads(row.summary))
    top_words = tables.treeAggregate(
        WORD_COUNT_SCHEMA.empty_table(), merge_summaries, merge_summaries, depth
    )

    words = Texts.of(top_words["word"]).whole()
    _, lengths = encode_words(tokenizer, words)
    return FingerprintTable(words.fingerprints(), lengths.astype(np.int16), -1)
