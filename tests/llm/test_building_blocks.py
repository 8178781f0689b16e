"""Tests for batch text processing, the fingerprint hash table and size-limited broadcasts."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import cluster
from starmart.llm.lookup import FingerprintTable
from starmart.llm.texts import CHUNK_BYTES, Texts, iter_chunk_slices
from tests.llm.corpus import LABELS_SCHEMA, documents, get_executed_plan, split_words
from tests.support import make_dataframe, collect_sorted_rows

TEXTS = st.lists(st.none() | st.text("ab \n\0é世", max_size=30), max_size=8)


@given(TEXTS)
def test_word_splitting_respects_text_boundaries(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).split()
    assert words.to_strings() == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@given(st.lists(st.text("a\0", max_size=26), max_size=60))
def test_fingerprints_are_equal_iff_strings_are_equal(strings):
    fingerprints = Texts.of(strings).whole().fingerprints().tolist()
    assert (
        len(set(strings))
        == len(set(fingerprints))
        == len(set(zip(strings, fingerprints)))
    )


def test_chunks_cover_all_rows_with_bounded_size():
    column = pa.array(["x" * 100_000] * 50 + [None])
    slices = list(iter_chunk_slices(column))
    assert [row for chunk in slices for row in range(51)[chunk]] == list(range(51))
    assert max(column[chunk].nbytes for chunk in slices) < CHUNK_BYTES + 101_000


@given(
    st.sets(
        st.integers(0, 40)
        | st.integers(2**64 - 40, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_fingerprint_table_lookup_handles_clustered_keys(keys):
    entries = {key: index for index, key in enumerate(keys) if index % 3}
    values = np.array(list(entries.values()), np.int64)
    table = FingerprintTable(np.array(list(entries), np.uint64), values, -1)
    assert table.get(np.array(list(keys), np.uint64)).tolist() == [
        entries.get(k, -1) for k in keys
    ]


def test_frequent_rows_never_exceed_the_limit(spark):
    counts_df = make_dataframe(
        spark, "n bigint", [(900,), (40,), (40,), (3,), (1,), (1,)]
    )
    actual = [
        counts_df.filter(cluster.is_frequent(counts_df, "n", limit)).count()
        for limit in (0, 2, 5, 6)
    ]
    assert actual == [0, 1, 4, 6]


def test_large_tables_are_not_broadcast(spread_out, monkeypatch):
    monkeypatch.setattr(cluster, "BROADCAST_ROWS", 10)
    df = spread_out.range(100)
    for size, expected in ((10, True), (11, False)):
        joined_df = df.join(cluster.broadcast_if_small(spread_out.range(size)), "id")
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == expected


def test_scratch_context_deletes_intermediates_unless_retained(spark):
    def is_stored(df):
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    with cluster.scratch():
        with cluster.scratch() as retained:
            temp_df, result_df = (
                cluster.stored(spark.range(3), "numbers") for _ in range(2)
            )
            retained.append(result_df)
        assert is_stored(result_df) and not is_stored(temp_df)
    assert not is_stored(result_df)


def test_labelled_sample_is_bounded_and_handles_conflicting_and_null_labels(spark):
    docs_df = documents(
        spark, [(doc_id, "text") for doc_id in range(500)] + [(None, "text")]
    )
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, 1, 0) for doc_id in range(500)]
    )
    assert cluster.sample_labelled_docs(docs_df, labels_df, "toxic", 25).count() == 25
    dirty_labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(1, 1, 0), (1, 1, 1), (2, 1, None), (None, 1, 1), (3, 0, 0)],
    )
    sample_df = cluster.sample_labelled_docs(docs_df, dirty_labels_df, "toxic", 25)
    assert collect_sorted_rows(sample_df) == [(1, "text", True), (3, "text", False)]
