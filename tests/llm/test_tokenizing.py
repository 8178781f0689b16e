"""Tests for encoding, decoding and token counting against the tokenizers library."""

import random
from hashlib import sha256

import pytest
from tokenizers import pre_tokenizers

from starmart.llm import bpe, jobs
from starmart.llm.subwords import WordCache, load_tokenizer, resolve_tokenizer_path
from starmart.llm.texts import Texts
from starmart.llm.token_counts import count_tokens, build_token_count_lookup
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_fuzz_text,
    load_reference_tokenizer,
    get_executed_plan,
    read_rows,
)
from tests.support import assert_same_rows

FUZZ_DOCUMENTS = [(seed, generate_fuzz_text(seed, 25)) for seed in range(2000)]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_encoding_is_exact_after_repeated_cache_overflow(name):
    cache = WordCache(load_tokenizer(resolve_tokenizer_path(name)), slots=64, pool=5000)
    reference_tokenizer = load_reference_tokenizer(name)
    for start in range(0, len(FUZZ_DOCUMENTS), 50):
        texts = [text for _, text in FUZZ_DOCUMENTS[start : start + 50]]
        ids, offsets = cache.encode(Texts.of(texts))
        actual = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert actual == [get_token_ids(reference_tokenizer, text) for text in texts]


def test_rejects_tokenizer_that_requires_full_text(tmp_path):
    tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_encoding_does_not_depend_on_broadcast_size(
    spread_out, library, path, broadcast_words
):
    rows = EDGE_CASE_DOCUMENTS + FUZZ_DOCUMENTS
    encoded_df = bpe.encode(documents(spread_out, rows), path, broadcast_words)
    assert_same_rows(
        encoded_df, [(doc_id, get_token_ids(library, text)) for doc_id, text in rows]
    )


def test_word_table_has_one_row_per_word(spark, path):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "a b, a b"), (2, "a b")]), path
    )
    expected = [(b"a", 2), (b" b", 3), (b",", 1), (b" a", 1)]
    assert_same_rows(words_df.select("word", "count"), expected)


def test_decoding_arbitrary_ids_matches_reference(spark, library, path):
    rng = random.Random(0)
    sequences = [rng.choices([*range(300), 50256, 60000], k=n % 12) for n in range(500)]
    rows = [(n, ids, "old") for n, ids in enumerate([*sequences, None, [None, 64]])]
    encoded_df = spark.createDataFrame(
        rows, "position long, ids array<int>, text string"
    )
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "a"]
    decoded_df = bpe.decode(encoded_df, path)
    assert_same_rows(decoded_df.select("position", "text"), enumerate(expected_texts))
    assert "hashpartitioning" not in get_executed_plan(decoded_df)


@pytest.mark.parametrize("table_size", [0, 50])
def test_counts_do_not_depend_on_lookup_table_size(spark, library, path, table_size):
    counts_df = count_tokens(documents(spark, FUZZ_DOCUMENTS), path, table_size)
    expected = [
        (n, len(text.encode()), len(get_token_ids(library, text)))
        for n, text in FUZZ_DOCUMENTS
    ]
    assert_same_rows(counts_df, expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_lookup_contains_frequent_pre_tokens_across_partitions(spark, path):
    docs = documents(
        spark, [(n, f"once{n} the the the zuvelka zuvelka") for n in range(40)]
    )
    lookup = build_token_count_lookup(docs.repartition(12), load_tokenizer(path), 2)
    counts = lookup.get(Texts.of([" the", " zuvelka", "once1"]).whole().fingerprints())
    assert counts.tolist() == [1, 4, -1]


@pytest.mark.parametrize("source", ["odd_corpus", "empty_corpus", "sample_dir"])
def test_round_trip_and_count_jobs_match_reference(spark, library, request, source):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    data_dir = request.getfixturevalue(source)
    expected_round_trips = []
    expected_counts = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        ids, text = get_token_ids(library, text), text or ""
        expected_round_trips.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
    assert_same_rows(jobs.bpe_round_trip(spark, data_dir), expected_round_trips)
    assert_same_rows(jobs.token_counts(spark, data_dir), expected_counts)
