"""Tests for the bin-packing configuration LP, and for packed sequences against the tokenizers library."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.configurations import (
    best_fit_decreasing,
    solve_pricing_knapsack,
    plan_bins,
)
from starmart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from starmart.llm.subwords import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    generate_prose,
    read_rows,
)
from tests.support import assert_same_rows, make_dataframe


def count_valid_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_bin_plan_meets_demand_exactly(counts):
    packed_counts = Counter()
    for configuration, num_bins in plan_bins(np.array([0, *counts])).items():
        assert 0 < sum(length * count for length, count in configuration) <= len(counts)
        packed_counts.update(
            {length: count * num_bins for length, count in configuration}
        )
    assert packed_counts == +Counter(dict(enumerate(counts, 1)))


def test_pricing_finds_optimal_configuration():
    prices = np.arange(11) / 10 * np.random.default_rng(0).uniform(0.8, 1.2, 11)
    prices[1] = -np.inf
    configurations = (
        c for n in range(6) for c in combinations_with_replacement(range(2, 11), n)
    )
    expected = max(
        prices[list(lengths)].sum() for lengths in configurations if sum(lengths) <= 10
    )
    actual = max(
        sum(prices[length] * n for length, n in c)
        for c in solve_pricing_knapsack(prices)
    )
    assert actual == pytest.approx(expected)


def test_lp_outperforms_best_fit_on_adversarial_input():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert best_fit_decreasing(demand.tolist()).total() == 11000
    assert 9000 <= plan_bins(demand).total() <= 9005


@pytest.mark.parametrize("source", ["odd_corpus", "empty_corpus", "larger_sample_dir"])
def test_job_packs_all_tokens_near_optimally(spread_out, request, source):
    data_dir = request.getfixturevalue(source)
    tokenizer = load_reference_tokenizer(jobs.PACKING_TOKENIZER)
    expected = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    pieces = jobs.packed_pieces(spread_out, data_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert count_valid_sequences(pieces, 2048) <= min_sequences + 1


def test_duplicate_rows_get_distinct_slots(spread_out):
    pieces_df = make_dataframe(
        spread_out, "length bigint, offset string, lot int", [(3, "old", 1)] * 900
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert packed_df.columns == ["length", "lot", "sequence_id", "offset"]
    assert count_valid_sequences(packed_df.collect(), 10) == 300


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_dataframe(spark, "length bigint", [(length,)]), 10)


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = documents(spark, [(n, generate_prose(n, 1 + n)) for n in range(40)])
    packed_df = pack_pieces(
        tokenize_and_split(docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)
