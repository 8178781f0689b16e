"""Pack documents into training sequences, splitting only those too long for one sequence.

Pieces of equal length are interchangeable, so the bin-packing plan needs only the length histogram.
The slots of all sequences are numbered in order of length, and each piece's slot is computed
arithmetically from its row number in the same order.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.cluster import WorkerSingleton, stored
from starmart.llm.configurations import Configuration, plan_bins
from starmart.llm.subwords import WordCache, load_tokenizer
from starmart.llm.texts import (
    Texts,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
    make_text_udf,
)
from starmart.operators.ordering import with_row_number


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, separator_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``separator_id``, and split it if it is too long.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its ``ids`` as little-endian 32-bit integers. All pieces except a document's last have
    ``capacity`` ids. A null or empty text yields only the separator. Every row produces pieces,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    cache = WorkerSingleton(docs.sparkSession, lambda: WordCache(tokenizer))

    def encode_and_split(texts: Texts) -> dict:
        ids, offsets = cache.get().encode(texts)
        ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
        n_pieces = np.diff(offsets) // capacity + 1
        starts = np.repeat(offsets[:-1] + np.arange(len(texts)), n_pieces)
        starts += ranges(0, n_pieces) * capacity
        return {
            "pieces": to_list_array(
                lengths_to_offsets(n_pieces),
                to_binary_array(np.append(starts, len(ids)), ids),
            )
        }

    pieces = make_text_udf(encode_and_split, "pieces array<binary>")("text")["pieces"]
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        "length(ids) DIV 4 AS length",
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, aiming for the fewest sequences.

    The rows of a sequence are contiguous from offset 0, and their total ``length`` is at most
    ``capacity``. Sequences are numbered from 0. All rows, including duplicates, and all columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Rows of
    equal length are assigned slots in order of their row hash. Raises ``ValueError`` if a length is
    null or not between 1 and ``capacity``.
    """
    df = pieces.drop("sequence_id", "offset")
    df = df.select("length", F.xxhash64("*").alias("lot"), F.struct("*").alias("row"))
    df = stored(df.withColumn("serial", F.monotonically_increasing_id()), "pieces")

    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        length_counts[length] = count
    slots = PackingSlots(plan_bins(length_counts))

    def look_up_slots(positions: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slots.at(positions.to_numpy()), ["sequence_id", "offset"]
        )

    slot = F.arrow_udf(look_up_slots, "sequence_id long, offset long")("position")
    ordered = with_row_number(df, ["length", "lot", "serial"], "position", start=0)
    return ordered.select("row", slot.alias("slot")).select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing each piece's ``offset`` and ``doc_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.offset AS offsets",
            "pieces.doc_id AS doc_ids",
        )
    )


class PackingSlots:
    """A packing plan's slots sorted by length, stored as one run per configuration and length."""

    def __init__(self, plan: Counter[Configuration]) -> None:
        runs, first_sequence = [], 0
        for configuration, n_sequences in sorted(plan.items(), reverse=True):
            offset = 0
            for length, count in configuration:
                runs.append(
                    (length, first_sequence, offset, count, count * n_sequences)
                )
                offset += length * count
            first_sequence += n_sequences
        *self._runs, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._starts = lengths_to_offsets(run_sizes)

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of the slot at each position."""
        run_idx = np.searchsorted(self._starts, positions, side="right") - 1
        length, first_sequence, offset, count = (
            column[run_idx] for column in self._runs
        )
        sequence_idx, slot_idx = np.divmod(positions - self._starts[run_idx], count)
        return first_sequence + sequence_idx, offset + slot_idx * length
