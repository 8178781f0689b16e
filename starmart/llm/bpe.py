"""Byte-level BPE as joins: encoding joins texts to a word table, decoding joins ids to pieces.

The tokenizer runs once per distinct word in the corpus. Word frequencies are heavily skewed, so
frequent words use a map-side broadcast join and only rare words are shuffled. Each text is shuffled
once, compressed, to merge in the token ids of its rare words by position.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer, decoders

from starmart.functions.names import quoted
from starmart.llm.cluster import (
    WorkerSingleton,
    is_frequent,
    release_memory,
    scratch,
    stored,
)
from starmart.llm.lookup import FingerprintTable
from starmart.llm.subwords import (
    count_pre_tokens,
    encode_words,
    load_tokenizer,
    pre_tokenize,
)
from starmart.llm.texts import (
    Texts,
    to_binary_array,
    iter_chunk_slices,
    first_occurrence_mask,
    to_list_array,
    lengths_to_offsets,
    ranges,
    make_text_udf,
)

# Longer words are never broadcast, which bounds the broadcast size in bytes as well as rows.
_MAX_FREQUENT_WORD_BYTES = 24
# Per-row overhead far exceeds the cost of a lookup, so the piece join handles many ids per row.
_LANES = 16
_PARTS_PER_BATCH = 200_000
_KEY_COLUMNS = ["id_key", "text_key"]


def build_word_table(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``.

    Words are UTF-8 bytes as split by ``pre_tokenize``, and ids are packed as little-endian int32.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    worker_tokenizer = WorkerSingleton(docs_df.sparkSession, lambda: tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_pre_tokens(batch["text"]).to_batches()

    def encode_batch(words: Texts) -> dict:
        ids, lengths = encode_words(worker_tokenizer.get(), words.whole())
        return {"ids": to_binary_array(lengths_to_offsets(lengths), ids.astype("<i4"))}

    return stored(
        docs_df.select("text")
        .mapInArrow(count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", make_text_udf(encode_batch, "ids binary")("word")["ids"]),
        "words",
    )


def encode(
    docs_df: DataFrame, tokenizer_path: str, broadcast_words: int = 250_000
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its ``text``, exactly matching the tokenizer.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    ``broadcast_words`` caps the number of words in the broadcast join and does not affect the
    result. Null or empty texts produce no ids. Every input row yields one output row, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    # Every rare word carries this join key, and ids compress far better than hashes.
    id_key_expr = (
        "coalesce(try_cast(doc_id AS bigint), xxhash64(doc_id, text)) AS id_key"
    )
    keyed_df = docs_df.selectExpr(
        "doc_id", "text", id_key_expr, "hash(text) AS text_key"
    )

    with scratch() as retained:
        frequent_words, rare_words_df = _look_up_words(
            keyed_df, tokenizer_path, broadcast_words
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))[
            "ids"
        ].alias("rare")
        rare_ids_df = stored(
            rare_words_df.repartition(*_KEY_COLUMNS)
            .groupBy(_KEY_COLUMNS)
            .agg(ordered_ids),
            "rare-ids",
        )
        retained.append(rare_ids_df)

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            token_ids = frequent_words.get().join(
                _decompress(Texts.of(chunk["text"])), chunk["rare"]
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": token_ids})

    return (
        keyed_df.withColumn(
            "text", make_text_udf(_compress, "text binary")("text")["text"]
        )
        .join(rare_ids_df, _KEY_COLUMNS, "left")
        .select("doc_id", "text", "rare")
        .mapInArrow(
            assemble_ids, f"doc_id {dict(docs_df.dtypes)['doc_id']}, ids array<int>"
        )
    )


class _FrequentWords:
    """Broadcast lookup table that maps frequent words to their token ids."""

    def __init__(self, words: pa.ChunkedArray, ids: pa.ChunkedArray) -> None:
        keys = Texts.of(words).whole().fingerprints()
        self._rows = FingerprintTable(keys, np.arange(len(keys), dtype=np.int32), -1)
        self._ids = Texts.of(ids)

    def missing_from(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield rare words with their document key and position, deduplicating documents per batch."""
        for batch in batches:
            keys = (batch[name].cast(pa.string()) for name in _KEY_COLUMNS)
            is_first = first_occurrence_mask(pc.binary_join_element_wise(*keys, " "))
            for rows in iter_chunk_slices(batch["text"]):
                words = pre_tokenize(Texts.of(batch["text"][rows]))
                is_rare = self._rows.get(words.fingerprints()) < 0
                rare_indices = np.flatnonzero(is_rare & is_first[rows][words.owners])
                doc_indices = words.owners[rare_indices]
                rare_batch = batch[rows].select(_KEY_COLUMNS).take(doc_indices)
                positions = pa.array(
                    rare_indices - words.offsets[doc_indices], pa.int32()
                )
                rare_batch = rare_batch.append_column("position", positions)
                yield rare_batch.append_column("word", words[rare_indices].to_arrow())

    def join(self, texts: Texts, rare_ids: pa.ListArray) -> pa.ListArray:
        """Return each text's token ids, given the ids of its rare words ordered by position."""
        words = pre_tokenize(texts)
        indices = self._rows.get(words.fingerprints())
        flat_rare_ids = Texts.of(rare_ids.flatten())
        indices[indices < 0] = len(self._ids) + np.arange(len(flat_rare_ids))
        all_ids = self._ids + flat_rare_ids
        starts = all_ids.offsets[indices] // 4
        lengths = np.diff(all_ids.offsets)[indices] // 4
        ids = all_ids.bytes.view("<i4")[ranges(starts, lengths)]
        return to_list_array(lengths_to_offsets(lengths)[words.offsets], ids)


def _look_up_words(
    keyed_df: DataFrame, tokenizer_path: str, broadcast_words: int
) -> tuple[WorkerSingleton[_FrequentWords], DataFrame]:
    """Return the frequent-word lookup and the rare words' ``ids`` by document key and ``position``.

    The rare words are materialized so the shuffle by word is freed before the shuffle by document.
    """
    with scratch() as retained:
        words_df = build_word_table(keyed_df, tokenizer_path)
        is_short = F.length("word") <= _MAX_FREQUENT_WORD_BYTES
        in_broadcast = is_short & is_frequent(
            words_df.filter(is_short), "count", broadcast_words
        )
        words, ids = words_df.filter(in_broadcast).select("word", "ids").toArrow()
        frequent_words = WorkerSingleton(
            keyed_df.sparkSession, lambda: _FrequentWords(words, ids)
        )
        unmatched_df = keyed_df.select(*_KEY_COLUMNS, "text").mapInArrow(
            lambda batches: frequent_words.get().missing_from(batches),
            "id_key long, text_key int, position int, word binary",
        )
        joined_df = unmatched_df.join(words_df.filter(~in_broadcast), "word").select(
            *_KEY_COLUMNS, "position", "ids"
        )
        rare_words_df = stored(joined_df, "rare-words")
        retained.append(rare_words_df)
    return frequent_words, rare_words_df


def _compress(texts: Texts) -> dict:
    codec = zstandard.ZstdCompressor(1)
    spans = pairwise(texts.offsets.tolist())
    return {"text": [codec.compress(texts.raw[start:end]) for start, end in spans]}


def _decompress(frames: Texts) -> Texts:
    codec = zstandard.ZstdDecompressor()
    spans = pairwise(frames.offsets.tolist())
    return Texts.of([codec.decompress(frames.raw[start:end]) for start, end in spans])


def build_piece_table(spark: SparkSession, tokenizer_path: str) -> DataFrame:
    """Return each token ``id`` of a byte-level tokenizer with its raw bytes as ``piece``."""
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text("utf-8"))
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{tokenizer_path} has no byte-level decoder")

    # The vocabulary maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    tokens, ids = zip(*tokenizer.get_vocab().items())
    pieces = pa.table(
        {"id": pa.array(ids, pa.int32()), "piece": list(map(token_to_bytes, tokens))}
    )
    return stored(spark.createDataFrame(pieces), "pieces")


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column, and any existing ``text`` column, with the decoded ``text``.

    Special tokens are decoded literally, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Null or empty ``ids`` decode to an empty string. All rows and other
    columns are preserved, and no shuffle is needed.
    """
    passthrough_schema = encoded_df.drop("ids", "text").schema
    rows_df = encoded_df.select(
        F.struct(*map(quoted, passthrough_schema.names)).alias("row"), "ids"
    )
    parts_df = _join_pieces(
        rows_df, build_piece_table(encoded_df.sparkSession, tokenizer_path)
    )
    schema = StructType(
        [*passthrough_schema, StructField("text", StringType())]
    ).toNullable()
    return parts_df.mapInArrow(_assemble_texts, schema)


def _join_pieces(rows_df: DataFrame, pieces_df: DataFrame) -> DataFrame:
    """Decode each row's ids into byte parts by ``position``; only position 0 carries ``row``."""
    chunk_expr = (
        f"struct(if(n = 0, row, NULL), n, slice(ids, n * {_LANES} + 1, {_LANES}))"
    )
    positions_expr = f"sequence(0, int(greatest(size(ids) - 1, 0) / {_LANES}))"
    chunks_df = rows_df.selectExpr(
        f"inline(transform({positions_expr}, n -> {chunk_expr})) AS (row, position, ids)"
    )
    for lane in range(_LANES):
        # Safe to broadcast: the vocabulary size is bounded by the tokenizer file.
        lookup_df = F.broadcast(pieces_df.toDF(f"id{lane}", f"piece{lane}"))
        chunks_df = chunks_df.join(
            lookup_df, F.get("ids", lane) == F.col(f"id{lane}"), "left"
        )
    part = F.concat(*(F.coalesce(f"piece{lane}", F.lit(b"")) for lane in range(_LANES)))
    return chunks_df.select("row", "position", part.alias("part"))


def _regroup_parts_by_row(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, np.ndarray, pa.Array]]:
    """Regroup the output of ``_join_pieces`` into batches of (rows, part offsets, parts).

    Broadcast joins keep each row's parts contiguous and in order, so no sort is needed.
    """

    def group_parts(
        batch: pa.RecordBatch,
    ) -> tuple[pa.StructArray, np.ndarray, pa.Array]:
        rows, positions, parts = batch.columns
        offsets = np.append(np.flatnonzero(positions.to_numpy() == 0), len(batch))
        if not np.array_equal(positions, ranges(0, np.diff(offsets))):
            raise RuntimeError("The parts of a row arrived out of order")
        return rows.take(offsets[:-1]), offsets, parts

    pending, pending_size = [], 0
    for batch in batches:
        row_starts = np.flatnonzero(batch.column(1).to_numpy() == 0)
        if pending_size >= _PARTS_PER_BATCH and len(row_starts):
            yield group_parts(pa.concat_batches([*pending, batch[: row_starts[0]]]))
            pending, pending_size, batch = [], 0, batch[row_starts[0] :]
        pending.append(batch)
        pending_size += len(batch)
    if pending:
        yield group_parts(pa.concat_batches(pending))


def _assemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for rows, offsets, parts in _regroup_parts_by_row(batches):
        pieces = Texts.of(parts)
        texts = Texts(pieces.raw, pieces.offsets[offsets]).whole().to_strings()
        yield pa.record_batch(
            [*rows.flatten(), pa.array(texts)], [*rows.type.names, "text"]
        )
