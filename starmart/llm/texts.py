"""Vectorized word splitting, line splitting and fingerprinting for Arrow batches of texts.

All operations use NumPy on UTF-8 bytes, which avoids allocating a Python object per word. A
fingerprint is a 64-bit hash; a given pair of distinct strings collides with probability 5e-20.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Batches are processed in chunks of about this size to keep temporary arrays small.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segmented_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Texts:
    """A batch of texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``.

    Nulls are treated as empty strings.
    """

    def __init__(self, raw: bytes, offsets: np.ndarray) -> None:
        self.raw = raw
        self.offsets = offsets
        self.bytes = np.frombuffer(raw, np.uint8)

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list) -> "Texts":
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        elif isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __add__(self, other: "Texts") -> "Texts":
        offsets = np.concatenate([self.offsets[:-1], other.offsets + len(self.raw)])
        return Texts(self.raw + other.raw, offsets)

    def lowered(self) -> "Texts":
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def among(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        lookup = np.zeros(256, bool)
        lookup[list(byte_values)] = True
        return np.frombuffer(self.raw.translate(lookup.tobytes()), bool)

    def count(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.among(byte_values)), self.offsets)
        )

    def split(self, separators: Iterable[int] = WHITE_SPACE) -> "Spans":
        """Split each text on any byte in ``separators``, omitting empty spans."""
        is_sep = np.concatenate(([True], self.among(separators), [True]))
        is_boundary = is_sep[:-1] | is_sep[1:]
        is_boundary[self.offsets] = True
        return Spans(
            self,
            np.flatnonzero(is_boundary & ~is_sep[1:]),
            np.flatnonzero(is_boundary & ~is_sep[:-1]),
        )

    def characters_before(
        self, text_idx: int, *byte_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte offsets in ``raw`` to character offsets from the start of one text."""
        start, end = self.offsets[text_idx : text_idx + 2]
        continuations = start + np.flatnonzero(self.bytes[start:end] & 0xC0 == 0x80)
        return [
            offset - start - np.searchsorted(continuations, offset)
            for offset in byte_offsets
        ]

    def whole(self) -> "Spans":
        return Spans(self, self.offsets[:-1], self.offsets[1:])


@dataclass
class Spans:
    """Byte ranges within ``texts``, such as words or lines."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> "Spans":
        return Spans(self.texts, self.starts[index], self.ends[index])

    @cached_property
    def offsets(self) -> np.ndarray:
        """Per-text offsets into the spans, which must be sorted and non-empty."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def to_arrow(self) -> pa.Array:
        lengths = self.ends - self.starts
        return to_binary_array(
            lengths_to_offsets(lengths), self.texts.bytes[ranges(self.starts, lengths)]
        )

    def to_strings(self) -> list[str]:
        raw = self.texts.raw
        bounds = zip(self.starts.tolist(), self.ends.tolist())
        return [raw[start:end].decode(errors="replace") for start, end in bounds]

    def fingerprints(self) -> np.ndarray:
        """Hash each span in 8-byte blocks."""
        raw = self.texts.raw
        uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

        lengths = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & masks[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, n_extra_blocks)
        block_offsets = 8 * ranges(1, n_extra_blocks)
        block_sizes = np.minimum(lengths[span_idx] - block_offsets, 8)
        blocks = uint64_view[self.starts[span_idx] + block_offsets] & masks[block_sizes]
        np.add.at(
            hashes,
            span_idx,
            mix64(blocks + block_offsets.view(np.uint64) * _GOLDEN_RATIO_64),
        )
        return mix64(hashes + lengths.view(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first span index and fingerprint of each sliding window of ``size`` spans.

        Windows never cross text boundaries. A text with fewer spans has a single shorter window,
        and a text with no spans has none.
        """
        padded = np.zeros(len(self) + size * (len(self.texts) + 1), np.uint64)
        positions = np.arange(len(self)) + size * self.owners
        padded[positions] = self.fingerprints()
        hashes = np.zeros(len(padded) - size, np.uint64)
        for step in range(size):
            hashes *= _GOLDEN_RATIO_64
            hashes += padded[step : step - size]
        window_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        window_starts = ranges(self.offsets[:-1], window_counts)
        return window_starts, mix64(hashes[positions[window_starts]])


def per_text_keys(fingerprints: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Combine each fingerprint and its text index into a composite hash key."""
    return fingerprints + text_idx.view(np.uint64) * _GOLDEN_RATIO_64


def first_occurrence_mask(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Return a mask marking the first occurrence of each key."""
    codes = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def iter_chunk_slices(*columns: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``CHUNK_BYTES`` each, summed across all columns."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 16 for column in columns
    )
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(row_sizes)[:-1] // CHUNK_BYTES)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(row_sizes)])
    )


def make_text_udf(
    func: Callable[..., Mapping[str, np.ndarray | pa.Array | list]], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct matching ``schema_ddl`` for each row.

    ``func`` receives a chunk of each text column as ``Texts`` and returns the fields by name. The
    result is a single unnamed expression, so it cannot collide with an existing column.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        results = []
        for chunk in iter_chunk_slices(*columns):
            outputs = func(*(Texts.of(column[chunk]) for column in columns))
            arrays = [
                pa.array(outputs[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, schema)
