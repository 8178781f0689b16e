"""Tokenization by pre-token, with caching so that repeated words are not re-encoded.

A BPE tokenizer never merges across pre-token boundaries. Encoding a text span by span therefore
gives the same token ids, provided it is split only where the pre-tokenizer would also split it.
"""

import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmart.llm.texts import (
    WHITE_SPACE,
    Spans,
    Texts,
    to_binary_array,
    iter_chunk_slices,
    to_list_array,
    lengths_to_offsets,
    ranges,
)

# Non-ASCII code points with the Unicode White_Space property.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]

WORD_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "count": pa.int64()})

# This string spans a pre-token boundary, so it can never occur inside a word.
_SEPARATOR = "\0 "

_VALIDATION_TEXT = "It's a Trial,  isn't it?!\n\n\tZwölf 12.5\xa0 \r\n(café)... 世界。 "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pre_tokenize(texts: Texts) -> Spans:
    """Split texts before each whitespace run, and between a letter and sentence punctuation.

    The spans cover every byte. Nearly all are a single pre-token; the rest contain several
    complete pre-tokens.
    """
    is_space = texts.among(WHITE_SPACE)
    is_boundary = np.zeros(len(texts.raw) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]

    after_multibyte = np.flatnonzero(is_boundary[2:] & (texts.bytes[1:] >= 0x80)) + 2
    suffixes = (
        texts.bytes[after_multibyte - 2].astype(int) << 8
        | texts.bytes[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False

    is_boundary[1:-1] |= (
        texts.among(string.ascii_letters.encode())[:-1] & texts.among(b".,;:!?")[1:]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(texts, boundaries[:-1], boundaries[1:])


def count_pre_tokens(column: pa.Array) -> pa.Table:
    """Return the ``count`` of each distinct ``word`` that ``pre_tokenize`` finds in a batch."""

    def count_chunk(texts: Texts) -> pa.Table:
        words = to_binary_array(
            np.append(pre_tokenize(texts).starts, len(texts.raw)), texts.bytes
        )
        return pa.table(words.value_counts().flatten(), schema=WORD_COUNT_SCHEMA)

    return merge_word_counts(
        *(count_chunk(Texts.of(column[chunk])) for chunk in iter_chunk_slices(column))
    )


def merge_word_counts(*tables: pa.Table) -> pa.Table:
    words, counts = (column.combine_chunks() for column in pa.concat_tables(tables))
    words = words.dictionary_encode()
    totals = np.bincount(words.indices, counts).astype(np.int64)
    return pa.table([words.dictionary, totals], schema=WORD_COUNT_SCHEMA)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled.

    Raises ``ValueError`` if a validation text encodes differently word by word than as a whole, as
    with tokenizers that add a prefix space. The file only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokenizer.add_special_tokens([_SEPARATOR])
    validation_text = _VALIDATION_TEXT + "".join(
        f"a{token}b  {token} c" for token in added_tokens
    )
    per_word_ids, _ = encode_words(tokenizer, pre_tokenize(Texts.of([validation_text])))
    if (
        per_word_ids.tolist()
        != tokenizer.encode(validation_text, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not encode a text word by word")
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words, and the token count of each word.

    Per-call overhead exceeds the cost of encoding a word, so words are batched into long
    separator-delimited strings.
    """
    batches = to_list_array(
        np.append(np.arange(0, len(words), 256), len(words)), words.to_arrow()
    )
    joined = pc.binary_join(batches, _SEPARATOR.encode()).to_pylist()
    lines = (line.decode(errors="replace") + _SEPARATOR for line in joined)
    encodings = (
        tokenizer.encode_batch_fast([line], add_special_tokens=False)[0]
        for line in lines
    )
    token_ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    is_separator = token_ids == tokenizer.token_to_id(_SEPARATOR)
    return (
        token_ids[~is_separator],
        np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
    )


class WordCache:
    """Per-worker cache mapping words to token ids, using about 64 MB.

    A new word goes in its primary hash slot if that is free, and otherwise overwrites the adjacent
    slot. The cache is cleared when the token id pool is full.
    """

    def __init__(
        self, tokenizer: Tokenizer, slots: int = 1 << 21, pool: int = 1 << 23
    ) -> None:
        self._tokenizer = tokenizer
        self._entries = np.zeros(
            slots, [("key", "u8"), ("start", "i4"), ("length", "i4")]
        )
        self._pool = np.zeros(pool, np.int32)
        self._used, self._full = 0, pool

    def lengths(self, words: Spans, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each word; ``keys`` are the words' fingerprints."""
        return self._look_up(words, keys)["length"]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        words = pre_tokenize(texts)
        entries = self._look_up(words, words.fingerprints())
        token_ids = self._pool[ranges(entries["start"], entries["length"])]
        return token_ids, lengths_to_offsets(entries["length"])[words.offsets]

    def _look_up(self, words: Spans, keys: np.ndarray) -> np.ndarray:
        if self._used >= self._full:
            self._entries[:], self._used = 0, 0
        slots = (keys % len(self._entries)).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["key"] != keys)
        entries[misses] = self._entries.take(slots[misses] ^ 1)
        misses = misses[entries["key"][misses] != keys[misses]]
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        new_entries = self._add(words[new_idx], keys[new_idx])
        self._entries[slots[new_idx] ^ (self._entries["key"][slots[new_idx]] != 0)] = (
            new_entries
        )
        entries[misses] = new_entries[inverse]
        return entries

    def _add(self, words: Spans, keys: np.ndarray) -> np.ndarray:
        token_ids, lengths = encode_words(self._tokenizer, words)
        offsets = self._used + lengths_to_offsets(lengths)
        if offsets[-1] > len(self._pool):
            self._pool = np.pad(self._pool, (0, offsets[-1] - len(self._pool)))
        self._pool[self._used : offsets[-1]] = token_ids
        self._used = offsets[-1]
        return np.rec.fromarrays([keys, offsets[:-1], lengths], self._entries.dtype)
