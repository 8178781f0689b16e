"""Fuzzy matching of license notices in free text, tolerating typos, punctuation and line breaks.

If a notice is split into ``k + 1`` seeds, any match within ``k`` edits contains at least one seed
unchanged. A single Aho-Corasick pass finds exact seed matches, and fuzzy matching runs only on the
text around them.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from starmart.llm.cluster import WorkerSingleton
from starmart.llm.texts import (
    Spans,
    Texts,
    to_list_array,
    lengths_to_offsets,
    make_text_udf,
)

# Word characters are digits, a-z and all non-ASCII characters.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class LicenseNotice(NamedTuple):
    """A lowercase ``phrase`` that identifies a license, matched with up to ``errors`` edits.

    The words in ``exact``, such as a version that distinguishes licenses, must match exactly.
    """

    label: str
    phrase: str
    errors: int = 0
    exact: str = ""


# Typical wording of notices for common licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, "mit"),
    LicenseNotice(
        "mit", "permission is hereby granted free of charge to any person", 4
    ),
    LicenseNotice("mit", "spdx license identifier mit", 2, "mit"),
    LicenseNotice("apache-2", "apache license version 2", 2, "2"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2, "2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "under the bsd license", 2, "bsd"),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 2),
    LicenseNotice("agpl", "gnu affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("cc0", "cc0 1 0 universal", 1, "cc0"),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by", "creative commons attribution 4 0", 2, "4 0"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "licensed under cc by nc", 2, "nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "creative commons attribution noderivatives", 3),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
)

_MATCH_SCHEMA = (
    "label string, phrase string, first_word long, last_word long, start long, end long, "
    "edits int, similarity double"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan each ``text`` for notices and return ``doc_id``, ``n_words`` and ``matches``.

    Texts are normalized by lowercasing A-Z and joining words with single spaces. A match covers
    whole words and has the notice's ``label`` and ``phrase``, zero-based ``first_word`` and
    ``last_word``, ``start`` and ``end`` character offsets in the original text, the byte-level edit
    distance as ``edits``, and a ``similarity`` from 0 to 1. Matches are ordered by position. Among
    overlapping matches of one notice, the one with the fewest edits is kept, the earliest on a tie.

    Texts are never truncated; a null or empty one has no words and no matches. Every row produces
    one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    matcher = WorkerSingleton(docs.sparkSession, lambda: NoticeMatcher(notices))

    def scan(texts: Texts) -> dict:
        words = texts.lowered().split(_SEPARATORS)
        return {"n_words": words.counts, "matches": matcher.get().matches(words)}

    scan_result = make_text_udf(
        scan, f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>"
    )("text")
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")


class NoticeMatcher:
    """Matches notices using one Aho-Corasick automaton of seeds and a fuzzy regex per notice."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = notices
        self._phrases = [_to_byte_string(notice.phrase) for notice in notices]
        self._patterns = [
            regex.compile(
                f"(?:{regex.escape(phrase)}){{e<={notice.errors}}}", regex.BESTMATCH
            )
            for notice, phrase in zip(notices, self._phrases)
        ]
        seeds = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            boundaries = (
                np.linspace(0, len(phrase), notice.errors + 2).astype(int).tolist()
            )
            for start, end in pairwise(boundaries):
                seeds[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def matches(self, words: Spans) -> list[list[tuple]]:
        """Return the matches in each text, as documented in ``scan_licenses``."""
        word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        joined_text = _joined(words)
        candidates = {
            (notice_idx, last + 1 - seed_end)
            for last, occurrences in (
                self._seeds.iter(joined_text) if self._notices else ()
            )
            for notice_idx, seed_end in occurrences
        }
        verified = {
            match
            for candidate in candidates
            for match in self._verify(*candidate, joined_text, word_offsets)
        }

        covered_words = set()
        matches_by_text = defaultdict(list)
        for edits, first, last, notice_idx in sorted(verified):
            match_words = {
                (notice_idx, word_idx) for word_idx in range(first, last + 1)
            }
            if words.owners[first] == words.owners[last] and covered_words.isdisjoint(
                match_words
            ):
                covered_words |= match_words
                matches_by_text[words.owners[first]].append(
                    (first, last, notice_idx, edits)
                )
        return [
            (
                self._describe(words, text_idx, sorted(matches_by_text[text_idx]))
                if text_idx in matches_by_text
                else []
            )
            for text_idx in range(len(words.texts))
        ]

    def _verify(
        self, notice_idx: int, start: int, joined_text: str, word_offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Fuzzy-match each word span whose start and end are within the candidate's edit limit."""
        notice = self._notices[notice_idx]
        end = start + len(self._phrases[notice_idx]) + 1

        def find_words_near(offset: int) -> range:
            min_offset = offset - notice.errors
            max_offset = offset + notice.errors
            return range(
                bisect_right(word_offsets, min_offset - 1),
                bisect_right(word_offsets, max_offset),
            )

        for first in find_words_near(start):
            for stop in find_words_near(end):
                span = (
                    joined_text[word_offsets[first] : word_offsets[stop] - 1]
                    if first < stop
                    else ""
                )
                if (
                    notice.exact
                    and f" {_to_byte_string(notice.exact)} " not in f" {span} "
                ):
                    continue
                if match := self._patterns[notice_idx].fullmatch(span):
                    yield sum(match.fuzzy_counts), first, stop - 1, notice_idx

    def _describe(
        self, words: Spans, text_idx: int, matches: list[tuple]
    ) -> list[tuple]:
        first_words, last_words = np.array(matches).T[:2]
        starts, ends = words.texts.characters_before(
            text_idx, words.starts[first_words], words.ends[last_words]
        )
        records = []
        for (first, last, notice_idx, edits), start, end in zip(matches, starts, ends):
            notice = self._notices[notice_idx]
            similarity = 1 - edits / len(self._phrases[notice_idx])
            word_span = first - words.offsets[text_idx], last - words.offsets[text_idx]
            records.append((*notice[:2], *word_span, start, end, edits, similarity))
        return records


def _to_byte_string(text: str) -> str:
    """Map each UTF-8 byte to one character, so that string offsets equal byte offsets."""
    return text.encode().decode("latin-1")


def _joined(words: Spans) -> str:
    """Join all words with single spaces into a string with one character per byte."""
    joined = pc.binary_join(
        to_list_array(np.array([0, len(words)]), words.to_arrow()), b" "
    )
    return joined[0].as_py().decode("latin-1")
