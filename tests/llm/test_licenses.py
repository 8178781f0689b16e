"""Tests for license notice detection. The misspellings are synthetic test data."""

import random
import re

import pytest

from starmart.llm import jobs
from starmart.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lowered,
    generate_prose,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows

BASE_PHRASE_LICENSES = dict(zip(jobs.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))

NOTICE_TEXTS = [
    "CC BY-NC cc_by_nc\ncc by nc",
    "acc by nc, cc by ncé, thunder the mit licenses",
    "released under the",
    "MIT License",
    "Apache License, Version 2.0; under the MIT license",
    f"{generate_prose(1, 100_000)} under  the\tMIT-License",
]


def reference_license_report(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASE_LICENSES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({name for _, name in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def test_report_matches_brute_force_search(
    spark, tmp_path, empty_corpus, larger_sample_dir
):
    edge_case_dir = write_corpus(
        tmp_path, [*enumerate(NOTICE_TEXTS, 1000), *EDGE_CASE_DOCUMENTS]
    )
    for data_dir in (edge_case_dir, empty_corpus, larger_sample_dir):
        docs = read_rows(data_dir, "documents", "doc_id", "text")
        report = jobs.license_report(spark, data_dir).collect()
        assert_same_rows(
            [row[:6] for row in report],
            [(n, *reference_license_report(t)) for n, t in docs],
        )
        for row in report:
            assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            assert (0 < row.score <= 1) if row.labels else row.score == 0


@pytest.mark.parametrize(
    ("notice", "label", "edits"),
    [
        ("Undr the MIT Licence", "mit", 2),
        ("GNU Gen-\neral Public License", "gpl", 1),
        ("GNU Lesser General Public License", "lgpl", 0),
        ("Apache Licence, Version 2", "apache-2", 1),
        ("Apache License, Version 1", None, None),
        ("under the ISC license", None, None),
        ("GNU Gnral Pblic License", None, None),
    ],
)
def test_reports_match_spans_and_edit_distances(spark, notice, label, edits):
    text = f"Voilà, 世界! ({notice}) The end."
    matches = (
        scan_licenses(documents(spark, [(0, "é"), (1, text)])).collect()[1].matches
    )
    actual = [(m.label, m.edits, m.first_word, text[m.start : m.end]) for m in matches]
    assert actual == ([(label, edits, 2, notice)] if label else [])


def test_seed_search_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(0)
    phrase = "free for all to use"
    docs = []
    expected = []
    for doc_id in range(400):
        text = phrase
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(["", "e", " "])
                + text[position + doc_id % 2 :]
            )
        words = f"it is {text} or so".split()
        spans = [
            " ".join(words[a:b])
            for a in range(len(words))
            for b in range(a, len(words) + 1)
        ]
        distance = min(edit_distance(span, phrase) for span in spans)
        docs.append((doc_id, " ".join(words)))
        expected.append((doc_id, [distance] if distance <= 3 else []))
    result_df = scan_licenses(
        documents(spark, docs), [LicenseNotice("free", phrase, 3)]
    )
    assert_same_rows(result_df.select("doc_id", "matches.edits"), expected)
