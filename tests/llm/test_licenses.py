"""Tests for license name matching against a brute-force search, and for fuzzy matching of synthetic notices."""

import random

import pytest

from bincard.llm import reports
from bincard.llm.license_templates import FAMILY_NAMES, LicenseTemplate
from bincard.llm.licenses import scan_licenses
from tests.llm.support import documents, make_edge_case_rows, plain_words
from tests.support import create_dataframe, collect_sorted_rows, sort_rows

NOTICE = [f"w{i}" for i in range(30)]


def test_finds_every_occurrence_of_license_names(spark):
    def brute_force_scan(doc_id, text) -> tuple:
        words = plain_words(text)
        matches = [
            (start, start + len(name_words) - 1, template_id, template.label, 1.0)
            for template_id, template in enumerate(templates)
            for name_words in [plain_words(template.text)]
            for start in range(len(words))
            if name_words and words[start : start + len(name_words)] == name_words
        ]
        return doc_id, len(words), sorted(matches)

    rng = random.Random(1)
    fragments = [
        "GNU General",
        "public License",
        "general public",
        "gnu",
        "CC-BY",
        "cc",
        "by",
        "MIT",
        "license",
        "é",
    ]
    templates = [
        *FAMILY_NAMES,
        LicenseTemplate("twice", "cc cc", 1.0),
        LicenseTemplate("one", "É é", 1.0),
        LicenseTemplate("none", "?"),
    ]
    rows = [
        (doc_id, ",\n".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(150)
    ]
    rows += [
        (None, "Apache_License"),
        (None, "Apache_License"),
        *rows[:9],
        *make_edge_case_rows(),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows), templates)
    ) == sort_rows(brute_force_scan(*row) for row in rows)


def test_merges_adjacent_diagonals_and_ignores_scattered_votes(spark):
    words_by_doc = {
        1: ["pad", *NOTICE[:10], "put", "in", *NOTICE[10:20], *NOTICE[21:]],
        2: [*NOTICE, *NOTICE],
        3: NOTICE[:15],
        4: [*NOTICE[:15], *["pad"] * 40, *NOTICE[15:]],
        5: NOTICE[::-1],
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    )
    actual = dict(
        collect_sorted_rows(
            scan_licenses(docs, [LicenseTemplate("x", " ".join(NOTICE))]),
            "doc_id",
            "matches",
        )
    )
    assert actual == {
        1: [(1, 31, 0, "x", pytest.approx(29 / 31))],
        2: [(0, 29, 0, "x", 1.0), (30, 59, 0, "x", 1.0)],
        3: [],
        4: [],
        5: [],
    }


def test_detects_notice_followed_by_spurious_partial_matches(spark):
    noise = [*NOTICE[-3:], "pad"] * 20
    words_by_doc = {
        1: [*NOTICE, *noise],
        2: [*NOTICE[:10], "put", "in", *NOTICE[10:], *noise, *NOTICE],
        3: noise,
    }
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    )
    actual = collect_sorted_rows(
        scan_licenses(docs, [LicenseTemplate("x", " ".join(NOTICE))]),
        "doc_id",
        "matches",
    )
    assert {doc_id: [match[0] for match in matches] for doc_id, matches in actual} == {
        1: [0],
        2: [0, 112],
        3: [],
    }


def test_report_includes_notices_and_family_names(spark, tmp_path):
    rows = [
        (1, "Under the MIT License or CC BY-NC 4.0; see the mit license."),
        (2, None),
    ]
    create_dataframe(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(reports.license_mentions(spark, str(tmp_path))) == [
        (1, 14, 3, 2, 12, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_tables(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []
    assert collect_sorted_rows(
        scan_licenses(documents(spark, [(1, "MIT license")]), [])
    ) == [(1, 2, [])]
