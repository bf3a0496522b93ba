"""Tests for license scanning, using a naive phrase search as reference and edited notices."""

import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import rows
from waypost.llm.license_templates import (
    BASE_PHRASES,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from waypost.llm.licenses import scan_licenses
from waypost.llm.reports import license_scan


def reference_license_scan(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    matches = [
        (start, label)
        for label, phrase, _ in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.encode().split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_report_finds_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [
        *read_table_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    texts += [
        (-10, "CC_BY cc\nby, cc cc by"),
        (-11, "all rights"),
        (-12, "écc by 😀 cc by"),
    ]
    texts += [
        (-13, generate_text(1, 50_000) + " ALL rights; reserved"),
        (-14, "cc by " * 3000),
    ]
    texts += [
        (-15, "Under CC BY-NC, or the MIT License, or the general public license")
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results_by_id = {
        row.doc_id: row for row in license_scan(spark, str(tmp_path)).collect()
    }

    assert {doc_id: row[1:6] for doc_id, row in results_by_id.items()} == {
        doc_id: reference_license_scan(text)
        for doc_id, text in get_texts_by_id(texts).items()
    }
    assert results_by_id[-15][6:] == ("cc-by,cc-by-nc,gpl,mit", 1)
    assert results_by_id[-11][6:] == results_by_id[-1][6:] == ("", 0)


def test_fuzzy_match_spans_and_similarity_for_edited_notices(spark):
    words = generate_text(1, 50).split()
    variants = {
        1: ["lead", *words, "trail"],
        2: [*words[:10], "two", "more", *words[10:30], *words[31:]],
        3: [*words, *words],
        4: [word if i % 8 else "changed" for i, word in enumerate(words)],
        5: words[:30],
        6: [*words[25:], *words[:25]],
        7: words[4:],
    }
    docs = documents(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in variants.items()]
    )
    results = scan_licenses(
        docs, [LicenseTemplate("made-up", " ".join(words), 0.8)]
    ).collect()
    spans = {
        r.doc_id: [(m.start, m.end, round(m.similarity, 6)) for m in r.matches]
        for r in results
    }
    assert spans == {
        1: [(1, 51, 1)],
        2: [(0, 51, 0.94)],
        3: [(0, 50, 1), (50, 100, 1)],
        4: [(0, 50, 0.86)],
        5: [],
        6: [],
        7: [(0, 46, 0.92)],
    }


def test_detects_standard_templates_in_code_comments(spark):
    texts = [
        "# Notice\n# " + "\n# ".join(t.text.upper().splitlines())
        for t in STANDARD_TEMPLATES
    ]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        assert (row.doc_id, 1) in [
            (match.template, match.similarity) for match in row.matches
        ]


def test_accepts_empty_input_and_rejects_blank_templates(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "...")])
