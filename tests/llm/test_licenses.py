"""Tests for license template matching. The notices and copyright holders are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from stockalign.llm.license_templates import GRANTS, TEMPLATES, Template
from stockalign.llm.licenses import TemplateAutomaton, scan_licenses
from stockalign.llm.queries import license_labels
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    read_column,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def detect_license_labels(text):
    return {match[1] for match in TemplateAutomaton(TEMPLATES).scan(text.encode())[1]}


def searched_plainly(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    labels_by_offset = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    bounds = [min(labels_by_offset, default=None), max(labels_by_offset, default=None)]
    return [
        len(words),
        len(labels_by_offset),
        *bounds,
        ",".join(sorted(set(labels_by_offset.values()))),
    ]


def test_key_phrase_detection_matches_naive_search(spark, small_dir, tmp_path):
    phrase_edge_cases = [
        "cc cc BY_cc-by",
        "All\nrights...RESERVED, all rights reservedé",
        "general\u00a0public license",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *phrase_edge_cases,
        "cc by " * 5000,
        *read_column(small_dir, "documents", "text"),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(license_labels(spark, str(tmp_path)))
    assert [list(row.values())[1:6] for row in rows] == list(
        map(searched_plainly, texts)
    )
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] < 1) if row["labels"] else row["score"] == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", {"mit"}),
        ("distributed under the terms of an MIT licence", {"mit"}),
        ("Not under the MIT License.", set()),
        ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1.", set()),
        ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc"}),
        ("under the GNU General Public License, version 3.", {"gpl", "gpl-3"}),
        ("GNU Lesser General Public License v2.1", {"gpl", "lgpl-2"}),
    ],
)
def test_detects_license_notices(text, labels):
    assert detect_license_labels(text) == labels


def test_grant_may_differ_only_in_optional_and_variable_regions():
    text = re.sub(r"\[.*?\]", "", GRANTS[0].markup).replace(
        "{work:3}", "little program"
    )
    assert (
        detect_license_labels(text)
        == detect_license_labels(f"Copyright (c) 2031 Made Up Ltd. {text}")
        == {"mit"}
    )
    assert not detect_license_labels(
        text.replace("little program", "very small little program")
    )
    assert not detect_license_labels(
        text.replace("without restriction", "with restriction")
    )


def test_automaton_matches_equivalent_regex():
    automaton = TemplateAutomaton(
        [Template("t", "t", "[a [b]] c {any:2} [{some:2:a|b}] d [a]")]
    )
    regex = re.compile("(ab?)?c.{1,2}[ab]{0,2}da?")
    rng = random.Random(0)
    match_count = 0
    for _ in range(300):
        letters = "".join(rng.choices("abcd", k=25))
        spans = {
            (start, end)
            for start in range(25)
            for end in range(start, 26)
            if regex.fullmatch(letters, start, end)
        }
        maximal_spans = sorted(
            s
            for s in spans
            if not any(
                other != s and other[0] <= s[0] and s[1] <= other[1] for other in spans
            )
        )
        assert [
            match[2:4] for match in automaton.scan(" ".join(letters).encode())[1]
        ] == maximal_spans
        match_count += len(maximal_spans)
    assert match_count > 100


@pytest.mark.parametrize(
    "markup", ["[only optional]", "", "a [b", "a b]", "a {name}", "a {name:0}"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="faulty"):
        TemplateAutomaton([Template("faulty", "x", markup)])


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [(None, "CC BY")] * 2),
        "licenses",
        "score",
        "label",
    )
    assert to_multiset(
        scan_licenses(docs).select("doc_id", "score", "label")
    ) == to_multiset([(None, 0.5, "extra")] * 2)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
