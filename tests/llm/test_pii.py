"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from corpus_pipeline import hide_personal_data
from stockalign.llm.identifiers import find_identifiers
from stockalign.llm.pii import DisclosureLimits, find_revealing_terms, sanitize
from stockalign.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    read_column,
    with_conflicting_columns,
)
from tests.support import to_multiset, configured, create_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def reference_find_pii(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in matches
        if is_valid(kind, match[0])
    ]


def digest(text):
    return hashlib.sha256(text.encode()).digest()


def test_identifiers_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "0256",
        "007",
        ".",
        ".",
        "1.2.",
        " ",
        "-",
        "+",
        "(5)",
        "@",
        "a",
        "b.c",
        "\U0001f600",
        "٣",
    ]
    fragments += ["4111 1111-1111 1111", "+44 20", "x@y.z"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(2, 14))) for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        *random_texts,
        *read_column(small_dir, "documents", "text"),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_by_id(personal_data_spans(spark, str(tmp_path)))
    for text, row in zip(texts, rows, strict=True):
        spans = reference_find_pii(text)
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(spans))
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(s.startswith(kind) for s in spans) for kind in PATTERNS
        ]
    assert all(sum(row[f"n_{kind}"] for row in rows) > 20 for kind in PATTERNS)


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 500_000 + " " + "0" * 500_000 + " @ " + "0" * 9000 + "7.1.1.1"
    assert [span.kind for span in find_identifiers(text)] == ["ip"]


SAMPLE_TEXTS = [
    "Write to Zorvath at zv@mail.test about badge b77 of the glassblowers.",
    "The glassblowers say ZV@mail.test is Zorvath, badge b77.",
    "Ask zv@mail.test, or Zorvath, about b77 and the glassblowers."
    + " So on." * 30
    + " Zorvath!",
    *["Quillon wrote from 10.0.0.1 once."] * 5,
    *(f"Letter {i} is about the badge." for i in range(60)),
]


def test_generalizes_or_removes_revealing_terms(spark):
    rows = collect_sorted_by_id(sanitize(create_documents_df(spark, SAMPLE_TEXTS)))
    assert (
        rows[0]["clean_text"]
        == "Write to [NAME] at [EMAIL] about badge [NUMBER] of the ."
    )
    assert [span["kind"] for span in rows[0]["spans"]] == [
        "email",
        "term",
        "term",
        "term",
    ]
    assert rows[2]["clean_text"].endswith("So on. [NAME]!")
    assert rows[3]["clean_text"] == "Quillon wrote from [IP] once."
    assert [row["clean_text"] for row in rows[8:]] == SAMPLE_TEXTS[8:]


def test_everywhere_option_redacts_terms_in_documents_without_the_entity(spark):
    docs_df = create_documents_df(spark, [*SAMPLE_TEXTS, "Zorvath was ill.", None])
    scoped_rows, global_rows = (
        collect_sorted_by_id(sanitize(docs_df, DisclosureLimits(everywhere=enabled)))
        for enabled in (False, True)
    )
    assert [row["clean_text"] for row in scoped_rows[-2:]] == ["Zorvath was ill.", None]
    assert [row["clean_text"] for row in global_rows[-2:]] == ["[NAME] was ill.", None]
    assert global_rows[-2]["spans"] == [{"kind": "term", "start": 0, "end": 7}]
    assert global_rows[:-2] == scoped_rows[:-2]


def test_query_and_pipeline_stage_redact_revealing_terms_in_all_documents(
    spark, tmp_path
):
    docs_df = create_documents_df(spark, [*SAMPLE_TEXTS, "Zorvath was ill."])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_by_id(personal_data_spans(spark, str(tmp_path)))[-1]["spans"]
        == "term:0:7"
    )
    assert (
        collect_sorted_by_id(hide_personal_data(spark, docs_df, str(tmp_path)))[-1][
            "text"
        ]
        == "[NAME] was ill."
    )


def test_shuffles_only_documents_with_revealing_terms(spark):
    duplicates = ["Quillon wrote from 10.0.0.1 once."] * 2000
    docs_df = create_documents_df(spark, [*SAMPLE_TEXTS, *duplicates]).repartition(
        8, "doc_id"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_per_partition = to_multiset(sanitize(docs_df).select(spark_partition_id()))
    assert rows_per_partition.total() == len(SAMPLE_TEXTS) + len(duplicates)
    assert max(rows_per_partition.values()) < len(duplicates) / 4


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    terms_df = find_revealing_terms(
        create_documents_df(spark, [*SAMPLE_TEXTS, "zorvath again"]),
        DisclosureLimits(max_disclosure=0),
    )
    doc_frequencies = {"b77": 3, "glassblowers": 3, "zorvath": 4, "the": 63}
    expected = {
        term: math.log(69 / count) / math.log(69 / 3)
        for term, count in doc_frequencies.items()
    }
    assert {row.term: row.disclosure for row in terms_df.collect()} == pytest.approx(
        expected
    )


def test_redacts_terms_regardless_of_distance_from_entity(spark):
    texts = [
        f"Zorvath {'so on ' * (20 + n)}Quillon {'so on ' * 4 * n}zv@mail.test"
        for n in range(10)
    ]
    rows = collect_sorted_by_id(
        sanitize(
            create_documents_df(
                spark, [*texts, *(f"Letter {n} and so on." for n in range(60))]
            )
        )
    )
    expected = [
        re.sub("Zorvath|Quillon", "[NAME]", text).replace("zv@mail.test", "[EMAIL]")
        for text in texts
    ]
    assert [row["clean_text"] for row in rows[:10]] == expected


@pytest.mark.parametrize("limit", [0.3, 0.9])
def test_disclosure_scores_match_brute_force(spark, limit):
    rng, texts = random.Random(0), []
    for _ in range(300):
        words = [f"word{int(rng.paretovariate(0.6))}" for _ in range(60)]
        for person_id in {int(rng.paretovariate(0.7)) for _ in range(rng.randrange(3))}:
            words += [
                f"name{person_id}@mail.test",
                f"desk{person_id}@mail.test",
                *[f"name{person_id}"] * rng.randrange(3),
            ]
        texts.append(" ".join([*rng.sample(words, len(words)), "all@mail.test"]))
    texts += texts[:40]
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(doc_id)
    entities = {word for word in inverted_index if "@" in word}
    expected = {}
    for entity, term in product(
        entities - {"all@mail.test"}, inverted_index.keys() - entities
    ):
        matching_texts = [
            texts[doc_id] for doc_id in inverted_index[entity] & inverted_index[term]
        ]
        if len(set(matching_texts)) >= 3:
            disclosure = 1 + math.log(
                len(matching_texts) / len(inverted_index[term])
            ) / math.log(len(texts) / len(inverted_index[entity]))
            if disclosure > limit:
                expected |= {
                    (digest(f"email:{entity}"), term, digest(text)): disclosure
                    for text in matching_texts
                }

    rows = find_revealing_terms(
        create_documents_df(spark, texts), DisclosureLimits(max_disclosure=limit)
    ).collect()
    assert len(rows) == len(expected) > 100
    assert {
        (bytes(row.entity), row.term, bytes(row.digest)): row.disclosure for row in rows
    } == pytest.approx(expected)


def test_handles_overlapping_spans_edge_case_texts_duplicates_and_conflicting_columns(
    spark,
):
    texts = [*["+1.22.33.44.55 a", "1.2.3.4@host.test b"] * 2, *EDGE_CASE_TEXTS]
    docs_df = create_df(
        spark, "doc_id long, text string", [(None, text) for text in texts]
    )
    sanitized_df = sanitize(
        with_conflicting_columns(
            docs_df,
            "spans",
            "digest",
            "clean_text",
            "word",
            "terms",
            "outcome",
            "column_0",
        )
    )
    sanitized_df = sanitized_df.select("clean_text", "digest")
    assert to_multiset(sanitized_df) == to_multiset(
        (text, "extra") for text in [*["[PHONE] a", "[EMAIL] b"] * 2, *EDGE_CASE_TEXTS]
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitize(create_documents_df(spark, [])).isEmpty()
