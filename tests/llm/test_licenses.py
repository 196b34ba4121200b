import re

import numpy as np
import pytest

from sigsift.llm import queries
from sigsift.llm.license_templates import CORE_PHRASES, NOTICES, TEMPLATES, Template
from sigsift.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql
from tests.llm.documents import (
    LONG_TEXT,
    assert_columns_preserved,
    documents_from_texts,
    read_rows,
)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_license_matches(spark, texts, **options):
    return [
        row.licenses
        for row in sorted(
            scan_licenses(documents_from_texts(spark, texts), **options).collect()
        )
    ]


def test_index_lookup_matches_brute_force_search(spark):
    rng = np.random.default_rng(0)
    fragments = "CC by nc cc-by_NC under the MIT license the-mit-license Apache.License version 2 2é licenseé".split()
    texts = [" ".join(rng.choice(fragments, rng.integers(200))) for _ in range(150)]
    texts += [
        "cc by",
        "nc under the",
        "mit license",
        "cc by nc " * 5000,
        f"{LONG_TEXT} under the MIT license",
    ]
    for text, matches in zip(
        texts, find_license_matches(spark, texts, templates=CORE_PHRASES), strict=True
    ):
        doc_words, phrases = words(text), [
            (template.label, words(template.text)) for template in CORE_PHRASES
        ]
        expected = [
            (label, start, start + len(phrase), 1)
            for start in range(len(doc_words))
            for label, phrase in phrases
            if doc_words[start : start + len(phrase)] == phrase
        ]
        assert [
            (match.label, match.start, match.end, match.score) for match in matches
        ] == expected


def test_each_template_text_matches_only_its_own_license(spark):
    for template, matches in zip(
        TEMPLATES,
        find_license_matches(spark, [f"Two words {t.text} more" for t in TEMPLATES]),
    ):
        assert (
            template.label,
            template.name,
            2,
            2 + len(words(template.text)),
            1,
        ) in matches
        assert {match.label for match in matches} == {template.label}


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    texts = [
        notice.replace("to any person", "by Example Works Ltd to anyone"),
        notice.replace("{without restriction}", "with restriction"),
        "Permission is hereby granted, free of charge, "
        + "and so on " * 6
        + "without restriction",
    ]
    (edited_match,), negated_matches, phrase_only_matches = find_license_matches(
        spark, texts
    )
    assert (
        edited_match.label == "mit"
        and 0.8 < edited_match.score < 1
        and negated_matches == phrase_only_matches == []
    )


def test_notice_scores_match_brute_force_alignment(spark):
    rng = np.random.default_rng(1)
    template = Template("x", "x", "you may {copy this work} as long as you like it")
    fragments = [
        "copy this work",
        "you",
        "may",
        "as",
        "long",
        "like",
        "it",
        "work",
        *["and so on and so forth"] * 3,
    ]
    texts = [" ".join(rng.choice(fragments, rng.integers(30))) for _ in range(80)]
    template_words = words(template.text)
    idf = [
        1 + np.log((1 + len(texts)) / (1 + sum(word in words(text) for text in texts)))
        for word in template_words
    ]
    for doc_words, matches in zip(
        map(words, texts),
        find_license_matches(spark, texts, templates=[template], min_score=0),
    ):
        starts = [
            i - 2
            for i in range(len(doc_words))
            if doc_words[i : i + 3] == template_words[2:5]
        ]
        in_window = [
            [
                word in doc_words[max(i - 12, 0) : i + 13]
                for i, word in enumerate(template_words, start)
            ]
            for start in starts
        ]
        assert [match.score for match in matches] == pytest.approx(
            [np.average(row, weights=idf) for row in in_window]
        )


def test_matches_at_same_position_preserve_template_order(spark):
    templates = [Template("b", "b", "{free to use}"), Template("a", "a", "{free to}")]
    for ordered_templates in (templates, templates[::-1]):
        (matches,) = find_license_matches(
            spark, ["It is free to use"], templates=ordered_templates
        )
        assert [match.label for match in matches] == [
            template.label for template in ordered_templates
        ]


def test_rejects_template_without_key_phrase(no_docs):
    with pytest.raises(ValueError, match="needs a key phrase"):
        scan_licenses(no_docs, [Template("loose", "loose", "do as you like")])


def test_handles_edge_case_rows_and_empty_table(odd_docs, no_docs):
    scanned = scan_licenses(odd_docs)
    assert_columns_preserved(
        scanned, rows := scanned.collect(), ["n_words", "licenses"]
    )
    assert all(
        (row.n_words, row.licenses) == (len(words(row.text)), []) for row in rows
    )
    assert scan_licenses(no_docs).collect() == []


def test_query_matches_sql_and_detects_additional_licenses(spark, small_dir):
    report = queries.license_report(spark, small_dir)
    assert_matches_sql(
        report.drop("labels", "score"), queries.CORE_LICENSE_PHRASES_SQL, small_dir
    )
    texts = {
        row["doc_id"]: b" ".join(words(row["text"])) for row in read_rows(small_dir)
    }
    for row in report.collect():
        assert set(row.base_labels.split(",")) <= {
            "",
            *row.labels.split(","),
        } and row.score == bool(row.labels)
        assert ("gpl-3" in row.labels) == (
            b"gnu general public license version 3" in texts[row.doc_id]
        )
