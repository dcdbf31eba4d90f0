"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import sort_rows, table
from tillworks.llm.credentials import (
    CREDENTIAL_PATTERNS,
    SECRET,
    SecretScanner,
    find_secrets,
    redact_secrets,
)

ACCESS_KEY_ID = "AKIA" + "TEST0000" * 2
SECRET_KEY = "madeUp0Key/" * 4
FRAGMENTS = [*" =:\"'\n😀é\u017f\u212a", "\n\n"]
FRAGMENTS += ["password", "ToKen", "api_key", "APIKEY", "ecret", "abc", "AKIA"]
FRAGMENTS += [
    ACCESS_KEY_ID,
    SECRET_KEY,
    "0123456789ab",
    "user=bob",
    " pwd:",
    "host=db",
    " ftp://",
    "@",
    "." * 15,
]


def generate_random_texts(seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)]


def get_reported_secrets(text):
    results = [matches for _, _, matches in SecretScanner().scan(pa.array([text]))]
    return [
        (pattern.name, text[start:end])
        for matches in results
        for pattern, start, end in matches
    ]


def test_strong_spans_match_reference_regexes(spark):
    def find_expected_spans(text):
        keywords = "password|passwd|secret|token|api_?key"
        assignment_regex = (
            rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        )
        spans = [
            ("assign", *m.span())
            for m in re.finditer(assignment_regex, text)
            if len(m[2]) >= 6
        ]
        key_matches = re.finditer("AKIA[A-Z0-9]+", text)
        spans += [("access", *m.span()) for m in key_matches if len(m[0]) >= 20]
        spans += [
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ]
        return sorted(spans, key=lambda span: span[1])

    documents = table(
        spark,
        "text string, spans int",
        [(text, 1) for text in generate_random_texts(1)],
    )
    for row in find_secrets(documents).collect():
        strong_spans = [
            tuple(span)
            for span in row.spans
            if span.kind in ("assign", "access", "hex")
        ]
        assert strong_spans == find_expected_spans(row.text)


def test_weak_match_pairing_agrees_with_brute_force():
    def is_paired(a, b, text):
        gap = text[min(a.end, b.end) : max(a.start, b.start)]
        complementary = (a.kind.role == SECRET) != (b.kind.role == SECRET)
        return complementary and len(gap) <= 20 and not re.search(r"\n[ \t\r]*\n", gap)

    texts = generate_random_texts(2)
    actual = {
        index: set(matches)
        for index, _, matches in SecretScanner(reach=20).scan(pa.array(texts))
    }
    for index, text in enumerate(texts):
        matches = [
            match for pattern in CREDENTIAL_PATTERNS for match in pattern.find(text)
        ]
        expected = {
            a
            for a in matches
            if not a.kind.weak or any(is_paired(a, b, text) for b in matches)
        }
        assert actual.get(index, set()) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        (f"a {SECRET_KEY} b", []),
        ("user=bob host=db.example see https://example.com", []),
        (
            f"{ACCESS_KEY_ID}\n{SECRET_KEY}",
            [("access", ACCESS_KEY_ID), ("key", SECRET_KEY)],
        ),
        (f"{ACCESS_KEY_ID}\n\n{SECRET_KEY}", [("access", ACCESS_KEY_ID)]),
        (f"{ACCESS_KEY_ID}{' ' * 201}{SECRET_KEY}", [("access", ACCESS_KEY_ID)]),
        ("pwd=tiger", []),
        ("user=bob; pwd=tiger", [("account", "user=bob"), ("passphrase", "pwd=tiger")]),
        (
            "db://bob:tiger@a.b/c",
            [("url", "db://bob:tiger@a.b"), ("url_password", ":tiger@")],
        ),
    ],
)
def test_weak_match_requires_nearby_complementary_match(text, expected):
    assert get_reported_secrets(text) == expected


def test_redacts_all_secrets_and_preserves_other_text(spark):
    filler = "é😀 " * 300_000
    cases = [
        (None, None),
        ("", ""),
        ("clean", "clean"),
        (ACCESS_KEY_ID, "#"),
        (ACCESS_KEY_ID, "#"),
    ]
    cases += [(f"{filler}token={'ab12' * 8}, x {ACCESS_KEY_ID}!", f"{filler}#, x #!")]
    documents = table(spark, "text string, expected string", cases)
    redacted = redact_secrets(documents, placeholder="#")
    assert sort_rows(redacted) == sort_rows(
        (expected, expected) for _, expected in cases
    )
    assert all(row.spans == [] for row in find_secrets(redacted).collect())


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(redact_secrets(table(spark, "text string", []))).collect() == []
