"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII here is synthetic."""

import re
from datetime import date

import pytest

from loglens.llm import queries
from loglens.llm.feistel import Feistel
from loglens.llm.pseudonyms import pseudonymize, restore
from tests.helpers import read_table_rows, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)

KEY = b"made up for the tests"
VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "(012) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "Jo.Doe7@mail.example.com": "email",
}
INVALID = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "256.1.1.1",
    "1.02.3.4",
    "1.2.3.4.5",
    "2023-02-29",
    "1850-01-01",
    "(212) 555-014",
    "a4111111111111111",
    "version 3.0",
    "me@home",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_cipher_is_permutation_without_fixed_points(size):
    ciphertexts = [Feistel(KEY).permute(value, size, "t") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert size == 1 or all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        Feistel(KEY, inverse=True).permute(ciphertext, size, "t")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_ciphertext_depends_on_key_and_tweak():
    ciphertexts = {
        Feistel(key).permute(5, 10**12, tweak)
        for key in (KEY, b"other")
        for tweak in "ab"
    }
    assert len(ciphertexts) == 4


def test_valid_values_get_valid_format_preserving_pseudonyms(spark):
    texts = [f"é {value}, and again {value}." for value in VALID]
    pseudonymized = pseudonymize(create_documents_df(spark, texts), KEY)
    results = collect_tuples(pseudonymized.orderBy("doc_id"), "text", "pii")
    for (value, kind), text, (new_text, pii) in zip(
        VALID.items(), texts, results, strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in pii] == [
            (kind, value)
        ] * 2
        assert (
            new_text == text.replace(value, new_text[pii[0].start : pii[0].end]) != text
        )
        assert shape(new_text) == shape(text)
    assert collect_by_doc_id(restore(pseudonymized, KEY), "text") == texts


def test_pseudonyms_are_consistent_across_formats(spark):
    pseudonyms = dict(
        zip(
            VALID,
            collect_by_doc_id(
                pseudonymize(create_documents_df(spark, VALID).repartition(4), KEY),
                "text",
            ),
            strict=True,
        )
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (212) 555-0142"]) == "1" + pseudonyms[
        "212.555.0142"
    ].replace(".", "")
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["02/29/2024"], pseudonyms["29.02.2024"]) == (
        f"{day:%m/%d/%Y}",
        f"{day:%d.%m.%Y}",
    )


def test_detects_pii_with_adjacent_tokens_or_accents(spark):
    cases = [
        ("paid in 2024 ", "4111 1111 1111 1111", " today"),
        ("order AB12 ", "4111 1111 1111 1111", ""),
        ("", "4111 1111 1111 1111", " 2027"),
        ("to ", "BE68 5390 0754 7034", " 100 euros"),
        ("to ", "BE68 5390 0754 7034", " ASAP 2024"),
        ("ask ", "josé@example.org", "."),
        ("ask ", "Änne.Groß@example.org", "."),
    ]
    pseudonymized = pseudonymize(
        create_documents_df(spark, ["".join(case) for case in cases]), KEY
    ).orderBy("doc_id")
    for (prefix, value, suffix), (new_text, pii) in zip(
        cases, collect_tuples(pseudonymized, "text", "pii"), strict=True
    ):
        start, end = len(prefix), len(prefix + value)
        assert [(span.start, span.end) for span in pii] == [(start, end)]
        assert (new_text[:start], new_text[end:]) == (prefix, suffix)
        assert value not in new_text
    assert collect_by_doc_id(restore(pseudonymized, KEY), "text") == [
        "".join(case) for case in cases
    ]


def test_invalid_values_and_edge_case_texts_are_unchanged(spark):
    texts = [*INVALID, *EDGE_CASE_TEXTS, "7" * 100_000, "a" * 100_000 + "@"]
    result = pseudonymize(
        with_conflicting_columns(create_documents_df(spark, texts)), KEY
    ).orderBy("doc_id")
    assert collect_tuples(result, "text", "pii") == [(text, []) for text in texts]


def test_handles_long_duplicate_rows_with_null_ids_and_empty_table(spark):
    first, second = pseudonymize(
        create_documents_df(spark, [(None, f"{LONG_TEXT} 192.0.2.17")] * 2), KEY
    ).collect()
    assert first == second
    assert first.pii == [("ipv4", len(LONG_TEXT) + 1, len(LONG_TEXT) + 11)]
    assert pseudonymize(create_documents_df(spark, []), KEY).collect() == []


def test_query_pseudonymizes_sample_corpus_reversibly(spark, small_tables):
    texts = [
        doc["text"]
        for doc in sorted(
            read_table_rows(small_tables, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    pseudonymized = queries.pseudonymized_documents(spark, small_tables)
    pii_pattern = re.compile(r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    leak_flags = [
        value in new_text
        for text, new_text in zip(
            texts, collect_by_doc_id(pseudonymized, "text"), strict=True
        )
        for value in pii_pattern.findall(text)
    ]
    assert leak_flags
    assert not any(leak_flags)
    assert (
        collect_by_doc_id(restore(pseudonymized, queries.DEMO_KEY.encode()), "text")
        == texts
    )
