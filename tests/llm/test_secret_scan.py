"""Tests for the secret scanner's known patterns, entropy detection and allow-list. All credentials here are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import queries
from loglens.llm.secret_scan import (
    Scanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from loglens.llm.texts import TextBlock
from tests.helpers import read_table_rows, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)

KINDS = ["assign", "access", "hex"]
RANDOM_TOKEN = "q8Zk2LmV9xTb4RwYc7HnJd3PfG6sAu1E"


def scan(*texts):
    return Scanner().scan(TextBlock(pa.array(texts)))


def find_known_secret_spans(text, assign_group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span(assign_group)) for m in assignments if len(m[2]) >= 12]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@settings(deadline=None)
@given(st.text("abcdef", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(text, window):
    window_counts = [
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "Token=",
                "api_KEY' : \"",
                "ſecret=",
                "AKIA",
                "1234567",
                "abcdef0",
                "9",
                " ",
                "😀",
            ]
        )
    )
)
def test_known_patterns_match_reference_regexes(parts):
    (spans,) = scan("".join(parts))
    assert [span for span in spans if span[0] in KINDS] == find_known_secret_spans(
        "".join(parts)
    )


@pytest.mark.parametrize(
    "alphabet",
    [ascii_letters + digits + "+/", ascii_uppercase + "234567", digits + "ABCDEF"],
)
def test_detects_random_tokens_with_high_recall(alphabet):
    rng = random.Random(1)
    spans_per_text = scan(
        *(f"use {''.join(rng.choices(alphabet, k=32))} here" for _ in range(1000))
    )
    assert (
        sum(any(span[1:] == (4, 36) for span in spans) for spans in spans_per_text)
        >= 980
    )


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns():
    allowed_texts = [
        "src/main/java/org/widgets/QuickBrownFoxJumper",
        "the-quick-brown-fox-jumps-over-2-lazy-dogs",
        "MAXIMUM_JOB_QUEUE_SIZE_WITH_FALLBACK",
        "9f3b7c1e-52a8-4d06-b7e4-1c8a5f2d9e60",
        f"sha256-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
    ]
    assert scan(*allowed_texts) == [[]] * len(allowed_texts)
    assert Scanner(allow_list=()).scan(TextBlock(pa.array(allowed_texts[:1]))) != [[]]
    assert scan("secret=my-example-value") == [[("assign", 7, 23)]]


def test_scans_and_redacts_edge_case_rows(spark):
    text_with_secrets = f"😀 password=0a1b2c3d4e5f6a7b8c and {RANDOM_TOKEN}."
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_TEXTS,
                text_with_secrets,
                text_with_secrets,
                f"{LONG_TEXT} {RANDOM_TOKEN}",
            ],
        )
    )
    spans = [("assign", 11, 29), ("hex", 11, 29), ("entropy_base64", 34, 66)]
    trailing_spans = [("entropy_base64", len(LONG_TEXT) + 1, len(LONG_TEXT) + 33)]
    assert collect_by_doc_id(find_secrets(docs), "secrets") == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [spans, spans, trailing_spans]
    redacted = "😀 password=[REDACTED] and [REDACTED]."
    assert collect_by_doc_id(redact_secrets(docs), "text") == [
        *EDGE_CASE_TEXTS,
        redacted,
        redacted,
        f"{LONG_TEXT} [REDACTED]",
    ]


def test_empty_table(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, small_tables):
    expected = []
    for doc in read_table_rows(small_tables, "documents"):
        spans = find_known_secret_spans(doc["text"], assign_group=0)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert sorted(
        collect_tuples(queries.secret_spans(spark, small_tables).drop("spans"))
    ) == sorted(expected)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        (None, (0, 0, 0), ""),
        ("password = " + "x" * 11, (0, 0, 0), ""),
        ("password = " + "x" * 12, (1, 0, 0), "assign:0:23"),
        ('😀 "Api_Key": "0a1b2c3d4e5f6a7b"', (1, 0, 1), "assign:3:30,hex:14:30"),
        ("token=AKIAMADEUPFORTESTS", (1, 1, 0), "assign:0:24,access:6:24"),
        ("0a1b2c3d4e5f6a7apikey=made-up-value", (1, 0, 1), "hex:0:16,assign:15:35"),
    ]
    create_documents_df(spark, [text for text, _, _ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(collect_tuples(queries.secret_spans(spark, str(tmp_path)))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
