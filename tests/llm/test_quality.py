"""Tests for quality metrics, filter rules and rule ordering in the cascade."""

import re
import time
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import measures, queries
from loglens.llm.quality import RULES, Rule, apply_rules, plan_cascade
from loglens.llm.texts import TextBlock
from tests.helpers import read_table_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def measure_plainly(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_letter_words": sum(
            not word.isascii() or bool(re.search("[A-Za-z]", word)) for word in words
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(5)
            }
        ),
        "top_word_count": max(Counter(words).values(), default=0),
    }


def passes_every_rule(metrics):
    def passes(rule):
        value = metrics[rule.measure.__name__] * (100 if rule.per else 1)
        denominator = metrics[rule.per.__name__] if rule.per else 1
        return rule.least * denominator <= value and (
            rule.most is None or value <= rule.most * denominator
        )

    return all(map(passes, RULES))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a\n", "B7", "é#", "\r", "\n", "[ "])
        ).map("".join),
        min_size=1,
    )
)
def test_metrics_match_python_reference(texts):
    block = TextBlock(pa.array(texts))
    expected = [measure_plainly(text) for text in texts]
    for name in expected[0]:
        assert getattr(measures, name)(block).tolist() == [
            metrics[name] for metrics in expected
        ], name


def test_rejects_low_quality_texts_and_accepts_boundary_values(spark):
    words = generate_text(1, 40).split()
    phrase = "one two three four five"
    cases = {
        " ".join(words[:10]): None,
        " ".join(words[:9]): "too_short",
        " ".join([phrase, *words, phrase]): None,
        " ".join([phrase, *words[1:], phrase]): "repeated_phrases",
        "### ".join(words): "symbols",
        " ".join(words).upper(): "shouting",
        "\nmenu\nhome\n".join(words): "repeated_lines",
        " buy ".join(words): "one_word_dominates",
    }
    assert collect_by_doc_id(
        apply_rules(create_documents_df(spark, cases)), "rejected_by"
    ) == list(cases.values())


def test_handles_edge_case_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    expected = [
        (metrics["n_words"], passes_every_rule(metrics))
        for metrics in map(measure_plainly, EDGE_CASE_TEXTS)
    ] * 2
    assert sorted(
        collect_tuples(apply_rules(docs, report=[measures.n_words]), "n_words", "kept")
    ) == sorted(expected)


def test_orders_rules_by_rejection_rate_per_cost_on_remaining_texts(spark):
    def with_cpu_cost(seconds, measure):
        def slow_measure(block):
            deadline = time.thread_time() + seconds
            while time.thread_time() < deadline:
                pass
            return measure(block)

        return slow_measure

    rules = [
        Rule("useless", with_cpu_cost(0.001, measures.n_words)),
        Rule("slow", with_cpu_cost(0.2, measures.n_digits), most=0),
        Rule("overlapped", with_cpu_cost(0.02, measures.n_symbols), most=0),
        Rule("best", with_cpu_cost(0.005, measures.n_symbols), most=0),
    ]
    docs = create_documents_df(spark, ["#"] * 4 + ["1"] * 3 + ["a"] * 3).coalesce(1)
    steps = [(step.rule.name, step.rejection) for step in plan_cascade(docs, rules)]
    assert steps == [("best", 0.4), ("slow", 0.5), ("useless", 0), ("overlapped", 0)]


def test_later_rules_skip_rejected_texts(spark):
    def count_words_asserting_no_symbols(block):
        assert not measures.n_symbols(block).any()
        return measures.n_words(block)

    rules = [
        Rule("symbols", measures.n_symbols, most=0),
        Rule("fussy", count_words_asserting_no_symbols),
    ]
    assert collect_by_doc_id(
        apply_rules(create_documents_df(spark, ["a", "#", "b"]), rules, sample_rows=0),
        "kept",
    ) == [True, False, True]


def test_empty_table(spark):
    assert apply_rules(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, small_tables):
    verdicts = {
        row.doc_id: row.asDict()
        for row in queries.quality_verdicts(spark, small_tables).collect()
    }
    for doc in read_table_rows(small_tables, "documents"):
        metrics = measure_plainly(doc["text"])
        base_failed = (
            metrics["n_words"] < 10
            or 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"]
        )
        expected = metrics | {
            "doc_id": doc["doc_id"],
            "base_failed": base_failed,
            "kept": passes_every_rule(metrics),
        }
        assert verdicts[doc["doc_id"]].items() <= expected.items()
    labeled_verdicts = [
        (verdicts[label["doc_id"]], label["quality"])
        for label in read_table_rows(small_tables, "labels")
    ]
    label_matches = [
        verdict["kept"] == quality_label
        for verdict, quality_label in labeled_verdicts
        if not verdict["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
