"""Tests for language identification: held-out accuracy, scoring and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import language, queries
from loglens.llm.language import identify_language, train_language_model
from loglens.llm.texts import TextBlock
from tests.helpers import create_df, read_table_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def train(spark, rows):
    return train_language_model(
        with_conflicting_columns(create_df(spark, rows, "text string, lang string"))
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_text(n, 50, lang), lang) for lang in SYLLABLES for n in range(20)
    ]
    return train(
        spark, [*examples, (None, "xx"), (generate_text(0, 50), None), ("", "en")]
    )


def test_classifies_unseen_short_texts_case_insensitively(spark, model):
    labels = list(SYLLABLES) * 30
    texts = [
        generate_text(1000 + n, 4, lang).upper().replace("SS", "ß")
        for n, lang in enumerate(labels)
    ]
    assert model.languages == ["de", "en", "ru"]
    assert (
        collect_by_doc_id(
            identify_language(create_documents_df(spark, texts), model), "lang_pred"
        )
        == labels
    )


def test_batch_scores_match_per_text_naive_bayes_posteriors(spark, model):
    texts = ["e", "s, h", "ch", "a о"]
    expected = []
    for text in texts:
        ((_, features),) = language._iter_ngram_features(
            language._NormalizedBlock(TextBlock(pa.array([text]))).codes
        )
        likelihood = np.exp(
            model.log_priors + model.log_probabilities[:, features.ravel()].sum(axis=1)
        )
        expected.append(likelihood.max() / likelihood.sum())
    scores = collect_by_doc_id(
        identify_language(create_documents_df(spark, texts).coalesce(1), model), "score"
    )
    assert scores == pytest.approx(expected, rel=1e-4)


def test_unseen_scripts_are_unrecognized_unless_quoted_in_known_language(spark, model):
    unseen_script_texts = [
        "η γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο",
        "敏捷的棕色狐狸跳过了懒狗",
        "השועל החום קופץ מעל הכלב",
    ]
    known_language_texts = [
        generate_text(2000 + n, n, lang) for lang in SYLLABLES for n in (1, 2, 200)
    ]
    mixed_texts = [
        f"{generate_text(3000, 5)} {quotation}" for quotation in unseen_script_texts
    ]
    result = identify_language(
        create_documents_df(
            spark,
            [None, "12", *unseen_script_texts, *known_language_texts, *mixed_texts],
        ),
        model,
    )
    assert collect_by_doc_id(result, "recognized") == [False] * 5 + [True] * 12


def test_handles_edge_case_and_duplicate_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS[:3], "12 😀 \u0301 ½", *EDGE_CASE_TEXTS[-1:]] * 2
    result = identify_language(
        with_conflicting_columns(create_documents_df(spark, texts)), model
    ).orderBy("doc_id")
    assert (
        collect_tuples(result, "lang_pred", "score")
        == ([("und", 0.0)] * 4 + [("en", 1.0)]) * 2
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = train(spark, [("same words", "b"), ("same words", "a")])
    assert (
        collect_tuples(
            identify_language(create_documents_df(spark, ["same", "中文"]), tied_model),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_empty_tables(spark, model):
    assert identify_language(create_documents_df(spark, []), model).collect() == []
    assert collect_by_doc_id(
        identify_language(create_documents_df(spark, ["words"]), train(spark, [])),
        "lang_pred",
    ) == ["und"]


def test_held_out_accuracy_on_sample_corpus(spark, small_tables):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(small_tables, "documents")
    }
    held_out = (
        queries.predicted_languages(spark, small_tables).filter("held_out").collect()
    )
    assert 0.15 < len(held_out) / len(labels) < 0.25
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
