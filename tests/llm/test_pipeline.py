"""Tests that each corpus pipeline stage affects only the documents it targets. The credential is fake."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm.queries import SCHEMAS
from tests.helpers import create_df
from tests.llm.corpus import LONG_TEXT, WORD, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = {
    n: (generate_text(n, 80, lang), lang, f"s{n % 3}")
    for n, lang in enumerate(["en", "de"] * 10)
}
CLEAN_DOCS |= {
    20: (LONG_TEXT, None, "s0"),
    None: (generate_text("no id", 80), "en", None),
}
NO_LANGUAGE_DOCS = {
    30: (None, "en", "s0"),
    31: ("", None, None),
    32: ("12 34", "de", "s1"),
}
NO_LANGUAGE_DOCS |= {33: ("η γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο", None, "s1")}
DUPLICATE_DOCS = {40: CLEAN_DOCS[0], 41: (CLEAN_DOCS[1][0] + " ung", "de", "s2")}
CONTAMINATED_DOCS = {50: (f"{generate_text('leak', 50)} {BENCHMARK_ITEM}", "en", "s1")}
DOCS_WITH_SECRETS = {
    60: (f"{generate_text('secret', 50)} token=made-up-for-the-test", "en", "s1")
}


def create_documents_df(spark, docs):
    return create_df(
        spark, [(doc_id, *doc, None) for doc_id, doc in docs], SCHEMAS["documents"]
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    all_docs = [
        *(
            CLEAN_DOCS
            | NO_LANGUAGE_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    create_documents_df(spark, all_docs).write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_affects_only_targeted_documents(spark, tables, tmp_path):
    docs = with_conflicting_columns(spark.read.parquet(f"{tables}/documents.parquet"))
    input_dtypes = docs.dtypes
    ids = Counter(row.doc_id for row in docs.collect())
    dropped = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        remaining_ids = Counter(row.doc_id for row in docs.collect())
        dropped.append(set(ids - remaining_ids))
        ids = remaining_ids
    assert dropped == [
        set(NO_LANGUAGE_DOCS),
        {3, *DUPLICATE_DOCS},
        set(CONTAMINATED_DOCS),
        set(),
    ]

    redacted = f"{generate_text('secret', 50)} token=[REDACTED]"
    expected = {doc_id: (doc[0], None) for doc_id, doc in CLEAN_DOCS.items()} | {
        60: (redacted, len(redacted))
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == expected
    assert docs.filter(F.concat("row", "score", "leaks") != "mine" * 3).isEmpty()


def test_mixture_upsamples_clean_word_count_by_50_percent(spark, tables):
    chunks = corpus_pipeline.run(spark, tables).collect()
    n_words = sum(
        len(WORD.findall(doc[0])) for doc in (CLEAN_DOCS | DOCS_WITH_SECRETS).values()
    )
    assert {chunk.doc_id for chunk in chunks} == {*CLEAN_DOCS, *DOCS_WITH_SECRETS}
    assert sum(len(WORD.findall(chunk.text)) for chunk in chunks) == pytest.approx(
        1.5 * n_words, abs=2
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, tables, stage):
    assert stage(spark, create_documents_df(spark, []), tables).collect() == []
