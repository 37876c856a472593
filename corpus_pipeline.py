"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including extra columns. Every stage returns an empty DataFrame for empty input, and handles
nulls, long texts, ties and duplicate rows as documented by its operator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontamination import find_leaks
from loglens.llm.language import identify_language, train_language_model
from loglens.llm.mixing import mix_sources, extract_mixed_texts
from loglens.llm.near_duplicates import drop_near_duplicates
from loglens.llm.queries import (
    MIX_SETTINGS,
    SOURCE_WEIGHTS,
    is_held_out,
    read_corpus_table,
)
from loglens.llm.secret_scan import redact_secrets
from loglens.operators.skew import ensure_min_parallelism
from loglens.sources.scratch import materialize_scratch_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that the model recognizes and whose top language is at least as likely as all others combined.

    Texts that are null, contain no letters or use a script unseen in training are dropped.
    The model is trained on labelled documents that are not held out. If there are none, all texts with a letter are kept.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = identify_language(_wrap_rows(docs), model)
    return identified.filter(
        F.col("recognized") & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate group. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    flagged = find_leaks(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for redacted documents. Others pass through unchanged."""
    redacted_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    row = F.when(F.col("text") != F.col("row.text"), redacted_row).otherwise(
        F.col("row")
    )
    return redact_secrets(_wrap_rows(docs)).select(F.inline(F.array(row)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources by weight into one row per document chunk, with its shard and position. Null is a separate source."""
    chunks = extract_mixed_texts(
        mix_sources(docs, SOURCE_WEIGHTS, MIX_SETTINGS).drop(
            "size", "source_size", "target", "taken"
        )
    )
    return chunks.withColumn("n_chars", F.length("text").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_scratch_table(
            stage(spark, ensure_min_parallelism(docs), sf_dir), name
        )
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the original columns in a ``row`` struct, so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
