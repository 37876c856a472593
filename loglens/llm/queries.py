"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns one row per page or document, with digests in place of
full texts. Where the result can be expressed in SQL, a ``*_SQL`` constant holds the equivalent DuckDB query.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import measures, quality, urls
from loglens.llm.decontamination import find_leaks
from loglens.llm.language import identify_language, train_language_model
from loglens.llm.mixing import MixSettings, mix_sources
from loglens.llm.pseudonyms import pseudonymize
from loglens.llm.repeats import remove_repeats
from loglens.llm.secret_scan import SECRET_PATTERNS, Scanner, find_secrets
from loglens.operators.skew import ensure_min_parallelism

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

SITE_RULES = {
    "net/": urls.BLOCK,
    "example.net/en/": urls.ALLOW,
    "example.com/de/": urls.BLOCK,
    "org/fr/": urls.ALLOW,
}
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(budget=1.5, max_epochs=2)

# Spark redacts config values whose key contains "secret". The fallback key is public and provides no security.
PSEUDONYM_KEY_SETTING = "spark.loglens.pseudonyms.secret"
DEMO_KEY = "demonstration only"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split excluded from training. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string of ``a:b:c`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to URL terms if no rule matches."""
    classified_df = urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "n_strict",
        "n_soft",
        F.array_join("terms", ",").alias("terms"),
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(str, SITE_RULES.items()))}),
vocabulary(term, weight) AS (VALUES {", ".join(map(str, urls.Vocabulary().weights.items()))}),
parts AS (
    SELECT page_id, lower(url_decode(url)) AS address,
           coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(weight >= {urls.BLOCKING_WEIGHT}, 'block', 'allow')) AS verdict, n_strict, n_soft, terms
FROM parts,
LATERAL (
    SELECT arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict FROM rules
    WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))),
LATERAL (
    SELECT sum(weight) AS weight, count(*) FILTER (weight = {urls.BLOCKING_WEIGHT}) AS n_strict,
           count(*) FILTER (weight < {urls.BLOCKING_WEIGHT}) AS n_soft,
           coalesce(string_agg(term, ',' ORDER BY term), '') AS terms
    FROM vocabulary WHERE list_contains(regexp_split_to_array(address, '\\PL+'), term))
"""


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM words WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) > 1 AS is_linked
FROM reached GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and list each match as ``item_id:first_word:n_words``."""
    leaks_df = find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        _format_spans(F.col("leaks"), "item_id", "first_word", "n_words").alias(
            "leaks"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the quality rules."""
    metrics = (
        measures.n_words,
        measures.word_chars,
        measures.n_symbols,
        measures.n_dup_lines,
        measures.n_repeat_words,
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > quality.REPEATED_PHRASES.most * n_words
    )
    return quality.apply_rules(_read_documents(spark, data_dir), report=metrics).select(
        "doc_id",
        *(metric.__name__ for metric in metrics),
        ((n_words < quality.TOO_SHORT.least) | is_repetitive).alias("base_failed"),
        "kept",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte windows and hash the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    return pseudonymize(_read_documents(spark, data_dir), key.encode()).select(
        "doc_id",
        "text",
        F.size("pii").cast("long").alias("n_pii"),
        _format_spans(F.col("pii"), "kind", "start", "end").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of those that match known patterns.

    Pattern spans cover the whole match, so an assignment's span starts at the name rather than the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanner = Scanner(
        shapes=[replace(pattern, whole_match=True) for pattern in SECRET_PATTERNS]
    )
    return find_secrets(_read_documents(spark, data_dir), scanner).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(
            _format_spans(filter_by_kind(*pattern_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled documents outside the holdout split."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to a mix sized at 150% of the corpus, cycling source weights 5, 2, 1."""
    mixed_df = mix_sources(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, MIX_SETTINGS
    )
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "source")
