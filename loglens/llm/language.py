"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import lengths_to_offsets, sum_segments
from loglens.llm.texts import (
    Fields,
    TextBlock,
    arrow_schema,
    iter_text_blocks,
    map_text_blocks,
    to_valid_utf8,
    expand_struct,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
# At this many languages, the broadcast matrix is 128 MB.
MAX_LANGUAGES = 512

_N_FEATURES = 2**FEATURE_BITS
_CHUNK_CHARS = 2**16
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of feature log probabilities for each of the sorted ``languages``.

    ``familiarity`` is each feature's log-likelihood ratio of the language that uses it most to a uniform baseline.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    familiarity: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.5
) -> LanguageModel:
    """Train on the n-gram counts of ``text`` per ``lang``. Rows where either is null are skipped; duplicates count."""
    examples = labelled_docs.select(
        F.col("lang").cast("string"), to_valid_utf8("text").alias("text")
    ).dropna()
    doc_counts = dict(
        examples.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    ddl = "cell long, n long"
    schema = arrow_schema(ddl)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(_N_FEATURES + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                for _, block in iter_text_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for _, features in _iter_ngram_features(
                        _NormalizedBlock(block).codes
                    ):
                        counts[language.as_py()] += np.bincount(
                            features.ravel(), minlength=_N_FEATURES + 1
                        )
        for language, feature_counts in counts.items():
            seen = np.flatnonzero(feature_counts[:_N_FEATURES])
            yield pa.record_batch(
                [languages.index(language) * _N_FEATURES + seen, feature_counts[seen]],
                schema=schema,
            )

    totals = (
        examples.mapInArrow(count_ngrams, ddl)
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _N_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    # Features unseen in training and the extra separator-only feature carry no information, so they stay 0.
    log_probabilities = np.zeros((len(languages), _N_FEATURES + 1), np.float32)
    log_probabilities[:, np.flatnonzero(seen)] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    class_sizes = np.array(list(doc_counts.values()), float)
    # Mix equally with a uniform distribution to limit the penalty for names and foreign quotations.
    max_frequencies = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).max(
        axis=0, initial=0
    )
    familiarity = np.append(np.log((max_frequencies * _N_FEATURES + 1) / 2), 0).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        np.log(class_sizes / class_sizes.sum()),
        log_probabilities,
        familiarity,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, its posterior ``score``, and a ``recognized`` flag.

    The posterior only compares the trained languages, so it can be high for a text in none of them. A text is
    ``recognized`` if they explain its n-grams better than a uniform baseline, which excludes text in other scripts.

    A text that is null or has no letters gets ``und`` with score 0 and is not recognized, as does every text if the
    model had no training examples. Long texts are scored in full, duplicate rows get the same result, and ties go
    to the first language by name. All rows are preserved, existing columns with the output names are overwritten,
    and empty input gives an empty result.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        np.vstack((model.log_probabilities, model.familiarity))
    )
    languages = np.array(model.languages, object)
    log_priors = model.log_priors

    def classify_block(block: TextBlock) -> Fields:
        if not len(languages):
            zeros = np.zeros(len(block))
            return {
                "lang_pred": [UNDETERMINED] * len(block),
                "score": zeros,
                "recognized": zeros > 0,
            }
        normalized = _NormalizedBlock(block)
        totals = np.zeros((len(broadcast_weights.value), len(block)))
        for start, features in _iter_ngram_features(normalized.codes):
            # The features and offsets form a sparse text-by-n-gram matrix; multiply it by each language's weights.
            offsets = np.clip(normalized.offsets - start, 0, features.shape[1])
            for total, weights in zip(totals, broadcast_weights.value, strict=True):
                total += sum_segments(
                    weights.take(features).sum(axis=0), offsets, np.float64
                )
        log_joint = totals[:-1] + log_priors[:, None]
        familiarity = totals[-1]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return {
            "lang_pred": np.where(
                normalized.any, languages[log_joint.argmax(axis=0)], UNDETERMINED
            ),
            "score": np.where(normalized.any, posterior, 0.0),
            "recognized": normalized.any & (familiarity > 0),
        }

    schema = "lang_pred string, score double, recognized boolean"
    return expand_struct(
        docs, map_text_blocks(classify_block, schema, to_valid_utf8("text"))
    )


class _NormalizedBlock:
    """A block as lowercase code points. Separators follow each text and replace all but letters and combining marks."""

    def __init__(self, block: TextBlock) -> None:
        padding = " " * (MAX_NGRAM_LENGTH - 1)
        code_points = np.frombuffer(
            padding.join([*block.texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        occurrences = np.bincount(code_points)
        lowercase_table = np.full(len(occurrences), _SEPARATOR, np.uint32)
        is_letter = np.zeros(len(occurrences), bool)
        for code in np.flatnonzero(occurrences).tolist():
            if (category := unicodedata.category(chr(code))[0]) in "LM":
                lowercase_table[code], is_letter[code] = (
                    ord(chr(code).lower()[0]),
                    category == "L",
                )
        self.codes = lowercase_table.take(code_points)
        self.offsets = lengths_to_offsets(
            pc.utf8_length(block.texts).to_numpy() + len(padding)
        )
        self.any = np.logical_or.reduceat(
            is_letter.take(code_points), self.offsets[:-1]
        )


def _iter_ngram_features(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and the hashed n-grams ending at each character, one row per n-gram length.

    N-grams made up only of separators map to an extra feature at index ``_N_FEATURES``.
    """
    padded = np.pad(
        code_points, (MAX_NGRAM_LENGTH - 1, 0), constant_values=_SEPARATOR
    ) - np.uint32(_SEPARATOR)
    for start in range(0, len(code_points), _CHUNK_CHARS):
        size = min(_CHUNK_CHARS, len(code_points) - start)
        hashes = np.zeros(size, np.uint32)
        features = np.empty((MAX_NGRAM_LENGTH, size), np.intp)
        for lag, row in enumerate(features):
            hashes = (
                hashes ^ padded[start + MAX_NGRAM_LENGTH - 1 - lag :][:size]
            ) * _MULTIPLIER
            hashes ^= hashes >> 15
            row[:] = (hashes * _MULTIPLIER >> 32 - FEATURE_BITS) + (
                hashes == 0
            ) * np.uint32(_N_FEATURES)
        yield start, features
