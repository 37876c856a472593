"""Detect credentials in text using known patterns and high-entropy string detection."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.texts import (
    Fields,
    TextBlock,
    map_text_blocks,
    to_valid_utf8,
    expand_struct,
)

PLACEHOLDER = "[REDACTED]"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A regex detector for a known secret format.

    The secret is the last group of ``regex`` (or the whole match if it has no groups) and must have at least
    ``min_length`` characters. ``hint`` is an RE2 prefilter used to skip texts, so every match of ``regex`` must
    contain a match of ``hint``. With ``whole_match``, the span also covers the context matched around the secret,
    such as the name it is assigned to.
    """

    kind: str
    regex: str
    min_length: int
    hint: str
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans for the leftmost non-overlapping matches whose secret meets ``min_length``."""
        for match in re.finditer(self.regex, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


@dataclass(frozen=True)
class CharacterClass:
    """Detects runs of ``characters`` in which any ``window`` has at least ``min_bits`` of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def hint(self) -> str:
        """The regex that matches candidate strings."""
        return f"[{self.characters}]{{{self.window},}}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the full span of each candidate with a window that meets the entropy threshold."""
        for match in re.finditer(self.hint, text):
            if any(
                entropy >= self.min_bits
                for entropy in window_entropies(match[0], self.window)
            ):
                yield match.span()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        hint=r"""(?i)(password|passwd|secret|token|key)["']?\x20*[:=]""",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", min_length=18, hint="AKIA"),
    SecretPattern("hex", "[0-9a-f]{16,}", min_length=16, hint="[0-9a-f]{16}"),
)
# Nearly all random strings of a character class reach its entropy threshold within one window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", window=24, min_bits=3.0),
    CharacterClass("entropy_base32", "0-9A-Z", window=20, min_bits=3.4),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", window=24, min_bits=3.9),
)
# Candidates that fully match one of these patterns are treated as false positives.
ALLOW_LIST = (
    r"[0-9_/-]+",  # numbers
    r"[A-Z_/-]+",  # uppercase words
    r"(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[0-9]{1,8}+(?![A-Za-z])|\b[A-Za-z][0-9]?\b|[_/+-])++",  # words, names and paths
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?i:.*(?:example|sample|dummy|placeholder|abcdefgh|01234567).*)",  # placeholders and sequential strings
    r"sha(?:256|384|512)-.*",  # Subresource Integrity hashes
)


def window_entropies(candidate: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, updating only two counts per step."""
    n_log_n = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts = Counter(candidate[: window - 1])
    total = sum(n_log_n[n] for n in counts.values())
    for outgoing, incoming in zip(candidate, candidate[window - 1 :], strict=False):
        counts[incoming] += 1
        total += n_log_n[counts[incoming]] - n_log_n[counts[incoming] - 1]
        yield (n_log_n[window] - total) / window
        counts[outgoing] -= 1
        total += n_log_n[counts[outgoing]] - n_log_n[counts[outgoing] + 1]


@dataclass(frozen=True)
class Scanner:
    """Scans text with pattern and entropy detectors. The allow-list only suppresses entropy findings."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, block: TextBlock) -> list[list[Span]]:
        """Return each text's secret spans, sorted by start offset and then by detector order."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(block))]
        detectors = [*self.shapes, *self.classes]
        is_candidate = pc.match_substring_regex(
            block.texts, "|".join(f"(?:{detector.hint})" for detector in detectors)
        )
        texts = block.texts.filter(is_candidate)
        hint_matches = np.array(
            [pc.match_substring_regex(texts, detector.hint) for detector in detectors]
        )
        for row, text, detector_mask in zip(
            np.flatnonzero(is_candidate),
            texts.to_pylist(),
            hint_matches.T,
            strict=False,
        ):
            spans_by_row[row] = self._scan_text(
                text, [detectors[index] for index in np.flatnonzero(detector_mask)]
            )
        return spans_by_row

    def _scan_text(
        self, text: str, detectors: Sequence[SecretPattern | CharacterClass]
    ) -> list[Span]:
        spans, is_covered = [], np.zeros(len(text), bool)
        for detector in detectors:
            for start, end in detector.spans(text):
                if isinstance(detector, SecretPattern) or not (
                    is_covered[start:end].all() or self._allows(text[start:end])
                ):
                    spans.append((detector.kind, start, end))
                    is_covered[start:end] = True
        return sorted(spans, key=lambda span: span[1])

    def _allows(self, candidate: str) -> bool:
        return any(re.fullmatch(regex, candidate) for regex in self.allow_list)


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Add a ``secrets`` column with the kind, start and exclusive end of each secret in ``text``.

    Offsets are zero-based code points. Spans of different kinds may overlap, but a high-entropy string that is
    fully covered by earlier spans is not reported again. Null and empty texts have no secrets, long texts are
    scanned in full, and duplicate rows get identical results. All rows are preserved, an existing ``secrets``
    column is overwritten, and empty input returns an empty result.
    """
    schema = "secrets array<struct<kind string, start long, end long>>"
    return expand_struct(
        docs,
        map_text_blocks(
            lambda block: {"secrets": scanner.scan(block)},
            schema,
            to_valid_utf8("text"),
        ),
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``placeholder``, merging overlaps. Nothing else changes."""

    def redact(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += text[cursor:start], placeholder
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_block(block: TextBlock) -> Fields:
        scan_results = zip(block.texts, scanner.scan(block), strict=True)
        return {
            "text": [
                redact(text.as_py(), spans) if spans else None
                for text, spans in scan_results
            ]
        }

    redacted = map_text_blocks(redact_block, "text string", to_valid_utf8("text"))
    return docs.withColumn("text", F.coalesce(redacted["text"], "text"))
