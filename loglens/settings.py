"""Report and log generator settings, with defaults and validation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

# Standard log levels, the pattern to inject and search for, and the report intervals.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
LEVEL_PATTERN = "|".join(LEVELS)
ERROR_PATTERN = "ERROR"
DESIGNATED_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
LEVEL_INTERVALS = (
    ("11:44:27", "11:44:27.999"),
    ("11:44:28", "11:44:28.999"),
    ("11:44:29", "11:44:29.999"),
)
ERROR_INTERVALS = (
    ("11:44:25", "11:44:45.999"),
    ("11:44:46", "11:45:11.999"),
    ("11:45:12", "11:45:37.999"),
)

# Generator defaults: level probability ranges, seed, record count, minimum message length and shard size.
LEVEL_RANGES = {
    "ERROR": (0, 0.01),
    "WARN": (0.01, 0.2),
    "DEBUG": (0.2, 0.3),
    "INFO": (0.3, 1),
}
SEED = 192837465
RECORD_COUNT = 5000
MIN_MESSAGE_LENGTH = 10
SHARD_BYTES = 102400

# Maps each ``closed`` option to (start inclusive, end inclusive).
CLOSED_ENDS = {
    "neither": (False, False),
    "left": (True, False),
    "right": (False, True),
    "both": (True, True),
}
DIALECTS = ("csv", "plain")
LINE_LAYOUTS = ("long", "short")

LevelRanges = Mapping[str, Sequence[float]]


def require_one_of(
    name: str, value: str, choices: Sequence[str] | Mapping[str, object]
) -> None:
    """Raise ``ValueError`` unless the setting ``name`` has one of the allowed values."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


@dataclass(frozen=True)
class ReportSettings:
    """Parsing and output settings for reports. Patterns use Java's regex syntax.

    Attributes:
        level_pattern: regex that a token must match to count as a hit; the matched text is the hit's level.
        error_pattern: replaces ``level_pattern`` in the error rankings.
        delimiter: regex that splits a line into tokens.
        pattern: regex that the pattern reports search for in payloads.
        closed: which interval bounds are inclusive: neither, left, right or both.
        strict: fail on a hit without a valid time instead of skipping it.
        lists: collect each group's payloads or matches alongside its count. Each list is stored in a
            single row, so disable this when an interval can contain millions of hits.
        separator: field separator in report files.
        dialect: ``csv`` quotes fields and is lossless; ``plain`` joins them without quoting.
    """

    level_pattern: str = LEVEL_PATTERN
    error_pattern: str = ERROR_PATTERN
    delimiter: str = " "
    pattern: str = DESIGNATED_PATTERN
    closed: str = "neither"
    strict: bool = False
    lists: bool = True
    separator: str = ","
    dialect: str = "csv"

    def __post_init__(self) -> None:
        require_one_of("closed", self.closed, CLOSED_ENDS)
        require_one_of("dialect", self.dialect, DIALECTS)
        for name in (
            "level_pattern",
            "error_pattern",
            "delimiter",
            "pattern",
            "separator",
        ):
            if not getattr(self, name):
                raise ValueError(f"{name} must not be empty")


DEFAULT_REPORT_SETTINGS = ReportSettings()


@dataclass(frozen=True)
class PatternTemplate:
    """Template for generating pattern instances from repeated units. A unit takes one character per character set."""

    units: tuple[tuple[str, ...], ...]
    min_units: int
    max_units: int

    def __post_init__(self) -> None:
        if not self.units or not all(unit and all(unit) for unit in self.units):
            raise ValueError(
                "a pattern template needs units made of non-empty character sets"
            )
        if not 1 <= self.min_units <= self.max_units:
            raise ValueError("a pattern template needs 1 <= min_units <= max_units")

    @classmethod
    def from_regex(cls, regex: str) -> PatternTemplate:
        """Parse a regex of the form ``(unit|unit){m,n}``, whose units consist of letters, digits and ``[sets]``."""
        atom = r"\[[^\]]+\]|[A-Za-z0-9_-]"
        match = re.fullmatch(
            rf"\(((?:{atom}|\|)+)\)\{{([0-9]+)(?:,([0-9]+))?\}}", regex
        )
        if match is None:
            raise ValueError(
                f"only patterns like '([a-c]x|[0-9]){{2,5}}' can be planted, not {regex!r}"
            )
        printable = "".join(map(chr, range(33, 127)))
        units = tuple(
            tuple(
                "".join(re.findall(char_pattern, printable))
                for char_pattern in re.findall(atom, unit)
            )
            for unit in re.findall(rf"(?:{atom})+", match[1])
        )
        return cls(units, int(match[2]), int(match[3] or match[2]))


DESIGNATED_TEMPLATE = PatternTemplate.from_regex(DESIGNATED_PATTERN)


def validate_level_ranges(ranges: LevelRanges) -> list[tuple[float, float, str]]:
    """Validate probability ranges and return them as ``(low, high, level)`` in ascending order.

    Each standard level needs two numeric bounds, in either order. Partial overlaps and gaps are allowed,
    but nested ranges are rejected because they would make a level's probability ambiguous.
    """
    if set(ranges) != set(LEVELS):
        raise ValueError(f"level ranges are needed for exactly {', '.join(LEVELS)}")
    for level, bounds in ranges.items():
        if len(bounds) != 2 or not all(
            isinstance(bound, int | float) for bound in bounds
        ):
            raise ValueError(
                f"the range of {level} must be two numbers, not {bounds!r}"
            )
    sorted_ranges = sorted(
        (float(min(bounds)), float(max(bounds)), level)
        for level, bounds in ranges.items()
    )
    for (low, high, level), (next_low, next_high, next_level) in pairwise(
        sorted_ranges
    ):
        if not (low < next_low and high < next_high):
            raise ValueError(
                f"the ranges of {level} and {next_level} are nested or identical"
            )
    return sorted_ranges


@dataclass(frozen=True)
class GeneratorSettings:
    """Settings for synthetic log generation.

    Attributes:
        seed: random seed; the same seed produces the same logs.
        step_ms: event time between consecutive records, in milliseconds.
        min_len: minimum base message length; clamped to at least ``MIN_MESSAGE_LENGTH``.
        len_span: number of base lengths to sample from, starting at ``min_len``.
        frequency: fraction of messages that get an injected pattern instance.
        template: template used to generate those instances.
        ranges: probability range for each level.
        thread: thread name on every line.
        logger: logger name on every line.
    """

    seed: int = SEED
    step_ms: int = 10
    min_len: int = 10
    len_span: int = 50
    frequency: float = 0.07
    template: PatternTemplate = DESIGNATED_TEMPLATE
    ranges: LevelRanges = field(default_factory=LEVEL_RANGES.copy)
    thread: str = "main"
    logger: str = "app"

    def __post_init__(self) -> None:
        if self.step_ms < 0:
            raise ValueError("step_ms must not be negative")
        if self.len_span < 1:
            raise ValueError("len_span must be at least 1")
        if not 0 <= self.frequency <= 1:
            raise ValueError("frequency must be between 0 and 1")
        validate_level_ranges(self.ranges)

    def records_in(self, minutes: int) -> int:
        """Return the number of records generated in ``minutes`` of event time."""
        if self.step_ms == 0:
            raise ValueError("a duration needs a positive step_ms")
        return minutes * 60_000 // self.step_ms


DEFAULT_GENERATOR_SETTINGS = GeneratorSettings()
