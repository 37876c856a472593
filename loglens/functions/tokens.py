"""Tokenize log lines and extract the fields used by reports.

The first token is the time, the last is the payload, and any token may contain a level. The rest of the
layout is ignored, so lines with and without a logger are parsed the same way. With the default delimiter,
a single space, these fields are extracted without splitting the line.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.clock import time_of_day
from loglens.functions.regexes import rewrite_without_recursion
from loglens.settings import DESIGNATED_PATTERN, LEVEL_PATTERN

WILDCARD = "<*>"


def tokenize(line: Column, delimiter: str = " ") -> Column:
    """Split the line on the regex ``delimiter``. Empty tokens are kept unless they are trailing."""
    if delimiter == " ":
        trimmed = F.rtrim(line)
        return F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, " "))
    tokens = F.split(line, delimiter)
    last_non_empty_pos = F.array_max(
        F.transform(tokens, lambda token, i: F.when(token != "", i + 1).otherwise(0))
    )
    return F.slice(tokens, 1, last_non_empty_pos)


def first_token(line: Column, delimiter: str = " ") -> Column:
    """Return the text before the first delimiter, or the whole line if there is none."""
    return (
        F.substring_index(line, " ", 1)
        if delimiter == " "
        else F.get(F.split(line, delimiter, 2), 0)
    )


def parse_line_time(line: Column, delimiter: str = " ") -> Column:
    """Parse the first token to microseconds since midnight, or null if it is not a valid time."""
    return time_of_day(first_token(line, delimiter))


def extract_payload(line: Column, delimiter: str = " ") -> Column:
    """Return the last non-empty token, or null if there is none."""
    if delimiter == " ":
        trimmed = F.rtrim(line)
        return F.when(trimmed != "", F.substring_index(trimmed, " ", -1))
    return F.try_element_at(tokenize(line, delimiter), F.lit(-1))


def extract_hit_levels(
    line: Column, level_pattern: str = LEVEL_PATTERN, delimiter: str = " "
) -> Column:
    """Extract the leftmost match of ``level_pattern`` from each matching token, in token order."""
    literals = _parse_literal_alternatives(level_pattern)
    if delimiter != " " or not literals:
        matches = F.transform(
            F.split(line, delimiter),
            lambda token: F.regexp_substr(token, F.lit(level_pattern)),
        )
        return F.array_compact(matches)
    # Scan the line once: skip to a letter that starts a level, then consume either the level and the rest of
    # its token, or just that letter. This is several times faster than splitting.
    first_chars = "".join(sorted({literal[0] for literal in literals}))
    scan_regex = f"[^{first_chars}]*(?:({'|'.join(literals)})[^ ]*|[{first_chars}])?[^{first_chars}]*"
    return F.array_remove(F.regexp_extract_all(line, F.lit(scan_regex), 1), "")


def may_have_hit(line: Column, level_pattern: str) -> Column:
    """Build a cheap prefilter with no false negatives. For a single literal it is pushed down to the Parquet scan."""
    literals = _parse_literal_alternatives(level_pattern)
    return line.contains(literals[0]) if len(literals) == 1 else F.lit(True)


def pattern_instances(text: Column, pattern: str = DESIGNATED_PATTERN) -> Column:
    """Return the non-empty, non-overlapping matches of ``pattern``, left to right."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rewrite_without_recursion(pattern)), 0), ""
    )


def message_template(message: Column) -> Column:
    """Return the message's first line, collapsing repeated spaces and masking tokens that contain a digit."""
    first_line = F.trim(F.substring_index(message, "\n", 1))
    # Anchoring at the start of a token keeps the search linear on very long tokens.
    masked = F.regexp_replace(first_line, "(?<![^ ])[^ 0-9]*[0-9][^ ]*", WILDCARD)
    return F.regexp_replace(masked, "  +", " ")


def extract_message_words(message: Column) -> Column:
    """Extract words from tokens made of letters, allowing inner hyphens and one trailing punctuation mark."""
    word_regex = r"(?<!\S)(\p{L}[\p{L}-]*+)[.,:;]?(?!\S)"
    return F.regexp_extract_all(F.coalesce(message, F.lit("")), F.lit(word_regex), 1)


def _parse_literal_alternatives(pattern: str) -> list[str]:
    """Return the literals in a pattern like ``A|B`` or ``(A)|(B)``, or an empty list for more complex patterns."""
    alternatives = pattern.split("|")
    if all(
        re.fullmatch(r"[A-Za-z]+|\([A-Za-z]+\)", alternative)
        for alternative in alternatives
    ):
        return [alternative.strip("()") for alternative in alternatives]
    return []
