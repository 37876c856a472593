"""Bulk log search driven by a table of regular expressions."""

import re
from functools import reduce
from itertools import batched, groupby

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.tokens import pattern_instances
from loglens.operators.skew import ensure_min_parallelism
from loglens.sources.scratch import checkpoint
from loglens.sources.tables import create_empty_df

PATTERNS_PER_SCAN = 64

# One token of a regex without groups or alternation: a literal, simple class or anchor, with an optional quantifier.
_SIMPLE_STEP = re.compile(
    r"(?:(?P<character>[^\\\[\](){}|.^$*+?]|\\[^A-Za-z0-9])|\[\^?+[^\\\[\]]+\]|\\[bdswBDSW]|[.^$])"
    r"(?P<repeat>(?:[*+?]|\{[0-9]+,?[0-9]*\})[?+]?)?"
)


def scan_for_patterns(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count the non-empty ``regex`` matches, matching lines and matching files per ``pattern_id``.

    A null or invalid regex gets ``is_valid`` false and null counts. The regexes are configuration and are
    embedded in the plan as literals, so each is compiled once per task and many share a single scan.
    """
    spark = lines.sparkSession
    regexes = (
        row.regex
        for row in patterns.select("regex").dropna().distinct().toLocalIterator()
    )
    valid_regexes = (regex for regex in regexes if _is_valid_java_regex(spark, regex))
    batch_counts = [
        checkpoint(_count_matches(lines, batch))
        for batch in batched(valid_regexes, PATTERNS_PER_SCAN)
    ]
    counts = reduce(
        DataFrame.union,
        batch_counts,
        create_empty_df(
            spark, "regex string, n_matches long, n_lines long, n_files long"
        ),
    )
    return patterns.join(counts, "regex", "left").select(
        "pattern_id",
        F.col("n_matches").isNotNull().alias("is_valid"),
        "n_matches",
        "n_lines",
        "n_files",
    )


def extract_required_literal(regex: str) -> str:
    """Return the longest literal every match must contain, or an empty string if ``regex`` is too complex."""
    tokens = list(_SIMPLE_STEP.finditer(regex))
    if "".join(token[0] for token in tokens) != regex:
        return ""
    literal_chars = (
        token["character"][-1] if token["character"] and not token["repeat"] else ""
        for token in tokens
    )
    return max(
        ("".join(chars) for _, chars in groupby(literal_chars, key=bool)),
        key=len,
        default="",
    )


def _matches_in_line(regex: str) -> Column:
    """Count matches per line, using a substring prefilter to skip the much slower regex on most lines."""
    line = F.col("line")
    return F.when(
        line.contains(extract_required_literal(regex)),
        F.size(pattern_instances(line, regex)),
    ).alias("n")


def _count_matches(lines: DataFrame, regexes: tuple[str, ...]) -> DataFrame:
    regex_counts = (
        F.struct(F.lit(index).alias("place"), _matches_in_line(regex))
        for index, regex in enumerate(regexes)
    )
    # Filtering inside the array also stops codegen from putting all regexes in one method too large to JIT-compile.
    nonzero_counts = F.filter(F.array(*regex_counts), lambda entry: entry["n"] > 0)
    matches = ensure_min_parallelism(lines.select("source_file", "line")).select(
        "source_file", F.inline(nonzero_counts)
    )
    counts = matches.groupBy("place").agg(
        F.sum("n").alias("n_matches"),
        F.count("*").alias("n_lines"),
        F.count_distinct("source_file").alias("n_files"),
    )
    indexed_regexes = lines.sparkSession.tvf.posexplode(F.lit(list(regexes))).toDF(
        "place", "regex"
    )
    return indexed_regexes.join(counts, "place", "left").drop("place").fillna(0)


def _is_valid_java_regex(spark: SparkSession, regex: str) -> bool:
    """Check that ``regex`` compiles on the JVM, whose regex syntax differs from Python's."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException:
        return False
    return True
