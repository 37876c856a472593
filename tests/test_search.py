"""Test multi-pattern search and the pattern instance index against Python reference implementations."""

import re
from collections import Counter

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.regexes import rewrite_without_recursion
from loglens.operators import search
from loglens.plans.instances import ShardInstanceIndex
from loglens.queries import lines as queries
from loglens.settings import DESIGNATED_PATTERN
from tests.helpers import to_multiset, create_df, read_table_rows, collect_tuples


def test_multi_pattern_counts_match_python_reference(spark, small_tables):
    lines = read_table_rows(small_tables, "log_lines")

    def count_matches(regex):
        try:
            compiled = re.compile(regex, re.ASCII)
        except (TypeError, re.error):
            return False, None, None, None
        match_counts = [
            (
                row["source_file"],
                sum(bool(match[0]) for match in compiled.finditer(row["line"])),
            )
            for row in lines
        ]
        return (
            True,
            sum(n for _, n in match_counts),
            sum(n > 0 for _, n in match_counts),
            len({name for name, n in match_counts if n}),
        )

    expected = [
        (row["pattern_id"], *count_matches(row["regex"]))
        for row in read_table_rows(small_tables, "search_patterns")
    ]
    assert to_multiset(
        queries.multi_pattern_scan(spark, small_tables).collect()
    ) == to_multiset(expected)


def test_repeated_alternations_do_not_overflow_stack_on_long_lines(spark):
    lines_df = create_df(
        spark,
        [("f", "ERROR " + "ab😀" * 10_000), ("f", "ERROR")],
        "source_file string, line string",
    )
    patterns_df = create_df(
        spark,
        enumerate([r"(\w|\W)+", "ERROR", r"R(.|\n)*b", "(ab|😀)+"]),
        "pattern_id long, regex string",
    )
    counts = collect_tuples(
        search.scan_for_patterns(lines_df, patterns_df).orderBy("pattern_id"),
        "n_matches",
        "n_lines",
    )
    assert counts == [(2, 2), (2, 2), (1, 1), (1, 1)]


def test_rewrite_without_recursion_preserves_matches(spark):
    alternations = [
        r"(a|b)",
        r"(?:-|&|\d)",
        r"([^a]|\.)",
        r"(.|\n)",
        r"(a|[b-]|c)",
        r"(ab|a)",
        r"(a*|b)",
        r"\(a|b\)",
        "[(a|b)]",
    ]
    regexes = [
        f"{prefix}{alternation}{suffix}"
        for alternation in alternations
        for prefix, suffix in [
            ("", "+"),
            ("(?i)", "*"),
            ("", "+?b"),
            ("(?s)", "{2,}c"),
            ("(a)?", r"+\1"),
        ]
    ]
    pairs_df = create_df(
        spark,
        [(regex, rewrite_without_recursion(regex)) for regex in regexes],
        "given string, rewritten string",
    )
    text = F.lit("aab-&1.c\nBAba(a|b))\u2028abcaba")
    matches = [F.regexp_extract_all(text, F.col(name), 0) for name in pairs_df.columns]
    # Five single-character alternations become character classes in three variants each.
    # Two other groups are rewritten in the two variants where they end the pattern.
    assert pairs_df.filter("given != rewritten").count() == 5 * 3 + 2 * 2
    assert pairs_df.filter(matches[0] != matches[1]).collect() == []


def test_patterns_use_java_syntax_and_are_scanned_in_batches(spark, monkeypatch):
    monkeypatch.setattr(search, "PATTERNS_PER_SCAN", 2)
    lines_df = create_df(
        spark,
        [("f", "a.b Ab"), ("f", "a.b Ab"), ("g", "a.b"), ("g", "")],
        "source_file string, line string",
    )
    regexes = [r"\Q.\E", r"\p{Upper}", "", "b*", "(?P<name>a)", None]
    patterns_df = create_df(spark, enumerate(regexes), "pattern_id long, regex string")
    assert sorted(collect_tuples(search.scan_for_patterns(lines_df, patterns_df))) == [
        (0, True, 3, 3, 2),
        (1, True, 2, 2, 1),
        (2, True, 0, 0, 0),
        (3, True, 5, 3, 2),
        (4, False, None, None, None),
        (5, False, None, None, None),
    ]
    assert collect_tuples(
        search.scan_for_patterns(lines_df, patterns_df.filter("pattern_id = 4")),
        "is_valid",
    ) == [(False,)]


@pytest.mark.parametrize(
    ("regex", "text"),
    [
        ("[0-9]{4,} ms", " ms"),
        (r"\w+\.example$", ".example"),
        ("colou?red", "colo"),
        ("(?i)error", ""),
        ("yes|no", ""),
        ("[^]abc]d", ""),
        ("[a[bc]]d", ""),
        (r"\Qa.b\E", ""),
        (r"\x41bc", ""),
    ],
)
def test_extract_required_literal(regex, text):
    assert search.extract_required_literal(regex) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"aabb.?*+|^", r"\.", "[ab]", "[^a]", "{0,2}"]), max_size=6
    ),
    st.text("ab.", max_size=6),
)
def test_required_literal_prefilter_has_no_false_negatives(fragments, line):
    regex = "".join(fragments)
    try:
        match = re.search(regex, line)
    except re.error:
        assume(False)
    assert not match or search.extract_required_literal(regex) in line


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_shard_index_has_no_false_negatives_and_few_false_positives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    lines = {
        (row["source_file"], row["line_no"]): row["line"]
        for row in read_table_rows(data_dir, "log_lines")
    }
    instances_by_line = {
        key: {match[0] for match in re.finditer(DESIGNATED_PATTERN, line)}
        for key, line in lines.items()
    }
    error_counts = Counter(
        instance
        for key, line in lines.items()
        if "ERROR" in line
        for instance in instances_by_line[key]
    )
    top_instances = set(
        sorted(error_counts, key=lambda instance: (-error_counts[instance], instance))[
            :100
        ]
    )
    expected = {
        (instance, name)
        for (name, _), instances in instances_by_line.items()
        for instance in instances & top_instances
    }

    candidates = collect_tuples(queries.shard_instance_index(spark, data_dir))
    assert set(candidates) >= expected != set()
    assert len(candidates) <= len(expected) + 2


def test_persisted_index_updates_incrementally_and_serves_lookups_without_logs(
    spark, tmp_path
):
    rows = [
        ("a", 1, None, "B7k" * 5),
        ("a", 200_000, None, "C7k" * 5),
        ("b", 1, None, "C7k" * 5),
    ]
    for batch in (rows[:2], rows):
        ShardInstanceIndex(spark, str(tmp_path / "index")).add(
            create_df(spark, batch, "log_lines")
        )
    index = ShardInstanceIndex(spark, str(tmp_path / "index"))
    instances_df = create_df(spark, [("C7k" * 5,), ("D7k" * 5,)], "instance string")
    assert sorted(collect_tuples(index.candidates(instances_df))) == [
        ("C7k" * 5, "a"),
        ("C7k" * 5, "b"),
    ]
    assert index.table.read().count() == 3
