"""Test queries on small edge-case inputs against hand-computed expected results.

The malformed lines and reports are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from loglens.queries.catalog import QUERIES
from tests.helpers import to_multiset
from tests.odd_tables import write_tables

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
SECOND_US, MINUTE_US = 10**6, 60 * 10**6
INSTANCE = "ae0" * 5


def timestamp_at(seconds):
    """Return the timestamp `seconds` after Tuesday 00:00, or None if `seconds` is None."""
    return (
        None if seconds is None else datetime(2025, 3, 4) + timedelta(seconds=seconds)
    )


def make_lines(*lines, file="f", host="h"):
    """Build the log_lines rows for one file. A None entry skips a line number."""
    return [
        (file, line_no, host, line)
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def make_record(
    record_id, seconds, level="ERROR", host="h", thread="t", logger="app", message="m"
):
    return (
        record_id,
        timestamp_at(seconds),
        host,
        thread,
        level,
        logger,
        message,
        timestamp_at(0),
    )


def intervals(list_name, *ranges, first_id=1):
    return [
        (interval_id, list_name, *bounds.split("-"))
        for interval_id, bounds in enumerate(ranges, first_id)
    ]


def make_saved_report_tables(*reports):
    """Build both saved report tables from (kind, host, save time in seconds, finished, lines), with IDs from 1."""
    run_rows = [
        (report_id, kind, host, MONDAY, timestamp_at(seconds), finished)
        for report_id, (kind, host, seconds, finished, _) in enumerate(reports, 1)
    ]
    line_rows = [
        (report_id, *line)
        for report_id, report in enumerate(reports, 1)
        for line in enumerate(report[-1], 1)
    ]
    return {"report_runs": run_rows, "report_lines": line_rows * 2}


EXAMPLES = {
    "interval_level_spreadsheet": (
        {
            "log_lines": make_lines(
                "01:00 INFO on-the-bound", "01:30 WARNERROR ERROR", "02:30 DEBUG x"
            ),
            "time_intervals": intervals("a", "01:00-02:00", "01:00-03:00", "x-03:00")
            + intervals("b", "00:00-02:30", first_id=4),
        },
        [
            ("a", 1, 0, 0, 1, 1, 0.5),
            ("a", 2, 1, 0, 0, 0, 0.0),
            ("a", 3, 0, 0, 0, 0, None),
            ("b", 4, 0, 1, 1, 1, 1 / 3),
        ],
    ),
    "interval_boundary_audit": (
        {
            "log_lines": make_lines(
                "01:00", "01:30", "02:00", "02:00:00.0000009", "03:00"
            ),
            "time_intervals": intervals(
                "a", "01:00-02:00", "02:00-03:00", "03:00-03:00"
            ),
        },
        [("a", 1, 1, 2, 3, 4), ("a", 2, 0, 2, 1, 1), ("a", 3, 0, 0, 0, 0)],
    ),
    "interval_overlap_audit": (
        {
            "log_lines": make_lines("01:30", "02:00"),
            "time_intervals": intervals(
                "a",
                "01:00-02:00",
                "01:15-01:45",
                "01:00-03:00",
                "02:00-04:00",
                "23:00-02:00",
                "1:00-02:00",
            ),
        },
        [
            ("a", 1, 1, 1, "clear"),
            ("a", 2, 1, 0, "hidden"),
            ("a", 3, 2, 1, "overlapped"),
            ("a", 4, 0, 0, "quiet"),
            ("a", 5, 0, 0, "impossible"),
            ("a", 6, 0, 0, "malformed"),
        ],
    ),
    "equal_load_intervals": (
        {
            "log_lines": make_lines(
                "00:01", "00:01 x", "00:01:00", "00:02", "00:03", "24:00"
            )
        },
        [
            (0, MINUTE_US, MINUTE_US, 3),
            (57, 2 * MINUTE_US, 2 * MINUTE_US, 1),
            (76, 3 * MINUTE_US, 3 * MINUTE_US, 1),
        ],
    ),
    "daily_top_error_intervals": (
        {
            "log_lines": make_lines(
                *(f"00:{m:02}:30 ERROR" for m in range(12)),
                "00:05 ERROR",
                file="a.2025-03-03.0.log",
            )
            + make_lines(
                "00:11:01 WARNERROR ERROR", file="b.2025-03-03.0.log", host=None
            )
            + make_lines("00:10:30 ERROR", file="a.2025-02-30.0.log"),
            "time_intervals": intervals(
                "minutes", *(f"00:{m:02}-00:{m + 1:02}" for m in range(12))
            ),
        },
        [
            (MONDAY, 1, 12, 3, 1),
            *(
                (MONDAY, interval_id + 1, interval_id, 1, 1)
                for interval_id in range(1, 10)
            ),
        ],
    ),
    "pattern_count_cube": (
        {
            "log_lines": make_lines(
                f"00:30 INFO {INSTANCE}",
                f"00:30 WARN {INSTANCE} last",
                f"01:00 INFO {INSTANCE}",
            ),
            "time_intervals": intervals("hours", "00:00-01:00"),
        },
        [
            (file, level, interval_id, *counts)
            for file in ("f", None)
            for interval_id in (1, None)
            for level, counts in {"INFO": (1, 1), "WARN": (1, 0), None: (2, 1)}.items()
        ],
    ),
    "assemble_multiline_events": (
        {
            "log_lines": make_lines("banner", "00:01 a", "", None, " 00:02 b", "00:03")
            * 2
            + make_lines("\tat x", file="g")
        },
        [
            ("f", 1, 1, None, "banner"),
            ("f", 2, 3, MINUTE_US, "00:01 a\n\n 00:02 b"),
            ("f", 6, 1, 3 * MINUTE_US, "00:03"),
            ("g", 1, 1, None, "\tat x"),
        ],
    ),
    "exception_root_causes": (
        {
            "log_lines": make_lines(
                "a.AError",
                "00:01",
                "BException: x",
                "Caused by: CError",
                "Caused by: DError:",
                " EError",
            )
            + make_lines(
                "00:01", "a.AError: y", "00:02", "a.AErrors", "FError x", file="g"
            )
        },
        [("a.AError", "a.AError", 2, 2), ("BException", "DError", 1, 1)],
    ),
    "error_context_lines": (
        {
            "log_lines": make_lines("1", "2", None, "4", "xERROR", "6", "7", "8", "9")
            * 2
            + make_lines("error", "2", file="g")
        },
        [
            ("f", 2, "2", False, 2),
            ("f", 5, "xERROR", True, 4),
            *(("f", n, str(n), False, 4) for n in (4, 6, 7, 8)),
        ],
    ),
    "longest_payloads_top": (
        {"log_lines": make_lines(*["INFO 😀"] * 21, "INFO INFO WARN ab ") * 2},
        [
            ("INFO", 1, "f", 22, 2, "ab"),
            ("WARN", 1, "f", 22, 2, "ab"),
            *(("INFO", n + 1, "f", n, 1, "😀") for n in range(1, 20)),
        ],
    ),
    "approx_payload_length_quantiles": (
        {
            "log_lines": make_lines(
                *["INFO é"] * 600, *["INFO ab"] * 350, *["INFO abc"] * 49, "INFO abcd"
            )
            + make_lines("INFO", host=None, file="g")
        },
        [("h", "INFO", 1000, 1, 2, 3, 4)],
    ),
    "approx_frequent_payloads": (
        {
            "log_lines": make_lines(
                *["INFO just"] * 5, *["INFO rare"] * 3, *["INFO INFO usual"] * 496
            )
        },
        [("INFO", "just", 5, 1000), ("INFO", "usual", 992, 1000)],
    ),
    "missing_shard_ranges": (
        {
            "log_lines": [
                (f"a.2025-{suffix}.log", 1, "h", "")
                for suffix in ("03-03.2", "03-03.03", "03-03.10", "03-04.0", "02-30.5")
            ]
        },
        [("a", MONDAY, 0, 1), ("a", MONDAY, 4, 9)],
    ),
    "copied_shards": (
        {
            "log_lines": make_lines("x", "y", file="a") * 2
            + make_lines("x", None, "y", file="B")
            + make_lines("y", "x", file="c")
            + make_lines("x", "y", "", file="d")
        },
        [("a", "B", 2, 2), ("B", "B", 2, 2)],
    ),
    "line_quality_profile": (
        {
            "log_lines": make_lines(
                "01:00:00.000 [t] TRACE a - ",
                "01:00:00.000 [] INFO  - - x",
                "01:00 [t] INFO - x",
                " \t",
                "",
                "at",
            )
        },
        [("f", 1, 1, 1, 2, 1)],
    ),
    "level_hit_audit": (
        {
            "log_lines": make_lines(
                "01:00:00.000 [ERROR] INFO  a - ERROR",
                "01:00:00.000 [t] TRACE a - b",
                "WARNERROR",
            )
        },
        [("INFO", "ERROR", 2, 1), ("INFO", "INFO", 1, 1), ("NONE", "WARN", 1, 1)],
    ),
    "level_mix_check": (
        {
            "log_records": [
                make_record(1, 0),
                make_record(1, 0),
                make_record(2, None, "INFO"),
                make_record(3, 0, "info"),
                make_record(4, 0, host=None),
            ]
        },
        [("h", 2, 0.5, 0.98**2 / 0.02 + 0.38 + 0.2 + 0.4**2 / 1.4)],
    ),
    "peak_error_window": (
        {
            "log_records": [
                make_record(1, -30),
                make_record(2, -30),
                make_record(2, -30),
                make_record(3, 29),
                make_record(4, 30),
                make_record(5, 89),
            ]
        },
        [
            ("h", MONDAY, timestamp_at(-30), 3, timestamp_at(29)),
            ("h", TUESDAY, timestamp_at(29), 2, timestamp_at(30)),
        ],
    ),
    "error_spikes": (
        {
            # Hour 0 is in the baseline window for hour 24 but not hour 25. Four errors are below the spike minimum.
            "log_records": [
                make_record(hour * 100 + n, hour * 3600)
                for hour, count in {0: 24, 24: 6, 25: 5, 90: 4}.items()
                for n in range(count)
            ]
        },
        [
            ("h", timestamp_at(0), 24, 0.0, 0.0),
            ("h", timestamp_at(25 * 3600), 5, 0.25, (36 / 24 - 0.25**2) ** 0.5),
        ],
    ),
    "logging_silences": (
        {
            "log_records": [
                make_record(1, -3600),
                make_record(2, 0),
                make_record(3, 3600.000001),
                make_record(4, 1800, host=None),
                make_record(5, None),
            ]
        },
        [("h", timestamp_at(0), timestamp_at(3600.000001), 3600 * SECOND_US + 1)],
    ),
    "last_warning_before_error": (
        {
            "log_records": [
                *(
                    make_record(record_id, 0, "WARN", message=f"w{record_id}")
                    for record_id in (8, 9)
                ),
                *(
                    make_record(record_id, seconds)
                    for record_id, seconds in {1: -1, 2: 0, 3: 86_400}.items()
                ),
                make_record(4, 0, "WARN", thread=None),
                make_record(5, 1, thread=None),
            ]
        },
        [
            (1, None, None, None),
            (2, 9, "w9", 0),
            (3, 9, "w9", 86_400 * SECOND_US),
            (5, None, None, None),
        ],
    ),
    "incident_log_summary": (
        {
            "incidents": [
                (1, "h", timestamp_at(0), timestamp_at(60), None),
                (2, "h", timestamp_at(1), None, None),
                (3, None, timestamp_at(0), timestamp_at(60), None),
            ],
            "log_records": [
                make_record(1, 0, logger="a"),
                make_record(2, 1, logger="B"),
                make_record(3, 59, "WARN"),
                *(make_record(record_id, 60, logger=None) for record_id in (4, 4, 5)),
                make_record(6, 1, host=None),
            ],
        },
        [
            (1, 3, 1, 2, timestamp_at(0), "B"),
            (2, 4, 1, 3, timestamp_at(1), "B"),
            (3, 0, 0, 0, None, None),
        ],
    ),
    "logger_tree_rollup": (
        {
            "log_records": [
                make_record(1, 0, logger="a..b", message="é"),
                make_record(2, 0, "INFO", logger=".a", message=None),
                make_record(3, 0, logger=""),
            ]
        },
        [
            (0, "", 3, 2, 3),
            (1, "a", 1, 1, 2),
            (2, "a.", 1, 1, 2),
            (3, "a..b", 1, 1, 2),
            (1, "", 1, 0, 0),
            (2, ".a", 1, 0, 0),
        ],
    ),
    "message_templates": (
        {
            "log_records": [
                make_record(1, None, message=" took  5ms\nmore"),
                make_record(2, 7, "INFO", message="took x1"),
                make_record(3, None, message="  "),
                make_record(4, 0, message=None),
            ]
        },
        [
            ("took <*>", 2, 1, timestamp_at(7), timestamp_at(7), 1),
            ("", 1, 1, None, None, 3),
        ],
    ),
    "recurring_pattern_instances": (
        {
            "log_records": [
                make_record(1, 5, message=f"{INSTANCE} {INSTANCE}"),
                make_record(2, None, "INFO", host=None, message=f"x{INSTANCE}x"),
                *[make_record(3, 0, message=f"{INSTANCE}ae0")] * 2,
            ]
        },
        [(INSTANCE, 2, 1, 1, timestamp_at(5), timestamp_at(5))],
    ),
    "merge_saved_reports": (
        make_saved_report_tables(
            ("level_counts", None, 0, True, ["INFO,100"]),
            ("level_counts", None, 0, True, ["INFO, 9", "INFO,2,x", "INFO,50"]),
            ("level_counts", None, 1, False, ["INFO,1000"]),
            ("level_counts", "h", 0, True, ["INFO,03"]),
            ("max_lengths", "h", 0, True, ["INFO,7"]),
            ("max_lengths", "g", 0, True, ["INFO,10"]),
        ),
        [("level_counts", "INFO", 5, 2), ("max_lengths", "INFO", 10, 2)],
    ),
    "compare_report_reruns": (
        make_saved_report_tables(
            ("level_counts", None, 9, True, []),
            ("level_counts", None, 0, True, ["a,1", "b,2,x"]),
            ("level_counts", None, 0, True, ["a,5", "b,2,y", "c,3"]),
        ),
        [(3, 2, "a", 1, 5, "changed"), (3, 2, "c", None, 3, "added")]
        + [
            (1, 3, key, n, None, "removed")
            for key, n in {"a": 5, "b": 2, "c": 3}.items()
        ],
    ),
    "load_saved_reports": (
        make_saved_report_tables(
            (
                "interval_levels",
                "h",
                0,
                True,
                ['a - b - INFO,2,2,"x",', "a - b - FATAL,1,x"],
            ),
            ("ranked_errors", "h", 0, True, ["007,a,", "7,a"]),
            ("level_counts", "h", 0, True, ["WARN,1234567890123"]),
            ("level_counts", "h", 0, False, ["WARN,1"]),
        ),
        [
            (1, 1, "interval_levels", True, "a - b", "INFO", 2, '2,"x",'),
            (1, 2, "interval_levels", False, None, None, None, None),
            (2, 1, "ranked_errors", True, "a", None, 7, ""),
            (2, 2, "ranked_errors", False, None, None, None, None),
            (3, 1, "level_counts", False, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently on separate input tables and yield their futures by query name."""

    def run_query(name, data_dir):
        write_tables(data_dir, **EXAMPLES[name][0])
        return QUERIES[name](spark, str(data_dir)).collect()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in selected_queries
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name][1])
