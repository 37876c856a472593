"""Small input tables covering many edge cases. All text, including malformed values, is synthetic test data."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from loglens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

INSTANCES = [f"{letter}7k" * 5 for letter in "ABCDEFGHIJKLMNOP"]

TIMES = [
    *(
        "00:00",
        "00:00:00.000",
        "00:00:00.000001",
        "06:00:00.000",
        "10:00:30.500",
        "10:01:00.000",
        "10:01:00.0000009",
    ),
    *(
        "11:44:25.001",
        "11:44:27.000",
        "11:44:27.040",
        "11:44:27.999",
        "11:44:28.231",
        "11:44:29.998",
        "11:44:29.5",
    ),
    *("11:44:46.500", "11:45", "11:45:20.000", "11:45:37.998999999", "23:59:59.999"),
]
BAD_TIMES = [
    "24:00",
    "11:60:00.000",
    "1:44:27.040",
    "11:44:27.",
    "11:44:27,040",
    "11:44:27.0400000000",
    "",
    "١١:٤٤",
]
BAD_TIMES += ["11:44:27.040\u2028", "\ufeff11:44:27.040", " 11:44:27.040"]

MESSAGES = [
    *(
        "",
        " ",
        "ok",
        "2",
        "null",
        '""',
        'a,"b";c,',
        "back\\slash\\",
        "#hash",
        "tab\tERROR\ttab",
        "- - -",
        "padded   ",
    ),
    *(
        "xERRORx",
        "WARNERROR",
        "ERROR ERROR",
        "error",
        "INFODEBUG WIDE",
        "🚀🚀",
        "\uffff",
        "é\u0085",
        "nul\x00",
        "$1",
    ),
    *(
        "ae0" * 4,
        "ae0" * 19,
        "B7k" * 20,
        f"{INSTANCES[0]} early",
        f"🚀{INSTANCES[1]}-{INSTANCES[1]}",
        "x" * 300,
    ),
    *(
        "user ann signed in",
        "user bob signed in",
        "user bob signed out",
        "took 5 ms",
        "took  17 ms ",
        "took <*> ms",
    ),
]
LINES_WITHOUT_TIME = [
    *(
        "",
        "   ",
        " \t ",
        "\tat a.B.run(B.scala:1)",
        "a.SlowException: state ERROR",
        "Caused by: b.Deep$Error",
    ),
    *(
        "Caused by: b.Deep$Error ",
        "Exception: bare",
        "x.LateException\u2028",
        "10:00:00.000 [t] INFO  app -",
        "11:45",
    ),
]
FILES = [
    *(
        "h1/app.2025-03-09.0.log",
        "h1/app.2025-03-09.3.log",
        "h1/app.2025-03-09.003.log",
        "h1/app.2025-03-09.70000.log",
    ),
    *(
        "h1/app.2025-03-10.2.log",
        "h2/é +%41.2025-03-09.1.log",
        "h2/_hidden.2025-03-09.0.log",
        ".2025-03-10.0.log",
    ),
    *(
        "2025-03-10.0.log",
        "h1/app.2025-02-30.0.log",
        "h1/app.2025-03-09.1234567890.log",
        "h1",
        "../up:x=y.log",
        "",
    ),
]

# Timestamps around midnight, in the New York DST gap, and around the Unix epoch.
TIMESTAMPS = [
    *(
        datetime(2025, 3, 8, 23, 59, 30),
        datetime(2025, 3, 9, 1, 59, 0),
        datetime(2025, 3, 9, 2, 30, 0),
    ),
    *(
        datetime(2025, 3, 9, 3, 32, 0),
        datetime(2025, 3, 14, 8, 0, 0),
        datetime(1969, 12, 31, 23, 59, 0),
    ),
]
OFFSETS = [
    0,
    0.000001,
    5,
    10,
    10.000001,
    25,
    29.999999,
    30,
    59.999999,
    60,
    119.999999,
    120,
]


def write_tables(output_dir, **tables):
    """Write each input table to Parquet from row tuples. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            (column, _ARROW_TYPES[type_name])
            for column, type_name in map(str.split, schema.split(", "))
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), f"{output_dir}/{name}.parquet"
        )


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    lines = _generate_log_lines(rng)
    runs = _generate_report_runs(rng)
    write_tables(
        output_dir,
        log_lines=_with_duplicates(rng, lines),
        shard_files=_generate_shard_files(rng, lines),
        log_records=_with_duplicates(rng, _generate_log_records(rng)),
        incidents=_generate_incidents(rng),
        report_runs=runs,
        report_lines=_with_duplicates(rng, _generate_report_lines(rng, len(runs))),
        time_intervals=_generate_time_intervals(rng),
        search_patterns=[
            (1, "digits", "[0-9]+ ms"),
            (2, None, None),
            (3, "broken", "("),
        ],
        events=[(1,), (1,), (-5,)],
        synth_settings=[
            (1, TIMESTAMPS[1], None, 2, None, None, None, None),
            (2, TIMESTAMPS[0], 30, None, 0, -4, 1, 7.0),
            (3, TIMESTAMPS[0], 5, 1, -1, 10, 50, 0.1),
            (4, TIMESTAMPS[0], 5, 1, 10, 10, 0, 0.1),
            (5, TIMESTAMPS[0], -1, 1, 0, 10, 50, 0.1),
            (6, TIMESTAMPS[0], 25_000, 1, 1, 11, 2, -1.0),
        ],
    )


def _with_duplicates(rng, rows):
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_line(rng):
    if rng.random() < 0.35:
        return rng.choice(LINES_WITHOUT_TIME)
    time = rng.choice(TIMES if rng.random() < 0.85 else BAD_TIMES)
    thread = rng.choice(["main", "main", "main", "", "pool 1", "a]b", "WARN-mailer"])
    level = rng.choice(
        ["INFO "] * 6 + ["WARN ", "DEBUG", "ERROR", "TRACE", "FATAL", "info "]
    )
    return f"{time} [{thread}] {level} {rng.choice(['app.Gate ', '', '-x ', '- '])}- {rng.choice(MESSAGES)}"


def _generate_log_lines(rng):
    rows = [
        (
            "h1/app.2025-03-09.0.log",
            0,
            "h1",
            f"11:44:27.500 [main] ERROR app - {INSTANCES[2]}",
        )
    ]
    for name, line_no in zip(
        FILES, [1, 65_500, -70, 2**22 - 40, *[1] * len(FILES)], strict=False
    ):
        for _ in range(90):
            rows.append(
                (name, line_no, rng.choice(["h1", "h2", None]), _generate_line(rng))
            )
            line_no += rng.choice([1] * 30 + [2, 5, 200])
    content = ["10:00:30.500 [t] INFO  - a", "", "b", "b"]
    for name, texts in {
        "c1": content,
        "c2": content,
        "C3": content,
        "c4": content[::-1],
        "c5": content[:3],
    }.items():
        step = rng.choice([1, 70_000])
        rows += [
            (f"copies/{name}.log", position * step, None, text)
            for position, text in enumerate(texts, 1)
        ]
    return [*rows, ("marked.log", 1, None, "\ufeff11:44:27.040 [main] INFO  - first")]


def _generate_shard_files(rng, lines):
    sizes = {"lost.log": 10, "empty.log": 0, "h1/.app.crc": 3, "_done/kept.log": 0}
    for name in FILES[1:]:
        sizes[name] = sum(
            len(row[3].encode()) + 1 for row in lines if row[0] == name
        ) + rng.choice([-1, 0, 1])
    return [(name, size, rng.choice(TIMESTAMPS)) for name, size in sizes.items()]


def _generate_timestamp(rng):
    return rng.choice(TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS))


def _generate_log_records(rng):
    loggers = ["app.a.X", "app.a.Y", "app.b", "app..c", ".app", "App.", "é", "", None]
    levels = (
        ["ERROR"] * 6
        + ["WARN"] * 4
        + ["INFO"] * 6
        + ["DEBUG", "TRACE", "WARNING", "ERROR ", "", "é", None]
    )
    rows = [
        (-1, TIMESTAMPS[0], "h1", "main", "ERROR", "app.a.X", "boom", TIMESTAMPS[0])
    ]
    for record_id in range(700):
        ts = _generate_timestamp(rng)
        instance_index = rng.choice([0, 1, 2, 3, 4, 5, 6, 9, 10, 13])
        handover_message = " to ".join(INSTANCES[instance_index : instance_index + 2])
        message = rng.choice(
            [*MESSAGES, None, "two 2\nlines", "\nlate", *[handover_message] * 5]
        )
        host_and_thread = rng.choice(["h1", "h1", "h1", "h2", "", None]), rng.choice(
            ["main", "main", "other", None]
        )
        received_at = ts + timedelta(
            seconds=rng.choice([-5, 1, 600, 600.000001, 90_000])
        )
        content = rng.choice(levels), rng.choice(loggers), message
        rows.append(
            (
                record_id,
                ts if record_id % 40 else None,
                *host_and_thread,
                *content,
                received_at,
            )
        )
    return rows


def _generate_incidents(rng):
    hosts = ["h1", "h1", "h2", "quiet", None]
    causes = ["storage", "queue", None]
    rows = [(0, "h1", datetime(1, 1, 1), datetime(9999, 12, 31), None)]
    for incident_id in range(1, 60):
        closed_at = _generate_timestamp(rng) if incident_id % 8 else None
        rows.append(
            (
                incident_id,
                rng.choice(hosts),
                _generate_timestamp(rng),
                closed_at,
                rng.choice(causes),
            )
        )
    return rows


def _generate_report_runs(rng):
    report_types = [
        "level_counts",
        "max_lengths",
        "interval_levels",
        "interval_errors",
        "ranked_errors",
        "other",
    ]
    days = [date(2025, 2, 1), date(2025, 2, 2)]
    return [
        (
            i,
            rng.choice(report_types),
            rng.choice(["h1", "", None]),
            rng.choice(days),
            rng.choice(TIMESTAMPS),
            i % 7 != 6,
        )
        for i in range(140)
    ]


def _generate_report_lines(rng, n_runs):
    keys = [
        "INFO",
        "ERROR",
        "info",
        " INFO",
        "a - b",
        "a - b - WARN",
        " - WARN",
        "a - - INFO",
        "",
        "7",
        "🚀",
        "\uffff",
    ]
    counts = [
        "2",
        "2",
        "10",
        "007",
        "999999999999",
        "1000000000000",
        "-1",
        " 2",
        "",
        "٢",
        "2\u2028",
    ]
    suffixes = ["", "", ",", ",2,2,", ',"x",y\u0085', ";z"]
    return [
        (
            report_id,
            line_no,
            f"{rng.choice(keys)},{rng.choice(counts)}{rng.choice(suffixes)}",
        )
        for report_id in range(n_runs + 2)
        for line_no in range(1, rng.choice([1, 5, 15]))
    ]


def _generate_time_intervals(rng):
    bounds = [
        *TIMES,
        *TIMES,
        "10:01",
        "11:44:27.040001",
        "01:11:34.967296",
        "24:00",
        " 10:00",
        "",
        None,
    ]
    interval_lists = {
        "shifts": [
            ("06:00", "11:44:29.5"),
            ("00:00", "10:01"),
            ("11:45", "23:59:59.9995"),
            ("22:00", "02:00"),
        ],
        "hours": [(f"{hour:02d}:00", f"{hour:02d}:59:59.999") for hour in range(24)],
        "minutes": [
            ("10:00", "10:01"),
            ("10:01", "10:02"),
            ("11:44", "11:45"),
            ("11:45", "11:46"),
            (None, "11:47"),
        ],
        "watch": [
            ("11:44:27.039999", "11:44:27.040001"),
            *(rng.choices(bounds, k=2) for _ in range(60)),
        ],
    }
    rows = [
        (name, start, end)
        for name, intervals in interval_lists.items()
        for start, end in intervals
    ]
    return [(interval_id, *row) for interval_id, row in enumerate(rows)]
