"""Test that models outperform their baselines on held-out data without data leakage."""

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens.learning import anomalies, levels, load, templates
from loglens.queries import sql_parts as sql
from loglens.queries.records import INCIDENT_LOG_SUMMARY_SQL
from loglens.settings import LEVELS
from loglens.sources.tables import read_table
from tests.helpers import assert_matches_sql, to_multiset, create_df, collect_tuples

WINDOWS_SQL = f"""
SELECT host, window_start, n_records,
       EXISTS (FROM incidents i WHERE i.host = w.host AND opened_at < closed_at
               AND opened_at < window_start + INTERVAL 10 MINUTE AND closed_at > window_start) AS is_incident
FROM (SELECT host, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS n_records
      FROM {sql.DISTINCT_RECORDS} WHERE host IS NOT NULL AND ts >= '2025-03-13' GROUP BY ALL) w
"""

ASKED_INCIDENTS_SQL = f"""
SELECT incident_id, n_records, cause AS actual_cause
FROM ({INCIDENT_LOG_SUMMARY_SQL}) JOIN incidents USING (incident_id)
WHERE n_records > 0 AND (cause IS NULL OR opened_at >= '2025-03-13')
"""


def area_under_curve(is_positive, scores):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_distinct_records(data_dir):
    return pd.read_parquet(f"{data_dir}/log_records.parquet").drop_duplicates()


def test_held_out_labels_do_not_leak_into_training(spark, odd_tables):
    records_df = read_table(spark, odd_tables, "log_records")
    relabeled_df = records_df.withColumn(
        "level", F.expr("if(record_id % 5 = 0, 'DEBUG', level)")
    )
    original_preds, relabeled_preds = (
        collect_tuples(levels.predict_levels(df), "record_id", "predicted_level")
        for df in (records_df, relabeled_df)
    )
    pdf = read_distinct_records(odd_tables)
    assert sorted(i for i, _ in original_preds) == sorted(
        pdf.record_id[(pdf.record_id % 5 == 0) | ~pdf.level.isin(LEVELS)]
    )
    assert to_multiset(original_preds) == to_multiset(relabeled_preds)


def test_learns_templates_with_alphabetic_parameters(spark):
    rng = random.Random(0)
    names = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    template_counts = {
        "user <*> signed in": 400,
        "user <*> signed out": 200,
        "copied <*> from <*> to <*>": 150,
        "utf8 decoder v2 is ready": 20,
        "lost contact with <*>": 30,
    }
    expected = [template for template, n in template_counts.items() for _ in range(n)]
    messages = [
        re.sub(r"<\*>", lambda _: rng.choice(names), template) for template in expected
    ]
    rows = [
        ("f", line_no, None, f"10:00:00.000 [t] INFO  a - {message}")
        for line_no, message in enumerate(messages)
    ]
    lines_df = create_df(spark, rows, "log_lines")
    assert [
        row.template for row in sorted(templates.learn_templates(lines_df).collect())
    ] == expected


def test_detects_message_frequency_and_order_anomalies(spark):
    rng = random.Random(0)
    windows = defaultdict(lambda: ["open", "read", "close"] * rng.randrange(8, 14))
    windows[7] = ["open", "close", "read"] * 10
    windows[23] = ["open", "read", "close"] * 7 + ["disk failed"] * 9
    start = datetime(2025, 3, 9)
    events = [
        (start + timedelta(minutes=10 * window_idx, seconds=offset), message)
        for window_idx in range(40)
        for offset, message in enumerate(windows[window_idx])
    ]
    rows = [
        (i, ts, "h", None, "INFO", None, message, ts)
        for i, (ts, message) in enumerate(events)
    ]
    records_df = create_df(
        spark,
        [*rows, *rows[:50], (-1, None, "h", None, None, None, None, start)],
        "log_records",
    )

    scores = anomalies.score_windows(records_df).orderBy("window_start").collect()
    assert [row.n_records for row in scores] == [
        len(windows[window_idx]) for window_idx in range(40)
    ]
    assert [window_idx for window_idx, row in enumerate(scores) if row.score > 5] == [
        7,
        23,
    ]
    assert scores[7].aspect == "message order"
    assert (scores[23].aspect, scores[23].finding) == ("message", "disk failed")


def generate_records(spark, num_records, **overrides):
    """Generate ``num_records`` log records with columns defined as SQL expressions over ``id``."""
    columns = {
        "record_id": "id",
        "host": "'h'",
        "level": "'INFO'",
        "logger": "'app'",
        "message": "'ok'",
    } | overrides
    ts_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-06 00:00:00') AS ts"
    return spark.range(num_records).selectExpr(
        ts_expr, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def test_rare_template_is_preserved_in_large_log(spark):
    rare = "disk controller has failed"
    common = " ".join(f"word{n}" for n in range(20))
    lines_df = spark.range(300_004).selectExpr(
        "'f' AS source_file",
        "id AS line_no",
        f"if(id < 4, '{rare}', '{common}') AS line",
    )
    assert dict(
        collect_tuples(templates.learn_templates(lines_df).groupBy("template").count())
    ) == {rare: 4, common: 300_000}


def test_forecast_uses_history_regardless_of_age(spark):
    forecast_df = load.forecast_volume(
        generate_records(spark, 100), date(2025, 3, 14), days=1
    )
    assert collect_tuples(forecast_df.where("n_forecast > 0")) == [
        ("INFO", datetime(2025, 3, 14), 0, 100.0)
    ]


def test_anomaly_scores_distinguish_very_low_frequencies(spark):
    # Hosts a and b each log a different rare message twice, but b's message also occurs once on a third host.
    records_df = generate_records(
        spark,
        400_000,
        host="CASE WHEN id < 2 THEN 'a' WHEN id < 4 THEN 'b' ELSE 'c' END",
        message="CASE WHEN id < 2 THEN 'rarest' WHEN id < 5 THEN 'rare' ELSE 'ok' END",
    )
    scores = dict(
        collect_tuples(
            anomalies.score_windows(records_df).where("host != 'c'"), "host", "score"
        )
    )
    assert scores["a"] > scores["b"] > 0
