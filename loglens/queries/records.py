"""Queries on the structured events in ``log_records``."""

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import incidents, loggers, messages, sampling, timeline
from loglens.plans.instances import DailyInstanceSketches
from loglens.queries import sql_parts as sql
from loglens.sources.scratch import create_scratch_folder
from loglens.sources.tables import read_table


def peak_error_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-second window with the most errors per host and day."""
    return timeline.peak_error_windows(read_table(spark, data_dir, "log_records"))


PEAK_ERROR_WINDOW_SQL = f"""
SELECT opener.host, CAST(opener.ts AS DATE) AS log_date, opener.ts AS window_start, count(*) AS n,
       max(held.ts) AS last_ts
FROM (SELECT DISTINCT host, ts FROM {sql.ERRORS_WITH_HOST_AND_TS}) opener
JOIN {sql.ERRORS_WITH_HOST_AND_TS} held
  ON held.host = opener.host AND held.ts >= opener.ts AND held.ts < opener.ts + INTERVAL 60 SECOND
GROUP BY opener.host, opener.ts
QUALIFY row_number() OVER (PARTITION BY opener.host, log_date ORDER BY n DESC, window_start) = 1
"""


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a host's error count spikes above its trailing 24-hour baseline."""
    return timeline.error_spikes(read_table(spark, data_dir, "log_records"))


ERROR_SPIKES_SQL = f"""
WITH hourly AS (SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS n FROM {sql.ERRORS_WITH_HOST_AND_TS} GROUP BY ALL),
baselines AS (
    SELECT this.host, this.hour_start, this.n, coalesce(earlier.n, 0) AS earlier_n
    FROM (SELECT *, hour_start - to_hours(unnest(range(1, 25))) AS earlier_start FROM hourly) this
    LEFT JOIN hourly earlier ON earlier.host = this.host AND earlier.hour_start = earlier_start)
SELECT host, hour_start, n, avg(earlier_n) AS baseline_mean, stddev_pop(earlier_n) AS baseline_sd
FROM baselines
GROUP BY host, hour_start, n
HAVING n >= 5 AND n > baseline_mean + 3 * baseline_sd + 1e-9
"""


def logging_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a host's consecutive records."""
    return timeline.logging_silences(read_table(spark, data_dir, "log_records"))


LOGGING_SILENCES_SQL = """
SELECT *, epoch_us(silent_until) - epoch_us(silent_from) AS gap_us
FROM (SELECT host, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS silent_from, ts AS silent_until
      FROM log_records WHERE host IS NOT NULL AND ts IS NOT NULL)
WHERE gap_us > 3600000000
"""


def last_warning_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each error to the latest warning on the same host and thread, and compute the lead time."""
    return timeline.last_warning_before_error(
        read_table(spark, data_dir, "log_records")
    )


LAST_WARNING_BEFORE_ERROR_SQL = f"""
SELECT e.record_id AS error_id, w.record_id AS warning_id, w.message AS warning_message,
       epoch_us(e.ts) - epoch_us(w.ts) AS lead_us
FROM (SELECT * FROM {sql.DISTINCT_RECORDS} WHERE level = 'ERROR') e
LEFT JOIN (SELECT * FROM log_records WHERE level = 'WARN') w ON w.host = e.host AND w.thread = e.thread AND w.ts <= e.ts
QUALIFY row_number() OVER (PARTITION BY e.record_id ORDER BY w.ts DESC, w.record_id DESC) = 1
"""


def incident_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records logged by each incident's host while the incident was open."""
    incidents_df = read_table(spark, data_dir, "incidents")
    return incidents.incident_log_summary(
        read_table(spark, data_dir, "log_records"), incidents_df
    )


INCIDENT_LOG_SUMMARY_SQL = f"""
WITH during AS (
    SELECT incident_id, r.* FROM incidents i LEFT JOIN {sql.DISTINCT_RECORDS} r
      ON r.host = i.host AND ts >= opened_at AND ts < coalesce(closed_at, TIMESTAMP 'infinity')),
top AS (
    SELECT incident_id, logger AS top_logger FROM during WHERE level = 'ERROR' AND logger IS NOT NULL
    GROUP BY incident_id, logger
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY count(*) DESC, logger) = 1)
SELECT incident_id, count(record_id) AS n_records, count(*) FILTER (level = 'WARN') AS n_warnings,
       count(*) FILTER (level = 'ERROR') AS n_errors, min(ts) FILTER (level = 'ERROR') AS first_error_ts, top_logger
FROM during LEFT JOIN top USING (incident_id)
GROUP BY incident_id, top_logger
"""


def logger_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record, error and byte counts to every node of the logger hierarchy."""
    return loggers.aggregate_logger_hierarchy(
        read_table(spark, data_dir, "log_records")
    )


LOGGER_TREE_ROLLUP_SQL = f"""
SELECT depth, coalesce(array_to_string(segments[:depth], '.'), '') AS node, count(*) AS n_records,
       count(*) FILTER (level = 'ERROR') AS n_errors, CAST(coalesce(sum(strlen(message)), 0) AS BIGINT) AS message_bytes
FROM (SELECT *, unnest(range(len(segments) + 1)) AS depth
      FROM (SELECT *, if(logger <> '', string_split(logger, '.'), []) AS segments FROM {sql.DISTINCT_RECORDS}))
GROUP BY ALL
"""


def logger_fault_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score loggers by how often error chains trace back to them."""
    return loggers.rank_fault_sources(read_table(spark, data_dir, "log_records"))


def frequent_error_logger_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four loggers that frequently log warnings or errors on one host in the same minute."""
    return loggers.find_cofailing_loggers(read_table(spark, data_dir, "log_records"))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages into templates by masking tokens that contain digits."""
    return messages.message_templates(read_table(spark, data_dir, "log_records"))


MESSAGE_TEMPLATES_SQL = f"""
SELECT coalesce(array_to_string([if(regexp_matches(token, '[0-9]'), '<*>', token)
                                 FOR token IN string_split(split_part(message, chr(10), 1), ' ') IF token <> ''], ' '),
                '') AS template,
       count(*) AS n_records, count(*) FILTER (level = 'ERROR') AS n_errors, min(ts) AS first_ts, max(ts) AS last_ts,
       min(record_id) AS example_id
FROM {sql.DISTINCT_RECORDS} WHERE message IS NOT NULL
GROUP BY 1
"""


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group templates into families that each represent one logging statement."""
    return messages.group_template_families(read_table(spark, data_dir, "log_records"))


def recurring_pattern_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring instances of the designated pattern, with their record counts, host counts and time ranges."""
    return messages.find_recurring_instances(read_table(spark, data_dir, "log_records"))


RECURRING_PATTERN_INSTANCES_SQL = f"""
SELECT instance, count(*) AS n_records, count(*) FILTER (level = 'ERROR') AS n_errors, count(DISTINCT host) AS n_hosts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, unnest(list_distinct({sql.instances("message")})) AS instance FROM {sql.DISTINCT_RECORDS})
GROUP BY instance HAVING n_records > 1
"""


def linked_instance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instances into connected components based on the messages that link them."""
    return messages.group_linked_instances(read_table(spark, data_dir, "log_records"))


def approx_weekly_distinct_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instance counts per day and trailing week from persisted daily sketches."""
    sketches = DailyInstanceSketches(spark, create_scratch_folder(spark, "sketches"))
    sketches.add(read_table(spark, data_dir, "log_records"))
    return sketches.weekly_distinct()


def sample_logs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample with weights: all errors, 10% of warnings and 1% of other records."""
    return sampling.sample_by_level(read_table(spark, data_dir, "log_records"))
