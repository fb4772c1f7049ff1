"""Every job with a SQL statement of its result returns exactly that result, on the
smallest scale and on the table copy with nulls, repeated rows and repeated keys.
Scan-based jobs are also run with tiny buckets, so the multi-bucket plan used on large
inputs is checked too."""

import os

import pytest

from oracle import compare
from sensorflow.operators.scan import ROWS_PER_BUCKET_CONF
from sensorflow.plans import alerts, feed, fleet, lateness, readings, rolling, windows, words

MODULES = [alerts, feed, fleet, lateness, readings, rolling, windows, words]


def _pairs():
    out = []
    for module in MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL"):
                continue
            job = getattr(module, attr[:-4].lower(), None)
            if callable(job):
                out.append((attr[:-4].lower(), job, getattr(module, attr)))
    return out


PAIRS = _pairs()

# SQL forms of jobs, compared with the statement of their DataFrame form.
SQL_FORMS = [
    ("over_rows_avg_sql", windows.over_rows_avg_sql, windows.OVER_ROWS_AVG_SQL),
    ("sensor_filter_projection_sql", readings.sensor_filter_projection_sql,
     readings.SENSOR_FILTER_PROJECTION_SQL),
    ("window_end_count_sql", windows.window_end_count_sql, windows.WINDOW_END_COUNT_SQL),
    ("scalar_hash_sql", readings.scalar_hash_sql, readings.SCALAR_HASH_SQL),
    ("max_temperature_agg_sql", readings.max_temperature_agg_sql, readings.MAX_TEMPERATURE_AGG_SQL),
    ("sensor_count_sql", rolling.sensor_count_sql, rolling.SENSOR_COUNT_SQL),
]

SCAN_JOBS = {
    "rolling_sum", "rolling_min", "rolling_min_by", "rolling_reduce", "sensor_count_changelog",
    "running_record_count", "jump_alert", "jump_alert_padded", "jump_alert_skip_first",
    "control_gate", "window_firings", "late_data_window_count", "expired_rows",
    "late_rate_by_sensor", "ascending_time_window_count", "watermark_lateness_audit",
    "marker_watermark_audit", "over_rows_avg", "session_windows", "sensor_session_stats",
    "silent_sensor_gaps", "word_count_trace", "daily_alert_summary", "control_temperature_lookup",
    "sensor_health_report", "topic_jump_alert", "rising_alert",
}


def test_every_job_family_has_statements():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS + SQL_FORMS, ids=[p[0] for p in PAIRS + SQL_FORMS])
def test_job_matches_statement(spark, data_dir, scale, name, job, sql):
    folder = os.path.join(data_dir, scale)
    ok, msg = compare(job(spark, folder), sql, folder)
    assert ok, f"{name} on {scale}: {msg}"


@pytest.mark.parametrize("name,job,sql", [p for p in PAIRS if p[0] in SCAN_JOBS],
                         ids=[p[0] for p in PAIRS if p[0] in SCAN_JOBS])
def test_scan_jobs_with_many_buckets(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, "odd")
    spark.conf.set(ROWS_PER_BUCKET_CONF, "1500")
    try:
        ok, msg = compare(job(spark, folder), sql, folder)
    finally:
        spark.conf.unset(ROWS_PER_BUCKET_CONF)
    assert ok, f"{name}: {msg}"
