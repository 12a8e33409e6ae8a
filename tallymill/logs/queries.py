"""Queries that run the log reports on the table of raw log lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.logs import jobs, reports, risk, templates
from tallymill.plans.scratch import create_scratch_location
from tallymill.sources.tables import read_table


def log_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each log file by parsing outcome."""
    return reports.summarise_line_quality(read_table(spark, data_dir, "cdn_log_lines"))


def malformed_error_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose URL has the error marker but is malformed, with the reason."""
    return reports.find_malformed_reports(read_table(spark, data_dir, "cdn_log_lines"))


def edge_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per edge host and day."""
    return reports.compute_edge_latency_percentiles(
        read_table(spark, data_dir, "cdn_log_lines")
    )


def edge_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, cache hits, server errors and bytes per edge host and day."""
    return reports.summarise_edge_traffic(read_table(spark, data_dir, "cdn_log_lines"))


def error_codes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and affected devices per day, action and code."""
    return reports.count_daily_errors_by_code(
        read_table(spark, data_dir, "cdn_log_lines")
    )


def top_error_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices with the three highest error counts per action."""
    return reports.get_top_error_devices(read_table(spark, data_dir, "cdn_log_lines"))


def error_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an action's error count spikes above its trailing 24-hour baseline."""
    return reports.detect_hourly_error_spikes(
        read_table(spark, data_dir, "cdn_log_lines")
    )


def approx_error_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per action, by day and overall, from stored daily sketches."""
    lines = read_table(spark, data_dir, "cdn_log_lines")
    return reports.estimate_distinct_devices(
        jobs.store_device_sketches(lines, create_scratch_location(spark))
    )


def device_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failing devices that are connected through shared client addresses."""
    return reports.group_devices_by_shared_address(
        read_table(spark, data_dir, "cdn_log_lines")
    )


def device_error_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's probability of failing on the last day from the preceding days."""
    return risk.predict_next_day_risk(read_table(spark, data_dir, "cdn_log_lines"))


def error_detail_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by the message templates extracted from their detail text."""
    return templates.extract_error_templates(
        read_table(spark, data_dir, "cdn_log_lines")
    )
