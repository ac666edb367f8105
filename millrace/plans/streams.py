"""Streaming queries over the project tables.

Each function streams a table's files through the streaming job (checkpoint and results in a
fresh folder below the session's checkpoint folder), runs until caught up, and returns the
result table as it stands after the last batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from millrace.operators import reconcile
from millrace.session import scratch_path
from millrace.sources.tables import read_table, table_path
from millrace.streaming import jobs
from millrace.streaming.changelog import appended_rows, latest_rows, read_changes


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of table ``name``'s rows, whether the table is one file or a folder of files.

    A single local file is streamed from its folder with a name filter; any other path is
    streamed as a folder, so no file list is gathered on the driver.
    """
    path = table_path(tables_dir, name)
    schema = read_table(spark, tables_dir, name).schema
    if _is_local_file(path):
        return jobs.stream_files(spark, tables_dir, schema, glob=f"{name}.parquet",
                                 max_files_per_trigger=max_files_per_trigger)
    return jobs.stream_files(spark, path, schema, max_files_per_trigger=max_files_per_trigger)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts kept current as log lines stream in."""
    work = scratch_path(spark, "streaming-word-count")
    jobs.word_count_stream(stream_table(spark, tables_dir, "log_lines").select("line"),
                           f"{work}/counts", f"{work}/checkpoint")
    schema = StructType().add("word", StringType()).add("n", LongType())
    return latest_rows(read_changes(spark, f"{work}/counts", schema), ["word"], ["n"])


def streaming_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's highest valid reading kept current as weather lines stream in."""
    work = scratch_path(spark, "streaming-max-temperature")
    lines = stream_table(spark, tables_dir, "weather_records")
    jobs.max_temperature_stream(lines, f"{work}/maxima", f"{work}/quarantine", f"{work}/checkpoint")
    schema = StructType().add("year", StringType()).add("max_temperature", IntegerType())
    return latest_rows(read_changes(spark, f"{work}/maxima", schema), ["year"], ["max_temperature"])


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.wanted_keys(spark, read_table(spark, tables_dir, "wanted_orders"))


def streaming_order_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows credited to wanted ids continuously as the logs stream in."""
    work = scratch_path(spark, "streaming-order-matches")
    jobs.order_matches_stream(stream_table(spark, tables_dir, "log_lines"), _keys(spark, tables_dir),
                              f"{work}/matches", f"{work}/checkpoint")
    schema = (StructType().add("order_id", StringType()).add("log_file", StringType())
              .add("byte_offset", LongType()).add("line", StringType()))
    return appended_rows(read_changes(spark, f"{work}/matches", schema))


def streaming_lost_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wanted id's latest log line, kept current as the logs stream in."""
    work = scratch_path(spark, "streaming-lost-orders")
    jobs.lost_orders_stream(stream_table(spark, tables_dir, "log_lines"), _keys(spark, tables_dir),
                            f"{work}/latest", f"{work}/checkpoint")
    return jobs.merged_lost_orders(spark, f"{work}/latest")


def streaming_reason_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows per failure reason in hourly windows, closed or not, late rows dropped."""
    work = scratch_path(spark, "streaming-reason-counts")
    rules = read_table(spark, tables_dir, "reason_rules").select("rule_pos", "phrase", "label")
    jobs.reason_counts_hourly_stream(stream_table(spark, tables_dir, "log_lines"), rules,
                                     f"{work}/counts", f"{work}/checkpoint")
    return jobs.reason_counts_so_far(spark, f"{work}/counts")


STREAMING_REASON_COUNTS_HOURLY_SQL = """
WITH t AS (
  SELECT l.line, l.received_at,
         CASE WHEN regexp_matches(l.line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
              THEN try_strptime(substr(l.line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') END AS event_time,
         coalesce((SELECT arg_min(r.label, r.rule_pos) FROM reason_rules r
                   WHERE contains(l.line, r.phrase)), 'unknown') AS reason
  FROM log_lines l),
w AS (SELECT *, date_trunc('hour', event_time) AS window_start FROM t WHERE event_time IS NOT NULL)
SELECT window_start, reason, CAST(count(*) AS BIGINT) AS n_lines
FROM w WHERE received_at <= window_start + INTERVAL 3 HOUR
GROUP BY window_start, reason
"""
