"""Order-reconciliation queries over ``log_lines``, ``wanted_orders`` and ``reason_rules``, and
the lost-order job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.charsets import decode_text
from millrace.functions.logtime import event_time
from millrace.operators import events
from millrace.operators import reconcile as ops
from millrace.operators.templates import template_of
from millrace.operators.text import ranked_top
from millrace.sinks.guards import refuse_overlaps
from millrace.sinks.text import write_kv_text
from millrace.sources.files import numbered_lines
from millrace.sources.tables import read_table, spread_rows

_LINE_COLS = ("log_file", "byte_offset", "line")


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.wanted_keys(spark, read_table(spark, tables_dir, "wanted_orders"))


_ROW_ID = "log_row_id"


def _logs(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Log columns plus a row id numbered on the scan, spread over all cores."""
    return spread_rows(read_table(spark, tables_dir, "log_lines").select(*cols), row_id=_ROW_ID)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reason_rules").select("rule_pos", "phrase", "label")


def _credited(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Credited rows carrying ``cols``; the line is read for matching even when not carried."""
    return ops.credit_lines(_logs(spark, tables_dir, "line", *[c for c in cols if c != "line"]),
                            _keys(spark, tables_dir), carry=list(cols), row_id=_ROW_ID,
                            place_cols=("log_file", "byte_offset") if "byte_offset" in cols else ())


def wanted_order_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The GBK key list as an ordered table of wanted order ids."""
    return _keys(spark, tables_dir)


def order_log_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row credited to the single wanted id it belongs to."""
    return _credited(spark, tables_dir, *_LINE_COLS).select("order_id", *_LINE_COLS)


def lost_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every credited wanted id, its last log line."""
    return ops.last_credited_lines(_logs(spark, tables_dir, *_LINE_COLS), _keys(spark, tables_dir), _ROW_ID)


def missing_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List entries whose id was never credited with a log line."""
    credited = _credited(spark, tables_dir)
    return ops.missing_entries(_keys(spark, tables_dir), credited)


def order_reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries in the list, ids found in the logs, and entries missing from them."""
    credited = _credited(spark, tables_dir)
    return ops.reconcile_counts(_keys(spark, tables_dir), credited)


def shadowed_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wanted ids that can never be credited because an earlier id occurs inside them."""
    return ops.shadowed_keys(_keys(spark, tables_dir))


def log_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row labelled with the first failure reason whose phrase it contains.

    Labelling tests a short rule list per line, so the rows stay in their scan partitions and
    the query is one projection with no shuffle.
    """
    lines = read_table(spark, tables_dir, "log_lines").select(*_LINE_COLS)
    return ops.label_reasons(lines, _rules(spark, tables_dir))


def lost_order_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each credited id, the failure reason of its latest line that names one."""
    labelled = ops.label_reasons(_logs(spark, tables_dir, *_LINE_COLS), _rules(spark, tables_dir), row_id=_ROW_ID)
    credited = ops.credit_lines(labelled, _keys(spark, tables_dir),
                                carry=["log_file", "byte_offset", "reason"], row_id=_ROW_ID)
    return ops.latest_reason_per_key(credited)


def order_log_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited id: how many rows and files mention it and when they arrived."""
    credited = _credited(spark, tables_dir, "log_file", "received_at")
    return ops.key_activity(credited)


def hot_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 wanted ids credited with the most log rows."""
    credited = _credited(spark, tables_dir)
    counts = credited.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return ranked_top(counts, 20, [F.col("n_lines").desc(), F.col("order_id").asc()]).select(
        "rank", "order_id", "n_lines")


def failure_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failure reason: log rows with it and distinct wanted ids they are credited to."""
    labelled = ops.label_reasons(_logs(spark, tables_dir, "line"), _rules(spark, tables_dir), row_id=_ROW_ID)
    credited = ops.credit_lines(labelled, _keys(spark, tables_dir), carry=["reason"], row_id=_ROW_ID)
    return ops.reason_counts(labelled, credited)


def lost_order_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each credited wanted id, the message template of its latest line, so lost orders
    can be grouped by the log statement that last mentioned them."""
    latest = lost_orders(spark, tables_dir)
    return latest.select("order_id", template_of("line").alias("template"), "log_file", "byte_offset")


def template_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message template, how many credited wanted ids have their latest line in it, and the
    smallest such id: the log statements that most often close a lost order's trail."""
    per_order = lost_order_templates(spark, tables_dir)
    return (per_order.groupBy("template")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.min("order_id").alias("example_order")))


def order_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited wanted id, how long after their event time its lines arrived."""
    lines = _logs(spark, tables_dir, "line", "received_at").withColumn("event_time", event_time("line"))
    return ops.arrival_lag(ops.credit_lines(lines, _keys(spark, tables_dir),
                                            carry=["received_at", "event_time"], row_id=_ROW_ID))


def order_service_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wanted orders move between services, and in which service their trail ends."""
    lines = _logs(spark, tables_dir, *_LINE_COLS).withColumn("event_time", event_time("line")).where("event_time IS NOT NULL")
    return ops.service_moves(ops.credit_lines(lines, _keys(spark, tables_dir), carry=["log_file", "byte_offset", "event_time"],
                                              row_id=_ROW_ID))


def unlisted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that the logs name but no entry of the wanted list covers."""
    return ops.unlisted_orders(read_table(spark, tables_dir, "log_lines").select("line", "received_at"), _keys(spark, tables_dir))


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-line log events put back together, so that a stack trace stays with its log line."""
    return events.join_events(read_table(spark, tables_dir, "log_lines").select(*_LINE_COLS))


def key_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wanted-list entry, the irregularities that make it match differently than meant."""
    raw = read_table(spark, tables_dir, "wanted_orders")
    decoded = raw.select("key_pos", decode_text(spark, "raw_key").alias("order_id"))
    return ops.key_list_audit(decoded)


def read_key_file(spark: SparkSession, path: str, charset: str = "GBK") -> DataFrame:
    """``key_pos, order_id`` from a key file with one id per line in ``charset``.

    The text reader keeps each line's raw bytes, so the line is cast back to bytes and decoded.
    ``key_pos`` is the 1-based line number.
    """
    lines = numbered_lines(spark, path)
    raw = lines.select(F.col("line_no").alias("key_pos"), F.col("line").cast("binary").alias("raw_key"))
    return ops.wanted_keys(spark, raw, charset)


def lost_orders_job(spark: SparkSession, log_paths: str | Sequence[str], key_file: str,
                    output: str, missing_output: str | None = None,
                    counts_output: str | None = None, mode: str = "errorifexists") -> None:
    """The lost-order job over log folders.

    Reads every log folder as one bag of lines and the GBK key file, writes
    ``order_id<TAB>line`` ascending by id for each credited id's last line (the greatest file,
    then line position), and writes the missing list entries and the found/missing counts as
    Parquet when paths are given.  ``mode="overwrite"`` lets Spark replace existing outputs;
    an output that holds or lies inside an input is always refused.
    """
    paths = [log_paths] if isinstance(log_paths, str) else list(log_paths)
    refuse_overlaps([output, missing_output, counts_output], [*paths, key_file])
    keys = read_key_file(spark, key_file)
    numbered = [numbered_lines(spark, p).withColumn("root", F.lit(p)) for p in paths]
    logs = numbered[0]
    for more in numbered[1:]:
        logs = logs.unionByName(more)
    # A path given twice is read twice; line order within a file stands in for byte offsets.
    logs = logs.select(F.concat_ws("/", "root", "source_file").alias("log_file"),
                       F.col("line_no").alias("byte_offset"), "line")
    # One row per order; all outputs derive from it, so the logs are credited once.
    # A line's place identifies it, whichever task reads it.
    logs = logs.withColumn(_ROW_ID, F.struct("log_file", "byte_offset"))
    last = ops.last_credited_lines(logs, keys, _ROW_ID).checkpoint()
    write_kv_text(last, "order_id", "line", output, mode=mode, inputs=[*paths, key_file])
    if missing_output:
        ops.missing_entries(keys, last).write.mode(mode).parquet(missing_output)
    if counts_output:
        ops.reconcile_counts(keys, last).write.mode(mode).parquet(counts_output)


LOG_FAILURE_REASONS_SQL = """
SELECT l.log_file, l.byte_offset, l.line,
       coalesce((SELECT arg_min(r.label, r.rule_pos) FROM reason_rules r
                 WHERE contains(l.line, r.phrase)), 'unknown') AS reason
FROM log_lines l
"""

LOG_EVENTS_SQL = """
WITH d AS (SELECT log_file, byte_offset, any_value(line) AS line FROM log_lines GROUP BY log_file, byte_offset),
t AS (SELECT *, CASE WHEN regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                     THEN TRY_CAST(substr(line, 1, 23) AS TIMESTAMP) END AS event_time FROM d),
g AS (SELECT *, count(event_time) OVER (PARTITION BY log_file ORDER BY byte_offset) AS event FROM t)
SELECT log_file, min(byte_offset) AS byte_offset, max(event_time) AS event_time, CAST(count(*) AS BIGINT) AS n_lines,
       string_agg(line, chr(10) ORDER BY byte_offset) AS text
FROM g GROUP BY log_file, event
"""
