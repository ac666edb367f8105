"""Streaming and incremental jobs.

Every job is a Structured Streaming query with a checkpoint folder, so a stopped job restarts
where it left off: the file source's log records which files were read, the commit log records
which micro-batches finished, and results are written per batch idempotently (see
``changelog``).  ``trigger(availableNow=True)`` runs a job over whatever has arrived and stops,
which also serves incremental runs after each new folder lands.

State kept by Spark is bounded by the result size (one row per word, year, order or window and
reason), never by the number of input rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from millrace.functions.logtime import event_hour
from millrace.operators import readings, reconcile
from millrace.operators.text import explode_tokens
from millrace.sources.files import count_splits, number_lines, scan_with_positions
from millrace.sources.tables import spread_rows
from millrace.streaming.changelog import (BATCH_COL, MERGE_EVERY, batch_writer, is_recorded, keep_latest, latest_rows,
                                          read_changes)


# File streams ignore files much older than the newest one seen, after 7 days by default.  Logs may arrive
# later than that, so no file is ever too old.
ANY_AGE = {"maxFileAge": "36500d"}


def run_until_caught_up(stream: DataFrame, checkpoint: str, output_mode: str,
                        batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``batch_fn`` and stop."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(batch_fn)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_files(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                 glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files arriving at any depth below ``folder``."""
    reader = spark.readStream.format(fmt).schema(schema).options(recursiveFileLookup="true", **ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def word_count_stream(lines: DataFrame, out: str, checkpoint: str, merge_every: int = MERGE_EVERY) -> None:
    """Running token counts: each batch writes the words whose count changed."""
    counts = explode_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    run_until_caught_up(counts, checkpoint, "update", batch_writer(out, keep_latest(["word"], ["n"]), merge_every))


def max_temperature_stream(lines: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Running yearly maxima of valid readings; malformed lines are appended to
    ``quarantine`` with their file and offset by a second query on the same stream."""
    parsed = readings.parse_readings(lines, keep=("source_file", "byte_offset"))
    maxima = (parsed.where("valid").groupBy("year")
              .agg(F.max("temperature").alias("max_temperature")))
    run_until_caught_up(maxima, f"{checkpoint}/maxima", "update",
                        batch_writer(out, keep_latest(["year"], ["max_temperature"])))
    malformed = parsed.where(~F.col("well_formed")).select("source_file", "byte_offset", "line", "cause")
    run_until_caught_up(malformed, f"{checkpoint}/quarantine", "append", batch_writer(quarantine))


def order_matches_stream(lines: DataFrame, keys: DataFrame, out: str, checkpoint: str) -> None:
    """Credit each arriving log row to its wanted id; every batch appends its credited rows.

    Crediting runs per micro-batch with the batch operator, so any key-list size works; the
    key list is prepared once per run, not once per batch.
    """
    prepared = reconcile.prepare_keys(keys)

    def credit(batch: DataFrame, batch_id: int) -> None:
        spread = spread_rows(batch, row_id="_row_id")
        credited = (reconcile.credit_lines(spread, keys, row_id="_row_id", prepared=prepared)
                    .select("order_id", "log_file", "byte_offset", "line"))
        batch_writer(out)(credited, batch_id)
    run_until_caught_up(lines.select("log_file", "byte_offset", "line"), checkpoint, "append", credit)


def lost_orders_stream(lines: DataFrame, keys: DataFrame, out: str, checkpoint: str,
                       merge_every: int = MERGE_EVERY) -> None:
    """Keep each wanted id's latest line current as log rows stream in.

    Each micro-batch credits its rows with the batch operator (any key-list size) and writes,
    per id, its latest line within the batch.  The state is this table of per-batch partial
    maxima: the current row of an id is the greatest (log_file, byte_offset) among its
    partials, so a later line that arrives in any batch replaces the earlier one.  The partials are merged to one row
    per id from time to time.  The key list is prepared once per run, not once per batch.
    """
    prepared = reconcile.prepare_keys(keys)

    def fold(changes: DataFrame) -> DataFrame:
        return reconcile.last_line_per_key(changes).withColumn(BATCH_COL, F.lit(0).cast("bigint"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = reconcile.last_credited_lines(spread_rows(batch, row_id="_row_id"), keys, "_row_id", prepared)
        batch_writer(out, fold, merge_every)(partial, batch_id)
    run_until_caught_up(lines.select("log_file", "byte_offset", "line"), checkpoint, "append", merge)


_HOUR_PARTS = (StructType().add("window_start", TimestampNTZType()).add("reason", StringType())
               .add("n_lines", LongType()).add("seen", TimestampNTZType()))
_HOUR_COUNTS = StructType(_HOUR_PARTS.fields[:3])


def reason_counts_hourly_stream(lines: DataFrame, rules: DataFrame, out: str, checkpoint: str,
                                allowed_lateness_hours: int = 2, merge_every: int = MERGE_EVERY) -> None:
    """Log rows per failure reason in hourly event-time windows.

    A row counts only when it was received at most ``allowed_lateness_hours`` after its window
    ends; later rows are dropped.  That rule depends on each row alone, so the counts do not
    depend on the order in which rows arrive.

    A window closes once the greatest arrival time read so far passes that limit.  The batch that closes it emits
    its counts (see ``closed_reason_counts``); rows on time that are read later emit corrected ones.  Each batch
    stores its own counts, and totals are sums over batches, merged from time to time (see ``reason_counts_so_far``).
    """
    prepared = reconcile.prepare_rules(rules)
    limit = F.col("window_start") + F.expr(f"INTERVAL {1 + allowed_lateness_hours} HOURS")

    def fold(parts: DataFrame) -> DataFrame:
        return parts.groupBy("window_start", "reason").agg(
            F.sum("n_lines").alias("n_lines"), F.max("seen").alias("seen"), F.max(BATCH_COL).alias(BATCH_COL))

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_recorded(spark, f"{out}/closed", batch_id):
            return  # finished before a stop
        timed = batch.select("line", "received_at", event_hour("line").alias("window_start"))
        # Rows without a window or too late for it count nowhere, but their arrival still closes windows.
        timed = timed.withColumn("window_start", F.when(F.col("received_at") <= limit, F.col("window_start")))
        labelled = reconcile.label_reasons(timed, rules, prepared=prepared)
        reason = F.when(F.col("window_start").isNotNull(), F.col("reason")).alias("reason")
        batch_writer(f"{out}/parts", fold, merge_every)(
            labelled.groupBy("window_start", reason).agg(F.count(F.lit(1)).alias("n_lines"), F.max("received_at").alias("seen")), batch_id)
        parts = read_changes(spark, f"{out}/parts", _HOUR_PARTS)
        # As text, since a time without a zone would come back from a literal with one.
        seen = parts.agg(F.max(F.when(F.col(BATCH_COL) < batch_id, F.col("seen"))).cast("string").alias("before"),
                         F.max("seen").cast("string").alias("now")).first()
        before, now = (F.lit(t).cast("timestamp_ntz") for t in seen)
        closing = (now > limit) & ((F.col(BATCH_COL) == batch_id) | ~F.coalesce(before > limit, F.lit(False)))
        emitted = fold(parts).where(closing).select(_HOUR_COUNTS.fieldNames())
        batch_writer(f"{out}/closed", keep_latest(["window_start", "reason"], ["n_lines"]), merge_every)(emitted, batch_id)
    run_until_caught_up(lines.select("line", "received_at"), checkpoint, "append", count)


def closed_reason_counts(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, reason, n_lines`` as last emitted for the windows that have closed."""
    return latest_rows(read_changes(spark, f"{out}/closed", _HOUR_COUNTS), ["window_start", "reason"], ["n_lines"])


def reason_counts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, reason, n_lines`` of every window, closed or not."""
    parts = read_changes(spark, f"{out}/parts", _HOUR_PARTS).where("window_start is not null")
    return parts.groupBy("window_start", "reason").agg(F.sum("n_lines").alias("n_lines"))


def land_files_incrementally(spark: SparkSession, source_root: str, dest: str, checkpoint: str) -> None:
    """Land every text file that appeared below ``source_root`` since the last run.

    Each micro-batch holds whole files; their lines are numbered per file and written to the
    batch's own partition of ``dest``, so a restarted run neither loses nor repeats lines.
    """
    stream = scan_with_positions(spark.readStream.format("text")
                                 .options(recursiveFileLookup="true", **ANY_AGE).load(source_root))

    def land(batch: DataFrame, batch_id: int) -> None:
        splits = count_splits(batch).cache()
        try:
            splits.count()  # Now its size is known, so that lines needn't be shuffled to be numbered.
            batch_writer(dest)(number_lines(batch, source_root, splits), batch_id)
        finally:
            splits.unpersist()
    run_until_caught_up(stream, checkpoint, "append", land)


def lost_orders_incremental_run(spark: SparkSession, logs_root: str, schema: StructType,
                                keys: DataFrame, out: str, missing_out: str, checkpoint: str) -> None:
    """One run of the incremental lost-order job.

    Reads only log files not read by earlier runs (the checkpoint's file log), merges their
    rows into the stored result as in ``lost_orders_stream``, then writes the missing list
    entries as of this run to a new ``run=`` folder of ``missing_out`` (see
    ``latest_missing_report``); earlier reports are kept.
    """
    lost_orders_stream(stream_files(spark, logs_root, schema), keys, out, checkpoint)
    result = merged_lost_orders(spark, out)
    run = f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    reconcile.missing_entries(keys, result).write.mode("errorifexists").parquet(f"{missing_out}/run={run}")


def latest_missing_report(spark: SparkSession, missing_out: str) -> DataFrame:
    """The missing list entries written by the latest run of the incremental job.

    The latest run is found from the folder names (a run may have found nothing missing and
    written no rows); only file paths are listed, never contents.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(missing_out)
               .select(F.regexp_extract("path", "/run=([^/]+)/", 1).alias("run")))
    last = listing.agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{missing_out}/run={last}")


def merged_lost_orders(spark: SparkSession, out: str) -> DataFrame:
    """The stored incremental result: per id, the greatest (log_file, byte_offset) partial."""
    schema = (StructType().add("order_id", StringType()).add("log_file", StringType())
              .add("byte_offset", LongType()).add("line", StringType()))
    return reconcile.last_line_per_key(read_changes(spark, out, schema))
