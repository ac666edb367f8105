"""Log events that span several lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.logtime import event_time


def join_events(lines: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """``log_file, byte_offset, event_time, n_lines, text``: one row per event of the log ``lines``.

    A line that begins with a valid time starts an event; all others continue the one before them in their file.  Lines
    before a file's first start form an event without a time.  Rows equal in file and offset are copies and count once.

    A file may hold a large share of all lines, so each is cut into blocks of ``block_bytes``.  A line's event is looked up
    in its own block, and for lines ahead of the block's first start, in one small table of the blocks.
    """
    place = ["log_file", "block"]
    timed = lines.select("log_file", "byte_offset", "line", event_time("line").alias("event_time"),
                         F.floor(F.col("byte_offset") / block_bytes).alias("block"))
    start = F.when(F.col("event_time").isNotNull(), F.col("byte_offset"))
    blocks = timed.groupBy(*place).agg(F.max(start).alias("last_start"))
    earlier = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*place, F.max("last_start").over(earlier).alias("carried"))
    so_far = Window.partitionBy(*place).orderBy("byte_offset")
    # No line starts at -1, which stands for the lines before the first start.
    placed = (timed.withColumn("own", F.max(start).over(so_far)).join(carried, place)
              .withColumn("event", F.coalesce("own", "carried", F.lit(-1))))
    parts = F.array_sort(F.collect_set(F.struct("byte_offset", "line")))
    return (placed.groupBy("log_file", "event").agg(parts.alias("parts"), F.max("event_time").alias("event_time"))
            .select("log_file", F.col("parts")[0]["byte_offset"].alias("byte_offset"), "event_time",
                    F.size("parts").cast("bigint").alias("n_lines"), F.array_join("parts.line", "\n").alias("text")))
