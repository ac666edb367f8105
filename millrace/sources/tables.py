"""The project's Parquet tables, one file or folder per table below a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (for example ``log_lines``) from ``tables_dir``.

    Parquet keeps filters and column pruning at the scan, so callers select only what they use.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def spread_rows(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer partitions than cores.

    A small table stored in a few row groups is read by a few tasks, which leaves per-row CPU
    work (tokenising, substring matching) on a few cores.  Such an input is small by
    definition, so a round-robin repartition is cheap; large inputs already have at least as
    many splits as cores and are returned unchanged.

    With ``row_id``, a unique id column of that name is numbered on the scan, before any
    shuffle, so it stays the same if a task is recomputed.
    """
    if row_id:
        df = df.withColumn(row_id, F.monotonically_increasing_id())
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
