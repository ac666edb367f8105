"""Folder landing and listing, log-file audit, and streaming jobs with restarts."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd

from millrace.plans import streams, text
from millrace.streaming import jobs
from tests.oracle import assert_same


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def table_parts(tables, name, parts):
    """A table cut into ``parts`` row ranges, to arrive as separate files."""
    pdf = pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    size = len(pdf) // parts + 1
    return [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]


def test_streaming_queries_equal_batch(spark, sf_small):
    assert_same(streams.streaming_reason_counts_hourly(spark, sf_small), sf_small,
                streams.STREAMING_REASON_COUNTS_HOURLY_SQL)
    from millrace.plans import reconcile
    got = Counter(tuple(r) for r in streams.streaming_lost_orders(spark, sf_small).collect())
    assert got == Counter(tuple(r) for r in reconcile.lost_orders(spark, sf_small).collect())
    got = Counter(tuple(r) for r in streams.streaming_order_matches(spark, sf_small).collect())
    assert got == Counter(tuple(r) for r in reconcile.order_log_matches(spark, sf_small).collect())


def test_incremental_lost_orders_keeps_each_missing_report(spark, tmp_dir):
    logs_root, out, missing, ck = (os.path.join(tmp_dir, p) for p in ("logs", "out", "missing", "ck"))
    schema = "log_file string, byte_offset bigint, line string"
    keys = spark.createDataFrame([(0, "OD1"), (1, "OD2")], "key_pos bigint, order_id string")
    # Made-up log rows arriving in two folders.
    spark.createDataFrame([("f1", 0, "x OD1")], schema).write.parquet(os.path.join(logs_root, "day1"))
    jobs.lost_orders_incremental_run(spark, logs_root, spark.createDataFrame([], schema).schema, keys,
                                     out, missing, ck)
    assert [tuple(r) for r in jobs.latest_missing_report(spark, missing).collect()] == [(1, "OD2")]
    spark.createDataFrame([("f2", 0, "y OD2")], schema).write.parquet(os.path.join(logs_root, "day2"))
    jobs.lost_orders_incremental_run(spark, logs_root, spark.createDataFrame([], schema).schema, keys,
                                     out, missing, ck)
    assert jobs.latest_missing_report(spark, missing).count() == 0
    assert sorted(r.order_id for r in jobs.merged_lost_orders(spark, out).collect()) == ["OD1", "OD2"]
