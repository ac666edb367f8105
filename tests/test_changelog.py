"""Streamed results: late files and attempts that a stop cut short."""

from __future__ import annotations

import os
from millrace.streaming import jobs


def test_lost_orders_merge_across_batches_in_any_order(spark, tmp_dir):
    keys = spark.createDataFrame([(1, "OD1"), (2, "OD2")], "key_pos bigint, order_id string")
    schema = "log_file string, byte_offset bigint, line string"
    # Made-up log rows; the latest line of OD1 arrives first.
    for k, rows in enumerate([[("f2", 9, "OD1 late")], [("f1", 0, "OD1"), ("f1", 5, "OD2")], [("f2", 0, "OD1"), ("f3", 0, "OD2")]]):
        logs = spark.createDataFrame(rows, schema)
        logs.write.parquet(f"{tmp_dir}/in/{k}")
        jobs.lost_orders_stream(jobs.stream_files(spark, f"{tmp_dir}/in", logs.schema), keys, f"{tmp_dir}/out",
                                f"{tmp_dir}/checkpoint", merge_every=2)
    got = {tuple(r) for r in jobs.merged_lost_orders(spark, f"{tmp_dir}/out").collect()}
    assert got == {("OD1", "f2", 9, "OD1 late"), ("OD2", "f3", 0, "OD2")}
