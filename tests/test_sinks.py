"""Writers: globally sorted key/value text across many files, and export guards."""

from __future__ import annotations

import os

import pytest
from millrace.sinks import documents
from millrace.sinks.documents import export_documents
from millrace.sinks.text import write_kv_text


def test_kv_text_is_sorted_across_part_files(spark, tmp_dir):
    df = spark.range(0, 5000).selectExpr("format_string('k%05d', (id * 7919) % 5000) AS k", "id AS v")
    out = os.path.join(tmp_dir, "kv")
    # Small data would be merged into one file; keep the sort's partitions to see several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_kv_text(df.repartition(9), "k", "v", out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) > 1
    keys = [line.split("\t")[0] for p in parts for line in open(os.path.join(out, p)).read().splitlines()]
    assert keys == sorted(keys) and len(keys) == 5000


def test_export_refuses_speculation(spark, monkeypatch):
    # Speculation is fixed when an application starts, so the check itself stands in for it.
    monkeypatch.setattr(documents, "speculation_enabled", lambda _spark: True)
    docs = spark.createDataFrame([("1", "a")], "id string, name string")
    with pytest.raises(RuntimeError):
        documents.export_documents(docs, "users/doc", nodes="localhost:9200")


def test_bulk_files_without_ids_repeat_documents(spark, tmp_dir):
    docs = spark.createDataFrame([("1", "a"), ("1", "a")], "id string, name string")
    out = os.path.join(tmp_dir, "bulk")
    export_documents(docs, "users", bulk_path=out)
    text = "".join(open(os.path.join(out, p)).read() for p in os.listdir(out) if p.startswith("part-"))
    assert text.count('{"index":{"_index":"users"}}') == 2
