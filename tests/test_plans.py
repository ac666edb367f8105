"""Physical-plan checks: no Python evaluation, no cartesian products, column pruning at the
scan, and no shuffle in pure projections."""

from __future__ import annotations

import contextlib
import io

import pytest

from millrace.plans import graph, readings, reconcile, records, text


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


ALL = [
    (text, "word_count"), (text, "top_words"), (text, "word_file_index"), (text, "approx_distinct_words"),
    (readings, "max_temperature"), (readings, "yearly_reading_summary"),
    (records, "latest_user_records"), (records, "user_field_coercion"),
    (reconcile, "lost_orders"), (reconcile, "failure_reason_counts"), (reconcile, "shadowed_order_keys"),
    (graph, "common_friends"), (graph, "common_listers"), (graph, "mutual_friends"),
    (graph, "mutual_triangles"), (graph, "similar_friend_lists"), (graph, "friend_suggestions"),
]


@pytest.mark.parametrize("module,name", ALL)
def test_no_python_or_cartesian(spark, sf_small, module, name):
    plan = plan_text(getattr(module, name)(spark, sf_small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, (name, banned)


def test_projection_queries_do_not_shuffle(spark, sf_small):
    for df in (records.document_export(spark, sf_small), records.document_bulk_lines(spark, sf_small),
               readings.valid_readings(spark, sf_small), reconcile.log_failure_reasons(spark, sf_small)):
        assert "Exchange" not in plan_text(df)


def test_scan_reads_only_needed_columns(spark, sf_small):
    assert "ReadSchema: struct<line:string>" in plan_text(readings.max_temperature(spark, sf_small))
    assert "ReadSchema: struct<line:string>" in plan_text(text.word_count(spark, sf_small))


def test_lost_orders_read_each_log_line_once(spark, sf_small):
    assert plan_text(reconcile.lost_orders(spark, sf_small)).count("log_lines.parquet") == 1
