"""Hourly reason counts: what is emitted when windows close, late rows, restarts and merging.  All log rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from millrace.streaming import jobs

RULES = [(1, "timeout", "slow"), (2, "refused", "down")]
BATCHES = [
    [("2024-05-01 10:15:00.000 timeout", 10, 16), ("2024-05-01 10:20:00.000 refused", 10, 21), ("no time", 10, 30)],
    [("2024-05-01 11:05:00.000 timeout", 11, 6), ("2024-05-01 10:59:00.000 timeout", 13, 0)],
    [("a row that only shows how late it is", 13, 1), ("2024-05-01 10:01:00.000 timeout", 13, 1)],
    [("2024-05-01 10:02:00.000 refused", 12, 59), ("2024-05-01 11:30:00.000 fine", 11, 31)],
]
TOTALS = {(10, "slow"): 2, (10, "down"): 2, (11, "slow"): 1, (11, "unknown"): 1}


def by_hour(df):
    return {(r.window_start.hour, r.reason): r.n_lines for r in df.collect()}


def run_batches(spark, folder, order, rules=RULES, merge_every=50):
    """Runs the job once per batch, each time from its checkpoint; yields what has been emitted."""
    rules = spark.createDataFrame(rules, "rule_pos bigint, phrase string, label string")
    for k in order:
        rows = spark.createDataFrame([(line, datetime(2024, 5, 1, h, m)) for line, h, m in BATCHES[k]],
                                     "line string, received_at timestamp_ntz")
        rows.write.parquet(f"{folder}/in/{k}")
        jobs.reason_counts_hourly_stream(jobs.stream_files(spark, f"{folder}/in", rows.schema), rules,
                                         f"{folder}/out", f"{folder}/checkpoint", merge_every=merge_every)
        yield by_hour(jobs.closed_reason_counts(spark, f"{folder}/out"))


def test_windows_are_emitted_once_closed_and_corrected(spark, tmp_dir):
    emitted = list(run_batches(spark, tmp_dir, range(4), merge_every=2))
    first = {(10, "slow"): 2, (10, "down"): 1}
    assert emitted == [{}, {}, first, first | {(10, "down"): 2}]
    assert by_hour(jobs.reason_counts_so_far(spark, f"{tmp_dir}/out")) == TOTALS


def test_reversed_batches_and_many_rules_give_the_same_counts(spark, tmp_dir):
    more = [(k, f"phrase {k} that no line holds", "never") for k in range(3, 80)]
    emitted = list(run_batches(spark, tmp_dir, reversed(range(4)), RULES + more))
    assert emitted[-1] == {k: n for k, n in TOTALS.items() if k[0] == 10}
    assert by_hour(jobs.reason_counts_so_far(spark, f"{tmp_dir}/out")) == TOTALS


@pytest.mark.parametrize("recorded", [False, True])
def test_a_batch_stopped_while_emitting_counts_once(spark, tmp_dir, monkeypatch, recorded):
    batch_writer = jobs.batch_writer

    def stopping(path, *merge):
        def write(batch, batch_id):
            if recorded or not path.endswith("/closed"):
                batch_writer(path, *merge)(batch, batch_id)
            if path.endswith("/closed"):
                raise RuntimeError("stopped for the test")
        return write
    monkeypatch.setattr(jobs, "batch_writer", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        list(run_batches(spark, tmp_dir, [0], merge_every=1))
    monkeypatch.undo()
    list(run_batches(spark, tmp_dir, [1, 2, 3], merge_every=1))
    assert by_hour(jobs.reason_counts_so_far(spark, f"{tmp_dir}/out")) == TOTALS
    assert by_hour(jobs.closed_reason_counts(spark, f"{tmp_dir}/out")) == {k: n for k, n in TOTALS.items() if k[0] == 10}
