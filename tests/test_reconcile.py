"""Order reconciliation: crediting, reports and reasons, checked against a plain-Python
brute-force scan of every key for every line."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from millrace.operators import reconcile as ops
from millrace.operators.events import join_events
from millrace.operators.matching import first_contained
from millrace.plans import reconcile as plans
from tests.oracle import assert_same


# ----------------------------------------------------------------- brute force in plain Python

def load(tables):
    logs = pd.read_parquet(os.path.join(tables, "log_lines.parquet"))
    keys = pd.read_parquet(os.path.join(tables, "wanted_orders.parquet"))
    rules = pd.read_parquet(os.path.join(tables, "reason_rules.parquet")).sort_values("rule_pos")
    keys["order_id"] = [bytes(b).decode("gbk", errors="replace") for b in keys.raw_key]
    keys = keys[keys.order_id.str.len() > 0].sort_values("key_pos")
    return logs, keys, rules


def credit_brute_force(lines, keys):
    first = {}
    for pos, key in zip(keys.key_pos, keys.order_id):
        first.setdefault(key, pos)
    ordered = sorted(first, key=first.get)
    return [next((k for k in ordered if k in line), None) for line in lines]


def reason_brute_force(lines, rules):
    pairs = list(zip(rules.phrase, rules.label))
    return [next((label for phrase, label in pairs if phrase in line), "unknown") for line in lines]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables = os.path.join(data_root, request.param)
    logs, keys, rules = load(tables)
    return tables, logs, keys, rules, credit_brute_force(logs.line, keys), reason_brute_force(logs.line, rules)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_order_log_matches(spark, case):
    tables, logs, _, _, credit, _ = case
    want = Counter((c, f, o, l) for c, f, o, l in zip(credit, logs.log_file, logs.byte_offset, logs.line) if c)
    assert rows(plans.order_log_matches(spark, tables)) == want


@pytest.mark.parametrize("strategy", ["inline", "join"])
def test_strategies_agree(spark, case, strategy):
    tables, logs, _, _, credit, _ = case
    lines = spark.read.parquet(os.path.join(tables, "log_lines.parquet")).select("log_file", "byte_offset", "line")
    got = ops.credit_lines(lines, plans.wanted_order_list(spark, tables), strategy=strategy,
                           inline_limit=10_000, keep_uncredited=True)
    want = Counter((f, o, l, c) for c, f, o, l in zip(credit, logs.log_file, logs.byte_offset, logs.line))
    assert rows(got.select("log_file", "byte_offset", "line", "order_id")) == want


def test_lost_missing_counts(spark, case):
    tables, logs, keys, _, credit, _ = case
    last = {}
    for c, f, o, l in zip(credit, logs.log_file, logs.byte_offset, logs.line):
        if c and (c not in last or (f, o) > last[c][:2]):
            last[c] = (f, o, l)
    assert rows(plans.lost_orders(spark, tables)) == Counter((k, *v) for k, v in last.items())
    missing = [(p, k) for p, k in zip(keys.key_pos, keys.order_id) if k not in last]
    assert rows(plans.missing_orders(spark, tables)) == Counter(missing)
    assert tuple(plans.order_reconcile_counts(spark, tables).first()) == (len(keys), len(last), len(missing))


def test_reason_reports(spark, case):
    tables, logs, _, _, credit, reasons = case
    got = rows(plans.log_failure_reasons(spark, tables))
    assert got == Counter(zip(logs.log_file, logs.byte_offset, logs.line, reasons))
    per_reason = {}
    for c, r in zip(credit, reasons):
        entry = per_reason.setdefault(r, [0, set()])
        entry[0] += 1
        if c:
            entry[1].add(c)
    want = Counter((r, n, len(s)) for r, (n, s) in per_reason.items())
    assert rows(plans.failure_reason_counts(spark, tables)) == want
    latest = {}
    for c, f, o, r in zip(credit, logs.log_file, logs.byte_offset, reasons):
        if not c:
            continue
        latest.setdefault(c, None)
        if r != "unknown" and (latest[c] is None or (f, o) > latest[c][0]):
            latest[c] = ((f, o), r)
    want = Counter((k, v[1] if v else "unknown") for k, v in latest.items())
    assert rows(plans.lost_order_reasons(spark, tables)) == want


def test_activity_and_hot(spark, case):
    tables, logs, _, _, credit, _ = case
    counts = Counter(c for c in credit if c)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
    want = [(i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert sorted(tuple(r) for r in plans.hot_orders(spark, tables).collect()) == want
    files = {}
    for c, f in zip(credit, logs.log_file):
        if c:
            files.setdefault(c, set()).add(f)
    got = {r.order_id: (r.n_lines, r.n_files) for r in plans.order_log_activity(spark, tables).collect()}
    assert got == {k: (counts[k], len(v)) for k, v in files.items()}


def test_shadowed_keys_are_never_credited(spark, case):
    tables, _, keys, _, credit, _ = case
    first = {}
    for p, k in zip(keys.key_pos, keys.order_id):
        first.setdefault(k, p)
    want = []
    for t, pt in first.items():
        earlier = [(pu, u) for u, pu in first.items() if u != t and pu < pt and u in t]
        if earlier:
            pu, u = min(earlier)
            want.append((t, pt, u, pu))
    got = sorted(tuple(r) for r in plans.shadowed_order_keys(spark, tables).collect())
    assert got == sorted(want)
    assert not {r[0] for r in got} & set(c for c in credit if c)


def test_small_fixture_both_strategies(spark):
    # Made-up logs and keys: an earlier prefix key takes the later key's lines.
    keys = spark.createDataFrame([(0, "ORD1"), (1, "ORD12"), (2, "ORD7"), (3, "ORD9"), (4, "ORD9"),
                                  (5, "ORD5"), (6, "")], "key_pos bigint, order_id string")
    logs = spark.createDataFrame([("f", 0, "start ORD1"), ("f", 1, "retry ORD12"),
                                  ("f", 2, "ORD5 replaced by ORD7"), ("f", 3, "heartbeat"),
                                  ("f", 4, "done ORD7")], "log_file string, byte_offset bigint, line string")
    for strategy in ("inline", "join"):
        credited = ops.credit_lines(logs, keys, strategy=strategy)
        got = sorted((r.byte_offset, r.order_id) for r in credited.collect())
        assert got == [(0, "ORD1"), (1, "ORD1"), (2, "ORD7"), (4, "ORD7")]
        last = sorted((r.order_id, r.line) for r in ops.last_line_per_key(credited).collect())
        assert last == [("ORD1", "retry ORD12"), ("ORD7", "done ORD7")]
        missing = sorted(tuple(r) for r in ops.missing_entries(keys.where("order_id <> ''"), credited).collect())
        assert missing == [(1, "ORD12"), (3, "ORD9"), (4, "ORD9"), (5, "ORD5")]


def test_first_contained_edge_cases(spark):
    texts = spark.createDataFrame([("ab",), ("",), ("xyz",), ("订单1",)], "t string")
    pats = spark.createDataFrame([(2, "b"), (1, "ab"), (3, "订单"), (4, None)], "p bigint, s string")
    for strategy in ("inline", "join"):
        got = sorted((r.t, r.s, r.p) for r in first_contained(texts, "t", pats, "s", "p", keep_unmatched=True,
                                                                strategy=strategy).collect())
        assert got == [("", None, None), ("ab", "ab", 1), ("xyz", None, None), ("订单1", "订单", 3)]


def test_gbk_key_file(spark, tmp_dir):
    path = os.path.join(tmp_dir, "keys")
    os.makedirs(path)
    with open(os.path.join(path, "wanted.csv"), "wb") as f:
        f.write("订单1\nA,B\n\nOD2 \r\n".encode("gbk") + b"\xff\n")
    got = [tuple(r) for r in plans.read_key_file(spark, path).orderBy("key_pos").collect()]
    assert got[:3] == [(1, "订单1"), (2, "A,B"), (4, "OD2 ")]
    assert got[3][0] == 5 and "�" in got[3][1]


def test_log_failure_reasons_against_duckdb(spark, sf_small):
    assert_same(plans.log_failure_reasons(spark, sf_small), sf_small, plans.LOG_FAILURE_REASONS_SQL)


def test_lost_order_templates_follow_lost_orders(spark, sf_small):
    from millrace.operators.templates import template_of
    lost = plans.lost_orders(spark, sf_small).select("order_id", template_of("line").alias("template"),
                                                     "log_file", "byte_offset")
    assert rows(plans.lost_order_templates(spark, sf_small)) == rows(lost)


def test_arrival_lag_small_fixture(spark):
    # Made-up lines: two for one order, one without an event time, one for another order.
    logs = spark.createDataFrame([
        ("2026-03-20 00:00:00.000 INFO x OD1", "2026-03-20 00:00:10"),
        ("2026-03-20 00:00:00.500 INFO y OD1", "2026-03-20 01:00:00.5"),
        ("\tat stack OD1", "2026-03-20 02:00:00"),
        ("2026-03-21 00:00:00.000 INFO OD2", "2026-03-21 00:00:00")],
        "line string, received_at string").selectExpr("line", "CAST(received_at AS TIMESTAMP_NTZ) AS received_at")
    keys = spark.createDataFrame([(0, "OD1"), (1, "OD2")], "key_pos bigint, order_id string")
    from millrace.functions.logtime import event_time
    lag = ops.arrival_lag(ops.credit_lines(logs.withColumn("event_time", event_time("line")), keys))
    got = {r.order_id: (r.n_lines, r.min_lag_s, r.max_lag_s) for r in lag.collect()}
    assert got == {"OD1": (2, 10.0, 3600.0), "OD2": (1, 0.0, 0.0)}


def key_audit_brute_force(entries):
    out = []
    for pos, text in entries:
        earlier = [(p, t) for p, t in entries if p < pos]
        out.append((pos, text, text == "", text != text.strip(" \t\r\n"),
                    any(t == text for _, t in earlier),
                    any(t != text and t.lower() == text.lower() for _, t in earlier)))
    return Counter(out)


def test_key_list_audit_small(spark):
    # Made-up key list with repeats, case variants, padding and an empty entry.
    entries = [(0, "OD1"), (1, "od1"), (2, "OD1"), (3, ""), (4, "OD2 "), (5, "Od1"), (6, "OD3\r"), (7, "")]
    df = spark.createDataFrame(entries, "key_pos bigint, order_id string")
    assert rows(ops.key_list_audit(df)) == key_audit_brute_force(entries)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_list_audit_tables(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    keys = pd.read_parquet(os.path.join(tables, "wanted_orders.parquet"))
    entries = [(p, bytes(b).decode("gbk", errors="replace")) for p, b in zip(keys.key_pos, keys.raw_key)]
    assert rows(plans.key_list_audit(spark, tables)) == key_audit_brute_force(entries)


def test_template_failure_counts_sum_to_credited_ids(spark, sf_small):
    per_template = plans.template_failure_counts(spark, sf_small).collect()
    assert sum(r.n_orders for r in per_template) == plans.lost_orders(spark, sf_small).count()
    assert len({r.template for r in per_template}) == len(per_template)


def test_lost_orders_job_end_to_end(spark, tmp_dir):
    # Made-up log folders and a GBK key file; OD12 is listed after its prefix OD1.
    logs = os.path.join(tmp_dir, "logs")
    os.makedirs(os.path.join(logs, "d1"))
    os.makedirs(os.path.join(logs, "d2"))
    with open(os.path.join(logs, "d1", "a.log"), "w") as f:
        f.write("start OD1\nretry OD12\n订单OD7 failed\r\n")
    with open(os.path.join(logs, "d2", "b.log"), "w") as f:
        f.write("done OD7\nnothing here\n")
    keys = os.path.join(tmp_dir, "keys")
    os.makedirs(keys)
    with open(os.path.join(keys, "wanted.csv"), "wb") as f:
        f.write("OD1\nOD12\n订单OD7\nOD7\nOD9\n".encode("gbk"))
    out, missing, counts = (os.path.join(tmp_dir, p) for p in ("out", "missing", "counts"))
    plans.lost_orders_job(spark, [os.path.join(logs, "d1"), os.path.join(logs, "d2")], keys, out,
                          missing_output=missing, counts_output=counts)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.splitlines() == ["OD1\tretry OD12", "OD7\tdone OD7", "订单OD7\t订单OD7 failed"]
    assert sorted(tuple(r) for r in spark.read.parquet(missing).collect()) == [(2, "OD12"), (5, "OD9")]
    assert tuple(spark.read.parquet(counts).first()) == (5, 3, 2)
    with pytest.raises(Exception):
        plans.lost_orders_job(spark, os.path.join(logs, "d1"), keys, out)


def moves_brute_force(credited):
    """Follows each order's rows one by one."""
    trails = {}
    for order, *place in sorted(set(credited)):
        trails.setdefault(order, []).append(place[1].split("/")[-1].split(".")[0])
    moves = [(a, b, order) for order, trail in trails.items() for a, b in zip(trail, [*trail[1:], "(end)"]) if a != b]
    per_pair = Counter((a, b) for a, b, _ in moves)
    return {pair: (n, len({o for a, b, o in moves if (a, b) == pair})) for pair, n in per_pair.items()}


def test_order_service_flow(spark, case):
    tables, logs, _, _, credit, _ = case
    at = pd.to_datetime(logs.line.str[:23].where(logs.line.str.match(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[.]\d{3}")), errors="coerce")
    rows_ = [(c, t, f, o) for c, t, f, o in zip(credit, at, logs.log_file, logs.byte_offset) if c and not pd.isna(t)]
    got = {(r.from_service, r.to_service): (r.n_moves, r.n_orders) for r in plans.order_service_flow(spark, tables).collect()}
    assert got == moves_brute_force(rows_)


def test_unlisted_orders(spark, case):
    tables, logs, keys, _, _, _ = case
    wanted, found = set(keys.order_id), {}
    for line, received in zip(logs.line, logs.received_at):
        for m in set(re.findall(r"(?<![A-Za-z0-9])OD[0-9]{10}(?:-[0-9]++)?+(?![A-Za-z0-9])", line)):
            n, last = found.get(m, (0, received))
            found[m] = n + 1, max(last, received)
    want = {k: v for k, v in found.items() if not any(w in k for w in wanted)}
    assert {r.order_id: (r.n_lines, r.last_received) for r in plans.unlisted_orders(spark, tables).collect()} == want


def test_order_ids_are_never_cut_short(spark):
    # Made-up lines.
    lines = ["OD0000000001-2x", "OD00000000011", "xOD0000000001", "(OD0000000001-23),OD0000000002-", "OD0000000001-23 OD0000000001-23"]
    df = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("line", "timestamp_ntz'2026-01-01' AS received_at")
    keys = spark.createDataFrame([(1, "OD0000000009")], "key_pos bigint, order_id string")
    assert {r.order_id: r.n_lines for r in ops.unlisted_orders(df, keys).collect()} == {"OD0000000001-23": 2, "OD0000000002": 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_events_against_duckdb(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    assert_same(plans.log_events(spark, tables), tables, plans.LOG_EVENTS_SQL)


@pytest.mark.parametrize("block_bytes", [1, 40, 1 << 20])
def test_events_cross_blocks(spark, block_bytes):
    start = "2026-03-20 04:33:48.815 ERROR boom"
    lines = ["lost head", "", start, "  at a", "2026-13-20 04:33:48.815 no such month", "  at b\r", start, "  at c"]
    rows_, offset = [], 0
    for line in lines:
        rows_ += [("f", offset, line)] * 2
        offset += len(line) + 1
    df = spark.createDataFrame(rows_, "log_file string, byte_offset bigint, line string").repartition(3)
    got = join_events(df, block_bytes).orderBy("byte_offset").collect()
    assert [r.text.split("\n") for r in got] == [lines[:2], lines[2:6], lines[6:]]
    assert [(r.n_lines, r.event_time is None) for r in got] == [(2, True), (4, False), (2, False)]


def test_last_credited_lines_of_odd_rows(spark):
    lines = [("a", 1, "first K1"), ("b", 1, "last K1"), ("b", 1, "last K1"), ("a", 9, "K1"), (None, 5, "K2"), ("c", None, "K3"),
             ("b", 2, "K3"), (None, 7, "K4"), ("a", 3, "K4"), ("z", 1, None), ("z", 2, "none")]
    logs = spark.createDataFrame(lines, "log_file string, byte_offset bigint, line string")
    keys = spark.createDataFrame([(i, f"K{i}") for i in range(1, 6)], "key_pos bigint, order_id string")
    # Only lines with a place count; K3's last file has no offset, so it has no last line.
    assert sorted(map(tuple, ops.last_credited_lines(logs, keys).collect())) == [("K1", "b", 1, "last K1"), ("K4", "a", 3, "K4")]
